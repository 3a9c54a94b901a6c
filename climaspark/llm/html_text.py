"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped and each block of text becomes a line; tags alone make none, however deeply
they are nested. Where an element names itself the article, its lines are the main text. On other
pages the text outside of links is summed over a sliding window of lines: the sums dive to nothing
in menus and lists of links, even if nothing in the markup names them.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, tags and declarations. A quote counts only behind ``=``; elsewhere it is a stray one.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?+)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
HINT = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content isn't text, up to their end tag.
RAW = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "title"}
#: Elements that hold no main text.
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
#: Words in a class, id or role that mark such content in other elements.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|"
    r"header|masthead|menu|nav|navbar|navigation|newsletter|notices?|popup|promo|promoted|related|replies|share|sharing|"
    r"sidebar|social|sponsored|sponsor|subscribe|toolbar)(?=$|[\s_-])",
    re.I,
)
#: What follows these in a name tells what an element is laid out with or is about, not what it is.
QUALIFIED = re.compile(r"(?:^|[_-])(?:has|no|with|without|category|tag)[_-].*", re.I)
WRAPPER = re.compile(r"[_-]wrap(?:per)?(?![a-z0-9])", re.I)
#: The header of an article holds its title.
TITLE = re.compile(r"(?:article|content|entry|page|post|story)[_-]+header(?![a-z0-9])", re.I)
#: Such elements hold articles of their own, which are not the page's.
OTHERS = re.compile(r"comment|disqus|promoted|related|replies|sponsor", re.I)
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | ASIDE
#: What stands between the links of a menu.
BETWEEN_LINKS = " \xa0\t\r\n\f|/,;>·•»-"
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
MAIN = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that end when another of their kind starts, unless one of the last ones lies between.
SIBLINGS = [
    ({"li"}, {"ul", "ol", "menu"}), ({"td", "th"}, {"tr", "table"}), ({"tr"}, {"table"}), ({"dt", "dd"}, {"dl"}), ({"option"}, {"select"}),
]
ENDED_BY = {name: rule for rule in SIBLINGS for name in rule[0]}
#: So many lines in a row with nothing but links are no part of the text around them.
WINDOW = 3


def names_aside(hints: str, in_main: bool) -> bool:
    """Whether a class, id or role says that the element itself holds no main text."""
    if not ASIDE_WORDS.search(hints):
        return False
    names = [TITLE.sub("", QUALIFIED.sub("", name)) for name in hints.split() if not WRAPPER.search(name)]
    words = {word.strip(" _-").lower() for name in names for word in ASIDE_WORDS.findall(name)}
    return bool(words - {"header"} if in_main else words)


def holding_article(lines: list[str], around: list[int], asides: list[tuple[int, bool]], mains: list[list]) -> set[int]:
    """The asides that hold the page's article, which makes them none; 0 stands for no aside.

    ``around`` has the innermost aside of each line, ``asides`` the one around each and whether
    it holds other articles, and ``mains`` the name, aside, parent and own text length of each
    element that names itself the article.
    """
    spared = {0}

    def spare(aside: int) -> None:
        while aside not in spared:
            spared.add(aside)
            aside = asides[aside][0]

    for name, aside, parent, length in reversed(mains):
        if parent >= 0 and mains[parent][1] == aside:
            mains[parent][3] += length
    spare(next((aside for name, aside, *_ in mains if name == "main"), 0))
    articles = [(length, aside) for name, aside, _, length in mains if name == "article" and length]
    if articles and not any(aside in spared for _, aside in articles):
        outside = sum(len(line) for line, aside in zip(lines, around) if aside in spared)
        own = [(length, aside) for length, aside in articles if length > outside and not (outside and asides[aside][1])]
        spare(max(own, key=lambda a: a[0], default=(0, 0))[1])
    return spared


def lines_of(page: str) -> tuple[list[str], list[bool], list[bool], list[int]]:
    """A page's blocks in order: their text, whether they are main text by their surroundings,
    whether they lie in an element that names itself the article, and the length of their text
    outside of links. A heading counts in full, as it often links to its own page."""
    lines: list[str] = []
    around: list[int] = []
    inside: list[bool] = []
    parts: list[str] = []
    own: list[int] = []
    unlinked = 0  # characters of the current line
    asides: list[tuple[int, bool]] = [(0, False)]
    mains: list[list] = []
    open_tags: list[tuple[str, int, int]] = []  # name, and the aside and main element around it
    counts: Counter[str] = Counter()  # of open tags
    aside, main = 0, -1
    at = 0

    def end_line() -> None:
        nonlocal unlinked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        length, unlinked = unlinked, 0
        if not text:
            return
        lines.append(text)
        around.append(aside)
        inside.append(main >= 0)
        own.append(length)
        if main >= 0 and mains[main][1] == aside:
            mains[main][3] += len(text)

    def close(names: set[str]) -> None:
        """Ends open elements, up to and with the last of ``names``."""
        nonlocal aside, main
        while True:
            closed, aside, main = open_tags.pop()
            counts[closed] -= 1
            if closed in names:
                break

    def end_siblings(names: set[str], limits: set[str]) -> None:
        if any(counts[n] for n in names) and next(o[0] for o in reversed(open_tags) if o[0] in names or o[0] in limits) in names:
            close(names)

    while at < len(page):
        tag = TAG.search(page, at)
        parts.append(page[at : tag.start() if tag else len(page)])
        if not counts["a"] or any(counts[h] for h in HEADINGS):
            unlinked += len(html.unescape(parts[-1]).strip(BETWEEN_LINKS))
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in RAW and not tag[1]:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name == "br":
            parts.append(" ")
        if not name or name in VOID - {"hr"}:
            continue
        if tag[1]:
            if name in BLOCKS:
                end_line()
            if counts[name]:
                close({name})
            continue
        if name in BLOCKS:
            end_line()
            end_siblings({"p"}, BLOCKS - {"p"})
        if name in ENDED_BY:
            end_siblings(*ENDED_BY[name])
        if name != "hr" and not tag[3].endswith("/"):
            # The id of a heading, or of a section of the article, is often made from its title.
            titles = name in HEADINGS or name == "section" and main >= 0
            hints = " ".join(next(filter(None, h), "") for kind, *h in HINT.findall(tag[3]) if not (titles and kind.lower() == "id"))
            open_tags.append((name, aside, main))
            counts[name] += 1
            titled = name == "header" and (main >= 0 or TITLE.search(hints))
            if name in ASIDE and not titled or name not in {"body", "html", "main"} and names_aside(hints, main >= 0):
                asides.append((aside, asides[aside][1] or bool(OTHERS.search(hints))))
                aside = len(asides) - 1
            if name in MAIN:
                mains.append([name, aside, main, 0])
                main = len(mains) - 1
    end_line()
    spared = holding_article(lines, around, asides, mains)
    outermost: list[int] = []
    for number, (parent, _) in enumerate(asides):
        outermost.append(0 if number in spared else outermost[parent] or number)
    return lines, [not outermost[a] for a in around], inside, own


def main_text(page: str | None) -> str:
    """The text of a page's article, one line per block; empty for null or a page without text."""
    found = [line for line in zip(*lines_of(page or "")) if line[1]]
    article = [text for text, _, inside, _ in found if inside]
    if article or len(found) < WINDOW:
        return "\n".join(article or [text for text, *_ in found])
    sums = np.convolve([own for *_, own in found], np.ones(WINDOW, int), "valid")
    # A line is no main text if any window that it lies in is empty.
    empty = np.convolve(sums == 0, np.ones(WINDOW, int))
    return "\n".join(text for (text, *_), n in zip(found, empty) if not n)


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page; empty where it has none."""

    @F.pandas_udf("string")
    def texts(found: pd.Series) -> pd.Series:
        return found.map(lambda page: main_text(page if isinstance(page, str) else None)).astype(object)

    return pages.withColumn(text_col, texts(F.col(html_col).cast("string")))
