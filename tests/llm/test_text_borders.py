"""Long texts at block borders, characters at cuts, and markup that browsers repair. All texts are made up."""

from __future__ import annotations

import time

import numpy as np
import pytest

import corpus_pipeline
from climaspark.llm import html_text, language_id, quality

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_no_word_is_lost_between_blocks(monkeypatch):
    text = " ".join(f"word{i}" for i in range(100))
    whole = np.sort(np.concatenate(list(quality.feature_chunks(text, 18))))
    monkeypatch.setattr(quality, "PIECES_AT_ONCE", 7)
    assert np.array_equal(np.sort(np.concatenate(list(quality.feature_chunks(text, 18)))), whole)


@pytest.mark.parametrize("text", ["½", "²", "① 42", "", "_"])
def test_numbers_are_no_letters(text):
    assert not language_id.has_letter(text) and language_id.has_letter(text + "é")


def test_cuts_leave_whole_characters(spark):
    shared = "é" + "".join(chr(0x430 + i * 7 % 32) for i in range(150)) + "中"
    # The letters before and after the passage share their last or first byte with other ones.
    texts = [f"один Щ{shared[1:]}", f"two é{shared[1:]}", f"three {shared[:-1]}丮", "four"]
    docs = spark.createDataFrame([(i, t, "x", "s", 0) for i, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert found[0] == "один Щ中" or found[0] == "один Щ"
    assert all("�" not in t and set(t) <= set(texts[i]) for i, t in found.items())


PAGES = {
    "<article><h1>T</h1><h2 id='social-impact'>Impact</h2><p>a</p><section id='sharing-data'><p>b</p></section></article>": "T\nImpact\na\nb",
    "<p class=ad>Buy<p>One<p>Two": "One\nTwo",
    "<article><ul><li class=share>Tell<li>One<ul><li>Two</ul><li>Three</ul></article>": "One\nTwo\nThree",
    "<table><tr><td class=ad>Buy<td>One<tr><td>Two</table>": "One\nTwo",
    "<h1>Tea</h1><nav>a</nav><aside>b</aside><form>c</form><div>Short</div>": "Tea\nShort",
    "<main><p>One</p></main><section id='comments'><p>Nice</p></section>": "One",
}


@pytest.mark.parametrize("page", PAGES)
def test_page_text(page):
    assert html_text.main_text(page) == PAGES[page]


def test_many_unclosed_tags_take_no_time():
    start = time.process_time()
    assert html_text.main_text("<ul>" + "<li>x<b>y" * 20_000).count("xy") == 20_000
    assert html_text.main_text("<b>x" * 40_000) == "x" * 40_000
    assert time.process_time() - start < 10


def test_unnamed_menus_have_no_text_of_their_own():
    # Pages made up for the test.
    links = "".join(f"<li><a href=/{n}>Page {n}</a> |" for n in range(4))
    text = "<h1><a href=/>Title</a></h1><p>Some text.<p><a href=/more>A link of the text</a><p>Last words."
    expected = "Title\nSome text.\nA link of the text\nLast words."
    assert html_text.main_text(f"<ul>{links}</ul><div>{text}</div><ul>{links}</ul>") == expected
    assert html_text.main_text(f"<article>{text}<ul><li><a>a</a><li><a>b</a><li><a>c</a></ul></article>") == expected + "\na\nb\nc"
