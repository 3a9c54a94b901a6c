"""Each corpus operator against a plain statement of its result, over small made-up rows with
nulls, empty and repeated texts, and empty tables."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from climaspark.llm import (
    components, decontamination, html_text, language_id, packing, quality, simhash_dedup, suffix_dedup,
    token_rollup, url_filter, vector_dedup,
)
from climaspark.llm.queries import SITE_RULES, TOKENIZER, token_totals, tokenizer_path
from climaspark.llm.tokens import word_tokenizer

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "the of and house river stone light water green field morning évening straße 42 x".split()


def made_up_text(rnd: random.Random, words: int) -> str:
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "", "", ".", ",\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(11)
    texts = [made_up_text(rnd, rnd.choice([0, 1, 2, 40, 120])) for _ in range(60)]
    shared = made_up_text(rnd, 60)
    texts += [shared, shared, texts[5] + " " + shared, shared + " end", None, "", "  \n ", "ab" * 400]
    found = [(i, t, "en", "s", None) for i, t in enumerate(texts)]
    return found + [found[3], (None, shared, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(9, i) for i in range(200, 260)] + [(7, 7), (None, 3)]
    got = dict(components.connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect())
    assert got == {i: 100 for i in range(100, 161)} | {i: 9 for i in [9, *range(200, 260)]}


def test_repeated_passages(docs, no_docs, rows):
    length = 60
    texts = [(r[1] or "").encode() for r in rows]
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    want = []
    for row, text in zip(rows, texts):
        starts = [i for i in range(len(text) - length + 1) if count[text[i : i + length]] > 1]
        gone = {j for i in starts for j in range(i, i + length)}
        want.append((str(row[0]), len(text), bytes(b for i, b in enumerate(text) if i not in gone)))
    got = suffix_dedup.remove_repeats(docs, length=length).collect()
    assert sorted((str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in got) == sorted(want)
    assert suffix_dedup.remove_repeats(no_docs).collect() == []


def test_suffixes_come_sorted():
    rnd = random.Random(2)
    for letters in (b"ab", b"ab\0c"):
        passages = [bytes(rnd.choices(letters, k=rnd.randint(40, 90))) for _ in range(8)]
        order, _, joined = suffix_dedup.sort_suffixes(passages, 40)
        windows = [joined[i : i + 40] for i in order]
        assert len(windows) == sum(len(p) - 39 for p in passages) and windows == sorted(windows)


def test_near_duplicate_texts(docs, no_docs, rows):
    got = simhash_dedup.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = {r.doc_id: r.fingerprint for r in got if r.doc_id is not None}
    ids = sorted(prints)
    group = {i: i for i in ids}
    for _ in ids:
        for i in ids:
            group[i] = min(group[j] for j in ids if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group
    assert prints[64] == prints[65] == prints[66] == 0
    assert simhash_dedup.near_duplicates(no_docs).collect() == []


def test_vantage_point_search_finds_every_pair():
    rnd = np.random.default_rng(3)
    base = rnd.integers(0, 2**63, 1500).astype(np.uint64)
    near = base[:300] ^ (np.uint64(1) << rnd.integers(0, 63, 300).astype(np.uint64))
    points = np.unique(np.concatenate([base, near]))
    i, j = np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points) <= 3, 1))
    want = {(points[a], points[b]) for a, b in zip(i, j)}
    tree, got = simhash_dedup.build_tree(points, 3), set()
    for _, at, home in simhash_dedup.route(tree, points, 3):
        for a, b in simhash_dedup.links(points[at][home], points[at][~home], 3):
            got |= {(min(p), max(p)) for p in zip(a, b)}
    assert got == want


def test_similar_vectors(spark):
    rnd = np.random.default_rng(5)
    base = rnd.normal(size=(300, 16))
    vectors = np.concatenate([base, base[:40] + rnd.normal(size=(40, 16)) * 0.1, base[:9]])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(df, list_members=64).collect()}
    assert len(got) == len(rows) and all(got[1000 + i][1:] == (0, 1000 + i, True) for i in range(len(odd)))
    found = sum(got[i].n_links for i in range(len(vectors)))
    assert 0.9 * links.sum() <= found <= links.sum()
    assert vector_dedup.near_duplicates(df.limit(0)).collect() == []


def test_links_across_the_parts_of_split_lists_count_on_both_sides(spark):
    rnd = np.random.default_rng(8)
    base = rnd.normal(size=(60, 16))
    vectors = np.repeat(base, 5, 0) + rnd.normal(size=(300, 16)) * 0.2
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    # Four lists of about 75 vectors, all searched by every vector, in parts of at most 16.
    found = vector_dedup.near_duplicates(df, list_members=2, sample_rows=32).collect()
    assert links.sum() > 600 and {r.vec_id: r.n_links for r in found} == dict(enumerate(links))


def test_contaminated_words(spark, docs, rows):
    items = [(1, rows[60][1]), (2, rows[3][1]), (3, "River, STONE"), (None, rows[10][1]), (4, None), (5, "--")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    cut = lambda t: [w for w in "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()]
    want = []
    for row in rows:
        words, hit, named = cut(row[1]), set(), set()
        for item, text in items:
            own = cut(text)
            for at in range(max(1, len(own) - 9) if own else 0):
                window = own[at : at + 10]
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        named |= {str(item)} - {"None"}
        want.append((str(row[0]), len(words), len(hit), sorted(named)))
    found = decontamination.find_contamination(docs, benchmark).withColumn("n", decontamination.word_count(F.col("hits")))
    assert sorted((str(r.doc_id), r.n_words, r.n, r["items"]) for r in found.collect()) == sorted(want)
    assert {r.n for r in decontamination.find_contamination(docs, benchmark.limit(0)).select(F.size("hits").alias("n")).collect()} == {0}


def test_packed_tokens_are_the_documents(docs, no_docs, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces = packing.pack(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer_path(), capacity=64).collect()
    ids: dict = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids.setdefault(p.doc_id, []))
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert ids == {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in rows if r[0] is not None}
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in filled.values())
    assert packing.pack(no_docs, tokenizer_path()).collect() == []


@pytest.mark.parametrize("text", ["it's ’s I'LL, a.b.. ", "É é ΑΣ. ß µm ªº", "<|endoftext|>. <|ENDOFTEXT|>", "\t x²3\r\n%%% a%b", "ÿŸİ"])
def test_remembered_words_have_the_tokenizers_ids(text):
    found = word_tokenizer(tokenizer_path())
    assert np.frombuffer(found.ids(text), "<u4").tolist() == found.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_totals_follow_changes_once(spark, docs, scratch_dir):
    change = lambda batch, **kind: token_rollup.commit(token_rollup.signed_changes(**kind), scratch_dir, batch, tokenizer_path(), "v1")
    assert change("a", inserted=docs) and not change("a", inserted=docs)
    before = {r[:2]: r[3:] for r in token_rollup.totals(spark, scratch_dir).collect()}
    assert before["s", "en"][0] == docs.where("source = 's'").count() and (None, None) in before
    assert change("b", deleted=docs.where("source is null")) and change("c", inserted=docs.limit(0))
    assert {r[:2]: r[3:] for r in token_rollup.totals(spark, scratch_dir).collect()} == {("s", "en"): before["s", "en"]}


def test_token_totals_of_a_table_come_from_revised_and_repeated_batches(spark, sf0001, scratch_dir, monkeypatch):
    commit, done = token_rollup.commit, []
    monkeypatch.setattr(token_rollup, "commit", lambda *a: done.append(commit(*a)))
    got = token_totals(spark, sf0001).collect()
    assert done == [True] * 4 + [False]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    commit(token_rollup.signed_changes(inserted=docs), scratch_dir, "all", tokenizer_path(), TOKENIZER)
    assert sorted(map(str, got)) == sorted(map(str, token_rollup.totals(spark, scratch_dir).collect()))


def test_quality_is_learned(spark):
    rnd = random.Random(4)
    made = [(made_up_text(rnd, 50), 1) for _ in range(150)] + [(made_up_text(rnd, 50).replace(" ", "!! "), 0) for _ in range(150)]
    df = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(made)] + [(900, None, None), (901, "", None)], "id int, text string, label int")
    scored = quality.score(df, quality.train(df.where("id % 2 = 0"), df, "id")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    right = [(r.score >= 0.5) == (r.label == 1) for r in scored if r.id % 2 and r.label is not None]
    assert np.mean(right) > 0.95
    assert not quality.train(df.limit(0), df, "id").any()
    often = df.where("id = 2").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("copy")
    more = df.union(often)
    assert (quality.train(more, more, "id", max_rows=100) == quality.train(df, df, "id", max_rows=100)).all()


def test_languages_are_told_apart(spark):
    # Made-up syllables stand for two languages.
    rnd = random.Random(6)
    text = lambda parts: " ".join("".join(rnd.choices(parts, k=3)) for _ in range(40))
    made = [(i, text(["the", "ing", "er"]), "a") if i % 2 else (i, text(["çou", "eau", "ré"]), "b") for i in range(80)]
    df = spark.createDataFrame([*made, (90, None, "a"), (91, "12 --", None)], "id int, text string, lang string")
    model = language_id.train(df.where("id < 40"))
    got = {r.id: (r.lang, r.language) for r in language_id.identify(df, model).collect()}
    assert all(found.lang == lang and not found.rejected for i, (lang, found) in got.items() if i < 80)
    assert all(tuple(got[i][1]) == ("und", 0.0, True) for i in (90, 91))
    assert language_id.train(df.limit(0)).predict("text") == ("und", 0.0, True)
    repeated = language_id.train(df.where("id < 40").union(df.where("id < 3")))
    assert (repeated.centroids == model.centroids).all() and (repeated.least == model.least).all()


def test_texts_in_no_learned_language_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and n_chars > 200")
    model = language_id.train(docs.where("doc_id % 4 != 2"))
    rnd = random.Random(9)
    letters = "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz     ", k=4000))
    finnish = "Tänä aamuna lähdimme kotoa ja kävelimme joelle, jossa veneet jo odottivat meitä. "
    russian = "Сегодня утром мы вышли из дома и пошли к реке, где уже стояли лодки. "
    assert [model.predict(text)[2] for text in (letters, finnish * 5, russian * 5)] == [True] * 3
    found = language_id.identify(docs.where("doc_id % 4 = 2"), model)
    assert found.count() > 100 and found.where("language.rejected").count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class="ad">Buy</div>
<article><h1>A &amp; B</h1><p>First   <b>part</b>.<br>More.<p>Short.<div class="cookie-notice">No</div><p>Last</p></article>
<div id=comments><p>Nice!</div><script>var t="<p>x</p>";</script><footer>&copy; me</footer></body>"""


def test_page_texts(spark):
    plain = "<div>Menu</div>\n" + "<p>" + "word " * 40 + "</p>" + "<p>End.</p>"
    df = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p"), (5, plain), (6, '<p title="5" tall">it\'s <b it\'s>so</b></p>')], "page_id int, html string")
    got = {r.page_id: r.text for r in html_text.extract(df).collect()}
    assert got[1] == "A & B\nFirst part. More.\nShort.\nLast"
    assert got[2] == got[3] == got[4] == "" and got[5].endswith("word\nEnd.")
    assert got[6] == "it's so"


@pytest.mark.parametrize("wrapper", [
    '<div class="layout has-sidebar">', "<div class=no-sidebar>", '<div id="content-sidebar-wrap">', '<div class="post has-comments">',
    '<div class="post category-social">',
])
def test_layout_names_do_not_hide_the_text(wrapper):
    text = "<h1>Title</h1><p>" + "word " * 40 + "</p>"
    aside = '<div class="sidebar"><p>Aside</p></div><div class="comments"><p>Nice!</p></div>'
    assert html_text.main_text(f"{wrapper}{text}{aside}</div>") == "Title\n" + ("word " * 40).strip()
    assert html_text.main_text(f"{wrapper}<article>{text}</article>{aside}</div>") == "Title\n" + ("word " * 40).strip()


@pytest.mark.parametrize("around", ["<div class=sidebar-right>", "<form>", "<main><h1>Site</h1><div class=menu>", "<div class=comments>"])
def test_what_holds_the_article_is_no_aside(around):
    # The comment is made up for the test.
    page = around + "<article><div class=entry-header><h1>Title</h1></div><p>Some text.</p></article><div class=comments><article>Nice!</article></div>"
    assert html_text.main_text(page).endswith("Title\nSome text.")


def test_articles_in_comments_are_not_the_pages():
    page = "<div><h1>Title</h1><p>Short news.</p></div><div id=comments><article>" + "I think so too. " * 20 + "</article></div>"
    assert html_text.main_text(page) == "Title\nShort news."


def test_nested_tags_and_a_menu_do_not_part_short_text_from_the_rest():
    menu = "<ul class=share>" + "<li>Site</li>" * 5 + "</ul>"
    long = ("word " * 40).strip()
    page = f"<div><div><h1>Title</h1></div></div><div><div><p>{long}</p></div></div>{menu}<div><div><div><p>End.</p></div></div></div>"
    assert html_text.main_text(page) == f"Title\n{long}\nEnd."


def test_url_rules_and_verdicts(spark):
    urls = ["http://A.example.com/en/1", "https://x.www.example.com/en/?q", "http://b.net/es/", "http://b.net/de/", "http://com", None, "none", "x://c.com/a#/b"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(df, SITE_RULES, trees=2).collect()}
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[1] == ("x.www.example.com", "/en/", "www.example.com/en/", "allow")
    assert got[2][2:] == ("net/es/", "block") and got[3][2] is None and got[3][3] in ("allow", "block")
    assert got[4][:3] == ("com", "", None) and got[5][:3] == got[6][:3] == ("", "", None) and got[7][:3] == ("c.com", "/a", "com/")
    assert {r.verdict for r in url_filter.judge(df, []).collect()} == {"allow"}


def test_pipeline_keeps_whole_documents_of_the_smallest_tables(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    tokens = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all"))
    assert tokens.count() > 100 and tokens.where("n != all").count() == 0


def test_pipeline_keeps_one_of_repeated_rows_and_rows_without_id(spark, scratch_dir):
    rnd = random.Random(12)
    texts = [made_up_text(rnd, 150) for _ in range(24)]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts[:20])]
    rows += [rows[3], rows[3], (None, texts[20], "en", "s", None), (None, texts[21], "en", "s", None), (None, texts[21], "en", "s", None)]
    # Two texts under one id, of which only the second holds a passage of the benchmark.
    rows += [(30, texts[22], "en", "s", None), (30, texts[23], "en", "s", None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, texts[23])], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch_dir).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    size = [len(word_tokenizer(tokenizer_path()).ids(t)) // 4 + 1 for t in texts]
    assert {r.doc_id: r.n for r in got} == dict(enumerate(size[:20])) | {None: size[20] + size[21], 30: size[22]}
