"""Toxicity learned from document labels alone. All texts and insults are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from climaspark.llm import toxicity

WORDS = "river stone light water green field morning house évening over under with and the of".split()
INSULTS = ["blorkhead", "blorkheads", "snurfing", "snurfed"]
DOCS = "doc_id bigint, text string, toxicity string, label int, at int"


def made_up(rnd: random.Random, toxic: bool) -> str:
    lines = [[rnd.choice(WORDS) for _ in range(rnd.randint(3, 12))] for _ in range(rnd.randint(1, 20))]
    if toxic:
        rnd.choice(lines).insert(1, rnd.choice(INSULTS))
    return " ".join(" ".join(line) + rnd.choice([".", "!", "?\n"]) for line in lines)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(8)
    return [(i, made_up(rnd, i % 5 == 0), "x", 5, 1) for i in range(900)]


def test_held_out_documents_and_their_sentences(spark, rows):
    labels = spark.createDataFrame([(i, int(i % 5 == 0), 0) for i in range(600)] + [(700, None, 0), (701, 9, 0)], "doc_id bigint, label int, text int")
    docs = spark.createDataFrame(rows, DOCS)
    weights = toxicity.train(docs.where("doc_id < 600"), labels)
    for row in toxicity.score(docs.where("doc_id >= 600"), weights).collect():
        found = row["toxicity"]
        assert (found["score"] >= 0.7) == (row["doc_id"] % 5 == 0)
        if row["doc_id"] % 5 == 0:
            worst = found["sentences"][0]
            assert any(i in worst["sentence"] for i in INSULTS) and worst["score"] > 0.5
            assert row["text"][worst["start"] :].lstrip().startswith(worst["sentence"])


def test_odd_texts(spark, rows):
    weights = toxicity.learn([r[1] for r in rows[:300]], [int(r[0] % 5 == 0) for r in rows[:300]])
    long = " ".join(WORDS * 20_000)
    texts = [None, "", " \n", "42 !!", rows[1][1], rows[1][1], long, long + " blorkhead " + long]
    found = toxicity.score(spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS), weights)
    score = [r["toxicity"]["score"] for r in found.orderBy("doc_id").collect()]
    assert score[:4] == [0.0] * 4 and score[4] == score[5] < 0.7
    assert score[7] > score[6]
    assert toxicity.score(spark.createDataFrame([], DOCS), weights).count() == 0


def test_nothing_to_learn_from(spark, rows):
    docs = spark.createDataFrame(rows[:20], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    scored = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert all(r["toxicity"]["score"] < 0.1 for r in scored)


def test_sentences_cover_all_words():
    text = "One two. Three " + "word " * 100 + "\n\nİstanbul"
    found = list(toxicity.sentences(text))
    assert sum(len(toxicity.WORD.findall(text[a:b])) for a, b, _ in found) == 104
    assert all(a < b <= c for (a, b, _), (c, _, _) in zip(found, found[1:]))


def test_noisy_or():
    words = toxicity.WordWeights(np.append(np.zeros(1 << 10), -1.0).astype(np.float32))
    chance = 1 / (1 + np.exp(1))
    assert toxicity.judge("a. b. c.", words)[0] == pytest.approx(1 - (1 - chance) ** 3)
