"""Mined hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from climaspark.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string, rank int"


def plain(rows, positives, negatives):
    """Scores every anchor with every other row."""
    found = []
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, vector, label in usable:
        if anchor % 5:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, v)), i, other) for i, v, other in usable if i != anchor)
        for p_score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            close = [s for s in scored if s[2] != label and -30 * p_score <= -100 * s[0] <= -90 * p_score]
            found += [(anchor, positive, n + 1, i, -p_score, -s) for n, (s, i, _) in enumerate(close[:negatives])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    centres = [[rnd.gauss(0, 0.4) for _ in range(12)] for _ in range(4)]
    vectors = [[float(np.float32(x + rnd.gauss(0, 0.15))) for x in rnd.choice(centres)] for _ in range(260)]
    vectors[40:60] = [vectors[0]] * 20  # ties
    found = [(i, v, rnd.choice([0, 0, 0, 1, 2]), "n", 7) for i, v in enumerate(vectors)]
    odd = [None, [], [0.5] * 3, [0.1, None], [float("nan")] * 12, [float("inf")] * 12, [0.0] * 12]
    found += [(300 + 5 * i, v, 1, None, None) for i, v in enumerate(odd)]
    return found + [(400, vectors[1], None, None, None), (None, vectors[1], 1, None, None)]


@pytest.mark.parametrize("block", [1 << 24, 1 << 9])
def test_all_pairs(spark, rows, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", max(37, block >> 12))
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == plain(rows, 3, 4)


def test_no_rows_and_no_partners(spark, rows):
    anchor = F.col("vec_id") % 5 == 0
    for some in ([], rows[:1], [r for r in rows if r[2] == 0]):
        assert hard_negatives.mine(spark.createDataFrame(some, SCHEMA), anchor).collect() == []


def test_bounds_hold_and_rule_pairs_out():
    rnd = np.random.default_rng(2)
    centres = rnd.normal(size=(8, 64))
    vectors = np.floor(40 * (centres[rnd.integers(0, 8, 500)] + 0.2 * rnd.normal(size=(500, 64))))
    all_rows = hard_negatives.Summaries(vectors)
    exact = (vectors @ vectors.T).ravel()
    i, j = np.divmod(np.arange(500 * 500), 500)
    left = []
    for level in range(len(hard_negatives.SEGMENTS)):
        low, high = all_rows.bounds(all_rows, level, i, j)
        assert (low <= exact).all() and (exact <= high).all()
        left.append((high >= np.sort(exact)[-10_000]).mean())
    assert left[1] < left[0] < 0.5


def test_repeated_rows(spark, rows):
    twice = spark.createDataFrame(rows[:80] + rows[:80], SCHEMA)
    found = hard_negatives.mine(twice, F.col("vec_id") % 5 == 0).collect()
    places = [(r["anchor_id"], r["positive_id"], r["positive_score"], r["rank"]) for r in found]
    assert found and all(r["anchor_id"] not in (r["positive_id"], r["negative_id"]) for r in found)
    assert all(r["rank"] <= 10 for r in found) and max(places.count(p) for p in places) == 2
