"""What operators do differently on large inputs, forced here on small made-up rows."""

from __future__ import annotations

import random

import numpy as np

from climaspark.llm import decontamination, simhash_dedup
from tests.plans import plan_text


def pairs_within(points, max_bits):
    i, j = np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points) <= max_bits, 1))
    return {(points[a], points[b]) for a, b in zip(i, j)}


def test_trees_over_halves_find_every_pair():
    rnd = np.random.default_rng(8)
    base = rnd.integers(0, 2**63, 1500).astype(np.uint64)
    near = base[:600].copy()
    for _ in range(3):
        near ^= np.uint64(1) << rnd.integers(0, 64, 600).astype(np.uint64)
    one_half = np.uint64(77) | rnd.integers(0, 2**31, 700).astype(np.uint64) << np.uint64(32)
    points = np.unique(np.concatenate([base, near, one_half, one_half[:50] ^ np.uint64(5 << 40)]))
    got = set()
    for half in simhash_dedup.HALVES:
        tree = simhash_dedup.build_tree(points, 2, half)
        for _, at, home in simhash_dedup.route(tree, points, 3, half):
            for a, b in simhash_dedup.links(points[at][home], points[at][~home], 3, half):
                got |= {(min(p), max(p)) for p in zip(a, b)}
    assert got == pairs_within(points, 3) and len(got) > 500


def test_trees_over_halves_are_visited_less_as_they_deepen():
    points = np.random.default_rng(4).integers(0, 2**63, 1 << 15).astype(np.uint64)

    def visits(depth, parts):
        trees = [(simhash_dedup.build_tree(points, depth, part), part) for part in parts]
        return sum(len(at) for tree, part in trees for _, at, _ in simhash_dedup.route(tree, points, 3, part))

    whole = [visits(depth, [simhash_dedup.ALL]) for depth in (4, 8)]
    halves = [visits(depth, simhash_dedup.HALVES) for depth in (4, 8)]
    assert halves[1] < whole[1] / 2 and halves[1] / halves[0] < whole[1] / whole[0] / 1.5


def test_benchmarks_too_large_to_broadcast(spark):
    rnd = random.Random(6)
    texts = [" ".join(rnd.choices("a b c d e f g h".split(), k=rnd.choice([0, 2, 30, 90]))) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (1, texts[1]), (None, texts[5]), (99, None)], "doc_id bigint, text string")
    items = [(i, " ".join(t.split()[3:16])) for i, t in enumerate(texts[:20])] + [(50, "a b"), (51, "zz zz zz zz")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    small = decontamination.find_contamination(docs, benchmark)
    large = decontamination.find_contamination(docs, benchmark, broadcast_rows=1)
    assert sorted(map(str, large.collect())) == sorted(map(str, small.collect()))
    windows = [w[at : at + 10] for _, item in items if (w := item.split()) for at in range(max(1, len(w) - 9))]
    held = [any(f" {' '.join(w)} " in f" {text} " for w in windows) for text in [*texts, texts[1], texts[5]]]
    assert large.where("size(hits) > 0").count() == sum(held) > 0
    blocks = plan_text(large).split("\n\n")
    shuffled = [block.split("Arguments")[0] for block in blocks if ") Exchange" in block]
    assert shuffled and not any("words#" in block and "at#" in block for block in shuffled)
