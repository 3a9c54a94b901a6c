"""Near-duplicate documents by SimHash fingerprints, searched through vantage-point trees.

A vantage point splits fingerprints into those near it and those far from it. By the
triangle inequality, two fingerprints within ``max_bits`` of each other have distances to
it that differ by at most ``max_bits``, so a search need only cross the split where the
searching fingerprint lies that close to the boundary.

Distances between 64-bit fingerprints hardly vary, so most lie close to some boundary. But two
fingerprints within ``max_bits`` are within half as many bits in one of their halves. So there is a
tree for each half, whose boundaries only half as wide a band crosses. The upper part of each tree, built from a bounded
sample, deals all distinct fingerprints to shards; fingerprints near a boundary also visit
the shards beyond it. Every shard continues the tree over its own members down to small
leaves, where bits are compared directly. The pairs found are complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaspark.llm.components import checkpointed, connected_components, local_labels
from climaspark.llm.shards import split_large_shards

SEED = 42
SHINGLES_AT_ONCE = 1 << 16
LEAF = 256
VISITORS_AT_ONCE = 1 << 14
#: The bits that a tree measures distances by.
ALL = np.uint64(2**64 - 1)
HALVES = np.uint64(2**32 - 1), np.uint64(2**64 - 2**32)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are split at ASCII white space. A text with fewer words
    than a shingle is one shingle; one without words, or null, has fingerprint zero. A bit is
    set where over half of the shingles' XXH64 hashes have it.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        span = words[at : min(at + SHINGLES_AT_ONCE, n) + shingle_words - 1]
        shingles = zip(*(span[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit integer) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint"
    )


def distances(points: np.ndarray, point: np.uint64, part: np.uint64 = ALL) -> np.ndarray:
    """In how many bits of ``part`` each of ``points`` differs from ``point``."""
    return np.bitwise_count((points ^ point) & part).astype(np.int16)


def slack(max_bits: int, part: np.uint64) -> int:
    """How many bits of ``part`` two fingerprints within ``max_bits`` may differ in, if no other
    part of its size has fewer."""
    return max_bits * int(np.bitwise_count(part)) // 64


@dataclass
class Node:
    """A vantage point, the distance up to which fingerprints lie inside, and both sides."""

    point: np.uint64
    radius: int
    inside: Node | int
    outside: Node | int


def split(points: np.ndarray, part: np.uint64 = ALL) -> tuple[np.uint64, int, np.ndarray] | None:
    """A vantage point, the radius that halves ``points`` best, and which lie inside; none
    where no radius separates them. Among three points it takes the one with the widest
    spread of distances."""
    tries = []
    for point in points[[0, len(points) // 2, -1]]:
        distance = distances(points, point, part)
        radius = int(np.median(distance))
        inside = distance <= radius
        if inside.all():
            radius -= 1
            inside = distance <= radius
        tries.append((min(inside.sum(), (~inside).sum()) > 0, distance.std(), -len(tries), point, radius, inside))
    best = max(tries, key=lambda t: t[:3])
    return best[3:] if best[0] else None


def build_tree(sample: np.ndarray, depth: int, part: np.uint64 = ALL) -> Node | int:
    """A tree over ``sample`` of at most ``depth`` levels, whose leaves are shard numbers."""
    leaves = iter(range(1 << 31))

    def grow(points: np.ndarray, depth: int) -> Node | int:
        found = split(points, part) if depth and len(points) > 1 else None
        if not found:
            return next(leaves)
        point, radius, inside = found
        return Node(point, radius, grow(points[inside], depth - 1), grow(points[~inside], depth - 1))

    return grow(sample, depth)


def route(
    tree: Node | int, prints: np.ndarray, max_bits: int, part: np.uint64 = ALL
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each shard with the positions in ``prints`` that reach it, and which of them live there."""
    band = slack(max_bits, part)
    todo = [(tree, np.arange(len(prints)), np.ones(len(prints), bool))]
    while todo:
        node, at, home = todo.pop()
        if not len(at):
            continue
        if isinstance(node, int):
            yield node, at, home
            continue
        distance = distances(prints[at], node.point, part)
        inside = distance <= node.radius
        # Pairs across the boundary meet inside: residents of the outside visit it, never
        # the other way round. Visitors search both sides.
        reach_in = distance <= node.radius + band
        reach_out = np.where(home, ~inside, distance > node.radius - band)
        todo.append((node.inside, at[reach_in], (home & inside)[reach_in]))
        todo.append((node.outside, at[reach_out], home[reach_out]))


def links(
    members: np.ndarray, visitors: np.ndarray, max_bits: int, part: np.uint64 = ALL
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of members, and of visitors and members, within ``max_bits``, in blocks. It finds all
    that are close in ``part``."""
    todo = [(members, visitors, part)]
    while todo:
        own, others, by = todo.pop()
        found = split(own, by) if len(own) > LEAF else None
        if len(own) > LEAF and not found and by != ALL:  # they share this part, not the rest
            todo.append((own, others, ALL))
            continue
        if found:
            point, radius, inside = found
            band = slack(max_bits, by)
            distance = distances(others, point, by)
            crossing = own[~inside][distances(own[~inside], point, by) <= radius + band]
            todo.append((own[inside], np.concatenate([others[distance <= radius + band], crossing]), by))
            todo.append((own[~inside], others[distance > radius - band], by))
            continue
        for column in range(0, len(own), LEAF):
            block = own[column : column + LEAF]
            against = np.concatenate([own[column:], others])
            for row in range(0, len(against), VISITORS_AT_ONCE):
                some = against[row : row + VISITORS_AT_ONCE]
                i, j = np.nonzero(np.bitwise_count(some[:, None] ^ block[None, :]) <= max_bits)
                linked = some[i] != block[j]
                if linked.any():
                    yield some[i[linked]], block[j[linked]]


def linked_fingerprints(
    prints: DataFrame, max_bits: int = 3, shard_members: int = 16_384, sample_rows: int = 32_768
) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``max_bits`` into the right groups.

    ``prints`` holds distinct ``fingerprint`` values. The upper trees are as deep as needed for
    shards of ``shard_members``, and are fitted on the ``sample_rows`` fingerprints of smallest
    hash; every fingerprint is dealt out and searched. A shard returns one link for each
    fingerprint that it joins to others, not all pairs of a group.
    """
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(sample_rows).toPandas()["fingerprint"]
    depth = max(0, int(np.ceil(np.log2(max(1, total) / shard_members))))
    trees = [build_tree(sample.to_numpy(np.int64).view(np.uint64), depth, half) for half in HALVES]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for i, tree in enumerate(trees):
                for shard, at, home in route(tree, own.view(np.uint64), max_bits, HALVES[i]):
                    yield pa.record_batch(
                        [pa.array(np.full(len(at), 2 * shard + i, np.int32)), pa.array(home), pa.array(own[at])],
                        ["shard", "member", "fingerprint"],
                    )

    def search(table: pa.Table) -> pa.Table:
        member, half = table["member"].to_numpy(), HALVES[table["shard"][0].as_py() % 2]
        values = table["fingerprint"].to_numpy().view(np.uint64)
        names = np.unique(values)
        label = np.arange(len(names))
        for left, right in links(values[member], values[~member], max_bits, half):
            left, right = label[np.searchsorted(names, left)], label[np.searchsorted(names, right)]
            label = local_labels(left, right, len(names))[label]
        joined = np.flatnonzero(label != np.arange(len(names)))
        return pa.table({"a": names[joined].view(np.int64), "b": names[label[joined]].view(np.int64)})

    routed = prints.select("fingerprint").mapInArrow(deal, "shard int, member boolean, fingerprint bigint")
    shards = split_large_shards(routed, "fingerprint", 2 * shard_members)
    return shards.groupBy("shard", "part").applyInArrow(search, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own
    included. Equal fingerprints are searched once, whatever their number. Texts without
    words share fingerprint zero and are linked like any other. Rows with a null id keep
    their fingerprint and take part; their component is that of the others, or null. No rows
    give no rows.
    """
    signed = checkpointed(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = checkpointed(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "component").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
