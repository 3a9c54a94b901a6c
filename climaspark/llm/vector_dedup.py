"""Near-duplicate embeddings, by an inverted index with product quantisation.

Vectors are scaled to length one. A coarse codebook deals each into the list of its nearest
centre, and what is left (its residual) is coded by the nearest entry of a small codebook in
each of several subspaces. Every vector also searches the lists of its next nearest centres.
There, sums of table lookups give its distance to each coded vector. The coding error of a
vector is known, so by the triangle inequality a lookup distance proves most vectors too far
away; only for the others is the exact cosine computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaspark.llm.components import checkpointed, connected_components, local_labels
from climaspark.llm.shards import split_large_shards

ROWS_AT_ONCE = 512


def nearest(points: np.ndarray, centres: np.ndarray, count: int = 1) -> np.ndarray:
    """For each point, the numbers of its ``count`` nearest centres, nearest first."""
    distance = (centres**2).sum(1) - 2 * points @ centres.T
    if count >= len(centres):
        return distance.argsort(1, kind="stable")
    some = np.argpartition(distance, count - 1, 1)[:, :count]
    return np.take_along_axis(some, np.take_along_axis(distance, some, 1).argsort(1, kind="stable"), 1)


def k_means(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """At most ``count`` centres of ``points``, starting from points spread evenly in order."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        own = nearest(points, centres)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        sizes = np.bincount(own, minlength=len(centres))
        used = sizes > 0
        centres[used] = sums[used] / sizes[used, None]
    return centres


@dataclass
class Index:
    """The coarse centres, and one codebook for the residuals in each subspace."""

    centres: np.ndarray
    codebooks: np.ndarray  # subspace, entry, component

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int, entries: int) -> Index:
        centres = k_means(sample, lists)
        residual = sample - centres[nearest(sample, centres)[:, 0]]
        parts = residual.reshape(len(sample), subspaces, -1)
        return cls(centres, np.stack([k_means(parts[:, i], entries) for i in range(subspaces)]))

    def encode(self, residuals: np.ndarray) -> np.ndarray:
        parts = residuals.reshape(len(residuals), len(self.codebooks), -1)
        return np.stack([nearest(parts[:, i], book)[:, 0] for i, book in enumerate(self.codebooks)], 1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([book[codes[:, i]] for i, book in enumerate(self.codebooks)], 1)

    def distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Of each searching residual to each coded one, by table lookup."""
        parts = residuals.reshape(len(residuals), len(self.codebooks), 1, -1)
        total = np.zeros((len(residuals), len(codes)))
        for i, book in enumerate(self.codebooks):
            table = ((parts[:, i] - book) ** 2).sum(2)
            total += table[:, codes[:, i]]
        return np.sqrt(total)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def linked_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    probes: int = 16,
    list_members: int = 512,
    subspaces: int = 8,
    entries: int = 64,
    sample_rows: int = 16_384,
) -> DataFrame:
    """``node, other, links``: for each vector in a list with links there, the smallest node
    linked with it there, and how many vectors it links to (each counted ``copies`` times).

    ``vectors`` has a unique ``node``, its ``copies`` and usable ``vector``s. The index is fitted
    on the ``sample_rows`` vectors of smallest hash; all vectors are indexed, and all search.
    """
    size = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not size[0]:
        return vectors.select("node", F.col("node").alias("other"), F.lit(0).cast("bigint").alias("links"))
    width = -(-size[1] // subspaces) * subspaces

    def unit(column: pa.ListArray) -> np.ndarray:
        lengths = np.diff(column.offsets.to_numpy())
        out = np.zeros((len(column), width))
        out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
        out /= np.abs(out).max(1, keepdims=True)  # so that squares neither overflow nor vanish
        return out / np.sqrt((out**2).sum(1, keepdims=True))

    sample = vectors.orderBy(F.xxhash64("node"), "node").limit(sample_rows).select("vector").toArrow()
    sample = unit(sample["vector"].combine_chunks())
    index = Index.fit(sample, max(1, min(size[0] // list_members, len(sample) // 8)), subspaces, entries)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = nearest(unit(batch["vector"]), index.centres, probes)
            row = pa.array(np.repeat(np.arange(len(lists)), lists.shape[1]))
            probed = pa.ListArray.from_arrays(
                np.arange(0, lists.size + 1, lists.shape[1], dtype=np.int32), pa.array(lists.ravel().astype(np.int32))
            )
            member = np.zeros(lists.shape, bool)
            member[:, 0] = True
            columns = [pa.array(lists.ravel().astype(np.int32)), pa.array(member.ravel())]
            columns += [batch[c].take(row) for c in ("node", "copies", "vector")] + [probed.take(row)]
            yield pa.record_batch(columns, ["shard", "member", "node", "copies", "vector", "lists"])

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        shard = table["shard"][0].as_py()
        node, copies, member = (table[c].to_numpy() for c in ("node", "copies", "member"))
        vector = unit(table["vector"].combine_chunks())
        lists = table["lists"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        own = np.flatnonzero(member)
        residual = vector - index.centres[shard]
        codes = index.encode(residual[own])
        error = np.sqrt(((residual[own] - index.decode(codes)) ** 2).sum(1))
        reach = np.sqrt(2 - 2 * min_cosine) + 1e-9

        label, links = np.arange(len(node)), np.zeros(len(node), np.int64)
        for at in range(0, len(node), ROWS_AT_ONCE):
            for start in range(0, len(own), ROWS_AT_ONCE):
                some = slice(start, start + ROWS_AT_ONCE)
                near = index.distances(residual[at : at + ROWS_AT_ONCE], codes[some]) <= reach + error[some]
                i, j = np.nonzero(near)
                i, j = i + at, own[some][j]
                kept = node[i] != node[j]
                i, j = i[kept], j[kept]
                linked = np.einsum("ij,ij->i", vector[i], vector[j]) >= min_cosine
                i, j = i[linked], j[linked]
                np.add.at(links, i, copies[j])
                # The other side counts this link in the searcher's own list, if it looks there. It
                # does not where that is this list: then it lies in an earlier part, and stays there.
                unseen = ~member[i] & ((lists[i, 0] == shard) | ~(lists[j] == lists[i, :1]).any(1))
                np.add.at(links, j[unseen], copies[i[unseen]])
                label = local_labels(label[i], label[j], len(node))[label]
        found = np.flatnonzero((links > 0) | (label != np.arange(len(node))))
        return pa.table({"node": node[found], "other": node[label[found]], "links": links[found]})

    routed = vectors.select("node", "copies", "vector").mapInArrow(
        deal, "shard int, member boolean, node bigint, copies bigint, vector array<double>, lists array<int>"
    )
    shards = split_large_shards(routed, "node", 8 * list_members)
    return shards.groupBy("shard", "part").applyInArrow(search, "node bigint, other bigint, links bigint")


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.9, **index: int
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors are linked if their cosine, in double precision, is at least ``min_cosine``.
    ``n_links`` counts the other vectors linked directly; ``component_id`` is the smallest id
    reachable over links; ``kept`` is true where that is the row's own. Equal vectors are searched
    once and counted each. Vectors that are null, zero, or hold null or non-finite components
    link with nothing. Shorter vectors count as filled up with zeros. Ids should be unique and
    not null: rows that share an id share their links. ``index`` sets parameters of
    :func:`linked_vectors`.
    """
    # Adding 0.0 makes -0.0 and 0.0 the same for grouping.
    doubles = F.transform(F.col(vector_col), lambda x: x.cast("double") + F.lit(0.0))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), doubles.alias("vector"))
    rows = rows.withColumn("vector", F.when(usable(F.col("vector")), F.col("vector")))
    distinct = checkpointed(
        rows.where("vector is not null and vec_id is not null")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    found = checkpointed(linked_vectors(distinct, min_cosine, **index))
    groups = connected_components(found.where("links > 0 or node != other").select("node", "other"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(links, "node", "left")
        .join(groups, "node", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(classes, "vector", "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("bigint").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), component).alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
