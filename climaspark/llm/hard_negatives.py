"""Hard negatives for contrastive training: rows of other labels that score close to a positive.

Anchors meet all rows in blocks. For every vector, the mean and deviation of each segment are
stored, for wide segments and for narrow ones. The product of two vectors lies within the product
of their deviations around the product of their means, summed over the segments. Wide segments
rule most pairs out where scores are concentrated, narrow ones more, and only what is left is scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climaspark.llm.components import checkpointed

SEGMENTS = (8, 2)  # components in a segment, level by level
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 128, 4096
#: Up to this length, in 256ths, doubles hold all scores and their percentages exactly.
LONGEST = 2.0**22


def pair_products(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The inner products of rows ``i`` of ``left`` with rows ``j`` of ``right``."""
    if 32 * len(i) > len(left) * len(right):
        return (left @ right.T)[i, j]
    return np.einsum("ij,ij->i", left[i], right[j])


class Summaries:
    """Vectors with the means and deviations of their segments at each level."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.levels = []
        for width in SEGMENTS:
            parts = vectors.reshape(len(vectors), -1, width)
            self.levels.append((parts.mean(2) * width**0.5, parts.std(2) * width**0.5))
        self.lengths = np.sqrt((vectors**2).sum(1))

    def part(self, rows: slice) -> Summaries:
        found = object.__new__(Summaries)
        found.vectors, found.lengths = self.vectors[rows], self.lengths[rows]
        found.levels = [(mean[rows], deviation[rows]) for mean, deviation in self.levels]
        return found

    def bounds(self, other: Summaries, level: int, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Between which numbers the products of some pairs lie."""
        (mean, deviation), (means, deviations) = self.levels[level], other.levels[level]
        middle = pair_products(mean, means, i, j)
        spread = pair_products(deviation, deviations, i, j) + 1e-12 * self.lengths[i] * other.lengths[j]
        return middle - spread, middle + spread


def first_ranks(group: np.ndarray, score: np.ndarray, node: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the ``count`` highest scores of each group, smaller nodes first, and their ranks."""
    order = np.lexsort((node, -score, group))
    sorted_group = group[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_group, sorted_group)
    return order[rank < count], rank[rank < count]


def best_rows(
    anchors: Summaries, rows: Summaries, allowed: np.ndarray, node: np.ndarray,
    low: np.ndarray, high: np.ndarray, count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``anchor, range, row, score``: for each anchor and each of its score ranges, the ``count``
    highest-scoring ``allowed`` rows within it. ``low`` and ``high`` have a row for each anchor."""
    ranges = low.shape[1]
    kept = tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, float))  # anchor and range, row, score
    least = low.copy()  # what a further row needs: the range, and once there are enough, their last score
    for start in range(0, len(node), ROWS_AT_ONCE):
        some = rows.part(slice(start, start + ROWS_AT_ONCE))
        i, j = np.nonzero(allowed[:, start : start + ROWS_AT_ONCE])
        for level in range(len(SEGMENTS)):
            lower, upper = anchors.bounds(some, level, i, j)
            possible = ((upper[:, None] >= least[i]) & (lower[:, None] <= high[i])).any(1)
            i, j = i[possible], j[possible]
        score = pair_products(anchors.vectors, some.vectors, i, j)
        found = [kept]
        for number in range(ranges):
            fits = (score >= least[i, number]) & (score <= high[i, number])
            found.append((i[fits] * ranges + number, j[fits] + start, score[fits]))
        group, row, value = map(np.concatenate, zip(*found))
        best, rank = first_ranks(group, value, node[row], count)
        kept = group[best], row[best], value[best]
        last = rank == count - 1
        least.ravel()[kept[0][last]] = kept[2][last]
    return kept[0] // ranges, kept[0] % ranges, kept[1], kept[2]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as whole 256ths, rounded down, and filled up with zeros."""
    lists = column.combine_chunks()
    out = np.zeros((len(lists), width))
    out[np.arange(width) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.floor(256 * out)


def search(anchors: DataFrame, rows: DataFrame, size: tuple[int, int, int], same_label: bool, count: int) -> DataFrame:
    """``anchor_id, place, node, score``: for each anchor and each of its ranges, the ``count`` rows
    that score highest, with the same label or with others.

    ``anchors`` has ``node, label, vector`` and arrays ``low`` and ``high``. Anchors and rows are
    dealt into blocks by hash, so no label or copy makes a large one; each block of anchors meets
    each of rows in a task of its own, and the best rows of all tasks are ranked at the end.
    ``size``: the number of anchors and of rows, and the components of the longest vector.
    """
    n_anchors, n_rows, width = size
    width = -(-max(width, 1) // SEGMENTS[0]) * SEGMENTS[0]
    # Blocks of at most 2^24 components; on small tables, some for each core.
    tasks = min(4 * anchors.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_AT_ONCE))
    row_blocks = max(1, tasks, -(-n_rows * width // (1 << 24)))
    anchor_blocks = max(1, -(-n_anchors * width // (1 << 22)))

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")
        return side.withColumns({own: block, other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        queries, found = Summaries(_matrix(left["vector"], width)), Summaries(_matrix(right["vector"], width))
        anchor, label, node, labels = (t[c].to_numpy() for t in (left, right) for c in ("node", "label"))
        low, high = (_padded(left[c]) for c in ("low", "high"))
        out = []
        for start in range(0, len(anchor), ANCHORS_AT_ONCE):
            some = slice(start, start + ANCHORS_AT_ONCE)
            allowed = ((label[some, None] == labels) == same_label) & (anchor[some, None] != node)
            i, place, row, score = best_rows(queries.part(some), found, allowed, node, low[some], high[some], count)
            out.append((anchor[some][i], place, node[row], score.astype(np.int64)))
        columns = map(np.concatenate, zip(*out)) if out else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor_id", "place", "node", "score"), columns)))

    left = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy("anchor_block", "row_block")
    right = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy("anchor_block", "row_block")
    best = left.cogroup(right).applyInArrow(meet, "anchor_id bigint, place bigint, node bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "node"))
    return best.withColumn("rank", rank).where(F.col("rank") <= count)


def _padded(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of different lengths as rows of a matrix; what is missing is no number, and fits nothing."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.full((len(lists), max(1, lengths.max(initial=0))), np.nan)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def usable(vector: Column) -> Column:
    """Whether all components are there and finite, and scores of the vector fit a double exactly."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    length = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * 256), F.lit(2)))
    return F.coalesce(finite & (length < LONGEST**2), F.lit(False))


def mine(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components count in whole 256ths, rounded down, and a score is the inner product. The
    ``positives`` of an anchor (a row for which ``is_anchor`` holds) are the rows of its label with
    the highest scores. For each, the ``negatives`` highest-scoring rows of other labels are
    returned whose score is between ``low_percent`` and ``high_percent`` of the positive's. Of
    equal scores, the smaller id comes first. All rows are searched, and the result is exact.

    Rows with a null id, label or vector take no part, nor do those with null or non-finite
    components or a length above 16,384. Shorter vectors count as filled up with zeros. An id is
    no partner of itself; of anchors that share an id, the one with the largest label and then
    vector counts. An anchor without positives, or whose positives score 0 or less, gives no rows
    but those of equal score 0.
    """
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("node"), F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where(F.col("node").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    one = F.max(F.struct("label", "vector")).alias("one")
    anchors = checkpointed(rows.where("is_anchor").groupBy("node").agg(one).select("node", "one.*"))
    rows = rows.drop("is_anchor")
    n_rows, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    size = (anchors.count(), n_rows, width)

    anywhere = anchors.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    found = search(anywhere, rows, size, True, positives)
    by_rank = F.array_sort(F.collect_list(F.struct("rank", "node", "score")))
    found = checkpointed(found.groupBy("anchor_id").agg(by_rank.alias("positive")))
    # Scores are whole numbers, so the limits round inwards.
    low = F.transform("positive", lambda p: F.ceil(p["score"] * low_percent / 100).cast("double"))
    high = F.transform("positive", lambda p: F.floor(p["score"] * high_percent / 100).cast("double"))
    ranges = anchors.join(found, anchors.node == found.anchor_id).select("node", "label", "vector", low.alias("low"), high.alias("high"))
    positive = found.select("anchor_id", F.posexplode("positive").alias("place", "positive"))
    negative = search(ranges, rows, size, False, negatives)
    return negative.join(positive, ["anchor_id", "place"]).select(
        "anchor_id", F.col("positive.node").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("node").alias("negative_id"), F.col("positive.score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
