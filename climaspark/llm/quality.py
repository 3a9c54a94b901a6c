"""A quality classifier: logistic regression on hashed word n-grams.

Texts are cut into words and runs of marks, and each of these and each adjacent pair is hashed
to a weight; a word that follows itself is one n-gram, whichever word it is. Weights are
learned one labelled document at a time with follow-the-regularised-leader steps, which keep the
weights of uninformative n-grams at exactly zero. A score is a sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[!-/:-@\[-`{-~]+")
PAIR = np.uint64(0x9E3779B97F4A7C15)
PIECES_AT_ONCE = 1 << 18


def feature_chunks(text: str | None, bits: int) -> Iterator[np.ndarray]:
    """The hashed words, marks and adjacent pairs of a whole text, part by part."""
    content = (text or "").encode("utf-8", "surrogatepass")
    pieces = map(crc32, PIECES.findall(content))
    last = np.zeros(1, np.uint64)
    while len(single := np.fromiter(islice(pieces, PIECES_AT_ONCE), np.uint64)):
        before = np.concatenate([last, single[:-1]])
        pairs = (np.where(before == single, np.uint64(1), before * PAIR + single)) * PAIR
        yield (np.concatenate([single * PAIR, pairs]) >> np.uint64(64 - bits)).astype(np.int64)
        last = single[-1:]


def margin(text: str | None, weights: np.ndarray) -> float:
    """The dot product of a text's scaled n-gram counts and ``weights``; the last is the bias."""
    total, count = 0.0, 0
    for chunk in feature_chunks(text, (len(weights) - 1).bit_length() - 1):
        total += float(weights[chunk].sum(dtype=np.float64))
        count += len(chunk)
    return total / max(1, count) ** 0.5 + float(weights[-1])


def ftrl(
    texts: list[str | None], labels: list[int], bits: int = 18, rounds: int = 4,
    rate: float = 0.3, l1: float = 0.02, l2: float = 1.0,
) -> np.ndarray:
    """Weights for all hashed n-grams, and a bias at the end."""
    size = 1 << bits
    rows = []
    for text in texts:
        features = [np.zeros(0, np.int64), *feature_chunks(text, bits)]
        index, counts = np.unique(np.concatenate(features), return_counts=True)
        rows.append((np.append(index, size).astype(np.int32), np.append(counts / max(1, counts.sum()) ** 0.5, 1).astype(np.float32)))
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((1 + np.sqrt(n[at])) / rate + l2)

    for _ in range(rounds):
        for (index, x), label in zip(rows, labels):
            w = weights(index)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            squared = n[index] + gradient**2
            z[index] += gradient - (np.sqrt(squared) - np.sqrt(n[index])) / rate * w
            n[index] = squared
    return weights(slice(None)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", max_rows: int = 8000, bits: int = 18) -> np.ndarray:
    """Learns weights from the texts of ``docs`` whose ``label`` in ``labels`` is 0 or 1.

    At most ``max_rows`` texts, those of smallest hash, are taken, and one task learns from them.
    Repeated texts teach once, so one that fills a large share of the table adds one row to that
    task. Other labels teach nothing; without any labelled texts every weight is zero.
    """
    texts = docs.select(id_col, "text", F.xxhash64("text").alias("at"))
    # Ids and hashes meet the labels; texts only join the few hashes that were chosen.
    known = texts.select(id_col, "at").join(labels.where("label in (0, 1)").select(id_col, "label").distinct(), id_col)
    known = known.select("at", "label").distinct()
    cut = known.select("at").distinct().orderBy("at").limit(max_rows).agg(F.max("at")).first()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))), key=lambda r: (r[0], r[2]))
        rows = rows[:max_rows]
        learned = ftrl([r[1] for r in rows], [r[2] for r in rows], bits)
        yield pa.record_batch([pa.array([learned.tobytes()], pa.binary())], ["weights"])

    if cut is None:
        return np.zeros((1 << bits) + 1, np.float32)
    # At most two labels for each of max_rows hashes.
    taken = F.broadcast(known.where(F.col("at") <= cut))
    chosen = texts.where(F.col("at") <= cut).join(taken, "at").select("at", "text", "label").distinct()
    found = chosen.repartition(1).mapInArrow(run, "weights binary").first()
    return np.frombuffer(found["weights"], np.float32)


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that each whole text is of good quality.

    Null and empty texts get the score of no evidence, which the bias alone gives.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def probability(texts):
        found = np.array([margin(t, sent.value) for t in texts], float)
        return type(texts)(1 / (1 + np.exp(-np.clip(found, -30, 30))), index=texts.index)

    return docs.withColumn(score_col, probability(F.col(text_col).cast("string")))
