"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed three-byte pieces, weighted by how rare they are among the
training texts and scaled to length one. The training vectors of each language are clustered,
so that a language can have several centroids. A text gets the language of the centroid with the
largest cosine, and is rejected if even that one is much further away than training texts of
its size are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
BITS = 12
#: Letters, and numbers such as "½" that are none.
LIKE_LETTER = re.compile(r"[^\W\d_]")
#: ASCII letters in lower case, everything else in ASCII a space, the rest unchanged.
FOLD = bytes(ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)) + bytes(range(128, 256))
BYTES_AT_ONCE = 1 << 20
#: So many training texts at least, nearest in size, tell how far away texts of a size are.
TEXTS_OF_A_SIZE = 20


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in LIKE_LETTER.finditer(text))


def piece_counts(text: str) -> np.ndarray:
    """How often each hashed three-byte piece occurs in a whole text, words apart by one space."""
    content = b" " + b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(FOLD).split()) + b" "
    counts = np.zeros(1 << BITS)
    for at in range(0, len(content) - 2, BYTES_AT_ONCE):
        part = np.frombuffer(content, np.uint8)[at : at + BYTES_AT_ONCE + 2].astype(np.uint32)
        code = ((part[:-2] << 16) | (part[1:-1] << 8) | part[2:]) * np.uint32(2654435769) >> np.uint32(32 - BITS)
        counts += np.bincount(code, minlength=1 << BITS)
    return counts


@dataclass
class Model:
    """Piece weights; centroids with their languages; and the rejection distance by text size."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray  # smallest accepted cosine, by the binary logarithm of the piece count

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=-1, keepdims=True), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine from 0 to 1, and whether the text is rejected."""
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, True
        counts = piece_counts(text)
        cosines = self.centroids @ self.vectors(counts).astype(np.float32)
        best = int(cosines.argmax())
        found = float(np.clip(cosines[best], 0, 1))
        return self.languages[best], found, bool(found < self.least[min(int(counts.sum()).bit_length(), len(self.least) - 1)])


def cluster(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centroids of length one of vectors of length one, by cosine."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)]
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[own == i].sum(0) if (own == i).any() else c for i, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def train(labelled: DataFrame, max_texts: int = 500, centroids: int = 4, slack: float = 0.25) -> Model:
    """Learns from ``text`` and ``lang`` of at most ``max_texts`` rows of each language.

    The rows of smallest hash of their text are taken, repeated ones once, so what reaches the
    driver is bounded; null languages and texts without letters teach nothing. A text is rejected
    later if its cosine is below ``slack`` times what all but a twentieth of the training texts of
    its size or longer reach, so a few junk texts don't open the door to any text. Languages
    without usable rows are unknown.
    """
    texts = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("at"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("at"))
    hashes = texts.select("lang", "at").distinct().withColumn("place", place).where(F.col("place") <= max_texts)
    cuts = hashes.groupBy("lang").agg(F.max("at").alias("cut"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                if has_letter(text):
                    counts = piece_counts(text).astype(np.float32).tobytes()
                    yield pa.record_batch([pa.array([lang]), pa.array([counts], pa.binary())], ["lang", "counts"])

    chosen = texts.join(F.broadcast(cuts), "lang").where("at <= cut").select("lang", "text")
    rows = chosen.mapInArrow(run, "lang string, counts binary").distinct().toPandas().sort_values(["lang", "counts"])
    model = Model(np.ones(1 << BITS, np.float32), np.zeros((0, 1 << BITS), np.float32), [], np.zeros(1))
    if rows.empty:
        return model
    counts = np.stack([np.frombuffer(c, np.float32) for c in rows["counts"]])
    model.idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1).astype(np.float32)
    vectors, langs = model.vectors(counts), rows["lang"].to_numpy()
    found = {lang: cluster(vectors[langs == lang], centroids) for lang in np.unique(langs)}
    model.centroids = np.concatenate(list(found.values())).astype(np.float32)
    model.languages = [lang for lang, c in found.items() for _ in c]
    sizes = np.array([int(n).bit_length() for n in counts.sum(1)])
    cosines = (vectors @ model.centroids.T).max(1)
    # From long texts down: a shorter text may be as far away as any longer one.
    usual = [1.0]
    for size in range(sizes.max(), -1, -1):
        away = np.abs(sizes - size)
        some = away <= np.sort(away)[: TEXTS_OF_A_SIZE][-1]
        low = min(usual[-1], np.quantile(cosines[some], 0.05))
        usual.append(low * (1 if size >= 10 or (sizes == size).any() else 0.7))
    model.least = slack * np.array(usual[:0:-1])
    return model


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``language``, a struct of ``lang``, ``score`` (0 to 1) and ``rejected``.

    A null text and one without a letter are ``und``, with score 0, and rejected.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sent.value.predict(t) for t in texts], columns=["lang", "score", "rejected"])

    return docs.withColumn("language", predict(F.col(text_col).cast("string")))
