"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Only whole documents are labelled. A document is taken to be toxic if at least one of its
sentences is, so its probability is the noisy-or of theirs: one minus the product of the
sentences' chances to be harmless. Learning through that formula blames the sentences that best
explain the label. A sentence is scored by the words in it and by their beginnings, as inflected
forms of an insult share a stem.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaspark.llm.labelled import labelled_texts

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
#: Longer runs of words without an end are cut, so that text without punctuation has sentences.
SENTENCE_WORDS = 40
STEMS = range(4, 9)
KNOWN_WORDS = 500_000


def sentences(text: str | None) -> Iterator[tuple[int, int, set[str]]]:
    """Where each sentence of a whole text starts and ends, and its words in lower case."""
    for found in SENTENCE.finditer(text or ""):
        words = WORD.findall(found[0].lower())
        if len(words) <= SENTENCE_WORDS:
            if words:
                yield found.start(), found.end(), set(words)
            continue
        places = WORD.finditer(text, found.start(), found.end())
        while some := list(islice(places, SENTENCE_WORDS)):
            yield some[0].start(), some[-1].end(), {w for p in some for w in WORD.findall(p[0].lower())}


def features(word: str, bits: int) -> list[int]:
    """The hashed word and its beginnings."""
    parts = [word[:n] + "-" for n in STEMS if n < len(word)]
    return [crc32(p.encode("utf-8", "surrogatepass")) >> (32 - bits) for p in [word, *parts]]


def learn(
    texts: list[str | None], labels: list[int], bits: int = 20, rounds: int = 5,
    rate: float = 0.5, l1: float = 0.3, start: float = -6.0,
) -> np.ndarray:
    """A weight for each hashed feature, and the weight that every sentence has at the end.

    With T the sum of log(1 + exp(z)) over sentence scores z, a document is toxic with probability
    1 - exp(-T). Weights follow the gradient of that probability's log-likelihood, scaled by what
    each feature has seen; features whose evidence stays below ``l1`` keep a weight of zero.
    """
    rows = []
    known = lru_cache(KNOWN_WORDS)(partial(features, bits=bits))
    for text, label in zip(texts, labels):
        found = [list({f for w in words for f in known(w)}) for _, _, words in sentences(text)]
        if found:
            sentence = np.repeat(np.arange(len(found)), [len(f) for f in found])
            index, place = np.unique(np.concatenate(found), return_inverse=True)
            rows.append((index, place, sentence, len(found), label))
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)
    bias, seen = start, 1.0
    order = np.random.default_rng(1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) * rate / (1 + np.sqrt(n[at]))

    for _ in range(rounds):
        for at in order.permutation(len(rows)):
            index, place, sentence, count, label = rows[at]
            w = weights(index)
            score = np.clip(np.bincount(sentence, w[place], count) + bias, -30, 30)
            total = np.logaddexp(0, score).sum()
            blame = (1 - label - label / np.expm1(min(total, 30))) / (1 + np.exp(-score))
            gradient = np.bincount(place, blame[sentence], len(index))
            squared = n[index] + gradient**2
            z[index] += gradient - (np.sqrt(squared) - np.sqrt(n[index])) * (w / rate)
            n[index] = squared
            seen += blame.sum() ** 2
            bias -= 0.1 * blame.sum() / seen**0.5
    return np.append(weights(slice(None)), bias).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", max_rows: int = 6_000, bits: int = 20) -> np.ndarray:
    """Learns from the texts of ``docs`` whose ``label`` in ``labels`` is 1 for toxic, else 0.

    One task learns, from the at most ``max_rows`` labelled texts of smallest hash; repeated texts
    teach once. Other labels teach nothing. Without labelled texts every document scores near 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))), key=lambda r: (r[0], r[2]))
        learned = learn([r[1] for r in rows], [r[2] for r in rows], bits)
        yield pa.record_batch([pa.array([learned.tobytes()], pa.binary())], ["weights"])

    chosen = labelled_texts(docs, labels, id_col, max_rows)
    if chosen is None:
        return learn([], [], bits)
    return np.frombuffer(chosen.repartition(1).mapInArrow(run, "weights binary").first()["weights"], np.float32)


class WordWeights(dict):
    """Maps a word to the sum of its features' weights; remembers those that came up before."""

    def __init__(self, weights: np.ndarray):
        used = np.flatnonzero(weights[:-1])
        self.weights = dict(zip(used.tolist(), weights[used].tolist()))
        self.bits, self.bias = (len(weights) - 1).bit_length() - 1, float(weights[-1])

    def __missing__(self, word: str) -> float:
        found = sum(self.weights.get(f, 0.0) for f in features(word, self.bits))
        if len(self) < KNOWN_WORDS:
            self[word] = found
        return found


def judge(text: str | None, words: WordWeights, worst: int = 3) -> tuple[float, list[dict]]:
    """The probability that a text is toxic, and its ``worst`` likely toxic sentences."""
    found = [(sum(map(words.__getitem__, own)) + words.bias, start, end) for start, end, own in sentences(text)]
    if not found:
        return 0.0, []
    score = np.array([f[0] for f in found])
    blamed = sorted((f for f in found if f[0] > 0), key=lambda f: (-f[0], f[1]))[:worst]
    at = [{"start": start, "sentence": text[start:end].strip(), "score": float(1 / (1 + np.exp(-min(z, 30))))} for z, start, end in blamed]
    return float(-np.expm1(-np.logaddexp(0, score).sum())), at


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text", toxicity_col: str = "toxicity") -> DataFrame:
    """``docs`` with a struct in ``toxicity_col``, which replaces a column of that name.

    ``score`` is the probability, from 0 to 1, that the whole text is toxic; null texts and texts
    without letters get 0. ``sentences`` holds the up to three sentences most likely toxic, of
    those more likely toxic than not: ``start`` (characters before it), ``sentence`` and
    ``score``; of equal ones, the first come first. Repeated rows are scored alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("score double, sentences array<struct<start: bigint, sentence: string, score: double>>")
    def toxicity(texts):
        import pandas as pd

        words = WordWeights(sent.value)
        return pd.DataFrame([judge(t, words) for t in texts], columns=["score", "sentences"])

    return docs.withColumn(toxicity_col, toxicity(F.col(text_col).cast("string")))
