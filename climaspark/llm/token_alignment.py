"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes. Where tokens of both end at one place, a group ends, and
the tokens of one side in a group are linked with those of the other. A first pass over the
documents finds the distinct linked pairs and in how many documents each occurs. A minimal
perfect hash numbers the pairs, so their counts are plain vectors, which are summed in a tree. A
second pass aligns the documents again and looks the counts up.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaspark.llm.components import checkpointed
from climaspark.llm.perfect_hash import PerfectHash

#: How byte-level tokenizers cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Neither tokenizer joins a letter to another sort of character after it, nor any character to a
#: space or line end after it. So text is cut behind Latin words, and before each space or line end that
#: does not follow white space. Equal parts, mostly words, are aligned once.
PARTS = re.compile(r"[ \n]?[A-Za-zÀ-ÖØ-öø-ɏ]+(?!\w)|.(?:[^ \n]+|(?<=\s)[ \n])*", re.DOTALL)
CUT = re.compile(r"(?<=\S)[ \n]")
CHARACTERS_AT_ONCE, KNOWN_PARTS, LONGEST = 1 << 19, 500_000, 64
#: A pair's key is its first id times this, plus its second id.
SECOND = 1 << 24
SLICE = 1 << 16


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies spell bytes: Latin-1's visible characters
    stand for themselves, and the other bytes, in order, for those from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Alignment:
    """Aligned parts of texts, one after the other: the ids of each side, the group of each id, and
    the part of each group. Parts that the tokens do not spell have no ids."""

    first: np.ndarray
    second: np.ndarray
    first_group: np.ndarray
    second_group: np.ndarray
    group_part: np.ndarray
    spelled: list[bool]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The part, pair and number of all links; equal ones of a group make one row."""
        a, n = np.unique(self.first_group << 32 | self.first, return_counts=True)
        b, m = np.unique(self.second_group << 32 | self.second, return_counts=True)
        group = a >> 32
        starts = np.searchsorted(b >> 32, np.arange(len(self.group_part) + 1))
        partners = np.diff(starts)[group]
        i = np.repeat(np.arange(len(a)), partners)
        j = np.arange(len(i)) - np.repeat(np.cumsum(partners) - partners, partners) + starts[group[i]]
        return self.group_part[group[i]], (a[i] & 0xFFFFFFFF) * SECOND + (b[j] & 0xFFFFFFFF), n[i] * m[j]


class Aligner:
    """Aligns a byte-level tokenizer (first) with a piece tokenizer with byte fallback (second)."""

    def __init__(self, first_path: str, second_path: str):
        with open(first_path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        alphabet = byte_alphabet()
        ranks = {bytes(map(alphabet.get, token)): i for token, i in vocabulary.items() if alphabet.keys() >= set(token)}
        # Ids follow the order of merges, and special tokens' strings are ordinary text.
        self.first = tiktoken.Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.first_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_lengths[list(ranks.values())] = list(map(len, ranks))
        self.second = sentencepiece.SentencePieceProcessor(model_file=second_path)
        pieces = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.second_lengths = np.array(list(map(len, self.second_bytes)))
        self.space = self.second.piece_to_id("▁")

    def align(self, parts: list[str]) -> Alignment:
        """Parts start with a space, or follow other text."""
        first = [self.first.encode_ordinary(p) for p in parts]
        # The second tokenizer puts a space of its own before any text but an empty one. Where there is
        # none, a line end parts it from the text, and both go.
        second = self.second.encode([p[1:] if p[0] == " " else "\n" + p for p in parts], num_threads=1)
        contents, spelled = [p.encode("utf-8", "surrogatepass") for p in parts], []
        for i, (part, content) in enumerate(zip(parts, contents)):
            if part == " ":
                second[i] = [self.space]
            elif part[0] != " ":
                del second[i][:2]
            spelled.append(b"".join([self.second_bytes[n] for n in second[i]]) == content)
            if not spelled[i]:
                first[i], second[i], contents[i] = [], [], b""
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (first, second))
        a_end, b_end = np.cumsum(self.first_lengths[a]), np.cumsum(self.second_lengths[b])
        ends = np.intersect1d(a_end, b_end, assume_unique=True)
        part = np.searchsorted(np.cumsum(list(map(len, contents))), ends)
        return Alignment(a, b, np.searchsorted(ends, a_end), np.searchsorted(ends, b_end), part, spelled)


@lru_cache(maxsize=1)
def aligner(first_path: str, second_path: str) -> Aligner:
    """Both tokenizers, loaded once in each Python worker."""
    return Aligner(first_path, second_path)


class KnownParts(dict):
    """What ``describe`` says of parts of texts, None if tokens don't spell them. Most parts come up
    again and are only looked up."""

    def __init__(self, tokenizers: Aligner, describe: Callable[[Alignment], Iterator[tuple | None]], kind: type = list):
        self.tokenizers, self.describe, self.kind = tokenizers, describe, kind

    def of(self, texts: Iterable[str | None]) -> Iterator[tuple[int, list]]:
        """The number of each text and what is known of its parts: of all in order, or of distinct
        ones where ``kind`` is ``set``. A long text comes in several rows, and an empty one in none."""
        waiting, characters = [], 0
        for row, text in enumerate(texts):
            text, start = " " + text if text else "", 0
            while start < len(text):
                cut = CUT.search(text, start + CHARACTERS_AT_ONCE)
                end = cut.start() if cut else len(text)
                waiting.append((row, self.kind(PARTS.findall(text, start, end))))
                characters, start = characters + end - start, end
                if characters >= CHARACTERS_AT_ONCE:
                    yield from self._look_up(waiting)
                    waiting, characters = [], 0
        yield from self._look_up(waiting)

    def _look_up(self, rows: list[tuple[int, Iterable[str]]]) -> Iterator[tuple[int, list]]:
        if len(self) >= KNOWN_PARTS:
            self.clear()
        if new := [p for p in set().union(*(parts for _, parts in rows)) if p not in self]:
            self.update(zip(new, self.describe(self.tokenizers.align(new))))
        for row, parts in rows:
            yield row, list(map(self.__getitem__, parts))
        for part in new:
            if len(part) > LONGEST:
                del self[part]


class PairCounts:
    """In how many documents each of a set of distinct pairs is linked."""

    def __init__(self, pairs: np.ndarray):
        self.number = PerfectHash(pairs)
        self.pairs = np.zeros_like(pairs)
        self.pairs[self.number(pairs)] = pairs
        self.documents = np.zeros(len(pairs), np.int64)

    def set_documents(self, documents: np.ndarray) -> None:
        self.documents = documents
        first = self.pairs // SECOND
        self.highest = np.zeros(first.max(initial=0) + 1, np.int64)  # of each first id
        np.maximum.at(self.highest, first, documents)

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents of each pair, and whether its first id has no pair with more. Pairs that
        are not among the distinct ones have none."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = self.number(pairs)
        own = (at >= 0) & (self.pairs[at] == pairs)
        documents = np.where(own, self.documents[at], 0)
        return documents, own & (documents == self.highest[np.where(own, pairs // SECOND, 0)])


def add_vectors(group: pa.Table) -> pa.Table:
    total = np.zeros(SLICE, np.int64)
    for vector in group["counts"]:
        total += np.frombuffer(vector.as_buffer(), np.int64)
    return pa.table({"branch": group["branch"][:1], "slice": group["slice"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def summed_counts(partial: DataFrame, counts: PairCounts) -> np.ndarray:
    """The sum of ``documents`` for each distinct pair, by its number.

    Each task sums what it reads into vectors over all numbers, cut into slices. These are added
    up in two steps, so that no task gets those of all others.
    """
    session = partial.sparkSession
    sent = session.sparkContext.broadcast(counts)
    tasks = max(1, session.sparkContext.defaultParallelism)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(sent.value.pairs)
        total = np.zeros(-(-size // SLICE) * SLICE, np.int64)
        for batch in batches:
            np.add.at(total, sent.value.number(batch["pair"].to_numpy()), batch["documents"].to_numpy())
        branch = TaskContext.get().partitionId() % max(1, int(tasks**0.5))
        for number, part in enumerate(total.reshape(-1, SLICE)):
            if part.any():
                yield pa.record_batch([pa.array([branch], pa.int32()), pa.array([number], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["branch", "slice", "counts"])

    schema = "branch int, slice int, counts binary"
    sliced = partial.coalesce(tasks).mapInArrow(vectors, schema)
    branches = sliced.groupBy("branch", "slice").applyInArrow(add_vectors, schema)
    found = np.zeros(-(-len(counts.pairs) // SLICE) * SLICE, np.int64)
    for row in branches.groupBy("slice").applyInArrow(add_vectors, schema).toLocalIterator():
        found[row["slice"] * SLICE : (row["slice"] + 1) * SLICE] = np.frombuffer(row["counts"], np.int64)
    return found[: len(counts.pairs)]


def pairs_by_part(found: Alignment) -> Iterator[tuple | None]:
    part, pair, _ = found.links()
    ends, pair = np.searchsorted(part, np.arange(len(found.spelled) + 1)).tolist(), pair.tolist()
    return (tuple(pair[a:b]) if spelled else None for (a, b), spelled in zip(pairwise(ends), found.spelled))


def linked_pairs(texts: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """``pair, documents``: how many of a task's documents link each pair, with rows for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownParts(aligner(first_path, second_path), pairs_by_part, set)
        total: Counter[int] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())]
            total.clear()
            return pa.record_batch(columns, ["pair", "documents"])

        for batch in batches:
            for _, found in groupby(known.of(t.as_py() for t in batch["text"]), itemgetter(0)):
                own: set[int] = set()
                for _, parts in found:
                    if None in parts:
                        own.clear()
                        break
                    own.update(*parts)
                total.update(own)
                if len(total) >= 1 << 20:
                    yield counted()
        if total:
            yield counted()

    return texts.mapInArrow(run, "pair bigint, documents bigint")


def align(
    docs: DataFrame, first_path: str, second_path: str, id_col: str = "doc_id", text_col: str = "text", max_pairs: int = 1 << 22
) -> DataFrame:
    """How two tokenizers align on each document.

    ``first_path`` is a byte-level tokenizer file, ``second_path`` a piece model with byte
    fallback that puts a space before each text; the first gets one, too. Returns ``doc_id, groups``
    (ids as ``a1,a2|b1;a3|b2``), ``n_a, n_b, n_groups, n_links``, ``n_best`` (links whose pair
    occurs in as many documents as any pair of its first id) and ``count_sum`` (over the links, in how many
    documents the pair occurs). Null and empty texts, and those that the tokens do not spell
    exactly, have an empty ``groups`` and zeros. Repeated rows count each, and no rows give none.

    About ``max_pairs`` counts are sent to the tasks at once. If a corpus has more distinct pairs,
    they are dealt by first id, and the documents are gone through once for each share.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    partial = checkpointed(linked_pairs(texts.select("text"), first_path, second_path))
    distinct = checkpointed(partial.select("pair").distinct())
    shares = distinct.count() // max_pairs + 1
    share = F.pmod(F.xxhash64(F.floor(F.col("pair") / SECOND)), F.lit(shares))
    found = texts.withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})
    for number in range(shares):
        pairs = distinct.where(share == number).toArrow()["pair"].to_numpy()
        counts = PairCounts(pairs)
        counts.set_documents(summed_counts(partial.where(share == number), counts))
        found = add_counts(found, counts, first_path, second_path)
        if number < shares - 1:
            found = checkpointed(found.select("doc_id", "text", "n_best", "count_sum"))
    return found.drop("text")


def add_counts(docs: DataFrame, counts: PairCounts, first_path: str, second_path: str) -> DataFrame:
    """Aligns the documents again and adds what ``counts`` has of their pairs."""
    sent = docs.sparkSession.sparkContext.broadcast(counts)
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def described(found: Alignment) -> Iterator[tuple | None]:
        size, groups = len(found.spelled), len(found.group_part)
        part, pair, times = found.links()
        documents, best = sent.value.look_up(pair)
        sums = np.zeros((6, size), np.int64)
        np.add.at(sums[0], found.group_part[found.first_group], 1)
        np.add.at(sums[1], found.group_part[found.second_group], 1)
        np.add.at(sums[2], found.group_part, 1)
        for row, values in zip(sums[3:], (times, times * best, times * documents)):
            np.add.at(row, part, values)
        first, second = (list(map(str, ids.tolist())) for ids in (found.first, found.second))
        starts = (np.searchsorted(g, np.arange(groups + 1)).tolist() for g in (found.first_group, found.second_group))
        written = [f"{','.join(first[a:b])}|{','.join(second[c:d])}" for (a, b), (c, d) in zip(*map(pairwise, starts))]
        ends = np.searchsorted(found.group_part, np.arange(size + 1)).tolist()
        for (a, b), spelled, row in zip(pairwise(ends), found.spelled, sums.T.tolist()):
            yield (";".join(written[a:b]), *row) if spelled else None

    def summed(blocks: Iterator[tuple[int, list]]) -> list | None:
        written, total = [], [0] * len(numbers)
        for _, parts in blocks:
            if None in parts:
                return None
            texts, *columns = zip(*parts)
            written += texts
            total = [n + sum(column) for n, column in zip(total, columns)]
        return [";".join(written), *total]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownParts(aligner(first_path, second_path), described)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                found = [["", *[0] * len(numbers)]] * len(rows)
                for row, blocks in groupby(known.of(t.as_py() for t in rows["text"]), itemgetter(0)):
                    found[row] = summed(blocks) or found[row]
                groups, *columns = zip(*found)
                columns = dict(zip(numbers, (np.array(c, np.int64) for c in columns)))
                for name in ("n_best", "count_sum"):
                    columns[name] += rows[name].to_numpy()
                columns = {n: rows[n] for n in ("doc_id", "text")} | {"groups": pa.array(groups, pa.string())} | columns
                yield pa.record_batch(list(map(pa.array, columns.values())), list(columns))

    return docs.mapInArrow(run, "doc_id bigint, text string, groups string, " + ", ".join(f"{n} bigint" for n in numbers))
