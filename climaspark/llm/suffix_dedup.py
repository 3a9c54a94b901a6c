"""Removal of repeated passages, found in sorted suffixes of the corpus.

Sorting the suffixes of a whole corpus in one place is out of the question, so equal strings
are first brought together. Of all ``ANCHOR``-byte pieces in a window of ``length`` bytes, the
one with the smallest hash is the window's anchor. Equal windows have equal anchors, so

1. anchors are counted over the corpus, and text whose anchors occur once is set aside;
2. each run of windows with the same anchor is cut out as one passage, equal passages are
   collapsed into one with a count, and passages are dealt out by anchor;
3. every task sorts the suffixes of its passages and compares neighbours: two windows that
   share ``length`` bytes lie next to each other.

The sort has two stages. Suffixes smaller than their successor (the one starting a byte later)
are sorted directly. The others follow from them: scanned from the smallest first byte up, each
sorted suffix tells where the suffix that starts one byte earlier belongs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANCHOR = 32
#: Odd, so that powers can be divided out again modulo 2**64.
BASE = 0x9E3779B97F4A7C15
HIGH = np.uint64(2**64 - 2**16)
HASHED_AT_ONCE = 1 << 15
SORTED_AT_ONCE = 1 << 20
COMPARED_AT_ONCE = 1 << 14


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base % 2**64, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def window_anchors(content: np.ndarray, length: int, powers: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    """For each window of ``length`` bytes, the smallest of its pieces' hashes: 48 bits, above
    the low 16 bits of the piece's start. So equal pieces at different places differ."""
    sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(content * powers[: len(content)], out=sums[1:])
    lowest = (sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: len(content) - ANCHOR + 1]
    lowest &= HIGH
    lowest |= np.arange(len(lowest), dtype=np.uint64) & ~HIGH
    width, covered = length - ANCHOR + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    return lowest


def anchored_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``text, anchor, first, last``: the runs of window starts in each text whose anchor is the
    same piece. ``anchor`` is the piece's hash, wherever it lies."""
    content = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begin = np.cumsum(sizes) - sizes
    borders = np.sort(np.concatenate([begin, begin + np.maximum(sizes - length + 1, 0)]))
    table = powers(BASE, HASHED_AT_ONCE + length), powers(pow(BASE, -1, 2**64), HASHED_AT_ONCE + length)
    anchors, firsts, lasts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(content) - length + 1, HASHED_AT_ONCE):
        found = window_anchors(content[at : at + HASHED_AT_ONCE + length - 1], length, *table)
        new = np.concatenate([[True], found[1:] != found[:-1]])
        new[borders[slice(*np.searchsorted(borders, [at, at + len(new)]))] - at] = True
        first = np.flatnonzero(new)
        anchors.append(found[first] & HIGH)
        firsts.append(first + at)
        lasts.append(np.append(first[1:], len(new)) - 1 + at)
    anchor, first, last = map(np.concatenate, (anchors, firsts, lasts))
    text = np.searchsorted(begin, first, "right") - 1
    within = first - begin[text] + length <= sizes[text]  # else the windows run into the next text
    text, anchor, first, last = (x[within] for x in (text, anchor, first, last))
    return text, anchor, first - begin[text], last - begin[text]


def sort_suffixes(passages: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, bytes]:
    """The starts of all windows of the passages in the order of their first ``length`` bytes.

    Returns them with each window's passage number and the joined text they index. Passages
    are joined with one zero byte, which ends each of them as a smallest suffix.
    """
    joined = b"\0".join(passages) + b"\0"
    text = np.frombuffer(joined, np.uint8)
    sizes = np.fromiter(map(len, passages), np.int64, len(passages))
    begin = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    stop = begin + sizes

    # A suffix is smaller than its successor if the next different byte is larger.
    runs = np.concatenate([[0], np.flatnonzero(text[1:] != text[:-1]) + 1])
    heads = text[runs]
    smaller = np.repeat(np.append(heads[1:] > heads[:-1], False), np.diff(np.append(runs, len(text))))
    smaller[stop] = True

    # Windows, and behind the last of a passage what its order follows from.
    steps = np.zeros(len(text) + 1, np.int64)
    np.add.at(steps, begin, 1)
    np.add.at(steps, stop - length + 1, -1)
    is_window = np.cumsum(steps[:-1]) > 0
    direct = np.flatnonzero(smaller)
    known = direct[np.searchsorted(direct, stop - length)]
    steps[:] = 0
    np.add.at(steps, begin, 1)
    np.add.at(steps, known + 1, -1)
    wanted = np.cumsum(steps[:-1]) > 0

    direct = np.flatnonzero(smaller & wanted)
    direct = np.array(sorted(direct.tolist(), key=lambda i: joined[i : i + length]), np.int64)
    ends = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def induce(suffixes: np.ndarray, bucket: int) -> np.ndarray:
        """Puts the larger predecessors of sorted suffixes into their buckets, and returns
        those in the suffixes' own ``bucket``."""
        before = suffixes[suffixes > 0] - 1
        before = before[wanted[before] & ~smaller[before]]
        if not len(before):
            return before
        heads = text[before]
        before = before[np.argsort(heads, kind="stable")]
        heads = text[before]
        cuts = np.flatnonzero(heads[1:] != heads[:-1]) + 1
        own = before[:0]
        for group in np.split(before, cuts):
            if text[group[0]] == bucket:
                own = group
            else:
                induced[text[group[0]]].append(group)
        return own

    for byte in np.unique(text).tolist():
        queue = np.concatenate(induced[byte]) if induced[byte] else direct[:0]
        while len(queue):
            order.append(queue)
            queue = induce(queue, byte)
        own = direct[ends[byte] : ends[byte + 1]]
        order.append(own)
        induce(own, byte)
    ordered = np.concatenate(order)
    ordered = ordered[is_window[ordered]]
    return ordered, np.searchsorted(begin, ordered, "right") - 1, joined


def common_prefixes(joined: bytes, ordered: np.ndarray, length: int) -> np.ndarray:
    """How many of its ``length`` bytes each window shares with the next one in order, from
    the first byte on."""
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined, np.uint8), length)
    out = np.zeros(len(ordered), np.int64)
    for at in range(0, len(ordered) - 1, COMPARED_AT_ONCE):
        some = ordered[at : at + COMPARED_AT_ONCE + 1]
        rows = windows[some]
        differ = rows[1:] != rows[:-1]
        shared = differ.argmax(1)
        shared[(shared == 0) & ~differ[:, 0]] = length
        out[at : at + len(shared)] = shared
    return out


def repeated_runs(passages: list[bytes], counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``passage, first, last``: the runs of window starts in each passage whose bytes also
    start elsewhere. ``counts`` says how often each passage occurs."""
    ordered, owner, joined = sort_suffixes(passages, length)
    same = common_prefixes(joined, ordered, length) == length
    repeated = same | np.concatenate([[False], same[:-1]]) | (counts[owner] > 1)
    found = np.sort(ordered[repeated])
    if not len(found):
        return found, found, found
    breaks = np.flatnonzero(np.diff(found) > 1)
    first, last = found[np.append(0, breaks + 1)], found[np.append(breaks, len(found) - 1)]
    sizes = np.fromiter(map(len, passages), np.int64, len(passages))
    begin = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    passage = np.searchsorted(begin, first, "right") - 1
    return passage, first - begin[passage], last - begin[passage]


def merged(ranges: np.ndarray) -> np.ndarray:
    """Sorted rows of ``from, to``, with those that overlap or touch made one."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    reach = np.maximum.accumulate(ranges[:, 1])
    starts = np.concatenate([[True], ranges[1:, 0] > reach[:-1]])
    return np.stack([ranges[starts, 0], reach[np.append(starts[1:], True)]], 1)


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """``key, spans``: for each document with repeated passages, the maximal byte ranges
    ``{from, to}`` (``to`` excluded) covered by strings of ``length`` bytes that also start
    elsewhere, in the same document or another.

    ``docs`` has a ``key`` that tells different documents apart, and their ``bytes``. Rows that
    share a key must share their bytes, and each counts. Only one copy of each passage is sent to
    be sorted. All joins with ``docs`` carry its columns along, so that they share one shuffle.
    """

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, anchor, _, _ = anchored_runs(batch.column(1).to_pylist(), length)
            yield pa.record_batch([batch.column(0).take(pa.array(text)), pa.array(anchor.view(np.int64))], ["key", "anchor"])

    def name_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, wanted = batch["bytes"].to_pylist(), batch["anchors"].flatten().to_numpy().view(np.uint64)
            text, anchor, first, last = anchored_runs(texts, length)
            kept = np.flatnonzero(np.isin(anchor, wanted))
            text, anchor, first, size = text[kept], anchor[kept], first[kept], last[kept] + length - first[kept]
            bounds = zip(text.tolist(), first.tolist(), size.tolist())
            digests = [xxhash.xxh3_128_digest(texts[i][at : at + n]) for i, at, n in bounds]
            yield pa.record_batch(
                [
                    batch["key"].take(pa.array(text)),
                    pa.array(anchor.view(np.int64)),
                    pa.array(first.astype(np.int32)),
                    pa.array(size.astype(np.int32)),
                    pa.array(digests, pa.binary()),
                ],
                ["key", "anchor", "start", "size", "digest"],
            )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorts together the passages of as many whole anchors as make up ``SORTED_AT_ONCE``."""
        held: list[tuple[bytes, bytes, int]] = []
        size, current = 0, None

        def sort() -> pa.RecordBatch:
            digests, passages, times = zip(*held)
            passage, first, last = repeated_runs(passages, np.array(times), length)
            names = pa.array(digests, pa.binary()).take(pa.array(passage))
            return pa.record_batch([names, pa.array(first), pa.array(last)], ["digest", "first", "last"])

        for batch in batches:
            for anchor, *passage in zip(*(c.to_pylist() for c in batch.columns[:4])):
                if held and held[-1] == passage:  # cut from another copy of its document
                    continue
                if size >= SORTED_AT_ONCE and anchor != current:
                    yield sort()
                    held, size = [], 0
                held.append(passage)
                size, current = size + len(passage[1]), anchor
        if held:
            yield sort()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"from": a, "to": b} for a, b in merged(np.array(r.as_py()).reshape(-1, 2)).tolist()] for r in batch["ranges"]
            ]
            kind = pa.list_(pa.struct({"from": pa.int64(), "to": pa.int64()}))
            yield pa.record_batch([batch["key"], pa.array(spans, kind)], ["key", "spans"])

    anchors = docs.select("key", "bytes").mapInArrow(find_anchors, "key bigint, anchor bigint")
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    wanted = anchors.join(shared, "anchor", "left_semi").groupBy("key").agg(F.collect_set("anchor").alias("anchors"))
    named = docs.join(wanted, "key").mapInArrow(name_passages, "key bigint, anchor bigint, start int, size int, digest binary")
    one_each = named.groupBy("anchor", "digest").agg(
        F.min(F.struct("key", "start", "size")).alias("at"), F.count("*").alias("times")
    )
    cuts = one_each.groupBy(F.col("at.key").alias("key")).agg(
        F.collect_list(F.struct("anchor", "digest", "at.start", "at.size", "times")).alias("cuts")
    )
    passages = docs.join(cuts, "key").withColumn("cut", F.explode("cuts"))
    passage = F.substring(F.col("bytes"), F.col("cut.start") + 1, F.col("cut.size")).alias("passage")
    repeated = (
        passages.select("cut.anchor", "cut.digest", passage, "cut.times", *[c for c in docs.columns if c not in ("key", "bytes")])
        .repartition("anchor")
        .sortWithinPartitions("anchor", "digest")
        .mapInArrow(search, "digest binary, first bigint, last bigint")
    )
    reach = F.array(F.col("start") + F.col("first"), F.col("start") + F.col("last") + length)
    ranges = named.select("key", "start", "digest").join(repeated, "digest").groupBy("key").agg(F.collect_set(reach).alias("ranges"))
    return ranges.mapInArrow(merge, "key bigint, spans array<struct<from: bigint, to: bigint>>")


def on_whole_characters(spans: Column, content: Column) -> Column:
    """Byte ranges of UTF-8 text without the characters that lie in them only in part."""

    def inner(at: Column, step: int) -> Column:
        """``at``, moved on while the byte there is not a character's first."""
        found = at + 3 * step
        for n in (2, 1, 0):
            byte = F.substring(content, (at + n * step).cast("int") + 1, 1)
            found = F.when(~byte.between(F.unhex(F.lit("80")), F.unhex(F.lit("BF"))), at + n * step).otherwise(found)
        return found

    return F.transform(spans, lambda s: F.struct(inner(s["from"], 1).alias("from"), inner(s["to"], -1).alias("to")))


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, whole_characters: bool = False
) -> DataFrame:
    """Every row of ``docs``' id and text with the bytes to remove and what is left.

    Returns the id, ``n_bytes``, ``spans`` (maximal removed byte ranges, empty where there are
    none) and ``kept``, the remaining bytes. A byte goes if any ``length``-byte string over it
    also starts elsewhere in ``docs``, judged on the whole input; so every copy of a repeated
    passage goes. A null text is empty. A repeated row is a document of its own, so copies of
    ``length`` bytes or more lose everything. Documents are told apart by a 64-bit hash of id
    and text. No rows give no rows. With ``whole_characters``, a character of which a passage
    covers only some bytes stays, so that what is left is text.
    """
    content = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    base = docs.select(F.col(id_col), content.alias("bytes")).select(
        F.xxhash64(id_col, "bytes").alias("key"), F.col(id_col).alias("id"), "bytes"
    )
    spans = F.coalesce("spans", F.expr("array()").cast("array<struct<from: bigint, to: bigint>>"))
    if whole_characters:
        spans = on_whole_characters(spans, F.col("bytes"))
    size = F.length("bytes").cast("bigint")
    stops = F.array_append(F.transform("spans", lambda s: s["from"]), size)
    starts = F.array_prepend(F.transform("spans", lambda s: s["to"]), F.lit(0).cast("bigint"))
    left = F.transform(
        F.arrays_zip(starts.alias("from"), stops.alias("to")),
        lambda s: F.substring(F.col("bytes"), s["from"].cast("int") + 1, (s["to"] - s["from"]).cast("int")).cast("string"),
    )
    return (
        base.join(repeated_spans(base, length), "key", "left")
        .withColumn("spans", spans)
        .select(F.col("id").alias(id_col), size.alias("n_bytes"), "spans", F.array_join(left, "").cast("binary").alias("kept"))
    )
