"""Packing of tokenized documents into sequences of fixed length, by the sum-of-squares rule.

Whole sequences are cut off long documents. What is left of each goes, as it comes, into the
open sequence whose fill level makes the sum of squared counts of open sequences by level
smallest. That keeps the levels evenly used, so that a partner of nearly any length is at
hand, and few sequences stay open. The few at the end of a task are filled up by cutting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaspark.llm.tokens import word_tokenizer

#: One piece: the row's number in its batch's ids, its first token, and its ids as bytes.
Piece = tuple[object, int, bytes, int]
PIECES_AT_ONCE = 4096


class SumOfSquares:
    """Open sequences by fill level, and the rule that picks one for a piece."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)  # open sequences at each level
        self.open: list[list[list[Piece]]] = [[] for _ in range(capacity + 1)]

    def place(self, piece: Piece, size: int) -> list[Piece] | None:
        """Puts a piece of ``size`` tokens away; returns the sequence it completes, if any."""
        # Moving a sequence from level h to h + size changes the sum of squares by
        # 2 * (counts[h + size] - counts[h] + 1). Level 0 and full sequences don't count.
        change = 2 * (self.counts[size:] - self.counts[: self.capacity + 1 - size] + 1)
        change[0] = 2 * self.counts[size] + 1
        change[-1] = 1 - 2 * self.counts[self.capacity - size]
        change[1:][self.counts[1 : self.capacity + 1 - size] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        sequence = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        sequence.append(piece)
        if level + size == self.capacity:
            return sequence
        self.open[level + size].append(sequence)
        self.counts[level + size] += 1
        return None

    def rest(self) -> Iterator[Piece]:
        for level in self.open:
            for sequence in level:
                yield from sequence


def sequences(pieces: Iterator[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Packs documents' ids (4 bytes each) into sequences of at most ``capacity`` tokens."""
    packer = SumOfSquares(capacity)
    for row, _, ids, total in pieces:
        whole = total - total % capacity
        for start in range(0, whole, capacity):
            yield [(row, start, ids[4 * start : 4 * (start + capacity)], total)]
        if total > whole:
            full = packer.place((row, whole, ids[4 * whole :], total), total - whole)
            if full:
                yield full

    # Fill up what stayed open. The last tokens go into sequences of powers of two, which
    # need no padding.
    left = list(packer.rest())
    tokens = sum(len(ids) // 4 for _, _, ids, _ in left)
    room = 0
    sequence: list[Piece] = []
    for row, start, ids, total in left:
        while ids:
            if not room:
                if sequence:
                    yield sequence
                room, sequence = capacity if tokens >= capacity else 1 << (tokens.bit_length() - 1), []
                tokens -= room
            part, ids = ids[: 4 * room], ids[4 * room :]
            sequence.append((row, start, part, total))
            start += len(part) // 4
            room -= len(part) // 4
    if sequence:
        yield sequence


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 1,
    capacity: int = 2048,
) -> DataFrame:
    """One row per piece of a document in a training sequence.

    Each document is its token ids (of a tokenizer that drops white space) and ``end_id``; a
    null text is empty. Returns ``doc_id, start`` (the document's tokens before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (the sequence's tokens before the piece). Every token is in exactly one piece.
    Sequences hold ``capacity`` tokens, or a smaller power of two at the end of a task.
    Repeated rows are packed each. No rows give no rows. Every task packs its own documents,
    so nothing is shuffled and a task holds only its open sequences.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        number = TaskContext.get().partitionId() << 40

        def tokenized() -> Iterator[Piece]:
            for batch in batches:
                for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = tokenizer.ids(text.as_py()) + end
                    yield row, 0, ids, len(ids) // 4

        def table(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        rows: list[tuple] = []
        for sequence in sequences(tokenized(), capacity):
            offset = 0
            for row, start, ids, total in sequence:
                rows.append((row, start, len(ids) // 4, ids, total, number, offset))
                offset += len(ids) // 4
            number += 1
            if len(rows) >= PIECES_AT_ONCE:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(
        run,
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
    )
