"""A minimal perfect hash: distinct keys mapped to 0..n-1 without storing the keys."""

from __future__ import annotations

import numpy as np

BITS = np.uint64(63)


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Keys spread over all 64-bit values, differently for each level."""
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Built from distinct integer ``keys``.

    Each level has a row of bits, two for each key that is left. A key that hashes to a bit of its
    own sets it; the others go on to the next level. A key's number is how many bits are set before
    its own. That takes about three bits a key. Other keys get any number, or -1, so the caller
    compares keys.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, int]] = []  # first bit, number of bits
        rows = [np.zeros(0, bool)]
        first = 0
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = (_mixed(keys, len(self.levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append((first, size))
            rows.append(alone)
            first += size
            keys = keys[~alone[at]]
        bits = np.concatenate(rows)
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (first, size) in enumerate(self.levels):
            at = np.uint64(first) + _mixed(keys[left], level) % np.uint64(size)
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & BITS
            row = self.words[word]
            here = (row >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(row & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (self.before[word] + lower)[here]
            left = left[~here]
            if not len(left):
                break
        return found
