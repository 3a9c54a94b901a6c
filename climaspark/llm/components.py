"""Groups of linked rows: within one task, and over a whole table."""

from __future__ import annotations

import numpy as np

from climaspark.operators.components import checkpointed, connected_components

__all__ = ["checkpointed", "connected_components", "local_labels"]


def local_labels(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For nodes ``0..size-1`` linked pairwise by ``left`` and ``right``, the smallest
    node each can reach."""
    label = np.arange(size)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        np.minimum.at(label, before, label.copy())  # a former root follows its members
        label = label[label]
        if np.array_equal(label, before):
            break
    return label
