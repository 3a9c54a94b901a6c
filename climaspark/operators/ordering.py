"""Global sorts and bag unions of report results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_results(
    df: DataFrame, by: Sequence[str], descending: bool = True, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Global sort on ``by`` (descending by default), then ascending tie-breakers.

    Tie-breakers make the order total, so a written report is the same on every run.
    """
    return df.orderBy(*sort_spec(by, descending, tie_breakers))


def sort_spec(by: Sequence[str], descending: bool = True, tie_breakers: Sequence[str] = ()) -> list[Column]:
    head = [F.desc(c) if descending else F.asc(c) for c in by]
    return head + [F.asc(c) for c in tie_breakers]


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    if not frames:
        raise ValueError("union_all needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
