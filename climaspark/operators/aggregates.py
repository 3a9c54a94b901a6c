"""Grouped aggregates of readings.

All are plain ``groupBy().agg()`` plans, so Spark combines partially on the map side
before the shuffle: a hot station costs one partial row per task, not a skewed task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaspark.functions.exact import exact_mean, exact_total
from climaspark.operators.joins import bounded_broadcast


def group_max(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(F.max(value).alias(alias or f"max_{value}"))


def group_min(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(F.min(value).alias(alias or f"min_{value}"))


def group_extremes(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Minimum and maximum per key in one aggregation (one scan, one shuffle)."""
    return df.groupBy(*keys).agg(
        F.min(value).alias(f"min_{value}"), F.max(value).alias(f"max_{value}")
    )


def group_count(df: DataFrame, keys: Sequence[str], alias: str = "n_readings", times: str | None = None) -> DataFrame:
    """Rows per key; with ``times``, a row stands for as many as that column says."""
    return df.groupBy(*keys).agg((F.count(F.lit(1)) if times is None else F.sum(times)).alias(alias))


def group_count_distinct(df: DataFrame, keys: Sequence[str], column: str, alias: str) -> DataFrame:
    """Exact distinct count per key.

    Planned as a deduplicating aggregate on ``keys + column`` followed by a count, both
    partially aggregated, so a key with many repeats never lands whole on one task.
    """
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(alias))


def group_approx_count_distinct(df: DataFrame, keys: Sequence[str], column: str, alias: str) -> DataFrame:
    """Estimated distinct count per key, from one theta sketch each.

    Sketches are merged map-side, so no task holds a group's distinct values. A sketch keeps
    up to 4096 hashes: it is exact for fewer distinct values, and beyond that its relative
    standard deviation is about 1.6%.
    """
    return df.groupBy(*keys).agg(F.theta_sketch_estimate(F.theta_sketch_agg(column)).alias(alias))


def group_mean(
    df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None, times: str | None = None
) -> DataFrame:
    """Arithmetic mean per key, as an exact sum over the count; ``times`` as in :func:`group_count`."""
    return df.groupBy(*keys).agg(exact_mean(value, times).alias(alias or f"avg_{value}"))


def period_totals(
    df: DataFrame, value: str, grain: Sequence[str], alias: str = "total", digits: int = 1
) -> DataFrame:
    """Exact sum per station and period grain (day or month), rounded to ``digits``."""
    return df.groupBy("station_id", *grain).agg(exact_total(value, digits).alias(alias))


def weighted_mean(
    df: DataFrame, value: str, weight: str, keys: Sequence[str] = (), alias: str = "weighted_mean"
) -> DataFrame:
    """``sum(w * v) / sum(w)`` globally or per key; null when the weights sum to zero."""
    num = F.sum(F.col(weight) * F.col(value))
    den = F.sum(F.col(weight))
    return df.groupBy(*keys).agg(F.when(den != 0, num / den).alias(alias))
