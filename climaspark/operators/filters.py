"""Row filters of the climate reports: periods, thresholds, bands and history cut-offs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaspark.functions.calendar import in_period


def project_readings(df: DataFrame, *keep: str, **derived: Column) -> DataFrame:
    """Keeps the ``keep`` columns and adds ``derived`` ones (name -> expression) in one projection."""
    cols = [F.col(c) for c in keep] + [expr.alias(name) for name, expr in derived.items()]
    return df.select(*cols)


def filter_period(df: DataFrame, first_year: int, last_year: int, date_col: str = "obs_date") -> DataFrame:
    """Keeps rows dated in calendar years ``first_year`` to ``last_year``, both included."""
    return df.where(in_period(date_col, (first_year, last_year)))


def filter_threshold(df: DataFrame, value: str, threshold: float, inclusive: bool = False) -> DataFrame:
    """Keeps ``value > threshold`` (or ``>=`` when inclusive); nulls never pass."""
    c = F.col(value)
    return df.where(c >= threshold if inclusive else c > threshold)


def filter_band(
    df: DataFrame, value: str, low: float, high: float, inclusive: bool = False
) -> DataFrame:
    """Keeps ``low < value < high`` (or ``low <= value <= high`` when inclusive)."""
    c = F.col(value)
    return df.where(c.between(low, high) if inclusive else (c > low) & (c < high))


def filter_history(df: DataFrame, before: str | dt.date, date_col: str = "obs_date") -> DataFrame:
    """Keeps rows dated strictly before a day, so a forecast never sees its own day."""
    day = before if isinstance(before, dt.date) else dt.date.fromisoformat(before)
    return df.where(F.col(date_col) < F.lit(day))
