"""Calendar helpers: year and month columns and inclusive year periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_bounds(years: tuple[int, int]) -> tuple[dt.date, dt.date]:
    """First and last day of an inclusive pair of calendar years."""
    first, last = years
    if first > last:
        raise ValueError(f"period starts after it ends: {years}")
    return dt.date(first, 1, 1), dt.date(last, 12, 31)


def in_period(date_col: Column | str, years: tuple[int, int] | None) -> Column:
    """True for dates inside the inclusive year period (always true without a period).

    The comparison is against date literals, never ``year(d) between``, so Catalyst can
    push it to a source that stores dates.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    if years is None:
        return d.isNotNull()
    first, last = period_bounds(years)
    return d.between(F.lit(first), F.lit(last))


def with_calendar(df: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Adds ``year``, ``month`` (1-12) and ``year_month`` (``yyyy-MM``) to a readings table."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "year_month": F.date_format(d, "yyyy-MM"),
        }
    )
