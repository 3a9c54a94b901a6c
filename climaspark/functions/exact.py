"""Order-independent sums and means of measured values.

Readings are delivered in tenths. Summing them as doubles makes a total depend on the
order in which partitions are combined, so two runs of the same report could differ in
the last bit. These aggregates sum each value as a whole number of millionths in a
64-bit integer instead: integer addition is exact and associative. What a value has
beyond whole millionths is summed beside it as a double; it is exactly zero for values of
up to six decimals. Values too large to count in millionths, NaN and infinities are summed
wholly in that second part, so they come through as they would in a plain sum.

A total is a struct of both parts, which can be summed again. Per-group sums stay far below
the 64-bit limit (about 9.2e12 degrees or millimetres); Spark's ANSI mode raises rather than
wraps if one ever exceeded it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measures are summed exactly in millionths.
UNITS_PER_VALUE = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_millionths(c: Column | str) -> Column:
    """A measure as the nearest whole number of millionths, as BIGINT; 0 if it has none."""
    value = _col(c)
    return F.when(value.isNotNull(), F.coalesce(F.rint(value * UNITS_PER_VALUE).try_cast("bigint"), F.lit(0)))


def _total(units: Column, rest: Column) -> Column:
    return F.struct(F.sum(units).alias("units"), F.sum(rest).alias("rest"))


def exact_sum(c: Column | str, times: Column | str | None = None) -> Column:
    """Exact sum as a struct of ``units`` (millionths) and ``rest``; nulls skipped, and both
    parts null for no values. With ``times``, each value counts that many times."""
    units = in_millionths(c)
    rest = _col(c) - units.cast("double") / float(UNITS_PER_VALUE)
    return _total(units, rest) if times is None else _total(units * _col(times), rest * _col(times))


def sum_of_totals(total: Column | str) -> Column:
    """The sum of exact sums, as one."""
    return _total(_col(total)["units"], _col(total)["rest"])


def mean_from(total: Column | str, count: Column | str) -> Column:
    """An exact sum over a count, as one correctly rounded division."""
    t = _col(total)
    units = t["units"].cast("double") + t["rest"] * float(UNITS_PER_VALUE)
    return F.try_divide(units, _col(count).cast("double") * float(UNITS_PER_VALUE))


def exact_total(c: Column | str, digits: int = 1) -> Column:
    """Exact sum rounded half-up to ``digits`` decimals, as a double."""
    t = exact_sum(c)
    whole = F.round(t["units"].cast("decimal(38,0)") * F.lit("0.000001").cast("decimal(7,6)"), digits).cast("double")
    return F.when(t["rest"] == 0, whole).otherwise(F.round(t["units"] / float(UNITS_PER_VALUE) + t["rest"], digits))


def exact_mean(c: Column | str, times: Column | str | None = None) -> Column:
    """Arithmetic mean: exact sum over count. With ``times``, each value counts that many times."""
    count = F.count(_col(c)) if times is None else F.sum(F.when(_col(c).isNotNull(), _col(times)))
    return mean_from(exact_sum(c, times), count)


def mean_of_totals(total: Column | str) -> Column:
    """Mean of per-group exact sums."""
    return mean_from(sum_of_totals(total), F.count(_col(total)["units"]))
