"""Column expressions that validate and type the text fields of delivered readings.

Readings arrive with dates and times as text. A value is accepted only in its exact
delivered layout; anything else becomes null, so one malformed field never fails a job
or shifts a reading to another day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact layouts of delivered date and time-of-day text. `\z` anchors at the very end,
# so a trailing newline or blank does not pass.
DATE_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_LAYOUT = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
TIMESTAMP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_date(c: Column | str) -> Column:
    """DATE named by text that is exactly ``yyyy-MM-dd`` and a real calendar day, else null."""
    c = _col(c)
    # The layout check makes the plain cast exact; the cast itself rejects impossible
    # days such as 2001-02-30 and is far cheaper than a pattern-based parser.
    return F.when(c.rlike(DATE_LAYOUT), c.try_cast("date"))


def is_valid_date(c: Column | str) -> Column:
    """True where :func:`valid_date` gives a date; false (never null) otherwise."""
    return valid_date(c).isNotNull()


def valid_time(c: Column | str) -> Column:
    """The text itself if it is exactly ``HH:mm:ss`` with hours 00-23, else null."""
    c = _col(c)
    return F.when(c.rlike(TIME_LAYOUT), c)


def is_valid_time(c: Column | str) -> Column:
    return _col(c).rlike(TIME_LAYOUT) & _col(c).isNotNull()


def second_of_day(c: Column | str) -> Column:
    """Seconds since midnight of a valid ``HH:mm:ss`` text, else null."""
    t = valid_time(c)
    return (
        F.substring(t, 1, 2).cast("int") * 3600
        + F.substring(t, 4, 2).cast("int") * 60
        + F.substring(t, 7, 2).cast("int")
    )


def valid_timestamp_ntz(c: Column | str) -> Column:
    """Wall-clock TIMESTAMP_NTZ from exactly ``yyyy-MM-dd HH:mm:ss`` text, else null.

    The date part must be a real calendar day. No time zone is involved, so daylight
    saving gaps cannot move a value.
    """
    c = _col(c)
    day = F.substring(c, 1, 10).try_cast("date")
    return F.when(
        c.rlike(TIMESTAMP_LAYOUT) & day.isNotNull(),
        F.make_timestamp_ntz(
            F.year(day),
            F.month(day),
            F.dayofmonth(day),
            F.substring(c, 12, 2).cast("int"),
            F.substring(c, 15, 2).cast("int"),
            F.substring(c, 18, 2).cast("int"),
        ),
    )


def raw_date_in_range(c: Column | str, first_day: str, last_day: str) -> Column:
    """Text comparison that every valid date between two days passes.

    For exact ``yyyy-MM-dd`` text, text order is date order, so this predicate keeps every
    valid date in the range. Being a plain comparison on a stored column, it reaches the
    Parquet scan as a pushed filter and prunes row groups; the exact check follows later.
    """
    c = _col(c)
    return (c >= F.lit(first_day)) & (c <= F.lit(last_day))
