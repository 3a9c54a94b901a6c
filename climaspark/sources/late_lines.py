"""Classification of raw late temperature lines: skipped, accepted or rejected.

Late files arrive as raw text lines ``station;date;time;temperature;quality``. Each line
is cleaned (one leading byte-order mark and trailing carriage returns removed), then:

* skipped when it is empty or is a header (first field ``Station_number`` in any case);
* accepted when it has exactly five fields (each trimmed of blanks), an integer station,
  a real ``yyyy-MM-dd`` day, an ``HH:mm:ss`` time and a signed decimal temperature with an
  optional point;
* rejected otherwise, with the first failing check as its reason.

Everything is a column expression, so a line never leaves the JVM and the classification
runs as one narrow stage over any number of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaspark.functions.validity import TIME_LAYOUT, valid_date

SKIPPED = "skipped"
ACCEPTED = "accepted"
REJECTED = "rejected"

# Reasons for rejecting a line, in the order they are checked.
REJECT_REASONS = ("field_count", "bad_station", "bad_date", "bad_time", "bad_temperature")

HEADER_FIRST_FIELD = "station_number"
STATION_LAYOUT = r"^[+-]?[0-9]+\z"
TEMPERATURE_LAYOUT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def clean_line(line: Column) -> Column:
    """Drops one leading byte-order mark and every trailing carriage return."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_bom, "\r+\\z", "")


def classify_lines(lines: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Adds ``status``, ``reason`` and typed reading columns to ``line_id, file_name, line``.

    Typed columns (``station_id, obs_date, obs_time, temperature, quality``) are filled
    for accepted lines only. ``reason`` is null unless the line is rejected. Columns named in
    ``carried`` come along unchanged.
    """
    cleaned = clean_line(F.col("line"))
    parts = F.transform(F.split(cleaned, ";", -1), lambda x: F.trim(x))
    staged = lines.select(
        "line_id",
        "file_name",
        *carried,
        cleaned.alias("_clean"),
        parts.alias("_f"),
    )
    f = [F.get(F.col("_f"), i) for i in range(5)]
    n_fields = F.size(F.col("_f"))
    station = f[0].try_cast("bigint")
    obs_date = valid_date(f[1])
    skipped = (F.col("_clean") == "") | (F.lower(f[0]) == HEADER_FIRST_FIELD)
    reason = (
        F.when(n_fields != 5, F.lit("field_count"))
        .when(~f[0].rlike(STATION_LAYOUT) | station.isNull(), F.lit("bad_station"))
        .when(obs_date.isNull(), F.lit("bad_date"))
        .when(~f[2].rlike(TIME_LAYOUT), F.lit("bad_time"))
        .when(~f[3].rlike(TEMPERATURE_LAYOUT), F.lit("bad_temperature"))
    )
    status = (
        F.when(skipped, F.lit(SKIPPED))
        .when(reason.isNull(), F.lit(ACCEPTED))
        .otherwise(F.lit(REJECTED))
    )
    accepted = status == ACCEPTED
    return staged.select(
        "line_id",
        "file_name",
        *carried,
        status.alias("status"),
        F.when(status == REJECTED, reason).alias("reason"),
        F.when(accepted, station).alias("station_id"),
        F.when(accepted, obs_date).alias("obs_date"),
        F.when(accepted, f[2]).alias("obs_time"),
        F.when(accepted, f[3].cast("double")).alias("temperature"),
        F.when(accepted, F.nullif(f[4], F.lit(""))).alias("quality"),
    )


def accepted_lines(classified: DataFrame) -> DataFrame:
    """Accepted late readings: ``line_id, file_name, station_id, obs_date, obs_time, temperature, quality``."""
    return classified.where(F.col("status") == ACCEPTED).select(
        "line_id", "file_name", "station_id", "obs_date", "obs_time", "temperature", "quality"
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantined lines: ``line_id, file_name, reason``."""
    return classified.where(F.col("status") == REJECTED).select("line_id", "file_name", "reason")


def lines_by_file(classified: DataFrame) -> DataFrame:
    """Per delivered file: ``n_lines, n_skipped, n_accepted, n_rejected``."""
    s = F.col("status")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(s == SKIPPED, 1)).alias("n_skipped"),
        F.count(F.when(s == ACCEPTED, 1)).alias("n_accepted"),
        F.count(F.when(s == REJECTED, 1)).alias("n_rejected"),
    )
