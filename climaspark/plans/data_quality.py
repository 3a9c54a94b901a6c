"""Data-quality checks on delivered readings and station lists.

Exact repeats, corrections (same station, date and time with another value), malformed
dates and times, unknown stations, readings outside a station's service period, and
inconsistencies between a county list and the registry.

Rows are compared on all columns with nulls equal to nulls, which is how Spark groups,
and text is compared exactly (no trimming or case folding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaspark.functions.exact import exact_mean
from climaspark.functions.validity import is_valid_date, is_valid_time, valid_date, valid_time, valid_timestamp_ntz
from climaspark.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast, exclude_stations
from climaspark.operators.ordering import union_all
from climaspark.operators.repeats import counted_rows


class DuplicateStationError(ValueError):
    """A station table that must have unique ids has one twice."""


def dedupe_readings(raw: DataFrame) -> DataFrame:
    """One row per distinct row; corrections (rows differing in any column) are all kept.

    However large the table, a task holds a bounded number of rows.
    """
    return counted_rows(raw, raw.count()).select(*raw.columns)


def conflicting_readings(raw: DataFrame, value: str = "temperature") -> DataFrame:
    """Station, date and time keys whose readings carry two or more distinct values.

    Only rows with a valid date, a valid time and a non-null value are considered.
    ``station_id, obs_date, obs_time, n_rows, n_values, min_<value>, max_<value>``.

    Two partial aggregations: first per key and value (collapsing repeats), then per key.
    """
    considered = raw.select(
        "station_id",
        valid_date("obs_date").alias("obs_date"),
        valid_time("obs_time").alias("obs_time"),
        value,
    ).where(F.col("obs_date").isNotNull() & F.col("obs_time").isNotNull() & F.col(value).isNotNull())
    keys = ["station_id", "obs_date", "obs_time"]
    per_value = considered.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_value.groupBy(*keys).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_values"),
        F.min(value).alias(f"min_{value}"),
        F.max(value).alias(f"max_{value}"),
    )
    return per_key.where(F.col("n_values") >= 2)


def validation_summary(raw: DataFrame, table_name: str, value: str) -> DataFrame:
    """Per station (null stations form one group) of one readings table:
    ``table_name, station_id, n_rows, n_bad_date, n_bad_time, n_null_value, n_repeat_rows``.

    Rows are first grouped on all five columns, which yields the distinct rows with their
    multiplicity; the per-station counts then sum over those groups. Every flag depends
    only on the row, so it is constant inside a group.
    """
    flagged = counted_rows(raw, raw.count()).select(
        "station_id",
        "_n",
        F.when(~is_valid_date("obs_date"), F.col("_n")).otherwise(0).alias("_bad_date"),
        F.when(~is_valid_time("obs_time"), F.col("_n")).otherwise(0).alias("_bad_time"),
        F.when(F.col(value).isNull(), F.col("_n")).otherwise(0).alias("_null_value"),
    )
    per_station = flagged.groupBy("station_id").agg(
        F.sum("_n").alias("n_rows"),
        F.sum("_bad_date").alias("n_bad_date"),
        F.sum("_bad_time").alias("n_bad_time"),
        F.sum("_null_value").alias("n_null_value"),
        (F.sum("_n") - F.count(F.lit(1))).alias("n_repeat_rows"),
    )
    return per_station.select(
        F.lit(table_name).alias("table_name"),
        "station_id",
        *[F.col(c).cast("bigint").alias(c) for c in ("n_rows", "n_bad_date", "n_bad_time", "n_null_value", "n_repeat_rows")],
    )


def reading_validation_summary(temperature_raw: DataFrame, precipitation_raw: DataFrame) -> DataFrame:
    """:func:`validation_summary` of both readings tables, stacked."""
    return union_all(
        validation_summary(temperature_raw, "temperature_obs", "temperature"),
        validation_summary(precipitation_raw, "precipitation_obs", "precipitation"),
    )


def unknown_station_rows(raw: DataFrame, stations: DataFrame, table_name: str) -> DataFrame:
    """Per station missing from ``stations``: ``table_name, station_id, n_rows, first_date, last_date``."""
    unknown = exclude_stations(raw.select("station_id", "obs_date"), stations)
    out = unknown.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(valid_date("obs_date")).alias("first_date"),
        F.max(valid_date("obs_date")).alias("last_date"),
    )
    return out.select(F.lit(table_name).alias("table_name"), "station_id", "n_rows", "first_date", "last_date")


def unknown_station_readings(
    temperature_raw: DataFrame, precipitation_raw: DataFrame, stations: DataFrame
) -> DataFrame:
    """Readings of stations missing from the registry, counted per table and station."""
    return union_all(
        unknown_station_rows(temperature_raw, stations, "temperature_obs"),
        unknown_station_rows(precipitation_raw, stations, "precipitation_obs"),
    )


def station_coverage(stations: DataFrame, temperature_raw: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Per registry station, the span of its readings against its declared service period.

    ``station_id, declared_from, declared_to, n_readings, first_obs_date, last_obs_date,
    n_outside``. The declared periods are broadcast to the readings (a bounded
    dimension), so readings are aggregated per station without a join shuffle; stations
    without readings get zero counts.
    """
    periods = stations.select(
        "station_id",
        F.to_date(valid_timestamp_ntz("readings_from")).alias("declared_from"),
        F.to_date(valid_timestamp_ntz("readings_to")).alias("declared_to"),
    )
    dated = temperature_raw.select("station_id", valid_date("obs_date").alias("d")).where(F.col("d").isNotNull())
    joined = dated.join(bounded_broadcast(periods, max_rows), "station_id", "inner")
    outside = (F.col("d") < F.col("declared_from")) | (F.col("d") > F.col("declared_to"))
    per_station = joined.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("d").alias("first_obs_date"),
        F.max("d").alias("last_obs_date"),
        F.count(F.when(outside, 1)).alias("n_outside"),
    )
    out = periods.join(per_station, "station_id", "left")
    return out.select(
        "station_id",
        "declared_from",
        "declared_to",
        F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
        "first_obs_date",
        "last_obs_date",
        F.coalesce("n_outside", F.lit(0)).cast("bigint").alias("n_outside"),
    )


def county_list_anomalies(county: DataFrame, registry: DataFrame) -> DataFrame:
    """County-list stations listed twice, missing from the registry, or listed with values
    that differ from the registry in any of the eight columns (null-safe, text exact).

    ``station_id, n_listed, in_registry, differs``.
    """
    cols = county.columns
    reg = registry.select(*[F.col(c).alias(f"_r_{c}") for c in cols], F.lit(True).alias("_in_reg"))
    joined = county.join(reg, F.col("station_id") == F.col("_r_station_id"), "left")
    row_differs = F.lit(False)
    for c in cols:
        row_differs = row_differs | ~F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    per_station = joined.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_listed"),
        F.coalesce(F.max("_in_reg"), F.lit(False)).alias("in_registry"),
        F.max(F.when(F.col("_in_reg"), row_differs).otherwise(F.lit(False))).alias("differs"),
    )
    return per_station.where(
        (F.col("n_listed") > 1) | ~F.col("in_registry") | F.col("differs")
    )


def duplicate_station_ids(stations: DataFrame) -> DataFrame:
    """Station ids that occur more than once, with their count."""
    return stations.groupBy("station_id").count().where(F.col("count") > 1)


def check_unique_stations(stations: DataFrame) -> None:
    """Raises :class:`DuplicateStationError` if a station id occurs twice."""
    dupes = duplicate_station_ids(stations).take(5)
    if dupes:
        ids = ", ".join(str(r["station_id"]) for r in dupes)
        raise DuplicateStationError(f"station ids occur more than once: {ids}")


def suspect_temperature_readings(temperature_raw: DataFrame, deviations: float = 5.0) -> DataFrame:
    """Readings too far from what is usual in their calendar month to be believed.

    A reading is suspect if it differs from the mean of all readings of that calendar month by
    more than ``deviations`` of their sample standard deviations.
    ``station_id, obs_date, obs_time, temperature, quality, month_mean, month_stddev``.

    The statistics are twelve rows, so they are broadcast to a second scan of the readings.
    """
    dated = temperature_raw.where(F.col("temperature").isNotNull()).withColumn("obs_date", valid_date("obs_date"))
    counted = dated.where(F.col("obs_date").isNotNull()).withColumn("_month", F.month("obs_date"))
    usual = counted.groupBy("_month").agg(
        exact_mean("temperature").alias("month_mean"), F.stddev_samp("temperature").alias("month_stddev")
    )
    distance = F.abs(F.col("temperature") - F.col("month_mean"))
    suspect = counted.join(F.broadcast(usual), "_month").where(distance > deviations * F.col("month_stddev"))
    return suspect.select("station_id", "obs_date", "obs_time", "temperature", "quality", "month_mean", "month_stddev")
