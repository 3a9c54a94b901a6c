"""Continuously updated aggregates: station daily extremes and regional monthly precipitation.

Readings may arrive late by any amount and must all count, so there is no watermark:
the aggregation state (one row per key) lives in the checkpointed state store and is
updated by every micro-batch. Each micro-batch appends only the keys it changed, tagged
with its batch id, to a changelog table; the current result is, per key, the row of the
latest batch. A restart resumes from the committed state, and a replayed batch writes
rows identical to its first attempt, so nothing is counted twice.

Large deployments should use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so state is not bounded by heap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaspark.functions.exact import exact_sum, mean_of_totals
from climaspark.functions.validity import valid_date
from climaspark.operators.joins import bounded_broadcast, station_ids
from climaspark.plans.climate_reports import REGION_YEARS
from climaspark.functions.calendar import in_period
from climaspark.sources.tables import PRECIPITATION_OBS, TEMPERATURE_OBS
from climaspark.streaming.sources import file_stream, run_available

BATCH_COLUMN = "batch_id"


def _changelog_writer(changelog_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(changelog_dir)

    return write


def latest_per_key(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the values written by the latest micro-batch.

    ``max_by`` keeps the aggregation partial on the map side; repeated rows of one batch
    (from a replay) are identical, so any of them is the answer.
    """
    values = [c for c in changelog.columns if c not in keys and c != BATCH_COLUMN]
    latest = changelog.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _start_update(aggregated: DataFrame, changelog_dir: str, checkpoint_dir: str, available_now: bool):
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(changelog_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- Station daily extremes ---------------------------------------------------------------

DAILY_KEYS = ("station_id", "obs_date")


def daily_extremes_stream(raw: DataFrame) -> DataFrame:
    """Streaming ``station_id, obs_date, n_readings, min_temperature, max_temperature``."""
    counted = raw.where(F.col("temperature").isNotNull()).select(
        "station_id", valid_date("obs_date").alias("obs_date"), "temperature"
    ).where(F.col("obs_date").isNotNull())
    return counted.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )


def start_station_daily_extremes(
    spark: SparkSession,
    landing_dir: str,
    changelog_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    raw = file_stream(spark, landing_dir, TEMPERATURE_OBS, file_glob, max_files_per_trigger)
    return _start_update(daily_extremes_stream(raw), changelog_dir, checkpoint_dir, available_now)


def station_daily_extremes_table(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """Current daily extremes from the changelog."""
    return latest_per_key(spark.read.parquet(changelog_dir), DAILY_KEYS)


def stream_station_daily_extremes(
    spark: SparkSession, landing_dir: str, changelog_dir: str, checkpoint_dir: str, file_glob: str = "*.parquet"
) -> DataFrame:
    """Processes every file now in the landing folder and returns the current extremes."""
    run_available(start_station_daily_extremes(spark, landing_dir, changelog_dir, checkpoint_dir, file_glob))
    return station_daily_extremes_table(spark, changelog_dir)


# --- Regional monthly precipitation -------------------------------------------------------

MONTHLY_KEYS = ("station_id", "year", "month")


def station_monthly_totals_stream(raw: DataFrame, region: DataFrame, years=REGION_YEARS) -> DataFrame:
    """Streaming exact monthly totals of the region's stations: ``station_id, year, month, total``.

    The region's distinct station ids are a static, size-checked broadcast side of a
    stream-static join, so only regional readings reach the state store.
    """
    dated = raw.where(F.col("precipitation").isNotNull() & F.col("station_id").isNotNull()).select(
        "station_id", valid_date("obs_date").alias("obs_date"), "precipitation"
    ).where(in_period("obs_date", years))
    regional = dated.join(bounded_broadcast(station_ids(region)), "station_id", "inner")
    return regional.groupBy(
        "station_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")
    ).agg(exact_sum("precipitation").alias("total"))


def region_average(totals: DataFrame) -> DataFrame:
    """``year, month, avg_monthly_precipitation`` from current station monthly totals."""
    out = totals.groupBy("year", "month").agg(mean_of_totals("total").alias("avg_monthly_precipitation"))
    return out.orderBy(F.desc("year"), F.desc("month"))


def start_region_monthly_totals(
    spark: SparkSession,
    landing_dir: str,
    region: DataFrame,
    changelog_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    raw = file_stream(spark, landing_dir, PRECIPITATION_OBS, file_glob, max_files_per_trigger)
    return _start_update(station_monthly_totals_stream(raw, region), changelog_dir, checkpoint_dir, available_now)


def region_monthly_precipitation_table(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """The current regional monthly average from the totals changelog."""
    return region_average(latest_per_key(spark.read.parquet(changelog_dir), MONTHLY_KEYS))


def stream_region_monthly_precipitation(
    spark: SparkSession,
    landing_dir: str,
    region: DataFrame,
    changelog_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
) -> DataFrame:
    """Processes every file now in the landing folder and returns the current regional average."""
    run_available(
        start_region_monthly_totals(spark, landing_dir, region, changelog_dir, checkpoint_dir, file_glob)
    )
    return region_monthly_precipitation_table(spark, changelog_dir)
