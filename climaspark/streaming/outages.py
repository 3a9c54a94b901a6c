"""Alarms for stations that have fallen silent, while readings arrive.

A station is silent if more than 30 days lie between two successive days with readings, or between
its latest one and the present, which is the latest day of any station. What a station delivered is
kept as runs: first and last day of a stretch without a silence. Each micro-batch merges its days
into the runs of the batch before and writes them anew. Their number depends on silences, not on
readings, so batches stay equally fast, and late readings of any age can shorten, split or remove a
silence. Merging is idempotent: a batch that is replayed after a stop writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climaspark.functions.validity import valid_date
from climaspark.sources.tables import TEMPERATURE_OBS
from climaspark.streaming.sources import file_stream, run_available

SILENT_AFTER_DAYS = 30
RUNS = "station_id bigint, start date, stop date"
ALARMS = "station_id bigint, last_date date, status string, back_date date, batch bigint"


def merged_runs(spans: DataFrame, silent_after: int = SILENT_AFTER_DAYS) -> DataFrame:
    """Spans of days (``station_id, start, stop``), joined where no silence parts them."""
    order = Window.partitionBy("station_id").orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parted = spans.withColumn("parted", F.coalesce(F.datediff("start", reached) > silent_after, F.lit(False)).cast("int"))
    numbered = parted.withColumn("run", F.sum("parted").over(order))
    return numbered.groupBy("station_id", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("run")


def silences(runs: DataFrame, silent_after: int = SILENT_AFTER_DAYS) -> DataFrame:
    """``station_id, last_date, back_date, n_days``; ``back_date`` is null while the silence lasts."""
    present = F.lit(runs.agg(F.max("stop")).first()[0]).cast("date")
    back = F.lead("start").over(Window.partitionBy("station_id").orderBy("start"))
    gaps = runs.select("station_id", F.col("stop").alias("last_date"), back.alias("back_date"))
    n_days = F.datediff(F.coalesce("back_date", present), "last_date").cast("bigint")
    return gaps.withColumn("n_days", n_days).where(F.col("n_days") > silent_after)


def changed_silences(before: DataFrame, now: DataFrame) -> DataFrame:
    """``station_id, last_date, status, back_date``: silences that are new (``reported``), ended or
    shortened (``corrected``), or gone as late readings filled them (``withdrawn``)."""
    old = before.select("station_id", "last_date", F.struct("back_date").alias("old"))
    both = old.join(now.select("station_id", "last_date", F.struct("back_date").alias("new")), ["station_id", "last_date"], "full")
    status = F.when(F.col("old").isNull(), "reported").when(F.col("new").isNull(), "withdrawn").otherwise("corrected")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("station_id", "last_date", status.alias("status"), "new.back_date")


def start_live_outages(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
    file_glob: str = "*.parquet", max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Starts writing ``runs`` and ``alarms`` to ``output_dir``, a folder for each micro-batch."""

    def update(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        day = valid_date("obs_date")
        days = batch.where("temperature is not null").select("station_id", day.alias("start"), day.alias("stop"))
        before = session.createDataFrame([], RUNS)
        if number:
            before = session.read.schema(RUNS).parquet(f"{output_dir}/runs/batch={number - 1}")
        merged = merged_runs(before.unionByName(days.where("start is not null").distinct()))
        merged.write.mode("append").parquet(f"{output_dir}/runs/batch={number}")
        now = merged_runs(session.read.schema(RUNS).parquet(f"{output_dir}/runs/batch={number}"))
        changed_silences(silences(merged_runs(before)), silences(now)).write.mode("append").parquet(f"{output_dir}/alarms/batch={number}")

    raw = file_stream(spark, landing_dir, TEMPERATURE_OBS, file_glob, max_files_per_trigger)
    writer = raw.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def outage_alarms(spark: SparkSession, output_dir: str) -> DataFrame:
    """All alarms so far, with the number of the ``batch`` that gave each."""
    return spark.read.schema(ALARMS).parquet(f"{output_dir}/alarms").distinct()


def current_silences(spark: SparkSession, output_dir: str) -> DataFrame:
    """The silences by the readings that have arrived so far."""
    runs = spark.read.schema(f"{RUNS}, batch bigint").parquet(f"{output_dir}/runs")
    # Batches without readings have no rows, but neither had those before them.
    newest = runs.agg(F.max("batch")).first()[0]
    return silences(merged_runs(runs.where(F.col("batch") == F.lit(newest)).drop("batch")))


def live_station_outages(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, file_glob: str = "*.parquet"
) -> DataFrame:
    """Processes every file now in the landing folder and returns the current silences."""
    run_available(start_live_outages(spark, landing_dir, output_dir, checkpoint_dir, file_glob))
    return current_silences(spark, output_dir)
