"""Streaming typed ingest of readings and of raw late lines.

Both are stateless: every micro-batch is typed by the same column expressions as the
batch ingest and appended through Spark's file sink, whose commit log makes each batch
visible exactly once. A restart replays nothing already committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaspark.sources.late_lines import accepted_lines, classify_lines, rejected_lines
from climaspark.sources.readings import parse_temperature
from climaspark.sources.tables import READING_LINES, TEMPERATURE_OBS
from climaspark.streaming.sources import file_stream, run_available


def start_temperature_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Starts appending typed temperature rows (as :func:`parse_temperature`) to a Parquet table."""
    raw = file_stream(spark, landing_dir, TEMPERATURE_OBS, file_glob, max_files_per_trigger)
    writer = (
        parse_temperature(raw)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_dir)


def stream_temperature_ingest(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, file_glob: str = "*.parquet"
) -> DataFrame:
    """Ingests every file now in the landing folder and returns the typed table."""
    run_available(start_temperature_ingest(spark, landing_dir, table_dir, checkpoint_dir, file_glob))
    return spark.read.schema(_typed_schema(spark)).parquet(table_dir)


def _typed_schema(spark: SparkSession):
    return parse_temperature(spark.createDataFrame([], TEMPERATURE_OBS)).schema


def start_reading_lines_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Starts classifying late lines and appending them, split by ``status``, to one table.

    The ``status=accepted`` partition is the readings table; ``status=rejected`` is the
    quarantine with each line's reason. One pass and one commit log cover both.
    """
    lines = file_stream(spark, landing_dir, READING_LINES, file_glob, max_files_per_trigger)
    writer = (
        classify_lines(lines)
        .writeStream.format("parquet")
        .partitionBy("status")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_dir)


def _classified(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = classify_lines(spark.createDataFrame([], READING_LINES)).schema
    return spark.read.schema(schema).parquet(table_dir)


def stream_reading_lines_ingest(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, file_glob: str = "*.parquet"
) -> DataFrame:
    """Ingests every late-line file now in the landing folder; returns the accepted readings."""
    run_available(start_reading_lines_ingest(spark, landing_dir, table_dir, checkpoint_dir, file_glob))
    return accepted_lines(_classified(spark, table_dir).where(F.col("status") == "accepted"))


def quarantined_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rejected lines of a late-line ingest table: ``line_id, file_name, reason``."""
    return rejected_lines(_classified(spark, table_dir).where(F.col("status") == "rejected"))
