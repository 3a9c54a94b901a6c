"""Readers for ``;``-delimited weather files as they are delivered.

The files have no quoting and, by default, no header. Three ways to read them:

* :func:`scan_delimited_text` keeps fields by position as text (no typing at all);
* :func:`scan_csv_schema` reads with a declared schema;
* :func:`scan_csv_inferred` lets Spark infer types from the text and renames by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaspark.sources.late_lines import clean_line
from climaspark.sources.tables import PRECIPITATION_OBS, STATIONS, TEMPERATURE_OBS

TEMPERATURE_FIELDS = tuple(TEMPERATURE_OBS.fieldNames())
PRECIPITATION_FIELDS = tuple(PRECIPITATION_OBS.fieldNames())
STATION_FIELDS = tuple(STATIONS.fieldNames())
LATE_FIELDS = ("station_number", "date", "time", "temperature", "quality")


def scan_delimited_text(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    sep: str = ";",
    min_partitions: int | None = None,
    folder_fields: Sequence[str] = (),
) -> DataFrame:
    """Reads lines, splits them on ``sep`` and keeps the first ``len(fields)`` fields as text.

    A missing field is null. A leading byte-order mark and trailing carriage returns are no
    part of a line. ``folder_fields`` name text columns that come first and are read from the
    names of the folders (``<name>=<value>``) that the files lie in. With ``min_partitions``
    the lines are spread over at least that many partitions before any further work.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in ("value", *folder_fields)])
    lines = spark.read.schema(schema).text(path, lineSep="\n")
    if min_partitions is not None and min_partitions > 0:
        lines = lines.repartition(min_partitions)
    parts = F.split(clean_line(F.col("value")), _literal_pattern(sep), -1)
    return lines.select(*folder_fields, *[F.get(parts, i).alias(name) for i, name in enumerate(fields)])


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def scan_csv_schema(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ";",
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Reads headerless delimited text with a declared schema.

    ``PERMISSIVE`` turns a field that does not fit its type into null; ``FAILFAST`` fails.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("mode", mode)
        .option("quote", "")
        .csv(path)
    )


def scan_csv_inferred(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    header: bool = False,
    sep: str = ";",
) -> DataFrame:
    """Reads delimited text with types inferred from the text and renames columns by position.

    Inference costs one extra pass over the input and widens a column to text as soon as
    one value does not fit; prefer :func:`scan_csv_schema` for production ingest.
    """
    df = (
        spark.read.option("sep", sep)
        .option("header", str(bool(header)).lower())
        .option("inferSchema", "true")
        .option("quote", "")
        .csv(path)
    )
    if len(df.columns) != len(names):
        raise ValueError(f"file has {len(df.columns)} columns, {len(names)} names given")
    return df.toDF(*names)


def scan_temperature_text(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Temperature file with its delivered layout; every field kept as text is typed by schema."""
    return scan_csv_schema(spark, path, TEMPERATURE_OBS, sep)


def scan_precipitation_text(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    return scan_csv_schema(spark, path, PRECIPITATION_OBS, sep)


def scan_stations(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The eight-column station file: ``station_id, station_name, ..., elevation``."""
    return scan_csv_schema(spark, path, STATIONS, sep)


def land_reading_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of late temperature files as delivered: its file and its five fields as text.

    The files lie in folders named ``file_name=<name>``. Headers, empty, malformed and repeated
    lines all stay, so nothing is lost before the lines are checked.
    """
    return scan_delimited_text(spark, path, LATE_FIELDS, folder_fields=["file_name"])
