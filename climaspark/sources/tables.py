"""Schemas of the delivered weather tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEMPERATURE_OBS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("obs_time", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("quality", T.StringType()),
    ]
)

PRECIPITATION_OBS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("obs_time", T.StringType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("quality", T.StringType()),
    ]
)

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("measurement_height", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("readings_from", T.StringType()),
        T.StructField("readings_to", T.StringType()),
        T.StructField("elevation", T.DoubleType()),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("target_date", T.StringType()),
        T.StructField("target_time", T.StringType()),
    ]
)

READING_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "temperature_obs": TEMPERATURE_OBS,
    "precipitation_obs": PRECIPITATION_OBS,
    "station_registry": STATIONS,
    "county_station_list": STATIONS,
    "forecast_requests": FORECAST_REQUESTS,
    "reading_lines": READING_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``<tables_dir>/<name>.parquet`` with its declared schema.

    Declaring the schema skips footer inference and fixes column types, so a job fails at
    once if a delivery changes layout instead of computing on the wrong types.
    """
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def ensure_parallelism(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spreads a frame over at least ``min_partitions`` tasks (default: the cluster's cores).

    Used before CPU-heavy per-row work such as pairing readings with forecast targets. A
    delivery written as one large row group is read by a single task, which would then do
    all of that work alone. Only such under-split frames are redistributed (round-robin,
    which no hot key or run of repeated rows can skew); a frame that already has enough
    partitions, as any large input has, is returned unchanged.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) leave placement to the server.
        return df
    if current >= target:
        return df
    return df.repartition(target)
