"""Forecast targets: the places, dates and times a forecast is asked for."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaspark.functions.validity import second_of_day

# The default forecast of the model: one place, one day and eleven times of day
# (midnight, then 22:00 down to 04:00 in two-hour steps; 02:00 is not asked for).
DEFAULT_LATITUDE = 58.4274
DEFAULT_LONGITUDE = 14.826
DEFAULT_DATE = "2013-11-05"
DAY_PROFILE_TIMES = (
    "00:00:00",
    "22:00:00",
    "20:00:00",
    "18:00:00",
    "16:00:00",
    "14:00:00",
    "12:00:00",
    "10:00:00",
    "08:00:00",
    "06:00:00",
    "04:00:00",
)


def profile_times(spark: SparkSession, times: Sequence[str] = DAY_PROFILE_TIMES) -> DataFrame:
    """``time_order, target_time, target_second`` for a list of times of day, in list order."""
    rows = [(i, t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "time_order INT, target_time STRING")
    return df.withColumn("target_second", second_of_day("target_time"))


def forecast_targets(
    spark: SparkSession,
    latitude: float = DEFAULT_LATITUDE,
    longitude: float = DEFAULT_LONGITUDE,
    target_date: str | dt.date = DEFAULT_DATE,
    times: Sequence[str] = DAY_PROFILE_TIMES,
) -> DataFrame:
    """A target table for one place and day at several times of day.

    Columns ``target_id, latitude, longitude, target_date, target_time`` (text, as
    requests are delivered), one row per time in list order; ``target_id`` is the
    position in the list.
    """
    day = target_date.isoformat() if isinstance(target_date, dt.date) else str(target_date)
    return profile_times(spark, times).select(
        F.col("time_order").cast("bigint").alias("target_id"),
        F.lit(float(latitude)).alias("latitude"),
        F.lit(float(longitude)).alias("longitude"),
        F.lit(day).alias("target_date"),
        "target_time",
    )
