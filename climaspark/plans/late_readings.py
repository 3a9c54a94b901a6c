"""Late temperature deliveries: parsing, quarantine, audit, append and upsert.

Late files re-deliver readings (corrections) or add new ones. They are parsed by
:mod:`climaspark.sources.late_lines`; here they are combined with the delivered table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaspark.functions.exact import exact_mean
from climaspark.functions.validity import is_valid_date, is_valid_time, valid_date, valid_time
from climaspark.operators.joins import bounded_broadcast, station_ids
from climaspark.sources.late_lines import SKIPPED, accepted_lines, classify_lines
from climaspark.sources.readings import parse_temperature

READING_KEY = ("station_id", "obs_date", "obs_time")
READING_COLUMNS = ("station_id", "obs_date", "obs_time", "temperature", "quality")


def parse_reading_lines(lines: DataFrame) -> DataFrame:
    """Accepted late readings:
    ``line_id, file_name, station_id, obs_date, obs_time, temperature, quality``."""
    return accepted_lines(classify_lines(lines))


def append_late_readings(temperature_raw: DataFrame, lines: DataFrame) -> DataFrame:
    """All temperature readings as one bag: the delivered rows typed (``source='obs'``)
    plus every accepted late line (``source='late'`` with its ``line_id``).

    Nothing is merged or removed. ``source, line_id, station_id, obs_date, obs_time,
    temperature, quality``.
    """
    delivered = parse_temperature(temperature_raw).select(
        F.lit("obs").alias("source"),
        F.lit(None).cast("bigint").alias("line_id"),
        *READING_COLUMNS,
    )
    late = parse_reading_lines(lines).select(F.lit("late").alias("source"), "line_id", *READING_COLUMNS)
    return delivered.unionByName(late)


def latest_late_readings(late: DataFrame) -> DataFrame:
    """One row per reading key: the accepted line with the greatest ``line_id``.

    ``max_by`` is an ordinary aggregate with a map-side partial step, so a key delivered
    many times is reduced before the shuffle.
    """
    latest = late.groupBy(*READING_KEY).agg(
        F.max_by(F.struct("temperature", "quality"), "line_id").alias("_v")
    )
    return latest.select(*READING_KEY, "_v.temperature", "_v.quality")


def merge_late_readings(temperature_raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Upserts late lines into the readings on (station, date, time).

    Base rows need a valid date and time. For every key delivered late the output holds
    exactly the latest accepted line; base rows of that key are removed (anti-join);
    other base keys keep all their rows, repeats included. Adaptive execution picks a
    broadcast or a shuffled anti-join from the runtime size of the late keys.
    ``station_id, obs_date, obs_time, temperature, quality``.
    """
    base = parse_temperature(temperature_raw).where(
        F.col("obs_date").isNotNull() & F.col("obs_time").isNotNull()
    ).select(*READING_COLUMNS)
    latest = latest_late_readings(parse_reading_lines(lines))
    kept = base.join(latest.select(*READING_KEY), list(READING_KEY), "left_anti")
    return kept.unionByName(latest.select(*READING_COLUMNS))


def monthly_mean_revisions(temperature_raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Which station monthly means the late lines change, and how.

    ``station_id, year, month, n_late, old_avg_temperature, new_avg_temperature`` for every
    station-month with a late reading. The new mean takes the latest late reading of each
    station, date and time in place of all delivered ones; the old mean is null where nothing
    was delivered. Delivered readings count with any time of day, and exact repeats count again.
    """
    latest = latest_late_readings(parse_reading_lines(lines))
    delivered = temperature_raw.where(F.col("temperature").isNotNull()).select(
        "station_id", valid_date("obs_date").alias("obs_date"), "obs_time", "temperature"
    )
    replaced = latest.select(*READING_KEY, F.lit(True).alias("_replaced"))
    before = delivered.where(F.col("obs_date").isNotNull()).join(replaced, list(READING_KEY), "left")
    t = F.col("temperature")
    both = before.select(
        "station_id", "obs_date", t.alias("_old"), F.when(F.col("_replaced").isNull(), t).alias("_new"), F.lit(0).alias("_late")
    ).unionByName(latest.select("station_id", "obs_date", F.lit(None).cast("double").alias("_old"), t.alias("_new"), F.lit(1).alias("_late")))
    months = both.groupBy("station_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(
        F.sum("_late").alias("n_late"),
        exact_mean("_old").alias("old_avg_temperature"),
        exact_mean("_new").alias("new_avg_temperature"),
    )
    return months.where("n_late > 0")


def sort_out_readings(temperature_raw: DataFrame, lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Delivered rows and late lines in one table, each with the ``reason`` it can't be used.

    ``reason`` is null for usable readings. Others have a bad date or time, lack a temperature,
    name a station that ``stations`` lacks, or are lines that fail parsing. ``source`` is
    ``delivered`` or ``late``. Unusable rows keep what was delivered: ``raw_date`` and
    ``raw_time``, or the ``line`` with its number and file. Headers and empty lines are left out.
    """
    delivered = temperature_raw.select(
        F.lit("delivered").alias("source"),
        F.when(~is_valid_date("obs_date"), "bad_date")
        .when(~is_valid_time("obs_time"), "bad_time")
        .when(F.col("temperature").isNull(), "no_temperature")
        .alias("reason"),
        "station_id",
        valid_date("obs_date").alias("obs_date"),
        valid_time("obs_time").alias("obs_time"),
        "temperature",
        "quality",
        F.col("obs_date").alias("raw_date"),
        F.col("obs_time").alias("raw_time"),
    )
    late = classify_lines(lines, carried=["line"]).where(F.col("status") != SKIPPED).drop("status")
    both = delivered.unionByName(late.withColumn("source", F.lit("late")), allowMissingColumns=True)
    known = bounded_broadcast(station_ids(stations).withColumn("_known", F.lit(True)))
    unknown = F.when(F.col("_known").isNull(), "unknown_station")
    return both.join(known, "station_id", "left").withColumn("reason", F.coalesce("reason", unknown)).drop("_known")


def stored_readings(sorted_out: DataFrame) -> DataFrame:
    """The clean readings among those of :func:`sort_out_readings`, no two of them equal.

    A station, date and time with late readings holds just the latest of them; any other holds
    its delivered readings, exact repeats once.
    ``station_id, obs_date, obs_time, temperature, quality``.
    """
    usable = sorted_out.where(F.col("reason").isNull())
    latest = latest_late_readings(usable.where("source = 'late'"))
    delivered = usable.where("source = 'delivered'").select(*READING_COLUMNS).distinct()
    return delivered.join(latest, list(READING_KEY), "left_anti").unionByName(latest)
