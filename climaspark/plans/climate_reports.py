"""Climate reports over temperature and precipitation readings.

Every report takes *dated readings*: ``station_id, obs_date DATE, <measure>`` rows whose
date is already validated (see :func:`dated_readings`). A report counts a reading when
its measure is not null and its date lies in the report's period; exact repeats and
unknown stations count like any other row, and quality flags are never used.

Sorted reports return a globally sorted DataFrame with a total order (ties broken by the
grouping keys), so a written file is identical on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climaspark.functions.calendar import in_period, period_bounds
from climaspark.functions.exact import exact_mean, exact_sum, exact_total, mean_from, mean_of_totals, sum_of_totals
from climaspark.functions.validity import raw_date_in_range, valid_date
from climaspark.operators.aggregates import (
    group_approx_count_distinct,
    group_count,
    group_count_distinct,
    group_extremes,
    group_max,
    group_mean,
    group_min,
)
from climaspark.operators.filters import filter_band, filter_threshold
from climaspark.operators.joins import (
    align_station_days,
    join_station_days,
    join_stations,
    restrict_to_stations,
)
from climaspark.operators.ordering import sort_spec

# Default report periods and thresholds of the five climate questions.
EXTREMES_YEARS = (1950, 2014)
MEAN_YEARS = (1960, 2014)
REGION_YEARS = (1993, 2016)
WARM_THRESHOLD = 10.0
TEMPERATURE_BAND = (25.0, 30.0)
PRECIPITATION_BAND = (100.0, 200.0)


def dated_readings(
    raw: DataFrame,
    value: str,
    years: tuple[int, int] | None = None,
    require_value: bool = True,
    require_station: bool = False,
) -> DataFrame:
    """``station_id, obs_date DATE, <value>`` for raw rows with a valid date.

    With ``years`` the raw text is first range-filtered (pushed into the scan), then the
    exact date check and the period apply. ``require_value`` drops null measures and
    ``require_station`` drops rows without a station number.
    """
    if years is not None:
        first, last = period_bounds(years)
        raw = raw.where(raw_date_in_range("obs_date", first.isoformat(), last.isoformat()))
    if require_value:
        raw = raw.where(F.col(value).isNotNull())
    if require_station:
        raw = raw.where(F.col("station_id").isNotNull())
    dated = raw.select("station_id", valid_date("obs_date").alias("obs_date"), value)
    return dated.where(in_period("obs_date", years))


def distinct_readings(t: DataFrame) -> DataFrame:
    """``station_id, obs_date, temperature, n_times``: equal readings of a day as one row.

    Every temperature report can be made from it; those that count or average readings take
    ``times="n_times"``. It grows with stations, days and distinct values, not with readings.
    Equal numbers are one value, so -0.0 becomes 0.0.
    """
    return group_count(t, ["station_id", "obs_date", "temperature"], "n_times")


def _calendar(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("obs_date"), "month": F.month("obs_date")})


def _counted(t: DataFrame, value: str, years: tuple[int, int] | None) -> DataFrame:
    return t.where(F.col(value).isNotNull() & in_period("obs_date", years))


# --- Question 1: yearly extremes ------------------------------------------------------


def yearly_extremes(t: DataFrame, years: tuple[int, int] | None = EXTREMES_YEARS) -> DataFrame:
    """Lowest and highest temperature of each year, sorted by the highest.

    ``year, min_temperature, max_temperature``; by ``max_temperature`` descending, then year.
    """
    counted = _calendar(_counted(t, "temperature", years))
    out = group_extremes(counted, ["year"], "temperature")
    return out.orderBy(*sort_spec(["max_temperature"], True, ["year"]))


def yearly_extremes_stacked(t: DataFrame, years: tuple[int, int] | None = EXTREMES_YEARS) -> DataFrame:
    """The yearly extremes as two labelled rows a year: ``year, kind ('min'|'max'), temperature``.

    Sorted by temperature descending, then year, then kind.
    """
    counted = _calendar(_counted(t, "temperature", years))
    wide = counted.groupBy("year").agg(
        F.min("temperature").alias("min"), F.max("temperature").alias("max")
    )
    tall = wide.unpivot("year", ["min", "max"], "kind", "temperature")
    return tall.orderBy(*sort_spec(["temperature"], True, ["year", "kind"]))


def station_yearly_max(t: DataFrame, years: tuple[int, int] | None = EXTREMES_YEARS) -> DataFrame:
    """``year, station_id, max_temperature``; by the maximum descending, then year, station."""
    counted = _calendar(_counted(t, "temperature", years))
    out = group_max(counted, ["year", "station_id"], "temperature", "max_temperature")
    return out.orderBy(*sort_spec(["max_temperature"], True, ["year", "station_id"]))


def station_yearly_min(t: DataFrame, years: tuple[int, int] | None = EXTREMES_YEARS) -> DataFrame:
    """``year, station_id, min_temperature``; by the minimum *descending*, then year, station."""
    counted = _calendar(_counted(t, "temperature", years))
    out = group_min(counted, ["year", "station_id"], "temperature", "min_temperature")
    return out.orderBy(*sort_spec(["min_temperature"], True, ["year", "station_id"]))


def station_yearly_extremes(t: DataFrame, years: tuple[int, int] | None = EXTREMES_YEARS) -> DataFrame:
    """``year, station_id, min_temperature, max_temperature`` from one aggregation; no order."""
    counted = _calendar(_counted(t, "temperature", years))
    return group_extremes(counted, ["year", "station_id"], "temperature")


# --- Question 2: warm readings per month ------------------------------------------------


def _warm(t: DataFrame, threshold: float, inclusive: bool, years: tuple[int, int] | None) -> DataFrame:
    return _calendar(filter_threshold(_counted(t, "temperature", years), "temperature", threshold, inclusive))


def monthly_count_above(
    t: DataFrame,
    threshold: float = WARM_THRESHOLD,
    inclusive: bool = False,
    years: tuple[int, int] | None = EXTREMES_YEARS,
    times: str | None = None,
) -> DataFrame:
    """Readings above a threshold per month: ``year, month, n_readings``, by count descending."""
    out = group_count(_warm(t, threshold, inclusive, years), ["year", "month"], "n_readings", times)
    return out.orderBy(*sort_spec(["n_readings"], True, ["year", "month"]))


def monthly_distinct_stations(
    t: DataFrame, threshold: float = WARM_THRESHOLD, years: tuple[int, int] | None = EXTREMES_YEARS
) -> DataFrame:
    """Stations with a reading above the threshold per month: ``year, month, n_stations``."""
    out = group_count_distinct(_warm(t, threshold, False, years), ["year", "month"], "station_id", "n_stations")
    return out.orderBy(*sort_spec(["n_stations"], True, ["year", "month"]))


def monthly_distinct_values(
    t: DataFrame, threshold: float = WARM_THRESHOLD, years: tuple[int, int] | None = EXTREMES_YEARS
) -> DataFrame:
    """Distinct temperature values above the threshold per month: ``year, month, n_values``."""
    out = group_count_distinct(_warm(t, threshold, False, years), ["year", "month"], "temperature", "n_values")
    return out.orderBy(*sort_spec(["n_values"], True, ["year", "month"]))


def approx_monthly_distinct_stations(
    t: DataFrame,
    threshold: float = WARM_THRESHOLD,
    years: tuple[int, int] | None = EXTREMES_YEARS,
) -> DataFrame:
    """As :func:`monthly_distinct_stations`, estimated from one sketch a month."""
    return group_approx_count_distinct(
        _warm(t, threshold, False, years), ["year", "month"], "station_id", "n_stations"
    )


def approx_monthly_distinct_values(
    t: DataFrame,
    threshold: float = WARM_THRESHOLD,
    years: tuple[int, int] | None = EXTREMES_YEARS,
) -> DataFrame:
    """As :func:`monthly_distinct_values`, estimated from one sketch a month."""
    return group_approx_count_distinct(
        _warm(t, threshold, False, years), ["year", "month"], "temperature", "n_values"
    )


# --- Question 3: monthly means ----------------------------------------------------------


def station_monthly_mean(
    t: DataFrame, years: tuple[int, int] | None = MEAN_YEARS, times: str | None = None
) -> DataFrame:
    """Mean temperature per station and month: ``year, month, station_id, avg_temperature``.

    The mean is the exact sum over the count, so an exact repeat weighs twice. Sorted by
    the mean descending, then year, month, station.
    """
    counted = _calendar(_counted(t, "temperature", years))
    out = group_mean(counted, ["year", "month", "station_id"], "temperature", "avg_temperature", times)
    return out.orderBy(*sort_spec(["avg_temperature"], True, ["year", "month", "station_id"]))


def station_monthly_mean_above(
    t: DataFrame,
    threshold: float = WARM_THRESHOLD,
    years: tuple[int, int] | None = EXTREMES_YEARS,
    times: str | None = None,
) -> DataFrame:
    """The monthly station mean over readings above the threshold only."""
    warm = _warm(t, threshold, False, years)
    out = group_mean(warm, ["year", "month", "station_id"], "temperature", "avg_temperature", times)
    return out.orderBy(*sort_spec(["avg_temperature"], True, ["year", "month", "station_id"]))


def station_monthly_anomaly(t: DataFrame, years: tuple[int, int] | None = MEAN_YEARS) -> DataFrame:
    """How far each station-month departs from that station's normal for the calendar month.

    ``station_id, year, month, avg_temperature, normal_temperature, anomaly``: the month's
    mean, the mean of all the station's readings in that calendar month over the period
    (every reading weighs the same), and their difference. Sorted by anomaly descending,
    then station, year, month, so the warmest departures come first.

    Both means come from exact per-month sums: the normals are re-aggregated from the
    monthly sums (stations x 12 rows), so the readings are scanned and shuffled once.
    """
    counted = _calendar(_counted(t, "temperature", years))
    monthly = counted.groupBy("station_id", "year", "month").agg(
        exact_sum("temperature").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    normals = monthly.groupBy("station_id", "month").agg(sum_of_totals("_s").alias("_ns"), F.sum("_n").alias("_nn"))
    joined = monthly.join(normals, ["station_id", "month"], "inner")
    avg = mean_from("_s", "_n")
    normal = mean_from("_ns", "_nn")
    out = joined.select(
        "station_id", "year", "month", avg.alias("avg_temperature"), normal.alias("normal_temperature"),
    ).withColumn("anomaly", F.col("avg_temperature") - F.col("normal_temperature"))
    return out.orderBy(F.desc("anomaly"), "station_id", "year", "month")


def station_monthly_trend(t: DataFrame, years: tuple[int, int] | None = MEAN_YEARS) -> DataFrame:
    """How fast each station warmed or cooled over the period, per calendar month.

    ``station_id, month, n_years, trend_per_decade``: ten times the slope of the least-squares
    line through the month's yearly means, rounded to six decimals. Every year with readings
    weighs the same, however many it has; months with a mean in a single year have no trend.
    """
    counted = _calendar(_counted(t, "temperature", years))
    means = group_mean(counted, ["station_id", "month", "year"], "temperature", "_mean")
    trends = means.groupBy("station_id", "month").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.round(10 * F.regr_slope("_mean", "year"), 6).alias("trend_per_decade"),
    )
    return trends.where("n_years >= 2")


# --- Question 4: warm and wet stations and days -----------------------------------------


def daily_precipitation_totals(p: DataFrame) -> DataFrame:
    """``station_id, obs_date, total_precipitation``: exact daily sum rounded to one decimal."""
    counted = p.where(F.col("precipitation").isNotNull() & F.col("station_id").isNotNull())
    return counted.groupBy("station_id", "obs_date").agg(
        exact_total("precipitation", 1).alias("total_precipitation")
    )


def station_extremes_in_band(
    t: DataFrame,
    p: DataFrame,
    temp: tuple[float, float] = TEMPERATURE_BAND,
    precip: tuple[float, float] = PRECIPITATION_BAND,
) -> DataFrame:
    """Stations whose all-time maximum temperature and largest daily precipitation total
    both lie in inclusive bands.

    Both sides are aggregated to one row per station before the join, and the band test
    runs after aggregating. ``station_id, max_temperature, max_daily_precipitation``,
    sorted by station descending.
    """
    temps = t.where(F.col("temperature").isNotNull() & F.col("station_id").isNotNull())
    t_max = group_max(temps, ["station_id"], "temperature", "max_temperature")
    p_max = daily_precipitation_totals(p).groupBy("station_id").agg(
        F.max("total_precipitation").alias("max_daily_precipitation")
    )
    both = t_max.join(p_max, "station_id", "inner")
    banded = filter_band(both, "max_temperature", *temp, inclusive=True)
    banded = filter_band(banded, "max_daily_precipitation", *precip, inclusive=True)
    return banded.orderBy(F.desc("station_id"))


def warm_day_precipitation(
    t: DataFrame, p: DataFrame, temp: tuple[float, float] = TEMPERATURE_BAND
) -> DataFrame:
    """Per station-day in both tables: the highest temperature strictly inside the band
    and the largest single precipitation reading of that day (any amount).

    ``p`` must keep readings with a null amount (see ``require_value=False``): such a day
    still pairs, with a null maximum. ``station_id, obs_date, max_temperature,
    max_precipitation``; no order.
    """
    warm = filter_band(t.where(F.col("station_id").isNotNull()), "temperature", *temp)
    t_day = group_max(warm, ["station_id", "obs_date"], "temperature", "max_temperature")
    p_day = group_max(
        p.where(F.col("station_id").isNotNull()), ["station_id", "obs_date"], "precipitation", "max_precipitation"
    )
    return join_station_days(t_day, p_day).select(
        "station_id", "obs_date", "max_temperature", "max_precipitation"
    )


def warm_or_wet_days(
    t: DataFrame,
    p: DataFrame,
    temp: tuple[float, float] = TEMPERATURE_BAND,
    precip: tuple[float, float] = PRECIPITATION_BAND,
) -> DataFrame:
    """Station-days with a temperature or a single precipitation reading strictly inside
    its band, with each side's in-band maximum (null when that side has none).

    ``station_id, obs_date, max_temperature, max_precipitation``; no order.
    """
    warm = filter_band(t.where(F.col("station_id").isNotNull()), "temperature", *temp)
    wet = filter_band(p.where(F.col("station_id").isNotNull()), "precipitation", *precip)
    t_day = group_max(warm, ["station_id", "obs_date"], "temperature", "max_temperature")
    p_day = group_max(wet, ["station_id", "obs_date"], "precipitation", "max_precipitation")
    return align_station_days(t_day, p_day).select(
        "station_id", "obs_date", "max_temperature", "max_precipitation"
    )


# --- Question 5: regional precipitation -------------------------------------------------


def region_monthly_precipitation(
    p: DataFrame, region: DataFrame, years: tuple[int, int] | None = REGION_YEARS
) -> DataFrame:
    """Monthly precipitation of a region: each station's monthly total, averaged over the
    region's stations that reported that month.

    The readings are semi-joined to the region's distinct station ids first (a broadcast
    of a bounded list), so only regional readings are shuffled. Stations without readings
    in a month are not zeros. ``year, month, avg_monthly_precipitation``, sorted by year
    and month descending.
    """
    counted = _calendar(_counted(restrict_to_stations(p, region), "precipitation", years))
    totals = counted.groupBy("station_id", "year", "month").agg(exact_sum("precipitation").alias("total"))
    out = totals.groupBy("year", "month").agg(mean_of_totals("total").alias("avg_monthly_precipitation"))
    return out.orderBy(F.desc("year"), F.desc("month"))


def region_station_monthly_mean(
    p: DataFrame, region: DataFrame, years: tuple[int, int] | None = None
) -> DataFrame:
    """Mean precipitation reading per region station and month:
    ``station_id, year, month, avg_precipitation``; no order."""
    counted = _calendar(_counted(restrict_to_stations(p, region), "precipitation", years))
    return group_mean(counted, ["station_id", "year", "month"], "precipitation", "avg_precipitation")


def region_readings(p_raw: DataFrame, region: DataFrame) -> DataFrame:
    """The raw readings of a region's stations, unchanged; a station listed twice does not
    repeat its readings."""
    return restrict_to_stations(p_raw.where(F.col("station_id").isNotNull()), region)


# --- Daily and monthly summaries --------------------------------------------------------


def station_daily_summary(t: DataFrame) -> DataFrame:
    """Per station-day: ``n_readings, min_temperature, max_temperature, avg_temperature``."""
    counted = t.where(F.col("temperature").isNotNull())
    return counted.groupBy("station_id", "obs_date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        exact_mean("temperature").alias("avg_temperature"),
    )


def station_daily_precipitation(p: DataFrame) -> DataFrame:
    """Per station-day: ``n_readings, total_precipitation`` (rounded to 0.1), ``max_precipitation``."""
    counted = p.where(F.col("precipitation").isNotNull() & F.col("station_id").isNotNull())
    return counted.groupBy("station_id", "obs_date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        exact_total("precipitation", 1).alias("total_precipitation"),
        F.max("precipitation").alias("max_precipitation"),
    )


def station_monthly_precipitation(p: DataFrame) -> DataFrame:
    """Per station and month: ``n_readings, total_precipitation`` (rounded to 0.1)."""
    counted = _calendar(p.where(F.col("precipitation").isNotNull() & F.col("station_id").isNotNull()))
    return counted.groupBy("station_id", "year", "month").agg(
        F.count(F.lit(1)).alias("n_readings"),
        exact_total("precipitation", 1).alias("total_precipitation"),
    )


def station_day_alignment(t: DataFrame, p: DataFrame) -> DataFrame:
    """Temperature extremes and precipitation total side by side for every station-day in
    either table: ``station_id, obs_date, min_temperature, max_temperature, total_precipitation``."""
    t_day = group_extremes(t.where(F.col("temperature").isNotNull()), ["station_id", "obs_date"], "temperature")
    p_day = daily_precipitation_totals(p)
    return align_station_days(t_day, p_day).select(
        "station_id", "obs_date", "min_temperature", "max_temperature", "total_precipitation"
    )


def readings_with_station(t_raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings with a valid date enriched with their station's name and coordinates.

    Unknown stations drop; time and temperature stay as delivered. The registry is
    broadcast after a size check, so the readings are never shuffled.
    """
    dated = t_raw.select(
        "station_id", valid_date("obs_date").alias("obs_date"), "obs_time", "temperature"
    ).where(F.col("obs_date").isNotNull())
    joined = join_stations(dated, stations)
    return joined.select(
        "station_id", "station_name", "latitude", "longitude", "obs_date", "obs_time", "temperature"
    )


def station_dry_spells(p: DataFrame) -> DataFrame:
    """The longest dry spell of each station: ``station_id, first_date, last_date, n_days``.

    A day is dry if it has precipitation readings and none is above zero. A spell is a run of
    dry days on consecutive dates, so a day without readings ends it; of equally long spells
    the earliest counts. Readings are reduced to station-days before anything is ordered.
    """
    days = group_max(p, ["station_id", "obs_date"], "precipitation", "_most")
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("obs_date"))
    # Consecutive dates lie equally far from their place in the station's list of dry days.
    dry = days.where("_most <= 0").withColumn("_start", F.date_sub("obs_date", place))
    spells = dry.groupBy("station_id", "_start").agg(
        F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"), F.count(F.lit(1)).alias("n_days")
    )
    longest_first = F.struct("n_days", -F.unix_date("first_date"))
    longest = F.max_by(F.struct("first_date", "last_date", "n_days"), longest_first)
    return spells.groupBy("station_id").agg(longest.alias("_s")).select("station_id", "_s.*")
