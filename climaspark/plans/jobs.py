"""Runnable jobs: each takes a session and the folder holding the delivered tables.

Every job reads the tables it needs from ``<tables_dir>/<name>.parquet`` and returns a
lazy DataFrame (or, for jobs that write, the written result read back). Periods are
pushed into the Parquet scan as text-range filters before the exact date checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climaspark.plans import climate_reports as reports
from climaspark.plans import backtest
from climaspark.plans import batches
from climaspark.plans import data_quality as quality
from climaspark.plans import forecast
from climaspark.plans import late_readings as late
from climaspark.plans import station_climate as climate
from climaspark.plans import station_series as series
from climaspark.plans import temperature_model
from climaspark.plans.reading_history import ReadingHistory
from climaspark.sources import late_lines
from climaspark.sources.readings import (
    MalformedReadingError,
    find_malformed_reading,
    parse_precipitation,
    parse_stations,
    parse_temperature,
)
from climaspark.sources.sinks import new_output_dir, write_table
from climaspark.sources.tables import read_table, table_path
from climaspark.streaming import aggregates as stream_aggregates
from climaspark.streaming import ingest as stream_ingest
from climaspark.streaming import outages as stream_outages


def _temperature(spark: SparkSession, tables_dir: str, years=None) -> DataFrame:
    raw = read_table(spark, tables_dir, "temperature_obs")
    return reports.dated_readings(raw, "temperature", years)


def _precipitation(spark: SparkSession, tables_dir: str, years=None, require_value=True) -> DataFrame:
    raw = read_table(spark, tables_dir, "precipitation_obs")
    return reports.dated_readings(raw, "precipitation", years, require_value=require_value, require_station=True)


def _county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "county_station_list")


# --- Question 1 ---------------------------------------------------------------------------


def yearly_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest temperature of each year 1950-2014, sorted by the highest."""
    years = reports.EXTREMES_YEARS
    return reports.yearly_extremes(_temperature(spark, tables_dir, years), years)


def yearly_extremes_stacked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly extremes 1950-2014 as two labelled rows per year ('min' and 'max')."""
    years = reports.EXTREMES_YEARS
    return reports.yearly_extremes_stacked(_temperature(spark, tables_dir, years), years)


def station_yearly_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest temperature of each station in each year 1950-2014, sorted by it."""
    years = reports.EXTREMES_YEARS
    return reports.station_yearly_max(_temperature(spark, tables_dir, years), years)


def station_yearly_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest temperature of each station in each year 1950-2014, sorted by it, descending."""
    years = reports.EXTREMES_YEARS
    return reports.station_yearly_min(_temperature(spark, tables_dir, years), years)


def station_yearly_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest temperature of each station in each year 1950-2014, in one row."""
    years = reports.EXTREMES_YEARS
    return reports.station_yearly_extremes(_temperature(spark, tables_dir, years), years)


# --- Question 2 ---------------------------------------------------------------------------


def monthly_count_above(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings warmer than 10 degrees per month 1950-2014, by count."""
    years = reports.EXTREMES_YEARS
    return reports.monthly_count_above(_temperature(spark, tables_dir, years), years=years)


def monthly_count_above_inclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of at least 10 degrees per month 1950-2014, by count."""
    years = reports.EXTREMES_YEARS
    return reports.monthly_count_above(_temperature(spark, tables_dir, years), inclusive=True, years=years)


def monthly_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with a reading above 10 degrees per month 1950-2014."""
    years = reports.EXTREMES_YEARS
    return reports.monthly_distinct_stations(_temperature(spark, tables_dir, years), years=years)


def monthly_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct temperature values above 10 degrees per month 1950-2014."""
    years = reports.EXTREMES_YEARS
    return reports.monthly_distinct_values(_temperature(spark, tables_dir, years), years=years)


def approx_monthly_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations above 10 degrees per month, by sketch, never more than 10% off."""
    years = reports.EXTREMES_YEARS
    return reports.approx_monthly_distinct_stations(_temperature(spark, tables_dir, years), years=years)


def approx_monthly_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct warm values per month, by sketch, never more than 10% off."""
    years = reports.EXTREMES_YEARS
    return reports.approx_monthly_distinct_values(_temperature(spark, tables_dir, years), years=years)


# --- Question 3 ---------------------------------------------------------------------------


def station_monthly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature of each station and month 1960-2014, sorted by the mean."""
    years = reports.MEAN_YEARS
    return reports.station_monthly_mean(_temperature(spark, tables_dir, years), years)


def station_monthly_mean_above(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the readings above 10 degrees per station and month 1950-2014."""
    years = reports.EXTREMES_YEARS
    return reports.station_monthly_mean_above(_temperature(spark, tables_dir, years), years=years)


def station_monthly_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station-month 1960-2014 against the station's normal for that calendar month."""
    years = reports.MEAN_YEARS
    return reports.station_monthly_anomaly(_temperature(spark, tables_dir, years), years)


def station_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each station warmed or cooled 1960-2014, per calendar month, in degrees a decade."""
    years = reports.MEAN_YEARS
    return reports.station_monthly_trend(_temperature(spark, tables_dir, years), years)


# --- Question 4 ---------------------------------------------------------------------------


def station_extremes_in_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose top temperature is in 25-30 and top daily precipitation in 100-200."""
    return reports.station_extremes_in_band(
        _temperature(spark, tables_dir), _precipitation(spark, tables_dir)
    )


def warm_day_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days with a temperature in (25, 30), with that day's largest precipitation reading."""
    return reports.warm_day_precipitation(
        _temperature(spark, tables_dir), _precipitation(spark, tables_dir, require_value=False)
    )


def warm_or_wet_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days with an in-band temperature or precipitation reading, both maxima side by side."""
    return reports.warm_or_wet_days(_temperature(spark, tables_dir), _precipitation(spark, tables_dir))


# --- Question 5 ---------------------------------------------------------------------------


def region_monthly_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County monthly precipitation 1993-2016: station monthly totals averaged."""
    years = reports.REGION_YEARS
    return reports.region_monthly_precipitation(
        _precipitation(spark, tables_dir, years), _county(spark, tables_dir), years
    )


def region_station_monthly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean precipitation reading of each county station per month, all years."""
    return reports.region_station_monthly_mean(_precipitation(spark, tables_dir), _county(spark, tables_dir))


def region_precipitation_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw precipitation readings of the county's stations."""
    raw = read_table(spark, tables_dir, "precipitation_obs")
    return reports.region_readings(raw, _county(spark, tables_dir))


# --- Summaries ----------------------------------------------------------------------------


def station_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station-day: readings, lowest, highest and mean temperature."""
    return reports.station_daily_summary(_temperature(spark, tables_dir))


def station_daily_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station-day: readings, total and largest precipitation."""
    return reports.station_daily_precipitation(_precipitation(spark, tables_dir))


def station_monthly_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station-month: readings and total precipitation."""
    return reports.station_monthly_precipitation(_precipitation(spark, tables_dir))


def station_dry_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest run of consecutive days without precipitation at each station."""
    return reports.station_dry_spells(_precipitation(spark, tables_dir))


def station_day_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature extremes and precipitation total for every station-day in either table."""
    return reports.station_day_alignment(_temperature(spark, tables_dir), _precipitation(spark, tables_dir))


def readings_with_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature readings with their registry station's name and coordinates."""
    return reports.readings_with_station(
        read_table(spark, tables_dir, "temperature_obs"), read_table(spark, tables_dir, "station_registry")
    )


# --- Typed ingest -------------------------------------------------------------------------


def ingest_temperature_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types every temperature row (malformed dates and times become null) and writes it."""
    typed = parse_temperature(read_table(spark, tables_dir, "temperature_obs"))
    return write_table(typed, new_output_dir(spark, "temperature_readings"))


def failfast_temperature_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict ingest: fails, writing nothing, at any malformed date, time or missing temperature.

    The check reads only the three checked columns and stops at the first bad row; the
    write plan carries the same check, so rows changed in between still fail the job.
    """
    raw = read_table(spark, tables_dir, "temperature_obs")
    bad = find_malformed_reading(raw, "temperature")
    if bad is not None:
        raise MalformedReadingError(
            f"malformed temperature reading: station {bad['station_id']}, "
            f"date {bad['obs_date']!r}, time {bad['obs_time']!r}, value {bad['temperature']!r}"
        )
    typed = parse_temperature(raw, mode="FAILFAST")
    return write_table(typed, new_output_dir(spark, "temperature_readings_strict"))


def ingest_precipitation_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops header lines, types every precipitation row and writes it."""
    typed = parse_precipitation(read_table(spark, tables_dir, "precipitation_obs"))
    return write_table(typed, new_output_dir(spark, "precipitation_readings"))


def load_station_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types the registry's service periods, checks unique station ids and writes it."""
    registry = read_table(spark, tables_dir, "station_registry")
    quality.check_unique_stations(registry)
    return write_table(parse_stations(registry), new_output_dir(spark, "station_registry"))


# --- Data quality -------------------------------------------------------------------------


def dedupe_temperature_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the temperature readings with exact repeated rows removed."""
    deduped = quality.dedupe_readings(read_table(spark, tables_dir, "temperature_obs"))
    return write_table(deduped, new_output_dir(spark, "temperature_readings_deduplicated"))


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station, date and time keys carrying two or more different temperatures."""
    return quality.conflicting_readings(read_table(spark, tables_dir, "temperature_obs"))


def suspect_temperature_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperatures over five standard deviations from the mean of their calendar month."""
    return quality.suspect_temperature_readings(read_table(spark, tables_dir, "temperature_obs"))


def reading_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad dates, bad times, missing values and repeated rows per table and station."""
    return quality.reading_validation_summary(
        read_table(spark, tables_dir, "temperature_obs"), read_table(spark, tables_dir, "precipitation_obs")
    )


def unknown_station_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of stations missing from the registry, per table and station."""
    return quality.unknown_station_readings(
        read_table(spark, tables_dir, "temperature_obs"),
        read_table(spark, tables_dir, "precipitation_obs"),
        read_table(spark, tables_dir, "station_registry"),
    )


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registry station's reading span against its declared service period."""
    return quality.station_coverage(
        read_table(spark, tables_dir, "station_registry"), read_table(spark, tables_dir, "temperature_obs")
    )


def county_list_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County-list stations listed twice, missing from the registry, or differing from it."""
    return quality.county_list_anomalies(_county(spark, tables_dir), read_table(spark, tables_dir, "station_registry"))


# --- Late deliveries ----------------------------------------------------------------------


def _classified_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifies the late lines once and writes them split by status (one pass).

    Accepted readings and the quarantine are then partitions of one written table.
    """
    classified = late_lines.classify_lines(read_table(spark, tables_dir, "reading_lines"))
    return write_table(classified, new_output_dir(spark, "late_lines"), partition_by=["status"])


def parse_reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted late readings, from a written table that also holds the quarantine."""
    return late_lines.accepted_lines(_classified_lines(spark, tables_dir))


def rejected_reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late lines that fail parsing, with the first failing check."""
    return late_lines.rejected_lines(late_lines.classify_lines(read_table(spark, tables_dir, "reading_lines")))


def late_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per late file: lines skipped, accepted and rejected."""
    return late_lines.lines_by_file(late_lines.classify_lines(read_table(spark, tables_dir, "reading_lines")))


def append_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All temperature readings as one bag: delivered rows typed plus accepted late lines."""
    return late.append_late_readings(
        read_table(spark, tables_dir, "temperature_obs"), read_table(spark, tables_dir, "reading_lines")
    )


def merge_late_temperature_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts the late lines into the readings and writes the merged table."""
    merged = late.merge_late_readings(
        read_table(spark, tables_dir, "temperature_obs"), read_table(spark, tables_dir, "reading_lines")
    )
    return write_table(merged, new_output_dir(spark, "temperature_readings_merged"))


def monthly_mean_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station monthly means before and after the late lines that change them."""
    return late.monthly_mean_revisions(
        read_table(spark, tables_dir, "temperature_obs"), read_table(spark, tables_dir, "reading_lines")
    )


def refresh_reading_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one clean table of all usable readings, late ones merged in, and returns it.

    Unusable rows and lines are written beside it, in ``set_aside``, each with its reason.
    """
    sorted_out = late.sort_out_readings(
        read_table(spark, tables_dir, "temperature_obs"),
        read_table(spark, tables_dir, "reading_lines"),
        read_table(spark, tables_dir, "station_registry"),
    )
    store = new_output_dir(spark, "reading_store")
    write_table(sorted_out.where("reason is not null"), f"{store}/set_aside")
    return write_table(late.stored_readings(sorted_out), f"{store}/readings")


def reading_store_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading that the store ever held, and in which versions; each late file adds one."""
    stations = read_table(spark, tables_dir, "station_registry")
    store = ReadingHistory.create(
        new_output_dir(spark, "reading_history"), read_table(spark, tables_dir, "temperature_obs"), stations
    )
    store.add_files(read_table(spark, tables_dir, "reading_lines"), stations)
    store.compact()
    return store.history()


# --- Kernel forecast ----------------------------------------------------------------------


def _history(spark: SparkSession, tables_dir: str, before=None) -> DataFrame:
    return forecast.forecast_history(
        read_table(spark, tables_dir, "temperature_obs"), read_table(spark, tables_dir, "station_registry"), before
    )


def _requests_and_history(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The forecast requests and the history they can use, cut off at the latest request date."""
    requests = read_table(spark, tables_dir, "forecast_requests")
    return requests, _history(spark, tables_dir, before=forecast.latest_target_day(requests))


def station_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and distance weight from every registry station to the forecast point."""
    return forecast.station_distance(read_table(spark, tables_dir, "station_registry"))


def date_kernel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal gap and weight to the forecast date for every earlier reading."""
    return forecast.date_kernel(read_table(spark, tables_dir, "temperature_obs"))


def time_kernel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-of-day gap and weight to midnight for every reading with a valid time."""
    return forecast.time_kernel(read_table(spark, tables_dir, "temperature_obs"))


def kernel_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request paired with each of its history readings, with the kernel weights."""
    requests, history = _requests_and_history(spark, tables_dir)
    return forecast.kernel_weights(history, requests)


def forecast_kernel_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature forecast per request from the summed kernels."""
    requests, history = _requests_and_history(spark, tables_dir)
    return forecast.forecast_kernel_sum(history, requests)


def forecast_kernel_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature forecast per request from the multiplied kernels."""
    requests, history = _requests_and_history(spark, tables_dir)
    return forecast.forecast_kernel_product(history, requests)


def forecast_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both forecasts at eleven times of day for each request's place and date."""
    requests, history = _requests_and_history(spark, tables_dir)
    return forecast.forecast_day_profile(history, requests)


def forecast_station_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both forecasts at every registry station's own location for the forecast date."""
    day = forecast.DEFAULT_DATE
    return forecast.forecast_station_map(
        _history(spark, tables_dir, before=day), read_table(spark, tables_dir, "station_registry"), day
    )


def nearest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five registry stations nearest to each request's place."""
    return forecast.nearest_stations(
        read_table(spark, tables_dir, "forecast_requests"), read_table(spark, tables_dir, "station_registry")
    )


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of both forecasts on the requests' days, for 27 choices of bandwidths."""
    names = ("temperature_obs", "station_registry", "forecast_requests")
    return backtest.forecast_backtest(*(read_table(spark, tables_dir, name) for name in names))


# --- The course of each station -----------------------------------------------------------


def temperature_at_rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest temperature before each reading with precipitation, to tell snow from rain."""
    names = ("temperature_obs", "precipitation_obs")
    return series.temperature_at_rain(*(read_table(spark, tables_dir, name) for name in names))


def station_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each station in service delivered nothing."""
    names = ("station_registry", "temperature_obs", "precipitation_obs")
    return series.station_outages(*(read_table(spark, tables_dir, name) for name in names))


def usual_daily_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual range of temperatures of each station on each day of the year, 1960-2014."""
    return series.usual_daily_temperature(_temperature(spark, tables_dir, reports.MEAN_YEARS))


def copied_station_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which two stations delivered largely the same readings."""
    return series.copied_station_series(read_table(spark, tables_dir, "temperature_obs"))


# --- Climate between stations -------------------------------------------------------------


def station_mean_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest lasting shift of each station against its neighbours, such as after a move."""
    return climate.station_mean_shifts(_temperature(spark, tables_dir), read_table(spark, tables_dir, "station_registry"))


def rain_return_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily precipitation that each station reaches once in 10, 50 and 100 years."""
    return climate.rain_return_levels(_precipitation(spark, tables_dir))


def storm_footprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storms as connected areas of heavy rain, with their dates, reach and rain."""
    return climate.storm_footprints(_precipitation(spark, tables_dir), read_table(spark, tables_dir, "station_registry"))


def temperature_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map tiles of the usual temperature in each calendar month, 1960-2014."""
    readings = _temperature(spark, tables_dir, reports.MEAN_YEARS)
    return climate.temperature_map_tiles(readings, read_table(spark, tables_dir, "station_registry"))


def train_temperature_model(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """A saved temperature model, proven on the readings from the forecast date on.

    ``run_dir`` (by default a new folder) gets the model and its forecasts for the requests.
    """
    tables = (read_table(spark, tables_dir, name) for name in ("temperature_obs", "station_registry", "forecast_requests"))
    return temperature_model.train_and_prove(*tables, forecast.DEFAULT_DATE, run_dir or new_output_dir(spark, "temperature_model"))


# --- Report batches -----------------------------------------------------------------------


def _batch_inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "temperature_obs"),
        read_table(spark, tables_dir, "precipitation_obs"),
        _county(spark, tables_dir),
    )


def dataframe_report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven coded reports from one shared temperature read, each written as one file."""
    return batches.dataframe_report_batch(
        spark, *_batch_inputs(spark, tables_dir), new_output_dir(spark, "dataframe_report_batch")
    )


def classic_report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five reports in their coded readings, each written as one file."""
    return batches.classic_report_batch(
        spark, *_batch_inputs(spark, tables_dir), new_output_dir(spark, "classic_report_batch")
    )


def stated_report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five climate questions as stated, each written as one file."""
    return batches.stated_report_batch(
        spark, *_batch_inputs(spark, tables_dir), new_output_dir(spark, "stated_report_batch")
    )


def export_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly extremes as one ``year;min;max`` text file, returned line by line."""
    return batches.export_report_text(
        spark, read_table(spark, tables_dir, "temperature_obs"), new_output_dir(spark, "yearly_extremes_text")
    )


# --- Streaming ----------------------------------------------------------------------------
# Each stream picks up the files of its own table: one file, or a folder of part files that
# grows. Its output and its progress lie in ``run_dir``; a job started again on the same
# folder takes in only what has arrived since. Without one, a run starts a new stream in a
# fresh folder of the shared checkpoint directory.


def _stream_dirs(spark: SparkSession, job: str, run_dir: str | None) -> tuple[str, str]:
    base = run_dir or new_output_dir(spark, job)
    return f"{base}/table", f"{base}/checkpoint"


def _landing(tables_dir: str, name: str) -> str:
    """A pattern that fits only the table's own path. A stream takes a plain path for a folder,
    but a pattern's matches for files or folders alike."""
    return table_path(tables_dir, name)[:-1] + "[t]"


def stream_temperature_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streams the temperature readings into a typed table; returns the table."""
    dirs = _stream_dirs(spark, "stream_temperature_ingest", run_dir)
    return stream_ingest.stream_temperature_ingest(spark, _landing(tables_dir, "temperature_obs"), *dirs)


def stream_reading_lines_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streams late lines into accepted readings and a quarantine; returns the readings."""
    dirs = _stream_dirs(spark, "stream_reading_lines_ingest", run_dir)
    return stream_ingest.stream_reading_lines_ingest(spark, _landing(tables_dir, "reading_lines"), *dirs)


def stream_station_daily_extremes(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Keeps station daily extremes current as readings arrive; returns them."""
    dirs = _stream_dirs(spark, "stream_station_daily_extremes", run_dir)
    return stream_aggregates.stream_station_daily_extremes(spark, _landing(tables_dir, "temperature_obs"), *dirs)


def stream_region_monthly_precipitation(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Keeps county monthly precipitation current as readings arrive; returns it."""
    dirs = _stream_dirs(spark, "stream_region_monthly_precipitation", run_dir)
    return stream_aggregates.stream_region_monthly_precipitation(
        spark, _landing(tables_dir, "precipitation_obs"), _county(spark, tables_dir), *dirs
    )


def live_station_outages(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Raises alarms for silent stations as readings arrive; returns the current silences."""
    dirs = _stream_dirs(spark, "live_station_outages", run_dir)
    return stream_outages.live_station_outages(spark, _landing(tables_dir, "temperature_obs"), *dirs)
