"""Report batches: several reports written as ordered single text files, plus a manifest.

Each report goes to its own folder as one headerless ``;``-delimited text file in the
report's own order; a folder that already exists fails the batch instead of being
overwritten. The manifest lists each report with the number of rows written, counted
from the written files.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaspark.plans import climate_reports as reports
from climaspark.plans import forecast
from climaspark.sources.sinks import read_text_lines, write_ordered_lines, write_single_file, write_table
from climaspark.sources.targets import DAY_PROFILE_TIMES, DEFAULT_DATE, DEFAULT_LATITUDE, DEFAULT_LONGITUDE

ReportBuilder = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


def write_reports(
    spark: SparkSession, built: Mapping[str, DataFrame], out_dir: str, max_parallel: int = 8
) -> DataFrame:
    """Writes each report (already in its order) to ``<out_dir>/<name>`` and returns the
    manifest ``report, n_rows`` read back from the written files.

    The reports are independent, so their writes are submitted as concurrent Spark jobs
    (up to ``max_parallel`` at a time) and share the cluster instead of queueing. Any
    failed write fails the batch.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(built)))) as pool:
        futures = [pool.submit(write_single_file, df, os.path.join(out_dir, name)) for name, df in built.items()]
        for f in futures:
            f.result()
    counts = [
        spark.read.text(os.path.join(out_dir, name)).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("report"), "n_rows"
        )
        for name in built
    ]
    manifest = counts[0]
    for c in counts[1:]:
        manifest = manifest.unionByName(c)
    return manifest


def _precipitation(p_raw: DataFrame, require_value: bool = True) -> DataFrame:
    return reports.dated_readings(p_raw, "precipitation", require_value=require_value, require_station=True)


def run_batch(
    spark: SparkSession,
    t_raw: DataFrame,
    p_raw: DataFrame,
    county: DataFrame,
    builders: Mapping[str, ReportBuilder],
    out_dir: str,
) -> DataFrame:
    """Builds every report and writes them all.

    The temperature readings are scanned once, into a table of distinct readings beside the
    reports (``_readings``), which all of them share.
    """
    distinct = reports.distinct_readings(reports.dated_readings(t_raw, "temperature"))
    t = write_table(distinct, os.path.join(out_dir, "_readings"))
    built = {name: build(t, p_raw, county) for name, build in builders.items()}
    manifest = write_reports(spark, built, out_dir)
    return write_table(manifest, os.path.join(out_dir, "_manifest"))


# Reports of the DataFrame report job, as coded: per-station yearly extremes, warm-reading
# counts and distinct values, means above the threshold, warm days with precipitation,
# and regional monthly means.
DATAFRAME_REPORTS: dict[str, ReportBuilder] = {
    "station_yearly_max": lambda t, p, c: reports.station_yearly_max(t),
    "station_yearly_min": lambda t, p, c: reports.station_yearly_min(t),
    "monthly_count_above": lambda t, p, c: reports.monthly_count_above(t, times="n_times"),
    "monthly_distinct_values": lambda t, p, c: reports.monthly_distinct_values(t),
    "station_monthly_mean_above": lambda t, p, c: reports.station_monthly_mean_above(t, times="n_times"),
    "warm_day_precipitation": lambda t, p, c: reports.warm_day_precipitation(t, _precipitation(p, False)),
    "region_station_monthly_mean": lambda t, p, c: reports.region_station_monthly_mean(_precipitation(p), c),
}

# Reports of the first report job, in their coded readings.
CLASSIC_REPORTS: dict[str, ReportBuilder] = {
    "yearly_extremes_stacked": lambda t, p, c: reports.yearly_extremes_stacked(t),
    "monthly_count_above_inclusive": lambda t, p, c: reports.monthly_count_above(t, inclusive=True, times="n_times"),
    "station_monthly_mean": lambda t, p, c: reports.station_monthly_mean(t, times="n_times"),
    "warm_or_wet_days": lambda t, p, c: reports.warm_or_wet_days(t, _precipitation(p)),
    "region_station_monthly_mean": lambda t, p, c: reports.region_station_monthly_mean(_precipitation(p), c),
}

# The five climate questions as stated.
STATED_REPORTS: dict[str, ReportBuilder] = {
    "yearly_extremes": lambda t, p, c: reports.yearly_extremes(t),
    "monthly_distinct_stations": lambda t, p, c: reports.monthly_distinct_stations(t),
    "station_monthly_mean": lambda t, p, c: reports.station_monthly_mean(t, times="n_times"),
    "station_extremes_in_band": lambda t, p, c: reports.station_extremes_in_band(t, _precipitation(p)),
    "region_monthly_precipitation": lambda t, p, c: reports.region_monthly_precipitation(_precipitation(p), c),
}


def dataframe_report_batch(spark, t_raw, p_raw, county, out_dir) -> DataFrame:
    return run_batch(spark, t_raw, p_raw, county, DATAFRAME_REPORTS, out_dir)


def classic_report_batch(spark, t_raw, p_raw, county, out_dir) -> DataFrame:
    return run_batch(spark, t_raw, p_raw, county, CLASSIC_REPORTS, out_dir)


def stated_report_batch(spark, t_raw, p_raw, county, out_dir) -> DataFrame:
    return run_batch(spark, t_raw, p_raw, county, STATED_REPORTS, out_dir)


def export_report_text(spark: SparkSession, t_raw: DataFrame, path: str) -> DataFrame:
    """Writes the yearly extremes as one ``year;min;max`` text file (one decimal) and
    returns its lines as ``line_no, line`` in file order."""
    extremes = reports.yearly_extremes(reports.dated_readings(t_raw, "temperature", reports.EXTREMES_YEARS))
    lines = extremes.select(
        F.concat_ws(
            ";",
            F.col("year").cast("string"),
            F.format_string("%.1f", "min_temperature"),
            F.format_string("%.1f", "max_temperature"),
        ).alias("value")
    )
    write_ordered_lines(lines, path)
    return read_text_lines(spark, path)


def kernel_forecast_batch(
    spark: SparkSession,
    temperature: DataFrame,
    stations: DataFrame,
    out_dir: str,
    latitude: float = DEFAULT_LATITUDE,
    longitude: float = DEFAULT_LONGITUDE,
    target_date: str = DEFAULT_DATE,
    times=DAY_PROFILE_TIMES,
    bandwidths: forecast.Bandwidths = forecast.DEFAULT_BANDWIDTHS,
) -> DataFrame:
    """The day-profile forecast for one place: both forecasts at each listed time.

    Writes ``<out_dir>/temperature_sum`` and ``<out_dir>/temperature_product``, each one
    text file with one number per line in the listed time order, after writing the
    eleven-row profile once (so the readings are scanned once). Returns the profile
    ``target_time, temperature_sum, temperature_product`` in list order.
    """
    history = forecast.forecast_history(temperature, stations, before=target_date)
    profile = forecast.forecast_point_profile(history, latitude, longitude, target_date, times, bandwidths)
    stored = write_table(profile, os.path.join(out_dir, "profile"))
    for col in ("temperature_sum", "temperature_product"):
        ordered = stored.orderBy("time_order").select(F.coalesce(F.col(col).cast("string"), F.lit("")).alias("value"))
        write_ordered_lines(ordered, os.path.join(out_dir, col))
    return stored.orderBy("time_order").select("target_time", "temperature_sum", "temperature_product")


__all__ = [
    "CLASSIC_REPORTS",
    "DATAFRAME_REPORTS",
    "STATED_REPORTS",
    "classic_report_batch",
    "dataframe_report_batch",
    "export_report_text",
    "kernel_forecast_batch",
    "run_batch",
    "stated_report_batch",
    "write_reports",
]
