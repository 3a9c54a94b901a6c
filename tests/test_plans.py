"""Physical plans: no Python evaluation, broadcasts where a side is bounded, pushed filters."""

from __future__ import annotations

import pytest

from climaspark.plans import jobs
from tests.plans import plan_text

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    "yearly_extremes", "monthly_distinct_stations", "station_monthly_mean", "station_extremes_in_band",
    "warm_or_wet_days", "region_monthly_precipitation", "readings_with_station", "conflicting_readings",
    "reading_validation_summary", "late_lines_by_file", "append_late_readings", "forecast_kernel_sum",
    "forecast_day_profile", "forecast_station_map", "nearest_stations", "station_coverage",
]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not any(op in plan for op in PYTHON_OPERATORS), name


def test_forecast_scans_readings_once_and_broadcasts_requests(spark, sf0001):
    plan = plan_text(jobs.forecast_kernel_sum(spark, sf0001))
    assert plan.count("temperature_obs.parquet") == 1
    assert "BroadcastNestedLoopJoin" in plan
    assert "BroadcastHashJoin" in plan


def test_region_report_semi_joins_a_broadcast_station_list(spark, sf0001):
    plan = plan_text(jobs.region_monthly_precipitation(spark, sf0001))
    assert "LeftSemi" in plan and "BroadcastExchange" in plan
    assert "GreaterThanOrEqual(obs_date,1993-01-01)" in plan


def test_registry_lookup_is_broadcast(spark, sf0001):
    plan = plan_text(jobs.readings_with_station(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_broadcast_only_within_the_bound(spark):
    from pyspark.sql import functions as F

    from climaspark.operators.joins import join_stations, row_count_at_most

    readings = spark.range(1000).select((F.col("id") % 50).alias("station_id"), F.col("id").alias("v"))
    stations = spark.range(50).select(
        F.col("id").alias("station_id"), F.lit("s").alias("station_name"),
        F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude"),
    )
    assert row_count_at_most(stations, 50) and not row_count_at_most(stations, 49)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        within = plan_text(join_stations(readings, stations, max_rows=50))
        beyond = plan_text(join_stations(readings, stations, max_rows=10))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in within
    assert "BroadcastHashJoin" not in beyond and "SortMergeJoin" in beyond
    assert join_stations(readings, stations, max_rows=10).count() == 1000
