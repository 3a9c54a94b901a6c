"""Small table operators on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from climaspark.functions.calendar import with_calendar
from climaspark.operators import (
    filter_band,
    filter_history,
    filter_period,
    filter_threshold,
    group_count,
    period_totals,
    project_readings,
    sort_results,
    union_all,
    weighted_mean,
)


@pytest.fixture(scope="module")
def df(spark):
    rows = [
        (1, dt.date(1949, 12, 31), 10.0, 1.0),
        (1, dt.date(1950, 1, 1), 25.0, 0.0),
        (1, dt.date(1950, 1, 2), 30.0, 3.0),
        (2, dt.date(2014, 12, 31), 10.05, 1.0),
        (2, dt.date(2015, 1, 1), None, 2.0),
    ]
    return spark.createDataFrame(rows, "station_id bigint, obs_date date, v double, w double")


def test_calendar_columns(df):
    r = with_calendar(df).where("station_id = 2").orderBy("obs_date").first()
    assert (r["year"], r["month"], r["year_month"]) == (2014, 12, "2014-12")


def test_period_threshold_band_history(df):
    assert filter_period(df, 1950, 2014).count() == 3
    assert filter_threshold(df, "v", 25.0).count() == 1
    assert filter_threshold(df, "v", 25.0, inclusive=True).count() == 2
    assert filter_band(df, "v", 10.0, 30.0).count() == 2
    assert filter_band(df, "v", 10.0, 30.0, inclusive=True).count() == 4
    assert filter_history(df, "1950-01-02").count() == 2


def test_projection_and_sort_and_union(df):
    p = project_readings(df, "station_id", doubled=F.col("v") * 2)
    assert p.columns == ["station_id", "doubled"]
    ordered = [r["v"] for r in sort_results(df.where("v IS NOT NULL"), ["v"], tie_breakers=["station_id"]).collect()]
    assert ordered == [30.0, 25.0, 10.05, 10.0]
    assert union_all(df, df).count() == 10
    assert group_count(union_all(df, df), ["station_id"]).where("station_id = 1").first()["n_readings"] == 6


def test_totals_and_weighted_mean(df):
    totals = {r["station_id"]: r["total"] for r in period_totals(df, "v", []).collect()}
    assert totals == {1: 65.0, 2: 10.1}
    wm = weighted_mean(df.where("v IS NOT NULL"), "v", "w", ["station_id"]).orderBy("station_id").collect()
    assert [round(r["weighted_mean"], 9) for r in wm] == [round((10 + 90) / 4, 9), 10.05]
    zero = weighted_mean(df.where("w = 0"), "v", "w")
    assert zero.first()["weighted_mean"] is None
