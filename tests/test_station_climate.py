"""Shifts, storms, maps and rain levels on rows made up for the test, and the trained model."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from climaspark.operators.components import connected_components
from climaspark.plans import station_climate as climate
from climaspark.plans import temperature_model

PLACES = "station_id bigint, latitude double, longitude double"
WARMTH = "station_id bigint, obs_date date, temperature double"
RAIN = "station_id bigint, obs_date date, precipitation double"


def test_a_planted_shift_is_found_and_a_common_one_is_not(spark):
    stations = spark.createDataFrame([(1, 60.0, 15.0), (2, 60.1, 15.0), (3, 60.2, 15.0), (4, 68.0, 20.0)], PLACES)
    rows = []
    for year in range(1980, 2000):
        common = math.sin(year) + (3 if year >= 1990 else 0)
        for station in (1, 2, 3, 4):
            moved = 2.0 if station == 1 and year >= 1987 else 0.0
            rows += [(station, dt.date(year, month, 1), month + common + moved) for month in (1, 7)]
    found = {r.station_id: r for r in climate.station_mean_shifts(spark.createDataFrame(rows, WARMTH), stations).collect()}
    assert found[1].shift_year == 1987 and found[1].shift == pytest.approx(2.0)
    assert found[2].shift == found[3].shift == pytest.approx(-1.0)
    assert 4 not in found  # no neighbours


def test_steady_stations_have_no_shift(spark):
    stations = spark.createDataFrame([(1, 60.0, 15.0), (2, 60.1, 15.0)], PLACES)
    rows = [(s, dt.date(year, 1, 1), float(s)) for s in (1, 2) for year in range(1990, 2000)]
    assert climate.station_mean_shifts(spark.createDataFrame(rows, WARMTH), stations).count() == 0


def test_equal_maxima_give_equal_levels(spark):
    rows = [(1, dt.date(year, 5, 1), 12.5) for year in (2000, 2001, 2005)] + [(2, dt.date(2000, 1, 1), 1.0)]
    found = climate.rain_return_levels(spark.createDataFrame(rows, RAIN)).collect()
    assert [tuple(r) for r in found] == [(1, 3, 12.5, 12.5, 12.5)]


def test_components_of_structs(spark):
    links = spark.sql("select named_struct('n', a, 'm', 1L) as l, named_struct('n', b, 'm', 1L) as r from values (3L, 2L), (2L, 1L), (9L, 8L), (7L, 7L) as t(a, b)")
    found = {r.node[0]: r.component[0] for r in connected_components(links).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8}


def test_the_saved_model_recovers_season_and_time_of_day(spark, scratch_dir):
    stations = spark.createDataFrame([(i, 56.0 + i, 13.0 + i % 4) for i in range(12)] + [(50, None, None)], PLACES)
    requests = spark.createDataFrame(
        [(1, 60.0, 15.0, "2014-07-01", "12:00:00"), (2, 60.0, 15.0, "2014-07-01", "12:00:00"), (3, 60.0, 15.0, "later", "12:00:00")],
        "request_id bigint, latitude double, longitude double, target_date string, target_time string",
    )
    rows = []
    for station in (*range(12), 50):
        for i in range(0, 4 * 365, 9):
            day = dt.date(2010, 1, 1) + dt.timedelta(i)
            for hour in (0, 6, 12, 18):
                warmth = 20 - station % 50 - 10 * math.cos(2 * math.pi * day.timetuple().tm_yday / 365.25) - 3 * math.cos(math.pi * hour / 12)
                rows.append((station, day.isoformat(), f"{hour:02}:00:00", warmth))
    rows += [(1, "2013-06-31", "00:00:00", 1.0), (1, "2013-06-30", "24:00:00", 1.0), (99, "2013-06-30", "00:00:00", 1.0)]
    readings = spark.createDataFrame(rows, "station_id bigint, obs_date string, obs_time string, temperature double")
    proof = temperature_model.train_and_prove(readings, stations, requests, "2013-01-01", f"{scratch_dir}/run").collect()
    assert len(proof) == sum(r[1] >= "2013" for r in rows) - 3
    errors = [abs(r.temperature - r.predicted_temperature) for r in proof if r.station_id < 50]
    assert sum(errors) / len(errors) < 1.0
    forecasts = {r[0]: r[1] for r in spark.read.parquet(f"{scratch_dir}/run/forecasts").collect()}
    assert forecasts[1] == forecasts[2] and forecasts[1] == pytest.approx(29.0, abs=2.5) and forecasts[3] is None
