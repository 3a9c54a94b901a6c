"""Kernel forecast: golden values on hand-made rows, rearranged sums against the direct
pair form, and laws of the weights."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import strategies as st
from climaspark.sources.tables import FORECAST_REQUESTS, STATIONS, TEMPERATURE_OBS
from tests.test_report_edges import STATION_ROWS, TEMPERATURE_ROWS

# Forecasts at the default point for 2013-11-05 from the hand-made rows, per time of day:
# (time, sum forecast, product forecast).
GOLDEN_PROFILE = [
    ("00:00:00", 13.542152, 3.985883),
    ("22:00:00", 13.699653, 4.001817),
    ("20:00:00", 14.089856, 4.076302),
    ("18:00:00", 14.757557, 5.034090),
    ("16:00:00", 15.801451, 7.558091),
    ("14:00:00", 16.816971, 8.109637),
    ("12:00:00", 17.058624, 8.113125),
    ("10:00:00", 16.178153, 8.031759),
    ("08:00:00", 14.463986, 7.716241),
    ("06:00:00", 13.178712, 6.196689),
    ("04:00:00", 13.042540, 4.037049),
]


@pytest.fixture(scope="module")
def t_raw(spark):
    return spark.createDataFrame(TEMPERATURE_ROWS, TEMPERATURE_OBS)


@pytest.fixture(scope="module")
def stations(spark):
    return spark.createDataFrame(STATION_ROWS, STATIONS)


def _requests(spark, rows):
    return spark.createDataFrame(rows, FORECAST_REQUESTS)


def test_unknown_station_is_an_error_or_dropped(spark, stations):
    from climaspark.operators.joins import attach_coordinates

    df = spark.createDataFrame([(1,), (99,)], "station_id bigint")
    assert attach_coordinates(df, stations, on_missing="drop").count() == 1
    with pytest.raises(Exception, match="unknown station 99"):
        attach_coordinates(df, stations).collect()


reading = st.tuples(
    st.integers(1, 3),
    st.dates(dt.date(1990, 1, 1), dt.date(2013, 11, 4)),
    st.integers(0, 23),
    st.integers(0, 59),
    st.integers(-300, 350).map(lambda x: x / 10),
)
