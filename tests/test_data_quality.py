"""Data-quality checks on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from climaspark.plans import data_quality as Q
from climaspark.sources.tables import PRECIPITATION_OBS, STATIONS, TEMPERATURE_OBS

T = [
    (1, "2000-01-01", "06:00:00", 1.0, "G"),
    (1, "2000-01-01", "06:00:00", 1.0, "G"),
    (1, "2000-01-01", "06:00:00", 2.0, "G"),
    (1, "2000-01-01", "06:00:00", 1.0, " G"),
    (1, "bad", "24:00:00", None, None),
    (1, "bad", "24:00:00", None, None),
    (9, "1999-12-31", "12:00:00", 3.0, "G"),
]
P = [(None, "date", "time", None, "Quality"), (None, "date", "time", None, "Quality"), (1, "2000-01-01", "06:00:00", 0.0, "G")]
S = [
    (1, "A", 2.0, 58.0, 15.0, "1999-01-01 00:00:00", "2000-12-31 23:59:59", 10.0),
    (2, "B", None, 59.0, 15.0, "2001-01-01 00:00:00", "2016-12-31 23:59:59", None),
]


@pytest.fixture(scope="module")
def frames(spark):
    return (
        spark.createDataFrame(T, TEMPERATURE_OBS),
        spark.createDataFrame(P, PRECIPITATION_OBS),
        spark.createDataFrame(S, STATIONS),
    )


def test_dedupe_keeps_corrections(frames):
    t, _, _ = frames
    assert Q.dedupe_readings(t).count() == 5


def test_conflicts(frames):
    t, _, _ = frames
    got = [tuple(r) for r in Q.conflicting_readings(t).collect()]
    assert got == [(1, dt.date(2000, 1, 1), "06:00:00", 4, 2, 1.0, 2.0)]


def test_validation_summary(frames):
    t, p, _ = frames
    got = {(r[0], r[1]): tuple(r)[2:] for r in Q.reading_validation_summary(t, p).collect()}
    assert got[("temperature_obs", 1)] == (6, 2, 2, 2, 2)
    assert got[("precipitation_obs", None)] == (2, 2, 2, 2, 1)


def test_unknown_stations(frames):
    t, p, s = frames
    got = [tuple(r) for r in Q.unknown_station_readings(t, p, s).collect()]
    assert got == [("temperature_obs", 9, 1, dt.date(1999, 12, 31), dt.date(1999, 12, 31))]


def test_coverage(frames):
    t, _, s = frames
    got = {r["station_id"]: tuple(r)[1:] for r in Q.station_coverage(s, t).collect()}
    assert got[1] == (dt.date(1999, 1, 1), dt.date(2000, 12, 31), 4, dt.date(2000, 1, 1), dt.date(2000, 1, 1), 0)
    assert got[2][2:] == (0, None, None, 0)


def test_county_anomalies(spark, frames):
    _, _, s = frames
    county = spark.createDataFrame(
        [S[0], S[0], (2, "B ", None, 59.0, 15.0, "2001-01-01 00:00:00", "2016-12-31 23:59:59", None),
         (7, "Gone", 1.0, 58.0, 16.0, "1950-01-01 00:00:00", "1990-01-01 00:00:00", 1.0)],
        STATIONS,
    )
    got = {r[0]: tuple(r)[1:] for r in Q.county_list_anomalies(county, s).collect()}
    assert got == {1: (2, True, False), 2: (1, True, True), 7: (1, False, False)}


def test_unique_station_check(spark, frames):
    _, _, s = frames
    Q.check_unique_stations(s)
    with pytest.raises(Q.DuplicateStationError):
        Q.check_unique_stations(s.unionByName(s))
