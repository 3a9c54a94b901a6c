"""Streaming jobs: the final result equals the batch result, and a stopped stream resumes
without losing or repeating rows."""

from __future__ import annotations

import os

import pytest

from climaspark.plans import climate_reports as R
from climaspark.plans import late_readings as L
from climaspark.sources.tables import read_table
from climaspark.streaming import aggregates as A
from climaspark.streaming import ingest as I


def _land(df, landing, name, n_files):
    """Writes ``df`` into ``landing`` as ``n_files`` Parquet files named ``<name>-<i>``."""
    staged = os.path.join(landing, "_staging", name)
    df.repartition(n_files).write.parquet(staged)
    parts = sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))
    return [os.path.join(staged, p) for p in parts]


def _arrive(paths, landing, name, start, stop):
    for i in range(start, stop):
        os.link(paths[i], os.path.join(landing, f"{name}-{i}.parquet"))


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def dirs(scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    return landing, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")


def test_daily_extremes_count_late_rows_once(spark, sf0001, dirs):
    landing, out, chk = dirs
    raw = read_table(spark, sf0001, "temperature_obs")
    paths = _land(raw, landing, "t", 3)
    _arrive(paths, landing, "t", 0, 1)
    A.stream_station_daily_extremes(spark, landing, out, chk, "t-*.parquet")
    _arrive(paths, landing, "t", 1, 3)
    got = A.stream_station_daily_extremes(spark, landing, out, chk, "t-*.parquet")
    expected = R.station_daily_summary(R.dated_readings(raw, "temperature")).drop("avg_temperature")
    assert _bag(got) == _bag(expected)


def test_region_stream_equals_batch(spark, sf0001, dirs):
    landing, out, chk = dirs
    raw = read_table(spark, sf0001, "precipitation_obs")
    county = read_table(spark, sf0001, "county_station_list")
    paths = _land(raw, landing, "p", 2)
    _arrive(paths, landing, "p", 0, 1)
    A.stream_region_monthly_precipitation(spark, landing, county, out, chk, "p-*.parquet")
    _arrive(paths, landing, "p", 1, 2)
    got = A.stream_region_monthly_precipitation(spark, landing, county, out, chk, "p-*.parquet")
    years = R.REGION_YEARS
    expected = R.region_monthly_precipitation(
        R.dated_readings(raw, "precipitation", years, require_station=True), county, years
    )
    g, e = [tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()]
    assert [x[:2] for x in g] == [x[:2] for x in e]
    assert all(abs(a[2] - b[2]) < 1e-9 for a, b in zip(g, e))


def test_late_line_stream_quarantines(spark, sf0001, dirs):
    landing, out, chk = dirs
    lines = read_table(spark, sf0001, "reading_lines")
    paths = _land(lines, landing, "l", 2)
    _arrive(paths, landing, "l", 0, 2)
    got = I.stream_reading_lines_ingest(spark, landing, out, chk, "l-*.parquet")
    assert _bag(got) == _bag(L.parse_reading_lines(lines))
    quarantine = I.quarantined_lines(spark, out)
    assert quarantine.count() + got.count() <= lines.count()
    assert quarantine.where("reason IS NULL").count() == 0
