"""Late readings merged into means and into the reading store, trends, dry spells and suspects,
on small made-up rows."""

from __future__ import annotations

import datetime as dt

from climaspark.plans import climate_reports as reports
from climaspark.plans import data_quality, late_readings
from climaspark.sources.delimited import land_reading_files

OBS = "station_id bigint, obs_date string, obs_time string, temperature double, quality string"
LINES = "line_id bigint, file_name string, line string"


def test_revised_means_replace_every_delivered_reading_of_a_late_time(spark):
    obs = spark.createDataFrame(
        [(1, "2000-01-01", "06:00:00", 2.0, "G"), (1, "2000-01-01", "06:00:00", 4.0, "G"),
         (1, "2000-01-02", "6:00", 6.0, None), (1, "2000-02-01", "06:00:00", 9.0, "G")], OBS)
    lines = spark.createDataFrame(
        [(1, "f", "1;2000-01-01;06:00:00;10.0;G"), (2, "f", "1;2000-01-01;06:00:00;12.0;G"),
         (3, "f", "2;2000-03-01;06:00:00;5.0;G"), (4, "f", "broken")], LINES)
    rows = {tuple(r) for r in late_readings.monthly_mean_revisions(obs, lines).collect()}
    assert rows == {(1, 2000, 1, 1, 4.0, 9.0), (2, 2000, 3, 1, None, 5.0)}


def test_every_reading_is_stored_or_set_aside_with_a_reason(spark):
    obs = spark.createDataFrame(
        [(1, "2000-01-01", "06:00:00", 2.0, "G"), (1, "2000-01-01", "06:00:00", 2.0, "G"), (1, "2000-01-01", "06:00:00", 2.0, " G"),
         (1, "2000-02-30", "06:00:00", 2.0, "G"), (1, "2000-01-01", "24:00:00", 2.0, "G"), (1, "2000-01-01", "07:00:00", None, "G"),
         (9, "2000-01-01", "06:00:00", 2.0, "G"), (None, "2000-01-01", "06:00:00", 2.0, "G"), (2, "2000-01-01", "06:00:00", 2.0, "G")], OBS)
    lines = spark.createDataFrame(
        [(1, "f", "2;2000-01-01;06:00:00;3.0;"), (2, "f", "9;2000-01-01;06:00:00;3.0;G"), (3, "f", "broken"), (4, "f", "")], LINES)
    stations = spark.createDataFrame([(1,), (2,)], "station_id bigint")
    found = late_readings.sort_out_readings(obs, lines, stations)
    day = dt.date(2000, 1, 1)
    assert {tuple(r) for r in late_readings.stored_readings(found).collect()} == {
        (1, day, "06:00:00", 2.0, "G"), (1, day, "06:00:00", 2.0, " G"), (2, day, "06:00:00", 3.0, None)}
    aside = sorted((r.source, r.reason, r.line or r.raw_date) for r in found.where("reason is not null").collect())
    assert aside == [
        ("delivered", "bad_date", "2000-02-30"), ("delivered", "bad_time", "2000-01-01"), ("delivered", "no_temperature", "2000-01-01"),
        ("delivered", "unknown_station", "2000-01-01"), ("delivered", "unknown_station", "2000-01-01"),
        ("late", "field_count", "broken"), ("late", "unknown_station", "9;2000-01-01;06:00:00;3.0;G")]


def test_dry_spells_break_at_wet_days_and_gaps(spark):
    days = [(1, 30, 0.0), (1, 31, 0.0), (1, 32, 0.0), (1, 33, 0.0), (1, 33, 0.1), (1, 34, 0.0), (1, 36, 0.0), (1, 37, 0.0), (1, 38, 0.0), (2, 1, 5.0)]
    rows = [(s, dt.date(2000, 1, 1) + dt.timedelta(d), v) for s, d, v in days]
    readings = spark.createDataFrame(rows + rows[:2], "station_id bigint, obs_date date, precipitation double")
    assert [tuple(r) for r in reports.station_dry_spells(readings).collect()] == [(1, dt.date(2000, 1, 31), dt.date(2000, 2, 2), 3)]


def test_trend_weighs_years_alike(spark):
    rows = [(1, dt.date(1960 + y, 5, 1), 0.1 * y) for y in (0, 1, 1, 1, 10, 50)] + [(2, dt.date(1960, 5, 1), 3.0)]
    readings = spark.createDataFrame(rows, "station_id bigint, obs_date date, temperature double")
    assert [tuple(r) for r in reports.station_monthly_trend(readings).collect()] == [(1, 5, 4, 1.0)]


def test_suspects_are_judged_by_their_calendar_month(spark):
    rows = [(1, f"{1950 + i}-07-01", "06:00:00", 20.0 + i % 3, "G") for i in range(60)]
    rows += [(2, "2001-07-02", "x", 99.0, None)] * 2 + [(2, "2001-01-02", "06:00:00", -40.0, "G"), (2, "2001-7-02", "06:00:00", 999.0, "G")]
    found = data_quality.suspect_temperature_readings(spark.createDataFrame(rows, OBS)).collect()
    assert [(r.station_id, r.obs_time, r.temperature) for r in found] == [(2, "x", 99.0)] * 2


def test_landed_files_keep_every_line(spark, scratch_dir):
    lines = ["\ufeffStation_number;Date\r\r", "", " 1;2000-01-01;06:00:00;\"2;G;extra", "1;a", "1;a"]
    df = spark.createDataFrame([("in/2001", line) for line in lines], "file_name string, line string")
    df.write.partitionBy("file_name").text(f"{scratch_dir}/files", lineSep="\n")
    got = sorted(map(repr, (tuple(r) for r in land_reading_files(spark, f"{scratch_dir}/files").collect())))
    assert got == sorted(map(repr, [
        ("in/2001", "Station_number", "Date", None, None, None), ("in/2001", "", None, None, None, None),
        ("in/2001", " 1", "2000-01-01", "06:00:00", "\"2", "G"), ("in/2001", "1", "a", None, None, None), ("in/2001", "1", "a", None, None, None)]))
