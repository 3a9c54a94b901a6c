"""Alarms for silent stations over several runs of the stream. All readings are made up."""

from __future__ import annotations

import datetime as dt
import os

from climaspark.sources.tables import READING_LINES, TEMPERATURE_OBS
from climaspark.streaming import ingest, outages


def test_each_silence_is_reported_once_and_corrected_by_late_readings(spark, scratch_dir):
    landing, out, checkpoint = (os.path.join(scratch_dir, d) for d in ("landing", "out", "checkpoint"))

    def arrive(*rows):
        """The silences and new alarms after some readings arrive and the stream runs again."""
        readings = [(station, day, "06:00:00", 1.0, "G") for station, day in rows]
        spark.createDataFrame(readings, TEMPERATURE_OBS).coalesce(1).write.mode("append").parquet(landing)
        found = outages.live_station_outages(spark, landing, out, checkpoint)
        alarms = {(r["station_id"], str(r["last_date"]), r["status"], r["back_date"] and str(r["back_date"])) for r in outages.outage_alarms(spark, out).collect()}
        new, seen["alarms"] = alarms - seen["alarms"], alarms
        return {(r["station_id"], str(r["last_date"]), r["back_date"] and str(r["back_date"]), r["n_days"]) for r in found.collect()}, new

    seen = {"alarms": set()}
    assert arrive((1, "2000-01-01"), (2, "2000-01-31"), (2, "2000-02-30")) == (set(), set())
    assert arrive((2, "2000-02-01")) == ({(1, "2000-01-01", None, 31)}, {(1, "2000-01-01", "reported", None)})
    # The silence goes on, which is no news.
    assert arrive((2, "2000-03-01"), (2, "2000-03-01")) == ({(1, "2000-01-01", None, 60)}, set())
    assert arrive((1, "2000-03-05")) == ({(1, "2000-01-01", "2000-03-05", 64)}, {(1, "2000-01-01", "corrected", "2000-03-05")})
    late = arrive((1, "2000-02-20"))
    assert late == ({(1, "2000-01-01", "2000-02-20", 50)}, {(1, "2000-01-01", "corrected", "2000-02-20")})
    assert arrive((1, "2000-01-25")) == (set(), {(1, "2000-01-01", "withdrawn", None)})


def test_runs_merge_in_any_order(spark):
    day = dt.date(2000, 1, 1)
    at = lambda n: day + dt.timedelta(days=n)
    spans = [(1, at(a), at(b)) for a, b in [(0, 90), (10, 20), (120, 121), (152, 152), (152, 152), (300, 310)]]
    merged = outages.merged_runs(spark.createDataFrame(spans, outages.RUNS))
    assert sorted(map(tuple, merged.collect())) == [(1, at(0), at(121)), (1, at(152), at(152)), (1, at(300), at(310))]


def test_streams_of_empty_tables(spark, scratch_dir):
    for name, schema, run in (("t", TEMPERATURE_OBS, outages.live_station_outages), ("l", READING_LINES, ingest.stream_reading_lines_ingest)):
        landing, *dirs = (os.path.join(scratch_dir, name, d) for d in ("landing", "out", "checkpoint"))
        spark.createDataFrame([], schema).write.parquet(landing)
        assert run(spark, landing, *dirs).count() == 0
