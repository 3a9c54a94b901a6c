"""Delimited text sources and single-file sinks: round trips, order, refusal to overwrite."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from climaspark.plans import climate_reports as R
from climaspark.sources import delimited as D
from climaspark.sources.sinks import read_text_lines, write_single_file, write_table
from climaspark.sources.tables import TEMPERATURE_OBS


def _write_lines(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


# Made-up delivered lines; the last two are malformed on purpose.
LINES = [
    "1;2000-07-01;06:00:00;10.0;G",
    "2;2000-07-02;12:00:00;-3.5;Y",
    "3;2001-02-30;12:00:00;4.0;G",
    "4;2000-07-02;12:00:00;;G",
]


def test_inferred_scan_renames_by_position(spark, scratch_dir):
    path = _write_lines(os.path.join(scratch_dir, "p"), LINES)
    df = D.scan_csv_inferred(spark, path, D.PRECIPITATION_FIELDS)
    assert df.columns == list(D.PRECIPITATION_FIELDS)
    assert dict(df.dtypes)["station_id"] == "int"
    with pytest.raises(ValueError):
        D.scan_csv_inferred(spark, path, ["a", "b"])


def test_single_file_keeps_order_and_refuses_overwrite(spark, scratch_dir):
    rows = [(i % 7, float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, v double").repartition(5)
    path = os.path.join(scratch_dir, "report")
    write_single_file(df, path, [F.desc("v")])
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0] == "3;199.0" and lines[-1] == "0;0.0" and len(lines) == 200
    numbered = read_text_lines(spark, path).collect()
    assert [r["line_no"] for r in numbered] == list(range(1, 201))
    with pytest.raises(Exception):
        write_single_file(df, path)


def test_report_written_in_its_order(spark, scratch_dir):
    raw = spark.createDataFrame(
        [(1, f"{y}-06-01", "12:00:00", float(y % 13), "G") for y in range(1950, 2015)], TEMPERATURE_OBS
    )
    path = os.path.join(scratch_dir, "ext")
    write_single_file(R.yearly_extremes(R.dated_readings(raw, "temperature")), path)
    lines = [r["line"] for r in read_text_lines(spark, path).collect()]
    maxima = [float(x.split(";")[2]) for x in lines]
    assert maxima == sorted(maxima, reverse=True) and len(lines) == 65


def test_write_table_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(1, dt.date(2000, 1, 1))], "a int, d date")
    out = write_table(df, os.path.join(scratch_dir, "tbl"))
    assert [tuple(r) for r in out.collect()] == [(1, dt.date(2000, 1, 1))]


def test_command_line_runs_a_job_by_name(spark, sf0001, scratch_dir, capsys):
    from climaspark.__main__ import available_jobs, main

    assert "yearly_extremes" in available_jobs() and "forecast_kernel_sum" in available_jobs()
    out = os.path.join(scratch_dir, "cli")
    main(["yearly_extremes", sf0001, "--output", out])
    assert spark.read.parquet(out).count() == R.yearly_extremes(
        R.dated_readings(spark.read.parquet(os.path.join(sf0001, "temperature_obs.parquet")), "temperature")
    ).count()


def test_line_numbers_follow_the_file_across_splits(spark, scratch_dir):
    path = os.path.join(scratch_dir, "many")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(f"line {i:06d}" for i in range(1, 5001)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 1
        rows = sorted((r["line_no"], r["line"]) for r in read_text_lines(spark, path).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [n for n, _ in rows] == list(range(1, 5001))
    assert all(line == f"line {n:06d}" for n, line in rows)
