"""Exact sums of any doubles, sketches of large groups, ordered files, and streams over
folders of part files that grow."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from climaspark.functions.exact import exact_mean, exact_sum, exact_total, mean_of_totals
from climaspark.operators.aggregates import group_approx_count_distinct
from climaspark.plans import jobs
from climaspark.sources.sinks import read_text_lines, write_ordered_lines, write_table


def test_sums_keep_what_lies_beyond_millionths(spark):
    df = spark.createDataFrame([(1, 10.0000002), (1, 10.0000004), (2, 0.1), (2, 0.2), (2, None), (3, float("nan")), (3, 1.0), (4, None)], "k int, v double")
    got = {r.k: r for r in df.groupBy("k").agg(exact_mean("v").alias("m"), exact_total("v").alias("t"), exact_sum("v").alias("s")).collect()}
    assert math.isclose(got[1].m, 10.0000003, rel_tol=1e-15) and got[1].t == 20.0
    assert got[2].m == 0.15 and got[2].t == 0.3 and got[2].s.rest == 0
    assert math.isnan(got[3].m) and math.isnan(got[3].t)
    assert got[4].m is None and got[4].t is None
    totals = df.where("k < 3").groupBy("k").agg(exact_sum("v").alias("s"))
    assert math.isclose(totals.agg(mean_of_totals("s")).first()[0], (20.0000006 + 0.3) / 2, rel_tol=1e-15)


def test_estimates_of_small_and_large_groups(spark):
    df = spark.range(60_000).select(F.when(F.col("id") < 7, 1).otherwise(2).alias("k"), (F.col("id") % 20_000).alias("v"))
    got = dict(group_approx_count_distinct(df, ["k"], "v", "n").collect())
    assert got[1] == 7 and abs(got[2] - 20_000) < 2_000


def test_lines_of_many_partitions_keep_their_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines")
    lines = spark.range(0, 5000, 1, 40).select(F.format_string("%05d", "id").alias("value")).repartition(17).orderBy("value")
    write_ordered_lines(lines, path)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1
    assert [r.line for r in read_text_lines(spark, path).orderBy("line_no").collect()] == [f"{i:05d}" for i in range(5000)]


def test_empty_tables_are_read_back_with_their_columns(spark, scratch_dir):
    empty = spark.createDataFrame([], "a int, part string")
    assert write_table(empty, os.path.join(scratch_dir, "t"), ["part"]).select("a", "part").collect() == []


STREAMS = {
    "stream_temperature_ingest": "temperature_obs",
    "stream_reading_lines_ingest": "reading_lines",
    "stream_station_daily_extremes": "temperature_obs",
    "stream_region_monthly_precipitation": "precipitation_obs",
}


def test_streams_read_folders_and_resume(spark, sf0001, scratch_dir):
    """A table of part files gives what the single file gives, also when a part arrives later."""
    county = spark.read.parquet(os.path.join(sf0001, "county_station_list.parquet"))
    for job, table in STREAMS.items():
        tables = os.path.join(scratch_dir, job)
        county.write.parquet(os.path.join(tables, "county_station_list.parquet"))
        rows = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet"))
        early, late = rows.randomSplit([0.8, 0.2], 3)
        folder, run_dir = os.path.join(tables, f"{table}.parquet"), os.path.join(tables, "run")
        early.repartition(2).write.parquet(folder)
        getattr(jobs, job)(spark, tables, run_dir=run_dir).count()
        late.coalesce(1).write.mode("append").parquet(folder)
        want = sorted(map(str, getattr(jobs, job)(spark, sf0001).collect()))
        assert want and sorted(map(str, getattr(jobs, job)(spark, tables, run_dir=run_dir).collect())) == want, job
