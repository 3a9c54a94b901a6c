"""Validation of delivered date, time and timestamp text."""

from __future__ import annotations

import datetime as dt

from climaspark.functions.validity import second_of_day, valid_date, valid_time, valid_timestamp_ntz


def test_valid_date_accepts_only_exact_real_days(spark):
    cases = {
        "2004-02-29": dt.date(2004, 2, 29),
        "1950-01-01": dt.date(1950, 1, 1),
        "2001-02-30": None,
        "2003-6-7": None,
        "19870412": None,
        " 2005-03-14": None,
        "2005-03-14 ": None,
        "2010-05-21T00:00": None,
        "31/12/1998": None,
        "": None,
        "2001-01-01\n": None,
        "2001-13-01": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r["d"]: r["v"] for r in df.select("d", valid_date("d").alias("v")).collect()}
    assert got == cases


def test_valid_time_and_second_of_day(spark):
    cases = {
        "00:00:00": 0,
        "23:59:59": 86399,
        "11:30:00": 41400,
        "24:00:00": None,
        "25:61:00": None,
        "7:00": None,
        "12:00": None,
        "06:00:00 ": None,
        "18.00.00": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    rows = df.select("t", valid_time("t").alias("v"), second_of_day("t").alias("s")).collect()
    for r in rows:
        assert r["s"] == cases[r["t"]]
        assert r["v"] == (r["t"] if cases[r["t"]] is not None else None)


def test_timestamp_ntz_is_wall_clock(spark):
    df = spark.createDataFrame(
        [("2016-03-27 02:30:00",), ("2016-09-30 06:00:00",), ("2001-02-30 00:00:00",), ("2016-09-30",), (None,)],
        "s string",
    )
    got = [r["v"] for r in df.select(valid_timestamp_ntz("s").alias("v")).collect()]
    assert got == [dt.datetime(2016, 3, 27, 2, 30), dt.datetime(2016, 9, 30, 6, 0), None, None, None]
    assert dict(df.select(valid_timestamp_ntz("s").alias("v")).dtypes)["v"] == "timestamp_ntz"


def test_date_check_reaches_the_scan(spark, sf0001):
    from climaspark.plans import jobs
    from tests.plans import plan_text

    plan = plan_text(jobs.yearly_extremes(spark, sf0001))
    assert "GreaterThanOrEqual(obs_date,1950-01-01)" in plan
    assert "LessThanOrEqual(obs_date,2014-12-31)" in plan
