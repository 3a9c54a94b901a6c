"""Laws of the reports: approximate counts stay within their bound, results do not depend
on partitioning, and related reports agree with each other."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from climaspark.plans import climate_reports as R
from climaspark.plans import jobs
from climaspark.sources.tables import TEMPERATURE_OBS


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_approximate_distinct_counts_within_ten_percent(spark, request, tables):
    d = request.getfixturevalue(tables)
    for approx, exact, col in [
        (jobs.approx_monthly_distinct_stations, jobs.monthly_distinct_stations, "n_stations"),
        (jobs.approx_monthly_distinct_values, jobs.monthly_distinct_values, "n_values"),
    ]:
        a = {(r["year"], r["month"]): r[col] for r in approx(spark, d).collect()}
        e = {(r["year"], r["month"]): r[col] for r in exact(spark, d).collect()}
        assert a.keys() == e.keys()
        assert all(abs(a[k] - e[k]) <= 0.1 * e[k] for k in e)


def test_inclusive_count_is_at_least_strict(spark, sf0001):
    strict = {(r[0], r[1]): r[2] for r in jobs.monthly_count_above(spark, sf0001).collect()}
    incl = {(r[0], r[1]): r[2] for r in jobs.monthly_count_above_inclusive(spark, sf0001).collect()}
    assert all(incl[k] >= v for k, v in strict.items())


def test_station_extremes_equal_min_and_max_reports(spark, sf0001):
    both = {(r[0], r[1]): (r[2], r[3]) for r in jobs.station_yearly_extremes(spark, sf0001).collect()}
    mn = {(r[0], r[1]): r[2] for r in jobs.station_yearly_min(spark, sf0001).collect()}
    mx = {(r[0], r[1]): r[2] for r in jobs.station_yearly_max(spark, sf0001).collect()}
    assert both == {k: (mn[k], mx[k]) for k in mn}


reading = st.tuples(
    st.integers(1, 4),
    st.dates(dt.date(1949, 12, 1), dt.date(2015, 1, 31)),
    st.one_of(st.none(), st.integers(-300, 350).map(lambda x: x / 10)),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=0, max_size=40), st.integers(1, 5))
def test_reports_ignore_partitioning(spark, rows, n_parts):
    raw = spark.createDataFrame([(s, d.isoformat(), "12:00:00", t, "G") for s, d, t in rows], TEMPERATURE_OBS)
    spread = raw.repartition(n_parts)
    for report in (R.yearly_extremes, R.station_monthly_mean, R.monthly_count_above):
        a = [tuple(r) for r in report(R.dated_readings(raw, "temperature")).collect()]
        b = [tuple(r) for r in report(R.dated_readings(spread, "temperature")).collect()]
        assert a == b
    counted = [(d, t) for _, d, t in rows if t is not None and dt.date(1950, 1, 1) <= d <= dt.date(2014, 12, 31)]
    ext = R.yearly_extremes(R.dated_readings(raw, "temperature")).collect()
    assert {r["year"] for r in ext} == {d.year for d, _ in counted}
    assert all(r["min_temperature"] <= r["max_temperature"] for r in ext)
