"""Hand-made rows on period ends, thresholds and band edges, where the stated questions
and their coded variants give different answers."""

from __future__ import annotations

import datetime as dt

import pytest

from climaspark.plans import climate_reports as R
from climaspark.sources.tables import PRECIPITATION_OBS, STATIONS, TEMPERATURE_OBS

TEMPERATURE_ROWS = [
    (1, "1949-12-31", "12:00:00", 15.0, "G"),
    (1, "1950-01-01", "06:00:00", -5.0, "G"),
    (1, "2000-07-01", "06:00:00", 10.0, "G"),
    (1, "2000-07-01", "12:00:00", 20.0, "G"),
    (1, "2000-07-02", "12:00:00", 27.0, "G"),
    (2, "2000-07-01", "12:00:00", 27.0, "Y"),
    (2, "2000-07-02", "12:00:00", 31.0, "G"),
    (3, "2000-07-01", "12:00:00", 25.0, "G"),
    (2, "2012-11-10", "11:30:00", 8.0, "G"),
    (3, "2013-11-04", "23:00:00", 4.0, "G"),
    (3, "2013-11-05", "00:00:00", 9.0, "G"),
    (3, "2014-12-31", "18:00:00", -1.0, "G"),
]

PRECIPITATION_ROWS = [
    (1, "2000-07-01", "06:00:00", 60.0, "G"),
    (1, "2000-07-01", "18:00:00", 60.0, "G"),
    (1, "2000-07-02", "06:00:00", 12.0, "G"),
    (2, "2000-07-01", "06:00:00", 150.0, "G"),
    (2, "2000-07-02", "06:00:00", 110.0, "G"),
    (3, "2000-07-01", "06:00:00", 100.0, "G"),
    (3, "1992-12-31", "06:00:00", 5.0, "G"),
]

# Station 1 sits at the default forecast point, 2 one degree north, 3 one degree east.
STATION_ROWS = [
    (1, "Alpha", 2.0, 58.4274, 14.826, "1949-01-01 00:00:00", "2016-12-31 23:59:59", 90.0),
    (2, "Beta", 2.0, 59.4274, 14.826, "1949-01-01 00:00:00", "2016-12-31 23:59:59", 40.0),
    (3, "Gamma Ö", 2.0, 58.4274, 15.826, "1949-01-01 00:00:00", "2016-12-31 23:59:59", 15.0),
]


@pytest.fixture(scope="module")
def t_raw(spark):
    return spark.createDataFrame(TEMPERATURE_ROWS, TEMPERATURE_OBS)


@pytest.fixture(scope="module")
def p_raw(spark):
    return spark.createDataFrame(PRECIPITATION_ROWS, PRECIPITATION_OBS)


@pytest.fixture(scope="module")
def stations(spark):
    return spark.createDataFrame(STATION_ROWS, STATIONS)


@pytest.fixture(scope="module")
def region(stations):
    return stations.where("station_id IN (1, 3)")


def temps(t_raw, years=None):
    return R.dated_readings(t_raw, "temperature", years)


def precs(p_raw, require_value=True):
    return R.dated_readings(p_raw, "precipitation", require_value=require_value, require_station=True)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_yearly_extremes_period_ends_and_order(t_raw):
    got = rows(R.yearly_extremes(temps(t_raw, R.EXTREMES_YEARS)))
    assert got == [(2000, 10.0, 31.0), (2013, 4.0, 9.0), (2012, 8.0, 8.0), (2014, -1.0, -1.0), (1950, -5.0, -5.0)]


def test_stacked_extremes_keep_both_rows_when_equal(t_raw):
    got = rows(R.yearly_extremes_stacked(temps(t_raw)))
    assert (2012, "max", 8.0) in got and (2012, "min", 8.0) in got
    assert len(got) == 10
    assert got[0] == (2000, "max", 31.0)


def test_station_yearly_grain(t_raw):
    mx = {(r[0], r[1]): r[2] for r in rows(R.station_yearly_max(temps(t_raw))) if r[0] == 2000}
    mn = {(r[0], r[1]): r[2] for r in rows(R.station_yearly_min(temps(t_raw))) if r[0] == 2000}
    assert mx == {(2000, 1): 27.0, (2000, 2): 31.0, (2000, 3): 25.0}
    assert mn == {(2000, 1): 10.0, (2000, 2): 27.0, (2000, 3): 25.0}
    both = {(r[0], r[1]): (r[2], r[3]) for r in rows(R.station_yearly_extremes(temps(t_raw)))}
    assert both[(2000, 1)] == (10.0, 27.0)


def test_threshold_is_strict_unless_inclusive(t_raw):
    assert rows(R.monthly_count_above(temps(t_raw))) == [(2000, 7, 5)]
    assert rows(R.monthly_count_above(temps(t_raw), inclusive=True)) == [(2000, 7, 6)]


def test_distinct_stations_against_distinct_values(t_raw):
    assert rows(R.monthly_distinct_stations(temps(t_raw))) == [(2000, 7, 3)]
    assert rows(R.monthly_distinct_values(temps(t_raw))) == [(2000, 7, 4)]
    assert rows(R.approx_monthly_distinct_stations(temps(t_raw))) == [(2000, 7, 3)]


def test_true_mean_and_threshold_variant(t_raw):
    mean = {(r[0], r[1], r[2]): r[3] for r in rows(R.station_monthly_mean(temps(t_raw)))}
    above = {(r[0], r[1], r[2]): r[3] for r in rows(R.station_monthly_mean_above(temps(t_raw)))}
    assert mean[(2000, 7, 1)] == 19.0
    assert above[(2000, 7, 1)] == 23.5
    assert (1950, 1, 1) not in mean  # 1950 is before the 1960 start of the mean report


def test_stations_in_band_use_daily_totals_and_inclusive_edges(t_raw, p_raw):
    got = rows(R.station_extremes_in_band(temps(t_raw), precs(p_raw)))
    assert got == [(3, 25.0, 100.0), (1, 27.0, 120.0)]


def test_warm_day_precipitation_strict_band_any_amount(t_raw, p_raw):
    got = sorted(rows(R.warm_day_precipitation(temps(t_raw), precs(p_raw, False))))
    assert got == [(1, dt.date(2000, 7, 2), 27.0, 12.0), (2, dt.date(2000, 7, 1), 27.0, 150.0)]


def test_warm_or_wet_days_keep_one_sided_days(t_raw, p_raw):
    got = sorted(rows(R.warm_or_wet_days(temps(t_raw), precs(p_raw))))
    assert got == [
        (1, dt.date(2000, 7, 2), 27.0, None),
        (2, dt.date(2000, 7, 1), 27.0, 150.0),
        (2, dt.date(2000, 7, 2), None, 110.0),
    ]


def test_region_average_of_monthly_totals(p_raw, region):
    got = rows(R.region_monthly_precipitation(precs(p_raw), region))
    assert got == [(2000, 7, 116.0)]


def test_region_station_means_have_no_period(p_raw, region, spark):
    twice = region.unionByName(region.where("station_id = 1"))
    got = sorted(rows(R.region_station_monthly_mean(precs(p_raw), twice)))
    assert got == [(1, 2000, 7, 44.0), (3, 1992, 12, 5.0), (3, 2000, 7, 100.0)]


def test_region_readings_are_not_repeated_by_a_twice_listed_station(p_raw, region):
    twice = region.unionByName(region)
    assert R.region_readings(p_raw, twice).count() == 5


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], TEMPERATURE_OBS)
    out = R.yearly_extremes(temps(empty))
    assert out.count() == 0
    assert out.columns == ["year", "min_temperature", "max_temperature"]


def test_null_measures_and_bad_dates_do_not_count(spark):
    raw = spark.createDataFrame(
        [(1, "2000-07-01", "12:00:00", None, "G"), (1, "2000-07-32", "12:00:00", 50.0, "G"), (1, "2000-07-01", "12:00:00", 12.0, None)],
        TEMPERATURE_OBS,
    )
    assert rows(R.yearly_extremes(temps(raw))) == [(2000, 12.0, 12.0)]


def test_monthly_anomaly_against_the_station_normal(spark):
    raw = spark.createDataFrame(
        [
            (1, "1990-07-01", "12:00:00", 10.0, "G"),
            (1, "1990-07-02", "12:00:00", 12.0, "G"),
            (1, "1991-07-01", "12:00:00", 17.0, "G"),
            (1, "1991-08-01", "12:00:00", 20.0, "G"),
            (2, "1991-07-01", "12:00:00", 30.0, "G"),
            (1, "1959-07-01", "12:00:00", 40.0, "G"),
        ],
        TEMPERATURE_OBS,
    )
    got = rows(R.station_monthly_anomaly(temps(raw)))
    # Station 1 July normal: (10 + 12 + 17) / 3 = 13; 1959 is outside the period.
    assert got == [
        (1, 1991, 7, 17.0, 13.0, 4.0),
        (1, 1991, 8, 20.0, 20.0, 0.0),
        (2, 1991, 7, 30.0, 30.0, 0.0),
        (1, 1990, 7, 11.0, 13.0, -2.0),
    ]
