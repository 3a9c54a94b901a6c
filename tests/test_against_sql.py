"""Every query with a SQL statement of its result agrees with DuckDB on the delivered tables.

Runs at the smallest scale and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from climaspark.plans import jobs, sql_names
from tests.oracle import assert_same_rows

# Pair-level outputs are large on the odd tables; they run at the smallest scale only.
SMALL_SCALE_ONLY = {"kernel_weights", "forecast_station_map", "forecast_day_profile", "forecast_backtest"}


@pytest.mark.parametrize("name", sql_names())
def test_matches_sql_smallest_scale(spark, sf0001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf0001), sf0001, name)


@pytest.mark.parametrize("name", [n for n in sql_names() if n not in SMALL_SCALE_ONLY])
def test_matches_sql_odd_tables(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, name)
