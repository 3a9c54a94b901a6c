"""How jobs are planned for tables far larger than those of the tests; all rows are made up for the test."""

from __future__ import annotations

import re

from climaspark.operators import repeats
from climaspark.plans import data_quality as quality
from climaspark.plans.reading_history import ReadingHistory
from tests.plans import plan_text

READINGS = "station_id bigint, obs_date string, obs_time string, temperature double, quality string"


def test_repeated_rows_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", 10)
    rows = [(1, None, "06:00:00", 0.0, "G"), (1, None, "06:00:00", -0.0, "G"), (None,) * 5, *[(2, "x", None, 1.5, " G")] * 70]
    rows += [(3, "x", None, float(n), "G") for n in range(30)]
    df = spark.createDataFrame(rows, READINGS)
    counted = repeats.counted_rows(df, len(rows))
    plan = plan_text(counted, "simple")
    # Rows are dealt out to 11 tasks before any are held in memory, and nothing deals them out otherwise.
    assert plan.count("Exchange") == plan.count(", 11), REPARTITION_BY_NUM") == 2
    assert "Aggregate" not in plan.rsplit("Exchange", 1)[1]
    assert sorted(r["_n"] for r in counted.collect()) == [1] * 31 + [2, 70]
    assert quality.dedupe_readings(df).count() == 33


def test_a_compacted_store_is_read_without_joins(spark, tmp_path):
    stations = spark.createDataFrame([(1,)], "station_id bigint")
    store = ReadingHistory.create(f"{tmp_path}/store", spark.createDataFrame([(1, "2000-01-01", "06:00:00", 2.0, "G")], READINGS), stations)
    store.compact()
    assert "Join" not in plan_text(store.history(), "simple")
    assert store.history().count() == 1
