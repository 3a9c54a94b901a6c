"""The versioned store of readings against a store built anew for each version. All readings are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from climaspark.plans.late_readings import sort_out_readings, stored_readings
from climaspark.plans.reading_history import ReadingHistory

OBS = "station_id bigint, obs_date string, obs_time string, temperature double, quality string"
LINES = "line_id bigint, file_name string, line string"


@pytest.fixture(scope="module")
def tables(spark):
    rnd = random.Random(6)

    def reading():
        return rnd.choice([1, 1, 1, 2, 9]), f"2000-01-0{rnd.randint(1, 3)}", f"0{rnd.randint(6, 8)}:00:00", float(rnd.randint(1, 2)), rnd.choice(["G", "Y"])

    obs = [reading() for _ in range(25)] + [(1, "2000-01-32", "06:00:00", 1.0, "G"), (1, "2000-01-01", "06:00:00", None, "G")]
    # Line numbers of the files overlap, and one file holds nothing usable.
    lines = [(10 * n + rnd.randint(0, 25) * 10 + n, f"file {n}", ";".join(map(str, reading()))) for n in range(3) for _ in range(14)]
    lines = list({line[0]: line for line in lines}.values()) + [(900, "last", "broken")]
    stations = spark.createDataFrame([(1,), (2,)], "station_id bigint")
    return spark.createDataFrame(obs, OBS), lines, stations


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_every_version_and_its_history(spark, tables, scratch_dir):
    obs, lines, stations = tables
    first = {}
    for at, name, _ in lines:
        first[name] = min(at, first.get(name, at))
    order = sorted(first, key=first.get)
    want = []
    for n in range(len(order) + 1):
        some = spark.createDataFrame([r for r in lines if r[1] in order[:n]], LINES)
        want.append(rows(stored_readings(sort_out_readings(obs, some, stations))))

    def check(store):
        assert [rows(store.as_of(n)) for n in range(len(want))] == want
        runs = [(r[:5], r[5], r[6]) for r in map(tuple, store.history().collect())]
        for n, held in enumerate(want):
            assert Counter(r for r, a, b in runs if a <= n and (b is None or n <= b)) == held
        touching = {(r, b + 1) for r, _, b in runs if b is not None} & {(r, a) for r, a, _ in runs}
        assert not touching and all(b is None or b < len(order) for _, _, b in runs)

    every = spark.createDataFrame(lines, LINES)
    at_once = ReadingHistory.create(f"{scratch_dir}/a", obs, stations)
    assert at_once.add_files(every, stations) == len(order)
    check(at_once)

    in_steps = ReadingHistory.create(f"{scratch_dir}/b", obs, stations)
    for n in (2, len(order)):
        in_steps.add_files(spark.createDataFrame([r for r in lines if r[1] in order[:n]], LINES), stations)
        if n == 2:
            in_steps.compact()
    check(in_steps)
    assert in_steps.add_files(every, stations) == 0
    in_steps.compact()
    check(in_steps)
    assert rows(in_steps.files()) == Counter([(None, 0), *((name, n + 1) for n, name in enumerate(order))])


def test_a_broken_off_commit_changes_nothing(spark, tables, scratch_dir, monkeypatch):
    obs, lines, stations = tables
    store = ReadingHistory.create(f"{scratch_dir}/c", obs, stations)
    before = rows(store.history())
    monkeypatch.setattr(ReadingHistory, "_commit", lambda *a, **b: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.add_files(spark.createDataFrame(lines, LINES), stations)
    assert rows(store.history()) == before
    with pytest.raises(ZeroDivisionError):
        store.compact()
    assert rows(store.history()) == before
