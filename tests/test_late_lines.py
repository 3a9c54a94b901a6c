"""Late-line classification: skips, acceptance, first rejection reason, merge and audit."""

from __future__ import annotations

import datetime as dt

from climaspark.plans import late_readings as L
from climaspark.sources import late_lines as S
from climaspark.sources.tables import READING_LINES, TEMPERATURE_OBS

# Made-up late lines for the test, one per case.
LINES = [
    (1, "f1", "\ufeffStation_number;date;time;temperature;UK"),
    (2, "f1", ""),
    (3, "f1", "\r\r"),
    (4, "f1", "52310;2016-05-12;06:00:00;12.5;G\r"),
    (5, "f1", " 147430 ; 2016-10-26 ; 12:00:00 ; -4.6 ; G "),
    (6, "f1", "139840;2016-11-10;12:00:00;2.6"),
    (7, "f1", "98310;2016-11-26;00:00:00;-7.5;G;"),
    (8, "f1", ";;;;"),
    (9, "f1", "75840;06/10/2016;06:00:00;11.9;G"),
    (10, "f1", "75840;2016-10-06;6:00;11.9;G"),
    (11, "f1", "189520;2016-12-15;12:00:00;-14,4;G"),
    (12, "f1", "133300;2016-10-31;06:00:00;NA;G"),
    (13, "f2", "STATION_NUMBER;x"),
    (14, "f2", "52310;2016-05-12;06:00:00;13.0;"),
    (15, "f2", "x52310;2016-05-12;06:00:00;13.0;G"),
    (16, "f2", "52310;2016-02-30;06:00:00;13.0;G"),
    (17, "f2", "52310;2016-05-12;06:00:00;+3;G"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, READING_LINES)


def test_classification(spark):
    got = {r["line_id"]: (r["status"], r["reason"]) for r in S.classify_lines(_lines(spark)).collect()}
    assert got == {
        1: ("skipped", None),
        2: ("skipped", None),
        3: ("skipped", None),
        4: ("accepted", None),
        5: ("accepted", None),
        6: ("rejected", "field_count"),
        7: ("rejected", "field_count"),
        8: ("rejected", "bad_station"),
        9: ("rejected", "bad_date"),
        10: ("rejected", "bad_time"),
        11: ("rejected", "bad_temperature"),
        12: ("rejected", "bad_temperature"),
        13: ("skipped", None),
        14: ("accepted", None),
        15: ("rejected", "bad_station"),
        16: ("rejected", "bad_date"),
        17: ("accepted", None),
    }


def test_accepted_values_are_trimmed_and_typed(spark):
    got = {r["line_id"]: tuple(r)[2:] for r in L.parse_reading_lines(_lines(spark)).collect()}
    assert got[4] == (52310, dt.date(2016, 5, 12), "06:00:00", 12.5, "G")
    assert got[5] == (147430, dt.date(2016, 10, 26), "12:00:00", -4.6, "G")
    assert got[14][4] is None
    assert got[17][3] == 3.0


def test_audit_adds_up(spark):
    got = {r["file_name"]: tuple(r)[1:] for r in S.lines_by_file(S.classify_lines(_lines(spark))).collect()}
    assert got == {"f1": (12, 3, 2, 7), "f2": (5, 1, 2, 2)}


def test_append_keeps_everything(spark):
    obs = spark.createDataFrame([(52310, "2016-05-12", "06:00:00", 1.0, "G"), (52310, "bad", "06:00:00", 2.0, "G")], TEMPERATURE_OBS)
    out = L.append_late_readings(obs, _lines(spark))
    assert out.count() == 2 + 4
    assert out.where("source = 'obs' AND obs_date IS NULL").count() == 1


def test_merge_latest_line_wins_and_replaces_all_base_rows(spark):
    obs = spark.createDataFrame(
        [
            (52310, "2016-05-12", "06:00:00", 1.0, "G"),
            (52310, "2016-05-12", "06:00:00", 1.0, "G"),
            (52310, "2016-05-12", "06:00:00", 1.5, "Y"),
            (1, "2000-01-01", "12:00:00", 5.0, "G"),
            (1, "2000-01-01", "12:00:00", 5.0, "G"),
            (1, "2000-01-01", "25:00:00", 5.0, "G"),
        ],
        TEMPERATURE_OBS,
    )
    out = sorted(tuple(r) for r in L.merge_late_readings(obs, _lines(spark)).collect())
    key = [r for r in out if r[0] == 52310 and r[1] == dt.date(2016, 5, 12)]
    # Lines 4, 14 and 17 share the key; line 17 (the greatest id) wins.
    assert key == [(52310, dt.date(2016, 5, 12), "06:00:00", 3.0, "G")]
    assert [r for r in out if r[0] == 1] == [(1, dt.date(2000, 1, 1), "12:00:00", 5.0, "G")] * 2
