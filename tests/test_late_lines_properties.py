"""Late-line classification against a plain-Python statement of the same rules, on
generated lines that mix valid fields with every kind of damage seen in deliveries."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from climaspark.sources.late_lines import classify_lines
from climaspark.sources.tables import READING_LINES


def expected_class(line: str):
    """(status, reason) of one raw line under the delivery rules."""
    s = line[1:] if line.startswith("\ufeff") else line
    s = s.rstrip("\r")
    f = [x.strip(" ") for x in s.split(";")]
    if s == "" or f[0].lower() == "station_number":
        return "skipped", None
    if len(f) != 5:
        return "rejected", "field_count"
    if not re.fullmatch(r"[+-]?[0-9]+", f[0]) or not (-(2**63) <= int(f[0]) < 2**63):
        return "rejected", "bad_station"
    try:
        ok = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f[1]) and dt.date.fromisoformat(f[1])
    except ValueError:
        ok = False
    if not ok:
        return "rejected", "bad_date"
    if not re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", f[2]):
        return "rejected", "bad_time"
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", f[3]):
        return "rejected", "bad_temperature"
    return "accepted", None


station = st.sampled_from(["52310", " 147430 ", "", "x1", "+7", "-3", "99999999999999999999", "Station_number", "STATION_NUMBER"])
day = st.sampled_from(["2016-10-26", "2016-02-30", "2016-02-29", "06/10/2016", "2016-1-05", " 2016-11-01 ", ""])
time = st.sampled_from(["06:00:00", "24:00:00", "7:00", "23:59:59", " 12:00:00", "12.00.00", ""])
temp = st.sampled_from(["12.5", "-4.6", "4,4", "NA", "+3", "7.", "", "-0.0", " 9.7 "])
quality = st.sampled_from(["G", "Y", "", " G "])
extra = st.sampled_from(["", ";", ";x", "\r", "\r\r"])
bom = st.sampled_from(["", "\ufeff"])


@st.composite
def lines(draw):
    fields = [draw(station), draw(day), draw(time), draw(temp), draw(quality)]
    n = draw(st.integers(3, 6))
    body = ";".join(fields[:n] + ([""] * max(0, n - 5)))
    return draw(bom) + body + draw(extra)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines(), min_size=1, max_size=60))
def test_classification_matches_the_rules(spark, raw_lines):
    df = spark.createDataFrame([(i, "f", line) for i, line in enumerate(raw_lines)], READING_LINES)
    got = {r["line_id"]: (r["status"], r["reason"]) for r in classify_lines(df).collect()}
    assert got == {i: expected_class(line) for i, line in enumerate(raw_lines)}
