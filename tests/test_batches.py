"""Report batches and text outputs, checked against the reports they write."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from climaspark.plans import batches as B
from climaspark.plans import climate_reports as R
from climaspark.sources.delimited import scan_stations, scan_temperature_text
from climaspark.sources.sinks import to_text_line
from climaspark.sources.tables import read_table
from tests.test_forecast import GOLDEN_PROFILE
from tests.test_report_edges import STATION_ROWS, TEMPERATURE_ROWS


def _file_lines(folder):
    parts = [p for p in glob.glob(os.path.join(folder, "part-*")) if not p.endswith(".crc")]
    assert len(parts) == 1, parts
    with open(parts[0], encoding="utf-8") as f:
        return f.read().splitlines()


#: Reports that promise no order of their lines.
UNORDERED = {"warm_day_precipitation", "warm_or_wet_days", "region_station_monthly_mean"}


def _report_lines(builders, t, p, c):
    """Each report's lines, made from every single reading instead of the shared table."""
    each = R.dated_readings(t, "temperature").withColumn("n_times", F.lit(1))
    each = each.withColumn("temperature", F.col("temperature") + F.lit(0.0))  # -0.0 is written as 0.0
    built = {name: build(each, p, c) for name, build in builders.items()}
    return {name: [r[0] for r in df.select(to_text_line(df)).collect()] for name, df in built.items()}


def test_stated_batch_writes_each_report_in_order(spark, sf0001, scratch_dir):
    t = read_table(spark, sf0001, "temperature_obs")
    p = read_table(spark, sf0001, "precipitation_obs")
    c = read_table(spark, sf0001, "county_station_list")
    out = os.path.join(scratch_dir, "batch")
    manifest = {r["report"]: r["n_rows"] for r in B.stated_report_batch(spark, t, p, c, out).collect()}
    assert list(manifest) == list(B.STATED_REPORTS)
    expected = _report_lines(B.STATED_REPORTS, t, p, c)
    assert {name: _file_lines(os.path.join(out, name)) for name in expected} == expected
    assert manifest == {name: len(lines) for name, lines in expected.items()}
    with pytest.raises(Exception):
        B.stated_report_batch(spark, t, p, c, out)


def test_dataframe_and_classic_batches_write_their_reports(spark, sf0001, scratch_dir):
    t = read_table(spark, sf0001, "temperature_obs")
    p = read_table(spark, sf0001, "precipitation_obs")
    c = read_table(spark, sf0001, "county_station_list")
    for run, builders, sub in [
        (B.dataframe_report_batch, B.DATAFRAME_REPORTS, "df"),
        (B.classic_report_batch, B.CLASSIC_REPORTS, "classic"),
    ]:
        out = os.path.join(scratch_dir, sub)
        manifest = {r["report"]: r["n_rows"] for r in run(spark, t, p, c, out).collect()}
        expected = _report_lines(builders, t, p, c)
        assert manifest == {name: len(lines) for name, lines in expected.items()}
        for name, lines in expected.items():
            written = _file_lines(os.path.join(out, name))
            assert written == lines or name in UNORDERED and sorted(written) == sorted(lines), name


def test_export_text_formats_one_decimal_in_order(spark, sf0001, scratch_dir):
    t = read_table(spark, sf0001, "temperature_obs")
    path = os.path.join(scratch_dir, "export")
    got = [(r["line_no"], r["line"]) for r in B.export_report_text(spark, t, path).collect()]
    rows = R.yearly_extremes(R.dated_readings(t, "temperature", R.EXTREMES_YEARS)).collect()
    assert got == [(i + 1, f"{y};{mn:.1f};{mx:.1f}") for i, (y, mn, mx) in enumerate(rows)]
    assert _file_lines(path) == [line for _, line in got]
    with pytest.raises(Exception):
        B.export_report_text(spark, t, path)


def test_kernel_forecast_batch_from_text_files(spark, scratch_dir):
    t_dir = os.path.join(scratch_dir, "t")
    s_dir = os.path.join(scratch_dir, "s")
    os.makedirs(t_dir)
    os.makedirs(s_dir)
    with open(os.path.join(t_dir, "temperature-readings.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(";".join(str(v) for v in r) for r in TEMPERATURE_ROWS) + "\n")
    with open(os.path.join(s_dir, "stations.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(";".join(str(v) for v in r) for r in STATION_ROWS) + "\n")
    out = os.path.join(scratch_dir, "forecast")
    got = B.kernel_forecast_batch(spark, scan_temperature_text(spark, t_dir), scan_stations(spark, s_dir), out).collect()
    assert [r["target_time"] for r in got] == [t for t, _, _ in GOLDEN_PROFILE]
    sums = [float(x) for x in _file_lines(os.path.join(out, "temperature_sum"))]
    prods = [float(x) for x in _file_lines(os.path.join(out, "temperature_product"))]
    assert [round(x, 6) for x in sums] == [s for _, s, _ in GOLDEN_PROFILE]
    assert [round(x, 6) for x in prods] == [p for _, _, p in GOLDEN_PROFILE]
