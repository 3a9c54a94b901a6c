"""Runs a query's DuckDB SQL over the delivered tables and compares results with Spark."""

from __future__ import annotations

import math
import os

import duckdb

from climaspark.plans import load_sql

TABLES = (
    "temperature_obs",
    "precipitation_obs",
    "station_registry",
    "county_station_list",
    "forecast_requests",
    "reading_lines",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def oracle_rows(tables_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    return duckdb_rows(tables_dir, load_sql(name))


def is_ordered(sql: str) -> bool:
    """True when the statement's last clause is a top-level ORDER BY."""
    lines = [ln.strip() for ln in sql.strip().splitlines() if ln.strip()]
    return bool(lines) and lines[-1].upper().startswith("ORDER BY")


def _sort_key(r, digits):
    out = []
    for v in r:
        if isinstance(v, float):
            v = "nan" if math.isnan(v) else round(v, digits)
        out.append((v is None, str(type(v)), v if v is not None else 0))
    return tuple(out)


def _same(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_df, tables_dir: str, name: str, ordered: bool | None = None, rel: float = 1e-9):
    """Compares a Spark result with the query's DuckDB statement: columns, rows and, for
    sorted statements, order. Floats agree within a relative tolerance ``rel``."""
    sql = load_sql(name)
    cols, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered is None:
        ordered = is_ordered(sql)
    if not ordered:
        got = sorted(got, key=lambda r: _sort_key(r, 6))
        expected = sorted(expected, key=lambda r: _sort_key(r, 6))
    assert len(got) == len(expected), (len(got), len(expected))
    for i, (g, e) in enumerate(zip(got, expected)):
        assert len(g) == len(e) and all(_same(a, b, rel) for a, b in zip(g, e)), (i, g, e)
