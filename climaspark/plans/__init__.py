"""Plans: the climate reports, data-quality checks, late-line handling, kernel forecasts,
report batches, and the runnable jobs over a folder of delivered tables."""

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def load_sql(name: str) -> str:
    """DuckDB SQL stating what query ``name`` returns over the delivered tables, as views."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def sql_names() -> list[str]:
    """Names of the queries that have a SQL statement of their result."""
    return sorted(n[:-4] for n in os.listdir(SQL_DIR) if n.endswith(".sql"))
