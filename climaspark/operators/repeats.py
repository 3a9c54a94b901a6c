"""Counting repeated rows in tasks of a bounded size.

Spark combines rows before a shuffle, in a table in memory that holds all different rows of a task.
Where nearly all rows differ that saves nothing, and a Parquet file of readings packs tens of
millions of them into one task. So rows are dealt out first here, to as many tasks as they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Their table takes about 70 MB.
ROWS_PER_TASK = 500_000
#: So many tasks share the copies of one row.
SHARES = 16


def tasks_for(n_rows: int) -> int:
    """The number of tasks among which ``n_rows`` rows are dealt out."""
    return n_rows // ROWS_PER_TASK + 1


def counted_rows(df: DataFrame, n_rows: int, count_col: str = "_n") -> DataFrame:
    """The distinct rows of ``df``, nulls equal to nulls, with the number of times each occurs.

    ``n_rows`` is about the number of rows of ``df``. Copies of one row are counted in several
    tasks, and these counts are added up.
    """
    columns = df.columns
    # Spark takes 0.0 and -0.0 for equal when it groups, so rows aren't dealt out by such columns.
    dealt_by = [name for name, kind in df.dtypes if kind not in ("double", "float")]
    tasks = tasks_for(n_rows)
    shared = df.withColumn("_share", F.monotonically_increasing_id() % SHARES).repartition(tasks, *dealt_by, "_share")
    counted = shared.groupBy(*columns, "_share").agg(F.count(F.lit(1)).alias(count_col))
    return counted.repartition(tasks, *dealt_by).groupBy(*columns).agg(F.sum(count_col).alias(count_col))
