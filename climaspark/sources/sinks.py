"""Sinks: ordered single-file reports, typed tables, and the shared output folder.

Every write uses Spark's default ``errorifexists`` mode, so a job fails rather than
overwrite an earlier result.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local
    session without one gets a fresh temporary folder; on a cluster a missing setting is
    an error, because a machine-local folder is not visible to other executors.
    """
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # Spark Connect: only the session setting is visible
    if not base and sc is not None:
        base = sc.getCheckpointDir()
    if not base:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="climaspark-")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return base


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder path for one run of ``job`` under the shared folder; never reused."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(shared_dir(spark), "climaspark", job, f"{stamp}-{uuid.uuid4().hex[:12]}")


def to_text_line(df: DataFrame, sep: str = ";") -> Column:
    """One delimited text line per row: values as Spark casts them to text, nulls empty."""
    return F.concat_ws(
        sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    )


def write_single_file(
    df: DataFrame,
    path: str,
    sort: Sequence[Column | str] = (),
    sep: str = ";",
) -> None:
    """Writes a report as one headerless delimited text file, in ``sort`` order.

    ``sort`` holds column names or sort expressions over ``df``'s columns (such as
    ``F.desc("n")``). Meant for report-sized results. Fails if ``path`` exists.
    """
    keyed = df.select(to_text_line(df, sep).alias("value"), *[F.col(c) for c in df.columns])
    if sort:
        keyed = keyed.orderBy(*sort)
    write_ordered_lines(keyed.select("value"), path)


def write_ordered_lines(lines: DataFrame, path: str) -> None:
    """Writes ``lines``, one text column, as one file in the order they are in.

    Each line takes its place in the order along to the writing task, which sorts by it:
    Spark may hand a task its input partitions in any order.
    """
    placed = lines.withColumn("_place", F.monotonically_increasing_id())
    placed.repartition(1).sortWithinPartitions("_place").drop("_place").write.mode("errorifexists").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of a written text file, numbered from 1 in file order.

    Text splits are read in file order. ``monotonically_increasing_id`` keeps the split
    number in its upper 31 bits and the row's position within the split in its lower 33,
    so a line's number is its position plus the number of lines in earlier splits. The
    per-split counts form a table with one row per split; it is the only thing summed in
    order, so no task ever holds the whole file.
    """
    lines = spark.read.text(path).select(
        F.spark_partition_id().alias("_split"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).alias("_row"),
        F.col("value").alias("line"),
    )
    counts = lines.groupBy("_split").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_split", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = lines.join(F.broadcast(offsets), "_split", "inner")
    return numbered.select((F.col("_offset") + F.col("_row") + 1).cast("bigint").alias("line_no"), "line")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Writes ``df`` as a Parquet table (failing if it exists) and returns the written table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
