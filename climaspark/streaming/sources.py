"""File-stream sources and run helpers shared by the streaming jobs.

Readings arrive as files in a landing folder. A stream picks up each new file once; its
checkpoint records which files were read and which micro-batches were committed, so a
restarted job continues where it stopped without reading or writing anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """A streaming DataFrame over the files matching ``file_glob`` in ``landing_dir``."""
    reader = spark.readStream.schema(schema).format(file_format).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(landing_dir)


def run_available(query: StreamingQuery) -> None:
    """Waits until a query started with ``availableNow`` has drained its input, then
    re-raises any failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
