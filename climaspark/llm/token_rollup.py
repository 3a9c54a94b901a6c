"""Token totals by source, language and tokenizer version, kept current by signed changes.

The store is a folder of Parquet files. Each committed batch of changes adds one signed row
per group that it touches, and totals are sums over committed batches; no document is counted
twice to take in a change. A batch is first written to a folder of its own and then named in
the list of commits. A batch whose writing broke off is never named, and when a batch was
named twice (a retry of a commit that did go through) only its first attempt counts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaspark.llm.tokens import word_tokenizer

KEYS = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, documents bigint, tokens bigint, batch string, attempt string"
COMMITS = "batch string, attempt string, committed_at timestamp"


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``source, lang, sign, tokens`` for every row; a null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            counts = [len(tokenizer.ids(t.as_py())) // 4 for t in batch.column(3)]
            yield pa.record_batch([*batch.columns[:3], pa.array(counts, pa.int64())], ["source", "lang", "sign", "tokens"])

    texts = docs.select(F.col("source").cast("string"), F.col("lang").cast("string"), F.col("sign").cast("int"), F.col(text_col).cast("string"))
    return texts.mapInArrow(run, "source string, lang string, sign int, tokens bigint")


def signed_changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Documents to add (sign 1) and to take out (sign -1), with their source, language and text.

    A revised document is both: its old version deleted and its new one inserted.
    """
    parts = [
        docs.select("source", "lang", "text", F.lit(sign).alias("sign"))
        for docs, sign in ((inserted, 1), (deleted, -1))
        if docs is not None
    ]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_committed(spark: SparkSession, store: str) -> DataFrame:
    """The signed rows of all committed batches, each batch once."""
    commits = spark.read.schema(COMMITS).parquet(os.path.join(store, "commits"))
    first = commits.groupBy("batch").agg(F.min(F.struct("committed_at", "attempt"))["attempt"].alias("attempt"))
    deltas = spark.read.schema(DELTAS).option("recursiveFileLookup", "true").parquet(os.path.join(store, "deltas"))
    return deltas.join(first, ["batch", "attempt"], "left_semi")


def commit(changes: DataFrame, store: str, batch: str, tokenizer_path: str, tokenizer_version: str) -> bool:
    """Adds a batch of signed changes to the totals; returns false if ``batch`` was committed before.

    Null sources and languages are groups of their own. An empty batch is committed too.
    """
    spark = changes.sparkSession
    spark.createDataFrame([], COMMITS).write.mode("append").parquet(os.path.join(store, "commits"))
    known = spark.read.schema(COMMITS).parquet(os.path.join(store, "commits"))
    if known.where(F.col("batch") == batch).limit(1).count():
        return False
    attempt = uuid.uuid4().hex
    sums = (
        count_tokens(changes, tokenizer_path)
        .groupBy("source", "lang")
        .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    )
    named = sums.select(
        "source", "lang", F.lit(tokenizer_version).alias("tokenizer"), "documents", "tokens", F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")
    )
    named.write.parquet(os.path.join(store, "deltas", attempt))
    done = spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at"))
    done.write.mode("append").parquet(os.path.join(store, "commits"))
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens``; groups that hold nothing any more are left out."""
    sums = read_committed(spark, store).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 or tokens != 0")
