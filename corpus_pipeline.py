"""From raw documents to packed training sequences, stage by stage.

Each stage works on what the one before kept, and its result is written as Parquet and read
again, so a stage can be checked or repeated by itself. Stages tell rows apart by all their
columns, so documents without an id, or with one that others have too, are judged each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaspark.llm import decontamination, language_id, packing, simhash_dedup, suffix_dedup
from climaspark.llm.components import checkpointed
from climaspark.llm.queries import held_out, tokenizer_path
from climaspark.operators.joins import bounded_broadcast
from climaspark.sources.sinks import new_output_dir
from climaspark.sources.tables import read_table


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``, a 64-bit hash that equal rows share."""
    return docs.withColumn("row", F.xxhash64(*docs.columns, F.array(*[F.isnull(c) for c in docs.columns])))


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents whose text is in no known language."""
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify(docs, model)
    return found.where("not language.rejected").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one row from each group of near-duplicates: that of smallest id, or one without an
    id if none has any."""
    keyed = with_row_key(docs)
    found = simhash_dedup.near_duplicates(keyed, "row").groupBy(F.col("doc_id").alias("row"), "component_id")
    ids = keyed.select("row", "doc_id").distinct().join(found.agg(F.count("*").alias("copies")), "row")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row", "copies")).alias("first")
    kept = checkpointed(ids.groupBy("component_id").agg(first).select("first.row", "first.copies"))
    single = keyed.join(kept.where("copies = 1"), "row", "left_semi")
    # Equal rows share their key, so here all but one of them must go.
    repeated = keyed.join(bounded_broadcast(kept.where("copies > 1")), "row", "left_semi").distinct()
    return single.union(repeated).select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts passages of 200 bytes or more that also occur elsewhere; emptied documents go."""
    # The other columns go along as part of the id, which saves joining the texts back.
    rest = F.struct(*[c for c in docs.columns if c not in ("text", "n_chars")]).alias("row")
    kept = suffix_dedup.remove_repeats(docs.select(rest, "text"), "row", whole_characters=True).where("length(kept) > 0 or n_bytes = 0")
    cut = kept.select("row.*", F.col("kept").cast("string").alias("text"))
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    keyed = with_row_key(docs)
    found = decontamination.find_contamination(keyed, read_table(spark, tables, "benchmark"), "row")
    return keyed.join(found.where("size(hits) = 0").select("row"), "row", "left_semi").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2048."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeats),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed sequences."""
    docs = read_table(spark, tables, "documents")
    folder = new_output_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
