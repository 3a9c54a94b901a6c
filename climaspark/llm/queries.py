"""The corpus operators applied to whole tables.

Each function takes a session and the folder that holds ``<table>.parquet`` for ``documents``,
``pages``, ``embeddings``, ``benchmark`` and ``labels``, and returns one result table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climaspark.llm import (
    decontamination,
    hard_negatives,
    html_text,
    language_id,
    packing,
    quality,
    simhash_dedup,
    suffix_dedup,
    token_alignment,
    token_rollup,
    toxicity,
    url_filter,
    vector_dedup,
)
from climaspark.sources.sinks import new_output_dir
from climaspark.sources.tables import read_table

#: The sites that are always let in or kept out, whatever their URLs look like.
SITE_RULES = [
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
]
TOKENIZER = "word_bpe_49k.json"
#: The two tokenizers whose tokens are aligned.
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def tokenizer_path(folder: str | None = None, file: str = TOKENIZER) -> str:
    """A tokenizer's file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def held_out(doc_id: Column, parts: int = 4, part: int = 2) -> Column:
    """Whether a document belongs to the one of some equal parts that a classifier does not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which site rule."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return url_filter.judge(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "block_probability")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = decontamination.find_contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    n_hit = decontamination.word_count(F.col("hits"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def token_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Documents and tokens by source and language, after all documents came in over several batches.

    A sixteenth of them come as drafts first, cut to half their text, and are revised later. The
    revision is delivered twice and counts once.
    """
    store = new_output_dir(spark, "token_totals")
    docs = read_table(spark, tables, "documents")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(16))
    revised = docs.where(part == 0)
    drafts = revised.withColumn("text", F.expr("left(text, cast(length(text) / 2 as int))"))
    revision = token_rollup.signed_changes(inserted=revised, deleted=drafts)
    for batch, changes in (
        ("drafts", token_rollup.signed_changes(inserted=drafts)),
        ("first half", token_rollup.signed_changes(inserted=docs.where((part > 0) & (part < 8)))),
        ("second half", token_rollup.signed_changes(inserted=docs.where(part >= 8))),
        ("revision", revision),
        ("revision", revision),
    ):
        token_rollup.commit(changes, store, batch, tokenizer_path(), TOKENIZER)
    return token_rollup.totals(spark, store)


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """How many vectors each embedding nearly equals, and the group that they form."""
    return vector_dedup.near_duplicates(read_table(spark, tables, "embeddings"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 2048 tokens."""
    pieces = packing.pack(read_table(spark, tables, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    labels = read_table(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = quality.train(docs.where("not held_out"), labels)
    scored = quality.score(docs, weights)
    return scored.select("doc_id", "held_out", "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, from its text alone."""
    docs = read_table(spark, tables, "documents")
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify(docs, model)
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.rejected"
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document lies in 200-byte strings found elsewhere, and what is left."""
    found = suffix_dedup.remove_repeats(read_table(spark, tables, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    found = simhash_dedup.near_duplicates(read_table(spark, tables, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of each web page."""
    pages = html_text.extract(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def mined_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for each hundredth embedding and its five best positives.

    The label of every seventh vector is one class off, so that the search does not only meet
    labels that agree with the vectors' clusters.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables, "embeddings").withColumn("label", moved)
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that each document is toxic, and its worst sentences."""
    docs = read_table(spark, tables, "documents")
    docs = docs.select("doc_id", "text", held_out(F.col("doc_id"), 3, 1).alias("held_out"))
    labels = read_table(spark, tables, "labels").select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.train(docs.where("not held_out"), labels))
    predicted = F.when(F.col("toxicity.score") >= 0.7, 1).otherwise(0)
    return scored.select("doc_id", "held_out", "toxicity.score", predicted.alias("predicted"), "toxicity.sentences")


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document."""
    first, second = (tokenizer_path(file=file) for file in ALIGNED_TOKENIZERS)
    found = token_alignment.align(read_table(spark, tables, "documents"), first, second)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
