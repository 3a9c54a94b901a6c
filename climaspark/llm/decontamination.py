"""Benchmark passages in documents, by a prefix-filtered containment join.

A benchmark item is cut into windows of consecutive words. A document holds a window if it
holds all of the window's shingles in place, so it must hold the rarest one: that shingle is
the whole prefix that the join needs. Shingles are ranked by how often the documents have
them. Where a document has a window's rarest shingle, the window's start and end must fit the
document, and then its words are compared one by one. Everything runs as DataFrame
expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaspark.operators.joins import BROADCAST_MAX_ROWS, row_count_at_most

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but digits and letters; characters beyond ASCII belong to words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """A text with A-Z lower-cased, and nothing else; null becomes empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # Spark lower-cases a text that is all ASCII much faster than it translates letters.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words(text: Column) -> Column:
    """The words of a text in their own case, as an array; null has none."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), BETWEEN_WORDS), "")


def _shingle(words: Column, at: Column, size: int) -> Column:
    """The hash of ``size`` words from ``at`` on (counted from 0); null past the end."""
    hashed = F.xxhash64(F.lit(size), *[F.get(words, at + i) for i in range(size)])
    return F.when(at + size <= F.size(words), hashed)


def _document_shingles(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """``key, words, at, shingle``: every shingle of the given sizes in every document."""
    # The outer form, because Spark would put a filter on the number of words before the other
    # and split every text twice.
    placed = docs.select("key", "words", F.posexplode_outer("words").alias("at", "word"))
    if len(sizes) == 1:
        shingle = _shingle(F.col("words"), F.col("at"), sizes[0])
    else:
        shingle = F.explode(F.array(*[_shingle(F.col("words"), F.col("at"), n) for n in sizes]))
    return placed.select("key", "words", "at", shingle.alias("shingle"))


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, window_words: int) -> DataFrame:
    """``window, items``: each distinct window with the sorted ids of the items that have it.

    An item with fewer words than a window, but not none, is one window.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words(lower_ascii(F.col(text_col))).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window_words + 1))
    cut = items.where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("start"))
    cut = cut.select("item", F.slice("words", F.col("start"), window_words).alias("window"))
    return cut.groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 10,
    shingle_words: int = 3,
    broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """For every row of ``docs``, the words and benchmark items that it shares.

    Returns the id, ``n_words``, ``hits`` (the merged word ranges ``{from, to}`` inside any
    occurrence of a benchmark window, ``to`` excluded) and ``items`` (the sorted ids, as text,
    of items with occurring windows). Null and empty texts have no words and no hits. Repeated
    rows each get their result; documents are told apart by a 64-bit hash of id and text. Items
    with a null id count for hits but are not named. An empty benchmark hits nothing.
    Up to ``broadcast_rows`` benchmark shingles are sent to the documents. More are joined with
    the documents' shingles, and only documents with a match then send their words, once each.
    """
    named = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keyed = named.select("key", words(lower_ascii(F.col("text"))).alias("words"))
    windows = benchmark_windows(benchmark, item_id_col, item_text_col, window_words)
    size = F.least(F.size("window"), F.lit(shingle_words))
    sizes = sorted(r[0] for r in windows.select(size).distinct().collect()) or [shingle_words]

    # Every shingle of every window, with its place in the window.
    parts = windows.withColumn("offset", F.explode(F.sequence(F.lit(0), F.size("window") - size)))
    hashed = F.coalesce(*[F.when(size == n, _shingle(F.col("window"), F.col("offset"), n)) for n in sizes])
    parts = parts.withColumn("shingle", hashed)
    known = parts.select("shingle").distinct()
    in_docs = _document_shingles(keyed, sizes).select("shingle")
    if row_count_at_most(known, broadcast_rows):
        frequency = in_docs.join(F.broadcast(known), "shingle").groupBy("shingle").count()
    else:  # counted first, so that a shingle most documents have makes no large group
        frequency = in_docs.groupBy("shingle").count().join(known, "shingle")

    # A window no shingle of which is in the documents can't occur: the inner join drops it
    # unless all its shingles are known, and the rarest of them stands for it.
    places = F.size("window") - size + 1
    rarest = (
        parts.join(frequency, "shingle")
        .groupBy("window", "items")
        .agg(F.min(F.struct("count", "offset", "shingle")).alias("rare"), F.count("*").alias("present"))
        .where(F.col("present") == places)
    )
    prefixes = rarest.groupBy(F.col("rare.shingle").alias("shingle")).agg(
        F.collect_list(F.struct("rare.offset", "window", "items")).alias("windows")
    )
    # Places where nothing is found stay in: a filter here would move into the join, and make it
    # copy the document's words for each of its shingles.
    shingles = _document_shingles(keyed, sizes)
    if row_count_at_most(prefixes, broadcast_rows):
        met = shingles.join(F.broadcast(prefixes), "shingle")
    else:
        met = shingles.select("key", "at", "shingle").join(prefixes, "shingle").join(keyed.dropDuplicates(["key"]), "key")
    found = met.select(
        "key",
        F.filter(
            F.transform(
                "windows",
                lambda w: F.struct(
                    (F.col("at") - w["offset"]).alias("from"),
                    (F.col("at") - w["offset"] + F.size(w["window"])).alias("to"),
                    w["window"].alias("window"),
                    w["items"].alias("items"),
                ),
            ),
            lambda w: (w["from"] >= 0)
            & (w["to"] <= F.size("words"))
            & (F.slice("words", F.greatest(w["from"], F.lit(0)) + 1, F.size(w["window"])) == w["window"]),
        ).alias("found"),
    )
    ranges = F.transform("found", lambda w: F.struct(w["from"].alias("from"), w["to"].alias("to")))
    per_doc = found.groupBy("key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(ranges)))).alias("ranges"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.flatten("found.items"))))).alias("items"),
    )
    # In order of their starts, each range adds what lies behind all earlier ones.
    none = F.expr("array()").cast("array<struct<from: int, to: int>>")
    hits = F.aggregate(
        "ranges",
        none,
        lambda done, r: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["to"] >= r["from"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(
                    F.struct(
                        F.element_at(done, -1)["from"].alias("from"),
                        F.greatest(F.element_at(done, -1)["to"], r["to"]).alias("to"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(r))),
    )
    counted = named.select("key", "id", F.size(words(F.col("text"))).cast("bigint").alias("n_words"))
    return counted.join(per_doc.select("key", hits.alias("hits"), "items"), "key", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("hits", none).alias("hits"),
        F.coalesce("items", F.expr("array()").cast("array<string>")).alias("items"),
    )


def word_count(ranges: Column) -> Column:
    """How many words a list of merged ranges covers."""
    return F.aggregate(ranges, F.lit(0).cast("bigint"), lambda n, r: n + r["to"] - r["from"])
