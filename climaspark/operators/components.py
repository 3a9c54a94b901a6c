"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaspark.sources.sinks import shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that losing an
    executor costs no recomputation of what led to it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: every linked node with the smallest node it can reach.

    ``edges`` has two columns of one type that can be ordered, such as integers or structs;
    direction, repeats and self-links do not matter, and links with a null end are ignored. Each
    round links all neighbours of a node to the smallest one, first the larger neighbours and then
    the smaller ones, so that every component ends as a star around its smallest node after a
    number of rounds that grows with the logarithm of its diameter. Minima are combined before
    each shuffle, so a node with very many links costs one row per task.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = checkpointed(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    )
    state = _fingerprint(edges)
    while state[0]:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = checkpointed(
            small.select("a", F.col("low").alias("b"))
            .union(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
            .where("a != b")
            .distinct()
        )
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
