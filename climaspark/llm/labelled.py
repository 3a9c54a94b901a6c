"""A bounded sample of labelled texts for classifiers to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, max_rows: int) -> DataFrame | None:
    """``at, text, label``: texts of ``docs`` whose ``label`` in ``labels`` is 0 or 1.

    Takes the ``max_rows`` texts of smallest hash, ``at``. A repeated text comes once for each
    label that it has, so copies can't flood the sample. None if no text is labelled.
    """
    texts = docs.select(id_col, "text", F.xxhash64("text").alias("at"))
    # Ids and hashes meet the labels; texts only join the few hashes that were chosen.
    known = texts.select(id_col, "at").join(labels.where("label in (0, 1)").select(id_col, "label").distinct(), id_col)
    known = known.select("at", "label").distinct()
    cut = known.select("at").distinct().orderBy("at").limit(max_rows).agg(F.max("at")).first()[0]
    if cut is None:
        return None
    # At most two labels for each of max_rows hashes.
    taken = F.broadcast(known.where(F.col("at") <= cut))
    return texts.where(F.col("at") <= cut).join(taken, "at").select("at", "text", "label").distinct()
