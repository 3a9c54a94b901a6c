"""Shards for similarity search whose members and visitors meet in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_large_shards(routed: DataFrame, key: str, max_members: int) -> DataFrame:
    """Splits every shard with more than ``max_members`` members into equal parts.

    ``routed`` holds ``shard``, ``member`` (true where the row lives in the shard, false
    where it only searches it) and the row's unique ``key``. The result adds ``part``. A
    member lives in one part and searches the parts before it; a visitor searches every
    part. So each pair of members, and each visitor and member, still meet exactly once,
    however many rows one shard attracts. Visitors of shards without members go.
    """
    members = routed.where("member").groupBy("shard").agg(F.count("*").alias("members"))
    parts = members.select("shard", F.ceil(F.col("members") / max_members).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64(key), F.col("parts")).cast("int")
    last = F.when(F.col("member"), own).otherwise(F.col("parts") - 1)
    return (
        routed.join(parts, "shard")
        .withColumns({"own": own, "part": F.explode(F.sequence(F.lit(0), last))})
        .withColumn("member", F.col("member") & (F.col("part") == F.col("own")))
        .drop("own", "parts")
    )
