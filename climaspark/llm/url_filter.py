"""A URL filter: site rules first, gradient-boosted trees on lexical features for the rest.

The trees see no page, only how its URL is written: lengths, depth, the share of digits, entropy,
parameter counts, and how often labelled URLs of the same host suffix are blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaspark.operators.components import checkpointed
from climaspark.operators.joins import bounded_broadcast

#: Tasks that learn from the bounded sample.
SAMPLE_TASKS = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
    lower-cased; empty for a null or any other URL."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The text and the verdict of the longest rule that fits; null where none does."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, str(rule)).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe how a URL is written; all zero for an empty one."""
    host, path, size = host_of(url), path_of(url), F.greatest(F.length(url), F.lit(1))

    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    share = F.transform(F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(share, F.lit(0.0), lambda sum, p: sum - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_labels": count(host, r"[^.]+"),
        "depth": count(path, "[^/]+"),
        "digit_share": count(url, "[0-9]") / size,
        "host_digits": count(host, "[0-9]"),
        "host_hyphens": count(host, "-"),
        "parameters": F.when(url.contains("?"), count(url, "[?&][^?&=#]+")).otherwise(0),
        "entropy": entropy,
    }


def judge(
    pages: DataFrame,
    rules: list[Rule],
    labelled: DataFrame | None = None,
    url_col: str = "url",
    max_rows: int = 20_000,
    trees: int = 20,
    depth: int = 4,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    ``verdict`` is ``allow`` or ``block``: that of the longest fitting rule, or else what the trees
    say. They learn from ``labelled`` (``url`` and ``verdict``), or, without it, from the URLs that
    the rules decide, at most ``max_rows`` distinct ones of smallest hash; the suffix statistics
    cover all of them. Where labels hold only one verdict, that is the answer for every URL, and
    without labels the answer is ``allow``. Null URLs are judged as empty ones.
    """
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    text, verdict = matching_rule(host_of(url), path_of(url), rules)
    named = {"host": host_of(url), "path": path_of(url), "rule": text}
    if labelled is None:
        labelled = pages.select(url.alias("url"), verdict.alias("verdict"))
    labelled = labelled.where("url is not null and verdict in ('allow', 'block')").select("url", (F.col("verdict") == "block").cast("double").alias("label"))

    # Each suffix's share of blocked URLs, drawn towards the overall share where URLs are few.
    suffix = F.substring_index(F.col("host"), ".", -1)
    overall = labelled.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    if overall[1] == overall[2]:
        only = "block" if overall[1] == 1 else "allow"
        return pages.withColumns(named | {"verdict": F.coalesce(verdict, F.lit(only)), "block_probability": F.lit(overall[0])})
    shares = checkpointed(
        labelled.withColumn("host", host_of(F.col("url")))
        .groupBy(suffix.alias("_suffix"))
        .agg(((F.sum("label") + 10 * F.lit(overall[0])) / (F.count("*") + 10)).alias("_suffix_share"))
    )
    # There are about as many suffixes as top-level domains, and a few hold most URLs.
    shares = bounded_broadcast(shares)

    def described(df: DataFrame, url: Column) -> DataFrame:
        df = df.withColumn("_suffix", F.substring_index(host_of(url), ".", -1)).join(shares, "_suffix", "left")
        df = df.withColumn("_suffix_share", F.coalesce("_suffix_share", F.lit(overall[0])))
        features = {f"_{name}": value.cast("double") for name, value in lexical_features(url).items()}
        return VectorAssembler(inputCols=[*features, "_suffix_share"], outputCol="_features").transform(df.withColumns(features))

    sample = labelled.distinct().orderBy(F.xxhash64("url"), "url", "label").limit(max_rows)
    learner = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=trees, maxDepth=depth, seed=7)
    # Every level of every tree is a job over the sample, which is small: few tasks keep jobs short.
    model = learner.fit(described(sample, F.col("url")).select("_features", "label").repartition(SAMPLE_TASKS))
    model.setProbabilityCol("_probability").setPredictionCol("").setRawPredictionCol("")
    scored = model.transform(described(pages, url))
    probability = vector_to_array("_probability")[1]
    learned = F.when(probability > 0.5, "block").otherwise("allow")
    return scored.select(
        *[F.col(f"`{c}`") for c in pages.columns if c not in {*named, "verdict", "block_probability"}],
        *[value.alias(name) for name, value in named.items()],
        F.coalesce(verdict, learned).alias("verdict"),
        probability.alias("block_probability"),
    )
