"""Joins between readings, daily aggregates, stations and forecast targets.

Broadcasting is only done behind a row-count check: a side is shipped to every executor
only when it is proven to hold at most ``max_rows`` rows. Beyond that bound an equi-join
falls back to Spark's shuffled joins (with adaptive skew handling), and the theta join
to targets to a partition-wise product.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table broadcast without question: a station registry is a few
# thousand rows; 200k rows of a few columns stay far below executor memory.
BROADCAST_MAX_ROWS = 200_000

STATION_DAY = ("station_id", "obs_date")


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` holds at most ``max_rows`` rows. Stops counting past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def join_station_days(left: DataFrame, right: DataFrame, keys: Sequence[str] = STATION_DAY) -> DataFrame:
    """Inner equi-join of two per-station-day aggregates.

    Both sides hold one row per key, so no key can be hot; Spark picks the strategy.
    """
    return left.join(right, list(keys), "inner")


def align_station_days(left: DataFrame, right: DataFrame, keys: Sequence[str] = STATION_DAY) -> DataFrame:
    """Full outer join: keys found on either side, the missing side's columns null."""
    return left.join(right, list(keys), "full_outer")


def station_ids(stations: DataFrame) -> DataFrame:
    """Distinct non-null station ids of a station list; a repeated id counts once."""
    return stations.select("station_id").where(F.col("station_id").isNotNull()).distinct()


def restrict_to_stations(df: DataFrame, stations: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Semi-join: keeps rows whose station is listed; repeated ids have no effect."""
    return df.join(bounded_broadcast(station_ids(stations), max_rows), "station_id", "left_semi")


def exclude_stations(df: DataFrame, stations: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Anti-join: keeps rows with a non-null station that is not listed."""
    ids = bounded_broadcast(station_ids(stations), max_rows)
    return df.where(F.col("station_id").isNotNull()).join(ids, "station_id", "left_anti")


def join_stations(
    df: DataFrame,
    stations: DataFrame,
    columns: Sequence[str] = ("station_name", "latitude", "longitude"),
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Inner join to the station dimension: unknown stations drop, a repeated id repeats rows."""
    dim = stations.select("station_id", *columns).where(F.col("station_id").isNotNull())
    return df.join(bounded_broadcast(dim, max_rows), "station_id", "inner")


def attach_coordinates(
    df: DataFrame,
    stations: DataFrame,
    on_missing: str = "error",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Adds ``station_latitude`` and ``station_longitude`` by station id.

    ``on_missing="error"`` fails the job on a row whose station is unknown;
    ``"drop"`` drops such rows. Station ids must be unique in ``stations``.
    """
    if on_missing not in ("error", "drop"):
        raise ValueError(f"on_missing must be 'error' or 'drop', got {on_missing!r}")
    dim = stations.select(
        "station_id",
        F.col("latitude").alias("station_latitude"),
        F.col("longitude").alias("station_longitude"),
        F.lit(True).alias("_known"),
    )
    dim = bounded_broadcast(dim, max_rows)
    if on_missing == "drop":
        return df.join(dim, "station_id", "inner").drop("_known")
    joined = df.join(dim, "station_id", "left")
    # The check is a filter so the optimizer cannot prune it as an unused column.
    checked = joined.where(
        F.when(
            F.col("_known").isNull(),
            F.raise_error(F.concat(F.lit("unknown station "), F.col("station_id").cast("string"))),
        ).otherwise(F.lit(True))
    )
    return checked.drop("_known")


def pair_with_targets(
    history: DataFrame,
    targets: DataFrame,
    condition: Callable[[DataFrame, DataFrame], object],
    consume: Callable[[DataFrame], DataFrame],
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Theta join of a large history with a target table, reduced by ``consume``.

    ``condition(history, targets)`` is the join condition and ``consume(pairs)`` reduces
    the pairs (normally an aggregation per target). At most ``max_rows`` targets are
    broadcast, so that the history is scanned in place and never shuffled. More targets
    are left to Spark's partition-wise product, which holds neither side in memory.
    Pairing is CPU-heavy, so callers should hand in a history read with enough partitions
    (see ``ensure_parallelism``).
    """
    return consume(history.join(bounded_broadcast(targets, max_rows), condition(history, targets), "inner"))
