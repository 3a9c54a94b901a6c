"""Climate between stations: shifts against the neighbours, storms, maps, and rain to plan for.

Readings are reduced to one row per station and day or month before anything else. What follows
grows with stations and years, not with readings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climaspark.functions.exact import exact_mean, exact_sum, exact_total, mean_from, sum_of_totals
from climaspark.functions.geo import EARTH_RADIUS_KM, haversine_km
from climaspark.operators.components import connected_components
from climaspark.operators.joins import restrict_to_stations, station_ids
from climaspark.operators.nearby import neighbouring_stations, station_places

NEIGHBOUR_KM = 100.0
#: Differences below this are rounding.
SAME = 1e-9


def station_mean_shifts(readings: DataFrame, stations: DataFrame, neighbour_km: float = NEIGHBOUR_KM) -> DataFrame:
    """``station_id, shift_year, shift, strength``: the strongest lasting shift of each station.

    ``readings`` has ``station_id``, an ``obs_date`` and a ``temperature``; only those of ``stations``
    count. Each year's temperatures are taken against the station's own calendar-month means, and
    then against its neighbours' in the same year, so that weather and climate cancel out. Of all
    ways to cut the years in two, the one whose means differ most for their spread is the shift; it
    is ``shift`` degrees from ``shift_year`` on. Years without neighbours are left out, and so are
    stations with fewer than two years or without any spread.
    """
    known = restrict_to_stations(readings, stations)
    by_month = known.groupBy("station_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(
        exact_sum("temperature").alias("total"), F.count("*").alias("n")
    )
    usual = by_month.groupBy("station_id", "month").agg(mean_from(sum_of_totals("total"), F.sum("n")).alias("usual"))
    above = F.col("n") * (mean_from("total", "n") - F.col("usual"))
    yearly = by_month.join(usual, ["station_id", "month"]).groupBy("station_id", "year").agg((F.sum(above) / F.sum("n")).alias("anomaly"))

    others = yearly.select(F.col("station_id").alias("other_station_id"), "year", F.col("anomaly").alias("other_anomaly"))
    near = neighbouring_stations(station_places(stations), neighbour_km)
    around = near.join(others, "other_station_id").groupBy("station_id", "year").agg(F.avg("other_anomaly").alias("around"))
    differences = yearly.join(around, ["station_id", "year"]).select("station_id", "year", (F.col("anomaly") - F.col("around")).alias("difference"))

    station = Window.partitionBy("station_id")
    earlier = station.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    later = station.orderBy("year").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    a, b = F.count("*").over(earlier), F.count("*").over(later)
    cuts = differences.select(
        "station_id",
        F.col("year").alias("shift_year"),
        (F.avg("difference").over(later) - F.avg("difference").over(earlier)).alias("shift"),
        (a * b / (a + b)).alias("weight"),
        F.stddev_samp("difference").over(station).alias("spread"),
    ).where((F.col("weight") > 0) & (F.col("spread") > SAME))
    cuts = cuts.select("station_id", "shift_year", "shift", (F.col("weight") * F.pow(F.col("shift") / F.col("spread"), 2)).alias("strength"))
    strongest = cuts.withColumn("strongest", F.max("strength").over(station)).where(F.col("strength") >= F.col("strongest") - SAME)
    first = strongest.groupBy("station_id").agg(F.min(F.struct("shift_year", "shift", "strength")).alias("cut"))
    return first.select("station_id", "cut.*")


def daily_rain(readings: DataFrame) -> DataFrame:
    """``station_id, obs_date, daily_total``: what fell on each station-day, to one decimal."""
    return readings.groupBy("station_id", "obs_date").agg(exact_total("precipitation").alias("daily_total"))


#: Euler's constant, to the ten decimals in use for the Gumbel distribution.
EULER = 0.5772156649


def rain_return_levels(readings: DataFrame, return_years: tuple[int, ...] = (10, 50, 100)) -> DataFrame:
    """``station_id, n_years`` and ``level_<T>``: the daily precipitation that is reached once in T years.

    Each station's yearly maxima follow a Gumbel distribution, fitted by their mean and standard
    deviation. Stations with a single year are left out.
    """
    yearly = daily_rain(readings).groupBy("station_id", F.year("obs_date").alias("year")).agg(F.max("daily_total").alias("most"))
    fitted = yearly.groupBy("station_id").agg(
        F.count("*").alias("n_years"), F.avg("most").alias("mean"), F.stddev_samp("most").alias("spread")
    )

    def level(years: int) -> Column:
        spreads = math.sqrt(6) / math.pi * (EULER + math.log(math.log(years / (years - 1))))
        return (F.col("mean") - F.col("spread") * spreads).alias(f"level_{years}")

    return fitted.where("n_years >= 2").select("station_id", "n_years", *[level(t) for t in return_years])


def storm_footprints(readings: DataFrame, stations: DataFrame, wet_mm: float = 100.0, link_km: float = 25.0) -> DataFrame:
    """One row per storm: when and where it began, how far it reached, and how much fell.

    A station-day with at least ``wet_mm`` belongs to the same storm as those at the same station or
    at most ``link_km`` away on the same day, the day before or the day after, and so on through any
    number of links. Only stations of the registry count.
    """
    wet = daily_rain(restrict_to_stations(readings, stations)).where(F.col("daily_total") >= wet_mm)
    wet = wet.select(F.struct("obs_date", "station_id").alias("node"), "daily_total")
    ids = station_ids(stations)
    reach = neighbouring_stations(station_places(stations), link_km).union(ids.select("station_id", F.col("station_id").alias("other")))
    next_days = F.explode(F.array(F.col("node.obs_date"), F.date_add("node.obs_date", 1)))
    reached = wet.select("node", F.col("node.station_id").alias("station_id"), next_days.alias("day")).join(reach, "station_id")
    reached = reached.select("node", F.struct(F.col("day").alias("obs_date"), F.col("other_station_id").alias("station_id")).alias("other"))
    links = reached.join(wet.select(F.col("node").alias("other")), "other").select("node", "other")
    # Nodes are ordered by date and station, so the smallest one of a storm is where it began.
    storms = wet.join(connected_components(links), "node", "left").withColumn("began", F.coalesce("component", "node"))
    return storms.groupBy("began").agg(
        F.max("node.obs_date").alias("last_date"),
        F.count_distinct("node.station_id").alias("n_stations"),
        F.count("*").alias("n_station_days"),
        exact_total("daily_total").alias("total_precipitation"),
        F.max("daily_total").alias("max_daily_precipitation"),
    ).select(
        F.col("began.obs_date").alias("first_date"), F.col("began.station_id").alias("first_station_id"),
        "last_date", "n_stations", "n_station_days", "total_precipitation", "max_daily_precipitation",
    )


#: Map points per degree.
POINTS = 10


def _tiles(at: Column) -> Column:
    """The tiles that hold a map line, counted in points, and its place in each; two on a border."""
    tile = F.floor(at / POINTS).cast("int")
    own = F.struct(tile.alias("tile"), (at - tile * POINTS).alias("place"))
    before = F.struct((tile - 1).alias("tile"), F.lit(POINTS).alias("place"))
    return F.when(at % POINTS == 0, F.array(own, before)).otherwise(F.array(own))


def temperature_map_tiles(readings: DataFrame, stations: DataFrame, reach_km: float = 100.0, bandwidth_km: float = 50.0) -> DataFrame:
    """The usual temperature of each calendar month on a grid of tenths of a degree, in tiles.

    A tile spans one degree from its south-west corner, ``tile_latitude`` and ``tile_longitude``, and
    has 11 by 11 points. A point's temperature is the mean of all stations within ``reach_km``,
    weighted by ``exp(-(km / bandwidth_km)^2)``; points without any are left out. Each point is
    computed once and then goes to every tile it touches, so tiles fit together without seams.
    """
    means = readings.groupBy("station_id", F.month("obs_date").alias("month")).agg(exact_mean("temperature").alias("mean"))
    months = range(1, 13)
    usual = means.groupBy("station_id").pivot("month", list(months)).agg(F.first("mean"))
    placed = station_places(stations).join(usual, "station_id")

    # The box around a circle on the globe; around a pole it holds every longitude.
    reach = reach_km / EARTH_RADIUS_KM
    cosine = F.cos(F.radians("latitude"))
    half_width = F.when(cosine > math.sin(reach), F.degrees(F.asin(F.least(F.lit(1.0), math.sin(reach) / cosine)))).otherwise(180.0)

    def lines(centre: str, half: Column, most: int) -> Column:
        first = F.ceil((F.col(centre) - half) * POINTS - SAME).cast("int")
        last = F.floor((F.col(centre) + half) * POINTS + SAME).cast("int")
        return F.explode(F.sequence(first, F.least(last, first + most)))

    points = placed.withColumn("row", lines("latitude", F.lit(math.degrees(reach)), 180 * POINTS)).where(F.abs("row") <= 90 * POINTS)
    points = points.withColumn("column", lines("longitude", half_width, 360 * POINTS - 1))
    points = points.withColumn("column", F.pmod(F.col("column") + 180 * POINTS, F.lit(360 * POINTS)) - 180 * POINTS)
    km = haversine_km(F.col("row") / POINTS, F.col("column") / POINTS, "latitude", "longitude")
    near = points.withColumn("km", km).where(F.col("km") <= reach_km).withColumn("weight", F.exp(-F.pow(F.col("km") / bandwidth_km, 2)))
    weighted = [
        (F.sum(F.col("weight") * F.col(f"`{m}`")) / F.sum(F.when(F.col(f"`{m}`").isNotNull(), F.col("weight")))).alias(f"{m}") for m in months
    ]
    by_month = F.explode(F.array(*[F.struct(F.lit(m).alias("month"), F.round(F.col(f"`{m}`"), 6).alias("temperature")) for m in months]))
    grid = near.groupBy("row", "column").agg(*weighted).select("row", "column", by_month.alias("of")).where("of.temperature is not null")
    tiled = grid.withColumn("north", F.explode(_tiles(F.col("row")))).withColumn("east", F.explode(_tiles(F.col("column"))))
    return tiled.where("north.tile between -90 and 89").select(
        F.col("north.tile").alias("tile_latitude"),
        (F.pmod(F.col("east.tile") + 180, F.lit(360)) - 180).alias("tile_longitude"),
        F.col("north.place").alias("grid_row"), F.col("east.place").alias("grid_column"), "of.month", "of.temperature",
    )
