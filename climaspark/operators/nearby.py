"""Stations near each other, found through cells in space instead of comparing all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaspark.functions.geo import EARTH_RADIUS_KM, haversine_km


def station_places(stations: DataFrame) -> DataFrame:
    """``station_id, latitude, longitude``, one row per station that has a place.

    Of an id listed at several places, the southernmost one counts, then the westernmost.
    """
    placed = stations.where("station_id is not null and latitude is not null and longitude is not null")
    found = placed.groupBy("station_id").agg(F.min(F.struct("latitude", "longitude")).alias("at"))
    return found.select("station_id", "at.latitude", "at.longitude")


def neighbouring_stations(places: DataFrame, km: float) -> DataFrame:
    """``station_id, other_station_id`` for every two stations at most ``km`` apart, both ways.

    Places are cut into cubes with edges of ``km`` around the centre of the earth. The straight line
    between two places is never longer than the way over ground, so neighbours lie in the same cube
    or in cubes that touch, at the poles and at the date line too.
    """
    phi, lmb = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(phi) * F.cos(lmb), "y": F.cos(phi) * F.sin(lmb), "z": F.sin(phi)}
    # Slightly longer edges make up for rounding.
    cells = places.withColumns({name: F.floor(axis * EARTH_RADIUS_KM / (km * 1.000001)) for name, axis in axes.items()})
    around = cells.select(*[F.col(c).alias(f"other_{c}") for c in places.columns], *axes)
    for name in axes:
        around = around.withColumn(name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)))
    near = haversine_km("latitude", "longitude", "other_latitude", "other_longitude") <= km
    pairs = cells.join(around, list(axes)).where((F.col("station_id") != F.col("other_station_id")) & near)
    return pairs.select("station_id", "other_station_id")
