"""A temperature model that is trained once and then forecasts without the readings.

Temperature is a smooth function of place, season and time of day: a least-squares fit of a few waves
over the year and the day, whose heights change with latitude and longitude. Readings of one place,
day of the year and time of day differ in nothing that the model sees. So their mean stands for all
of them, weighted by their number, which gives the same fit; the training rows are bounded by
stations and moments of the year, however many years there are.
"""

from __future__ import annotations

import math
import os

from pyspark.ml.feature import Interaction, VectorAssembler, VectorSlicer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaspark.functions.exact import exact_mean
from climaspark.functions.validity import SECONDS_PER_DAY, second_of_day, valid_date, valid_time
from climaspark.operators.joins import bounded_broadcast, restrict_to_stations
from climaspark.operators.nearby import station_places
from climaspark.sources.sinks import write_table

#: Where places count from, and the degrees that make one step.
CENTRE, STEP = (62.0, 16.0), 6.0


def _waves(turn: Column, count: int) -> list[Column]:
    """1 and the first sines and cosines of a share of a full turn."""
    angles = [turn * (2 * math.pi * n) for n in range(1, count + 1)]
    return [F.lit(1.0), *[wave(angle) for angle in angles for wave in (F.sin, F.cos)]]


def with_features(moments: DataFrame) -> DataFrame:
    """``moments`` with ``features``, from ``latitude, longitude, day`` (of the year) and ``second``.

    An unknown place counts as the centre.
    """
    north, east = (F.coalesce((F.col(c) - centre) / STEP, F.lit(0.0)) for c, centre in zip(("latitude", "longitude"), CENTRE))
    parts = {
        "_place": [F.lit(1.0), north, east, north * north, north * east, east * east],
        "_season": _waves(F.col("day") / 365.25, 2),
        "_time": _waves(F.col("second") / SECONDS_PER_DAY, 2),
    }
    for name, terms in parts.items():
        numbered = {f"{name}{i}": term for i, term in enumerate(terms)}
        moments = VectorAssembler(inputCols=list(numbered), outputCol=name).transform(moments.withColumns(numbered)).drop(*numbered)
    products = Interaction(inputCols=list(parts), outputCol="_products").transform(moments)
    # The first product is constant, which the fit adds itself.
    rest = list(range(1, math.prod(len(terms) for terms in parts.values())))
    return VectorSlicer(inputCol="_products", outputCol="features", indices=rest).transform(products).drop(*parts, "_products")


def placed_readings(t_raw: DataFrame, stations: DataFrame) -> DataFrame:
    """The registry stations' readings with a valid moment, and what the model sees of each."""
    typed = t_raw.where("temperature is not null").select(
        "station_id", valid_date("obs_date").alias("obs_date"), valid_time("obs_time").alias("obs_time"), second_of_day("obs_time").alias("second"), "temperature"
    )
    typed = restrict_to_stations(typed.where("obs_date is not null and obs_time is not null"), stations)
    return typed.withColumn("day", F.dayofyear("obs_date")).join(bounded_broadcast(station_places(stations)), "station_id", "left")


def train(readings: DataFrame, path: str) -> LinearRegressionModel:
    """Fits the model to :func:`placed_readings`, saves it at ``path`` and returns what was saved.

    Fails if ``path`` exists, or if there are no readings.
    """
    seen = ["latitude", "longitude", "day", "second"]
    means = readings.groupBy(*seen).agg(exact_mean("temperature").alias("temperature"), F.count("*").cast("double").alias("n"))
    # The slight penalty keeps the fit defined where all readings share a place or a time.
    learner = LinearRegression(labelCol="temperature", weightCol="n", solver="normal", regParam=1e-6)
    learner.fit(with_features(means)).save(path)
    return LinearRegressionModel.load(path).setPredictionCol("predicted_temperature")


def train_and_prove(t_raw: DataFrame, stations: DataFrame, requests: DataFrame, first_unseen_day: str, run_dir: str) -> DataFrame:
    """Learns from the readings before a day, and returns all later ones beside their forecasts.

    ``run_dir`` gets the saved ``model`` and its ``forecasts``: ``request_id, predicted_temperature``,
    null where a request has no valid moment.
    """
    readings = placed_readings(t_raw, stations)
    unseen = F.col("obs_date") >= F.lit(first_unseen_day).cast("date")
    model = train(readings.where(~unseen), os.path.join(run_dir, "model"))

    asked = requests.select("request_id", "latitude", "longitude", F.dayofyear(valid_date("target_date")).alias("day"), second_of_day("target_time").alias("second"))
    whole = asked.where("day is not null and second is not null")
    forecasts = asked.select("request_id").join(model.transform(with_features(whole)).select("request_id", "predicted_temperature"), "request_id", "left")
    write_table(forecasts, os.path.join(run_dir, "forecasts"))
    return model.transform(with_features(readings.where(unseen))).select("station_id", "obs_date", "obs_time", "temperature", "predicted_temperature")
