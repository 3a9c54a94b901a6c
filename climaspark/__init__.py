"""climaspark: weather-station analytics on Apache Spark.

Loads delivered temperature, precipitation and station tables, validates and types their
text fields, answers climate questions (yearly extremes, warm months, monthly means,
banded stations, regional precipitation), checks data quality, merges late deliveries,
forecasts temperature by Gaussian kernel regression, and keeps streaming versions of
the ingest and daily aggregates current as readings arrive.

Every operator is a function from DataFrames to a lazy DataFrame built from Spark's own
expressions, so Catalyst plans it and the JVM runs it.
"""

__version__ = "0.1.0"
