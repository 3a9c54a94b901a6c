"""A store of temperature readings that keeps every state it was in.

Version 0 holds the delivered readings; each late file adds a version. Nothing that was written is
changed. A commit writes one part, a folder with three tables:

* ``readings``: readings that came in, with their first version (and last one, if known);
* ``ends``: which earlier readings a later line replaced, and the last version that held them;
* ``files``: the late files and their versions.

The manifest lists the parts that make up the store. It gets a new number with each commit, so a run
that breaks off leaves parts that nobody reads, and of two runs at once only one can commit.
Compaction merges all parts into one and lists only that. Earlier parts stay until someone deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climaspark.operators.joins import restrict_to_stations
from climaspark.operators.repeats import tasks_for
from climaspark.plans.late_readings import READING_COLUMNS, READING_KEY, parse_reading_lines
from climaspark.sources.readings import parse_temperature
from climaspark.sources.sinks import shared_dir, write_table

READING = "station_id bigint, obs_date date, obs_time string, temperature double, quality string"
#: Delivered readings have no line; any late line replaces them.
DELIVERED = -1
SCHEMAS = {
    "readings": f"{READING}, line_id bigint, first_version int, last_version int",
    "ends": "station_id bigint, obs_date date, obs_time string, line_id bigint, ended int",
    "files": "file_name string, version int",
}


class ReadingHistory:
    """The store in one folder, which all executors reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @classmethod
    def create(cls, path: str, temperature_raw: DataFrame, stations: DataFrame) -> ReadingHistory:
        """A new store whose version 0 holds the usable delivered readings of known stations, exact
        repeats once. Fails if the folder has a store."""
        store = cls(temperature_raw.sparkSession, path)
        delivered = parse_temperature(temperature_raw).where("obs_date is not null and obs_time is not null and temperature is not null")
        known = restrict_to_stations(delivered, stations).select(*READING_COLUMNS)
        readings = known.repartition(tasks_for(temperature_raw.count()), *READING_KEY).distinct()
        part = store._write_part(
            readings=readings.withColumns({"line_id": F.lit(DELIVERED), "first_version": F.lit(0), "last_version": F.lit(None)}),
            files=store.spark.createDataFrame([(None, 0)], SCHEMAS["files"]),
        )
        store._commit([part], number=0)
        return store

    # --- Reading --------------------------------------------------------------------------

    def runs(self) -> DataFrame:
        """Every reading with the line it came from and the versions that hold it."""
        key = [*READING_KEY, "line_id"]
        held = self._table("readings").join(self._table("ends"), key, "left")
        return held.withColumn("last_version", F.coalesce("ended", "last_version")).drop("ended")

    def as_of(self, version: int) -> DataFrame:
        """The readings that the store held at ``version``, no two of them equal."""
        held = F.lit(version).between(F.col("first_version"), F.coalesce("last_version", F.lit(version)))
        return self.runs().where(held).select(*READING_COLUMNS)

    def files(self) -> DataFrame:
        """``file_name, version`` of the late files, and version 0 without a file."""
        return self._table("files")

    def history(self) -> DataFrame:
        """One row per reading and unbroken run of versions that hold it, both ends included.

        ``last_version`` is null if the newest version holds the reading. A reading that a later
        line delivers again unchanged keeps its row.
        """
        runs = self.runs().drop("line_id")
        # What was never touched has no neighbour to merge with.
        untouched = (F.col("first_version") == 0) & F.col("last_version").isNull()
        order = Window.partitionBy(*READING_COLUMNS).orderBy("first_version")
        broken = F.coalesce(F.lag("last_version").over(order) + 1 < F.col("first_version"), F.lit(False))
        merged = (
            runs.where(~untouched)
            .withColumn("broken", broken.cast("int"))
            .withColumn("run", F.sum("broken").over(order))
            .groupBy(*READING_COLUMNS, "run")
            .agg(F.min("first_version").alias("first_version"), F.max_by(F.struct("last_version"), "first_version").alias("last"))
            .select(*READING_COLUMNS, "first_version", "last.last_version")
        )
        return runs.where(untouched).unionByName(merged)

    # --- Writing --------------------------------------------------------------------------

    def add_files(self, lines: DataFrame, stations: DataFrame) -> int:
        """Adds one version for each late file of ``lines`` that is not in yet; returns their number.

        Files come in the order of their lowest ``line_id``. Of the late lines of one station, date
        and time, the one with the greatest ``line_id`` so far counts, in whichever file it came.
        """
        number, parts = self._manifest()
        newest = self.files().agg(F.max("version")).first()[0]
        new = lines.groupBy("file_name").agg(F.min("line_id").alias("at")).join(self.files(), "file_name", "left_anti")
        # One row per file.
        versions = new.select("file_name", (F.row_number().over(Window.orderBy("at")) + newest).alias("version"))
        part = self._write_part(files=versions)
        versions = self._read([part], "files")
        added = versions.count()
        if not added:
            return 0

        late = restrict_to_stations(parse_reading_lines(lines), stations).join(versions, "file_name")
        value = F.max_by(F.struct("temperature", "quality"), "line_id").alias("value")
        came = late.groupBy(*READING_KEY, "version").agg(value, F.max("line_id").alias("line_id"))
        held = self.runs().where("last_version is null").join(came.select(*READING_KEY).distinct(), list(READING_KEY), "left_semi")
        held = held.groupBy(*READING_KEY).agg(F.max("line_id").alias("line_id")).withColumn("version", F.lit(newest))
        order = Window.partitionBy(*READING_KEY).orderBy("version")
        before = F.max("line_id").over(order.rowsBetween(Window.unboundedPreceding, -1))
        counted = came.unionByName(held, allowMissingColumns=True).withColumn("before", before).where("before is null or line_id > before")
        last = (F.lead("version").over(order) - 1).alias("last_version")
        steps = counted.select(*READING_KEY, "value.*", "line_id", F.col("version").alias("first_version"), last)
        # Both tables come from these few rows, which take a pass over the whole store to find.
        shared_dir(self.spark)
        steps = steps.checkpoint()
        self._write_part(
            part,
            readings=steps.where(F.col("first_version") > newest),
            ends=steps.where((F.col("first_version") == newest) & F.col("last_version").isNotNull()).withColumn("ended", F.col("last_version")),
        )
        self._commit([*parts, part], number + 1)
        return added

    def compact(self) -> None:
        """Merges all parts into one. Every version stays as it is."""
        number, _ = self._manifest()
        self._commit([self._write_part(readings=self.runs(), files=self.files())], number + 1)

    def _manifest(self) -> tuple[int, list[str]]:
        """The newest manifest's number and its parts, one per commit since the last compaction."""
        listed = self.spark.read.schema("part string, number int").parquet(f"{self.path}/manifest")
        newest = listed.groupBy("number").agg(F.collect_list("part")).orderBy(F.desc("number")).first()
        return newest[0], newest[1]

    def _commit(self, parts: list[str], number: int) -> None:
        listed = self.spark.createDataFrame([(p,) for p in parts], "part string")
        listed.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/manifest/number={number}")

    def _write_part(self, part: str | None = None, **tables: DataFrame) -> str:
        part = part or uuid.uuid4().hex
        for name, table in tables.items():
            typed = table.to(self.spark.createDataFrame([], SCHEMAS[name]).schema)
            write_table(typed, f"{self.path}/parts/{part}/{name}")
        return part

    def _table(self, name: str) -> DataFrame:
        return self._read(self._manifest()[1], name)

    def _read(self, parts: list[str], name: str) -> DataFrame:
        # Parts without such a table match nothing.
        pattern = f"{self.path}/parts/{{{','.join(parts)}}}/{name}"
        try:
            return self.spark.read.schema(SCHEMAS[name]).parquet(pattern)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            # Spark sees that this is empty, and leaves out joins with it.
            return self.spark.createDataFrame([], SCHEMAS[name]).limit(0)
