"""Silver and gold tables on top of the raw layer.

Below the raw layer's root::

    warehouse/<table>/commits/        which version of each part is current
    warehouse/<table>/run=<id>/...    the files of one run

A run writes its files first and then one commit, so readers see a table before
or after a run, never in between, and a stopped run changes nothing.

The silver trips are kept by a merge: only months that hold a changed ride, before or
after the change, are written again. What a run reads of the raw tables are the loads that
no earlier run has merged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..feeds import JC_TRIPS, NY_TRIPS, WEATHER_YEAR
from ..operators import gold, silver
from ..schemas import TRIP_FIELDS
from .bronze import Bronze
from .refresh import mark_read, pending_loads

CITIES = {"NY": NY_TRIPS.table_name, "JC": JC_TRIPS.table_name}
_RAW = ", ".join(f"{name} string" for name in ("city", *TRIP_FIELDS, "source_file"))
#: Rides as raw text beside their typed columns: a later load with an equal time is compared by text.
RIDE_SCHEMA = f"{_RAW}, load_ts timestamp_ntz"
COMMIT_SCHEMA = "part string, run long, rows long"
NO_MONTH = "none"


class Warehouse:
    """The silver and gold tables of a raw layer."""

    def __init__(self, bronze: Bronze):
        self.bronze, self.spark = bronze, bronze.spark
        self.root = f"{bronze.root}/warehouse"

    def _commits(self, table: str) -> DataFrame:
        path = f"{self.root}/{table}/commits"
        self.bronze._mkdirs(path)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(path)

    def _commit(self, table: str, run: int, rows: dict[str, int]) -> None:
        commits = self.spark.createDataFrame([(part, run, n) for part, n in rows.items()], COMMIT_SCHEMA)
        commits.coalesce(1).write.mode("append").parquet(f"{self.root}/{table}/commits")

    def _current(self, table: str) -> dict[str, int]:
        """The run that wrote each part that has rows; one entry for each month at most."""
        latest = self._commits(table).groupBy("part").agg(F.max_by("rows", "run").alias("rows"), F.max("run").alias("run"))
        return {r["part"]: r["run"] for r in latest.where("rows > 0").collect()}

    # ------------------------------------------------------------ whole tables

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a new version of a table and return it."""
        run = self.bronze.next_id()
        rows.write.parquet(f"{self.root}/{table}/run={run}")
        self._commit(table, run, {"all": 1})
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{table}/run={run}")

    def read(self, table: str) -> DataFrame:
        """The current version of a table written by :meth:`replace`."""
        return self.spark.read.parquet(f"{self.root}/{table}/run={self._current(table)['all']}")

    # ------------------------------------------------------------ silver trips

    def _rides_table(self) -> str:
        """A reset raw table starts a new silver table, which all its loads go into again."""
        return "-".join(["rides", *(str(self.bronze.generation(name)) for name in CITIES.values())])

    def _rides(self, parts: dict[str, int]) -> DataFrame:
        """The rides of these parts of the silver table, as written."""
        if not parts:
            return self.spark.createDataFrame([], RIDE_SCHEMA)
        base = f"{self.root}/{self._rides_table()}"
        paths = [f"{base}/run={run}/part={part}" for part, run in parts.items()]
        return self.spark.read.schema(RIDE_SCHEMA).parquet(*paths)

    def merge_trips(self) -> DataFrame:
        """Bring the silver trips up to date with the raw tables and return them.

        Raw rows without a ride id are added to the table :meth:`trips_for_review`.
        """
        table = self._rides_table()
        pending = {name: pending_loads(self.bronze, name, consumer=table) for name in CITIES.values()}
        if any(p.rows for p in pending.values()):
            raw = reduce(DataFrame.unionByName, (
                self.bronze.table(name, with_load_id=True).where(F.col("load_id").isin(*pending[name].load_ids))
                .drop("load_id").withColumn("city", F.lit(city))
                for city, name in CITIES.items() if pending[name].rows
            ))
            self._merge(table, raw)
            mark_read(self.bronze, pending, consumer=table)
        return self.silver_trips()

    def _merge(self, table: str, raw: DataFrame) -> None:
        run, current = self.bronze.next_id(), self._current(table)
        path = f"{self.root}/{table}/run={run}"
        new = silver.latest_rides(raw)
        parts = current
        if current:
            changed = f"{self.root}/{table}/changes/run={run}"
            new.write.parquet(changed)
            new = self.spark.read.schema(new.schema).parquet(changed)
            keys = ["city", "ride_id"]
            # Only the key columns of the table are read to find the months with older versions.
            touched = self._rides(current).select(*keys, self._part()).join(new.select(*keys), keys, "left_semi").select("part")
            touched = touched.union(new.select(self._part())).distinct()
            parts = {r["part"]: current[r["part"]] for r in touched.collect() if r["part"] in current}
        merged = silver.latest_rides(self._rides(parts).unionByName(new))
        # Rebalanced, so that a month is neither in one task nor in one file for each task.
        merged.withColumn("part", self._part()).hint("rebalance", "part").write.partitionBy("part").parquet(path)
        unnamed = raw.where(F.col("ride_id").isNull()).withColumn("run", F.lit(run))
        unnamed.write.mode("append").partitionBy("run").parquet(f"{self.root}/{table}/review")
        written = self.spark.read.schema(f"{RIDE_SCHEMA}, part string").parquet(path)
        counts = dict.fromkeys(parts, 0) | {r["part"]: r["count"] for r in written.groupBy("part").count().collect()}
        self._commit(table, run, counts)

    @staticmethod
    def _part() -> Column:
        """City and month of the start; rides without a start time have a part of their own."""
        month = F.when(silver.time_of(F.col("started_at")).isNotNull(), F.substring("started_at", 1, 7))
        return F.concat_ws("_", "city", F.coalesce(month, F.lit(NO_MONTH))).alias("part")

    def silver_trips(self) -> DataFrame:
        """Each ride of both cities once, typed."""
        return silver.typed_trips(self._rides(self._current(self._rides_table())))

    def trips_for_review(self) -> DataFrame:
        """Raw trips that have no ride id, with the ``run`` that found them."""
        path = f"{self.root}/{self._rides_table()}/review"
        self.bronze._mkdirs(path)
        return self.spark.read.schema(f"{RIDE_SCHEMA}, run long").parquet(path)

    # ------------------------------------------------------------ tables over them

    def refresh_weather(self) -> DataFrame:
        return self.replace("weather", silver.silver_weather(self.bronze.table(WEATHER_YEAR.table_name)))

    def refresh_daily(self) -> DataFrame:
        """Bring silver trips, silver weather and the daily table over them up to date."""
        return self.replace("daily_trips_weather", gold.daily_trips_weather(self.merge_trips(), self.refresh_weather()))
