"""The raw ("bronze") layer on shared storage, with a commit protocol.

Layout below ``root``::

    tables/<t>/gen=<g>/load_id=<id>/       accepted rows of one load
    quarantine/<t>/gen=<g>/load_id=<id>/   rejected records of one load
    history/<t>/gen=<g>/load_id=<id>/      load-history rows (one per file)
    commits/<t>/gen=<g>/                   one row per committed load
    generations/                           one row per table reset
    run_log/                               one row per job run
    consumers/<name>/...                   change-feed checkpoints and positions

A load writes its rows, its rejects and its history rows under a fresh
``load_id``, then appends one commit row: that append is the commit. Readers
only see loads present in the commit log, so a load that stopped half way is
invisible, and its retry (a new ``load_id``) reads the same files again and
appends them once. Nothing is ever deleted: a reset starts a new generation of
the table, whose directories are empty.

Every write is a Spark job; the driver only reads tiny metadata (the current
generation, the next load id, commit counts).
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import STAGE_ROOTS, Feed
from ..functions.times import wall_time
from ..operators import loading
from ..session import hadoop_path
from ..sources import archives
from ..schemas import (
    HISTORY_SCHEMA,
    LINES_SCHEMA,
    QUARANTINE_SCHEMA,
    RUN_LOG_SCHEMA,
    TRIP_SCHEMA,
    WEATHER_SCHEMA,
)

SHORT_NAMES = {
    "BRONZE.CITIBIKE_TRIPS_NY": "trips_ny",
    "BRONZE.CITIBIKE_TRIPS_JC": "trips_jc",
    "BRONZE.NOAA_RAW_YEAR": "weather_obs",
}
TABLE_SCHEMAS = {
    "BRONZE.CITIBIKE_TRIPS_NY": TRIP_SCHEMA,
    "BRONZE.CITIBIKE_TRIPS_JC": TRIP_SCHEMA,
    "BRONZE.NOAA_RAW_YEAR": WEATHER_SCHEMA,
}

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType(), False),
        T.StructField("load_ts", T.TimestampNTZType(), True),
        T.StructField("files", T.LongType(), False),
        T.StructField("rows_loaded", T.LongType(), False),
        T.StructField("rows_rejected", T.LongType(), False),
        T.StructField("committed_at", T.TimestampNTZType(), False),
        T.StructField("location", T.StringType(), True),
        T.StructField("history_location", T.StringType(), True),
    ]
)
GENERATION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("gen", T.LongType(), False),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]
)
_LOAD_ID = T.StructField("load_id", T.LongType(), False)


def _with_load_id(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [_LOAD_ID])


def declared(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of a declared schema, in its order and types."""
    return rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _utcnow() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class LoadResult:
    """Outcome of one committed (or empty) load."""

    table_name: str
    load_id: int | None
    files: int
    rows_loaded: int
    rows_rejected: int


class Bronze:
    """The raw layer rooted at a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._generations: dict[str, int] = {}
        self._last_load_id = 0

    # ------------------------------------------------------------ paths

    def _gen_dir(self, kind: str, table_name: str, gen: int | None = None) -> str:
        g = self.generation(table_name) if gen is None else gen
        return f"{self.root}/{kind}/{SHORT_NAMES[table_name]}/gen={g}"

    # ------------------------------------------------------------ setup

    def create(self, replace: bool = False) -> "Bronze":
        """Create the layer's empty tables (if absent, or anew with ``replace``).

        With ``replace`` every table starts a new, empty generation, which
        also forgets its load history and stream positions.
        """
        if replace and self._exists(f"{self.root}/generations"):
            for table_name in SHORT_NAMES:
                self.reset(table_name)
        elif not self._exists(f"{self.root}/generations"):
            self._new_generations({name: 0 for name in SHORT_NAMES})
        self._mkdirs(f"{self.root}/run_log")
        return self

    def _new_generations(self, gens: dict[str, int]) -> None:
        """Start the given generations: empty folders, then one recorded row each."""
        for table_name, gen in gens.items():
            for kind in ("tables", "quarantine", "history", "commits"):
                self._mkdirs(self._gen_dir(kind, table_name, gen))
        rows = [(name, gen, _utcnow()) for name, gen in gens.items()]
        frame = self.spark.createDataFrame(rows, GENERATION_SCHEMA)
        frame.coalesce(1).write.mode("append").parquet(f"{self.root}/generations")
        self._generations.update(gens)

    def _mkdirs(self, path: str) -> None:
        """An empty folder reads as an empty table with the declared schema."""
        hpath, fs = hadoop_path(self.spark, path)
        fs.mkdirs(hpath)

    def _exists(self, path: str) -> bool:
        hpath, fs = hadoop_path(self.spark, path)
        return bool(fs.exists(hpath))

    # ------------------------------------------------------------ metadata

    def generation(self, table_name: str) -> int:
        """The table's current generation (read once per layer object; a
        reset through this object updates it)."""
        if table_name not in self._generations:
            gens = self.spark.read.schema(GENERATION_SCHEMA).parquet(f"{self.root}/generations")
            row = gens.where(F.col("table_name") == table_name).agg(F.max("gen")).first()
            self._generations[table_name] = int(row[0]) if row and row[0] is not None else 0
        return self._generations[table_name]

    def commits(self, table_name: str) -> DataFrame:
        """The commit log of a table's current generation."""
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._gen_dir("commits", table_name))

    def _read_committed(self, kind: str, table_name: str, schema: T.StructType) -> DataFrame:
        path = self._gen_dir(kind, table_name)
        df = self.spark.read.schema(_with_load_id(schema)).option("basePath", path).parquet(path)
        ids = self.commits(table_name).select("load_id")
        return df.join(ids, on="load_id", how="left_semi")

    def table(self, table_name: str, with_load_id: bool = False) -> DataFrame:
        """Committed rows of a raw table: its own loads plus adopted tables."""
        schema = TABLE_SCHEMAS[table_name]
        df = self._read_committed("tables", table_name, schema)
        adopted = (
            self.commits(table_name)
            .where(F.col("location").isNotNull())
            .select("load_id", "location")
            .collect()
        )
        for load_id, location in adopted:
            rows = declared(self.spark.read.parquet(location), schema)
            df = df.unionByName(rows.withColumn("load_id", F.lit(load_id).cast("long")))
        return df if with_load_id else df.drop("load_id")

    def history(self, table_name: str | None = None) -> DataFrame:
        """Committed load-history rows (of one table, or of all), adopted ones included."""
        frames = []
        for name in [table_name] if table_name else SHORT_NAMES:
            frames.append(self._read_committed("history", name, HISTORY_SCHEMA).drop("load_id"))
            adopted = self.commits(name).where(F.col("history_location").isNotNull())
            for (location,) in adopted.select("history_location").distinct().collect():
                frames.append(declared(self.spark.read.parquet(location), HISTORY_SCHEMA).where(F.col("table_name") == name))
        return reduce(DataFrame.unionByName, frames)

    def quarantine(self, table_name: str) -> DataFrame:
        return self._read_committed("quarantine", table_name, QUARANTINE_SCHEMA).drop("load_id")

    def run_log(self) -> DataFrame:
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(f"{self.root}/run_log")

    # ------------------------------------------------------------ writes

    def next_id(self) -> int:
        """A new id for a load or another run."""
        # Milliseconds since the epoch: unique per attempt and increasing, so a
        # retried load never writes into the directories of a stopped one.
        self._last_load_id = max(int(time.time() * 1000), self._last_load_id + 1)
        return self._last_load_id

    def _commit(self, table_name: str, load_id: int, load_ts, files: int, rows: int,
                rejected: int, location: str | None = None, history_location: str | None = None) -> None:
        row = self.spark.createDataFrame(
            [(load_id, load_ts, files, rows, rejected, _utcnow(), location, history_location)], COMMIT_SCHEMA
        )
        row.coalesce(1).write.mode("append").parquet(self._gen_dir("commits", table_name))

    def adopt_history(self, table_name: str, location: str) -> None:
        """Adopt the load history recorded for a table before this layer existed, by reference.

        A table that already has commits or was reset is left as it is.
        """
        if not self.generation(table_name) and self.commits(table_name).isEmpty():
            self._commit(table_name, self.next_id(), None, 0, 0, 0, history_location=location)

    def adopt_table(self, table_name: str, location: str) -> None:
        """Adopt an existing Parquet table as one baseline load, by reference.

        Nothing is copied: the commit records the location, and reads of the
        table include it (cast to the declared schema). Rows keep their own
        ``load_ts``; the commit records the newest. A reset of the table drops
        the reference and leaves the files alone. A table that already has
        loads, or was reset, is left as it is.
        """
        loads = self.commits(table_name).where(F.col("history_location").isNull())
        if self.generation(table_name) or not loads.isEmpty():
            return
        rows = declared(self.spark.read.parquet(location), TABLE_SCHEMAS[table_name])
        stats = rows.agg(F.count(F.lit(1)), F.max("load_ts")).first()
        self._commit(table_name, self.next_id(), stats[1], 0, int(stats[0]), 0, location)

    def _append(self, kind: str, table_name: str, rows: DataFrame, load_id: int,
                coalesce: int | None = None) -> None:
        path = f"{self._gen_dir(kind, table_name)}/load_id={load_id}"
        if coalesce:
            rows = rows.coalesce(coalesce)
        rows.write.mode("append").parquet(path)

    def load(self, feed: Feed, listing: DataFrame, lines: DataFrame,
             load_ts: dt.datetime | Column, log: bool = True,
             roots: dict[str, str] | None = None) -> LoadResult:
        """Run one incremental load of a feed and commit it.

        The parsed records are persisted once and feed three writes (rows,
        rejects, history); if an executor is lost, Spark recomputes the lost
        blocks from the same inputs, so the three agree.
        """
        table_name = feed.table_name
        plan = loading.plan_feed_load(
            feed, listing, lines, self.history(table_name), load_ts, roots or STAGE_ROOTS
        )
        files = plan.files
        n_files = files.count()
        if n_files == 0:
            if log:
                self.log(feed_task(feed), "SKIPPED", "no new or changed files")
            return LoadResult(table_name, None, 0, 0, 0)
        load_id = self.next_id()
        parsed = plan.parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._append("tables", table_name, plan.rows, load_id)
            self._append("quarantine", table_name, plan.rejects, load_id)
            history = plan.history.persist(StorageLevel.MEMORY_AND_DISK)
            self._append("history", table_name, history, load_id, coalesce=1)
            totals = history.agg(
                F.sum("row_count").alias("rows"),
                F.sum("error_count").alias("errors"),
                F.max("last_load_time").alias("ts"),
            ).first()
            rows, errors, ts = int(totals["rows"] or 0), int(totals["errors"] or 0), totals["ts"]
            self._commit(table_name, load_id, ts, n_files, rows, errors)
            history.unpersist()
        except Exception as exc:
            if log:
                self.log(feed_task(feed), "FAILED", f"{type(exc).__name__}: {exc}")
            raise
        finally:
            parsed.unpersist()
        if log:
            self.log(feed_task(feed), "SUCCEEDED", f"files={n_files} rows={rows} rejected={errors}")
        return LoadResult(table_name, load_id, n_files, rows, errors)

    def append_columns(self, table_name: str, delivery: DataFrame, columns: Sequence[str],
                       now: dt.datetime | None = None) -> LoadResult:
        """Append a delivery that carries only some columns of a raw table, in its own order.

        ``columns`` names the table column of each delivered column, by position;
        values (nulls too) go there unchanged. Omitted columns take their default:
        ``load_ts`` is ``now`` (by default the current time, one value for the
        whole append), all others are null. An unknown or repeated name, or a
        wrong number of names, raises :class:`ValueError` and appends nothing.
        """
        schema = TABLE_SCHEMAS[table_name]
        unknown = [name for name in columns if name not in schema.names]
        repeated = sorted({name for name in columns if list(columns).count(name) > 1})
        if unknown or repeated or len(columns) != len(delivery.columns):
            raise ValueError(
                f"{table_name}: unknown columns {unknown}, repeated columns {repeated}, "
                f"{len(columns)} names for {len(delivery.columns)} delivered columns"
            )
        load_time = now or _utcnow()
        delivered = delivery.toDF(*columns)
        defaults = {name: F.lit(None) for name in schema.names} | {"load_ts": wall_time(load_time)}
        rows = delivered.select(
            *[(F.col(f.name) if f.name in columns else defaults[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
        load_id = self.next_id()
        self._append("tables", table_name, rows, load_id)
        written = self._written("tables", table_name, load_id, schema)
        n, newest = written.agg(F.count(F.lit(1)), F.max("load_ts")).first()
        self._commit(table_name, load_id, newest or load_time, 0, n, 0)
        return LoadResult(table_name, load_id, 0, n, 0)

    def _written(self, kind: str, table_name: str, load_id: int, schema: T.StructType) -> DataFrame:
        """What a load has written, before or after its commit."""
        return self.spark.read.schema(schema).parquet(f"{self._gen_dir(kind, table_name)}/load_id={load_id}")

    def stage_lines(self, lines: DataFrame) -> DataFrame:
        """Write physical lines read from files once, as Parquet below the
        layer's root, and read them back.

        Parsing reads its input several times (quoted lines, file spans,
        cold and hot blocks); staging decompresses each file once and cuts
        the lineage back to the source files.
        """
        path = f"{self.root}/staging/lines-{uuid.uuid4().hex}"
        lines.write.parquet(path)
        return self.spark.read.schema(LINES_SCHEMA).parquet(path)

    def file_lines(self, files: DataFrame, stage: str) -> DataFrame:
        """Physical lines of gzip or plain text files (``path, file_name``), staged once.

        Spark's text source reads and decompresses in the JVM. A file that it
        cannot read fails the whole read; the files are then read one by
        one, so the bad file is reported and the others load.
        """
        try:
            return archives.text_lines(self.spark, files, stage, f"{self.root}/staging/text-{uuid.uuid4().hex}")
        except (Py4JJavaError, PySparkException):
            return self.stage_lines(archives.file_lines(files, stage))

    def load_rows(self, result: LoadResult) -> DataFrame:
        """The rows a load appended (empty when nothing was loaded)."""
        return self._of_load("tables", result, TABLE_SCHEMAS[result.table_name])

    def load_rejects(self, result: LoadResult) -> DataFrame:
        """The records a load put into quarantine."""
        return self._of_load("quarantine", result, QUARANTINE_SCHEMA)

    def load_history(self, result: LoadResult) -> DataFrame:
        """The history rows a load recorded, one for each file it attempted."""
        return self._of_load("history", result, HISTORY_SCHEMA)

    def _of_load(self, kind: str, result: LoadResult, schema: T.StructType) -> DataFrame:
        rows = self._read_committed(kind, result.table_name, schema)
        return rows.where(F.col("load_id") == F.lit(result.load_id or -1)).drop("load_id")

    def log(self, task_name: str | None, outcome: str, details: str | None = None,
            run_ts: dt.datetime | None = None) -> None:
        """Append one run-log row with its whole text."""
        row = (run_ts or _utcnow(), task_name, outcome, details)
        df = self.spark.createDataFrame([row], RUN_LOG_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(f"{self.root}/run_log")

    # ------------------------------------------------------------ reset

    def reset(self, table_name: str) -> DataFrame:
        """Empty one raw table and forget its history and stream positions.

        Returns one row: ``table_name, rows_removed, history_rows_removed``.
        The counts are taken before the new generation starts; nothing is
        deleted, the old generation simply stops being read.
        """
        exists = self._exists(f"{self.root}/generations")
        if exists:
            counts = (
                self.table(table_name).agg(F.count(F.lit(1))).first()[0],
                self.history(table_name).agg(F.count(F.lit(1))).first()[0],
            )
            gen = self.generation(table_name) + 1
        else:
            counts, gen = (0, 0), 0
        self._new_generations({table_name: gen})
        return self.spark.createDataFrame(
            [(table_name, int(counts[0]), int(counts[1]))],
            "table_name string, rows_removed bigint, history_rows_removed bigint",
        )


def feed_task(feed: Feed) -> str:
    """Run-log name of a feed's load procedure."""
    return {"ny": "LOAD_CITYBIKE_NY", "jc": "LOAD_CITYBIKE_JC", "weather": "LOAD_NOAA_YEAR"}[
        feed.key
    ]
