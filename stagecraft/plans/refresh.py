"""Scheduled refresh jobs of the raw layer.

* :func:`refresh_trips` – the weekly parent task: NY load, then JC load.
* :func:`gated_weather_refresh` – the child task: load weather only when a trip
  table gained rows since the weather consumer last read them, then advance
  that consumer.
* :func:`weekly_bronze_refresh` – both tasks as one restartable job. Each load
  commits on its own, so a restart re-plans from the committed history and
  loads no file twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import wall_time
from ..feeds import JC_TRIPS, NY_TRIPS, TRIP_TASK, WEATHER_TASK, WEATHER_YEAR
from .bronze import Bronze, LoadResult


@dataclass(frozen=True)
class Positions:
    """Load times up to which a consumer has read each trip table (null: nothing read)."""

    ny: dt.datetime | None = None
    jc: dt.datetime | None = None


TRIP_TABLES = (NY_TRIPS.table_name, JC_TRIPS.table_name)
READS_SCHEMA = "table_name string, gen long, load_id long"


@dataclass(frozen=True)
class Pending:
    """What a consumer has not read of one table: rows, and the loads that brought them."""

    rows: int
    load_ids: tuple[int, ...]
    newest: dt.datetime | None  # newest load time of the whole table
    read_up_to: dt.datetime | None  # newest load time among the loads already read


def pending_loads(bronze: Bronze, table_name: str, consumer: str = "weather",
                  offset: dt.datetime | None = None) -> Pending:
    """Committed loads of a table that the consumer has not read yet.

    The consumer keeps the ids of the loads that it has read, so every committed
    load is pending exactly once, whatever its load time and whichever job
    wrote it. Only the commit log is read, except with ``offset``: then all rows
    loaded after that time are pending instead.
    """
    gen = bronze.generation(table_name)
    path = f"{bronze.root}/consumers/{consumer}/reads"
    reads = bronze.spark.read.schema(READS_SCHEMA).parquet(path) if bronze._exists(path) else None
    commits = bronze.commits(table_name).select("load_id", "load_ts", "rows_loaded", F.lit(False).alias("read"))
    if reads is not None:
        mine = reads.where((F.col("table_name") == table_name) & (F.col("gen") == gen)).select("load_id").distinct()
        commits = commits.drop("read").join(mine.withColumn("read", F.lit(True)), "load_id", "left").fillna(False, "read")
    # One small row for each load since the table was set up.
    loads = commits.collect()
    unread = [r for r in loads if not r["read"]]
    rows, newest = sum(r["rows_loaded"] for r in unread), max((r["load_ts"] for r in loads if r["load_ts"]), default=None)
    read_up_to = max((r["load_ts"] for r in loads if r["read"] and r["load_ts"]), default=None)
    if offset is not None:
        rows = bronze.table(table_name).where(F.col("load_ts") > wall_time(offset)).count()
        read_up_to = offset
    return Pending(rows, tuple(r["load_id"] for r in unread), newest, read_up_to)


def mark_read(bronze: Bronze, pending: dict[str, Pending], consumer: str = "weather") -> None:
    """Record that the consumer has read these loads; loads committed since then stay pending."""
    rows = [(name, bronze.generation(name), load_id) for name, p in pending.items() for load_id in p.load_ids]
    bronze.spark.createDataFrame(rows, READS_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{bronze.root}/consumers/{consumer}/reads"
    )


def stream_gate(ny: DataFrame, jc: DataFrame, positions: Positions) -> DataFrame:
    """Whether either trip change stream has rows past the consumer's
    positions, tested without moving them. One aggregate over both tables'
    ``load_ts`` columns; nothing else is read."""

    def after(offset):
        return F.lit(True) if offset is None else F.col("load_ts") > wall_time(offset)

    both = ny.select(F.lit(True).alias("_ny"), "load_ts").unionByName(
        jc.select(F.lit(False).alias("_ny"), "load_ts")
    )
    flags = both.agg(
        F.coalesce(F.max(F.col("_ny") & after(positions.ny)), F.lit(False)).alias("ny_has_data"),
        F.coalesce(F.max(~F.col("_ny") & after(positions.jc)), F.lit(False)).alias("jc_has_data"),
    )
    return flags.withColumn("gate_open", F.col("ny_has_data") | F.col("jc_has_data"))


def refresh_trips(bronze: Bronze, listing: DataFrame, lines: DataFrame,
                  load_ts: dt.datetime,
                  results: list[LoadResult] | None = None) -> tuple[list[LoadResult], DataFrame]:
    """Run the NY load, then the JC load, and log the task run.

    Returns the two load results and one summary row per table. Each result is
    added to ``results`` as soon as its load has committed, so a caller that
    passes a list still has them when a later load fails.
    """
    results = [] if results is None else results
    try:
        for feed in (NY_TRIPS, JC_TRIPS):
            results.append(bronze.load(feed, listing, lines, load_ts))
    except Exception as exc:
        bronze.log(TRIP_TASK, "FAILED", f"{type(exc).__name__}: {exc}")
        raise
    details = "; ".join(f"{r.table_name}: files={r.files} rows={r.rows_loaded}" for r in results)
    bronze.log(TRIP_TASK, "SUCCEEDED", details)
    summary = bronze.spark.createDataFrame(
        [(r.table_name, r.files, r.rows_loaded, r.rows_rejected) for r in results],
        "table_name string, files bigint, rows_loaded bigint, rows_rejected bigint",
    )
    return results, summary


@dataclass(frozen=True)
class GateOutcome:
    ny_pending: int
    jc_pending: int
    gate_open: bool
    outcome: str
    weather_rows: int
    positions: Positions


def gated_weather_refresh(bronze: Bronze, listing: DataFrame, weather_lines: DataFrame,
                          load_ts: dt.datetime, offsets: Positions = Positions()) -> GateOutcome:
    """Load weather only when the layer's trip tables hold loads that the weather
    consumer has not read (or rows after ``offsets``, where given).

    Testing the gate consumes nothing. The consumer advances only after the weather load: a failed one
    re-raises after logging, and the next run finds the gate as it was.
    """
    pending = {
        name: pending_loads(bronze, name, offset=offset)
        for name, offset in zip(TRIP_TABLES, (offsets.ny, offsets.jc), strict=True)
    }
    ny, jc = pending.values()
    if not ny.rows and not jc.rows:
        bronze.log(WEATHER_TASK, "SKIPPED", "no new trip rows since the last weather refresh")
        return GateOutcome(0, 0, False, "SKIPPED", 0, Positions(ny.read_up_to, jc.read_up_to))
    try:
        result = bronze.load(WEATHER_YEAR, listing, weather_lines, load_ts)
    except Exception as exc:
        bronze.log(WEATHER_TASK, "FAILED", f"{type(exc).__name__}: {exc}")
        raise
    mark_read(bronze, pending)
    bronze.log(WEATHER_TASK, "SUCCEEDED", f"rows={result.rows_loaded}")
    return GateOutcome(ny.rows, jc.rows, True, "SUCCEEDED", result.rows_loaded, Positions(ny.newest, jc.newest))


def gate_outcome_frame(bronze: Bronze, out: GateOutcome) -> DataFrame:
    return bronze.spark.createDataFrame(
        [(out.ny_pending, out.jc_pending, out.gate_open, out.outcome, out.weather_rows,
          out.positions.ny, out.positions.jc)],
        "ny_pending bigint, jc_pending bigint, gate_open boolean, outcome string, "
        "weather_rows bigint, new_offset_ny timestamp_ntz, new_offset_jc timestamp_ntz",
    )


def weekly_bronze_refresh(bronze: Bronze, listing: DataFrame, trip_lines: DataFrame,
                          weather_lines: DataFrame, load_ts: dt.datetime,
                          offsets: Positions = Positions()) -> DataFrame:
    """The scheduled weekly run: trip refresh, then the gated weather refresh.

    One row per task; a failed trip task counts the rows that it had committed before.
    """
    results: list[LoadResult] = []
    try:
        refresh_trips(bronze, listing, trip_lines, load_ts, results)
    except Exception:
        trips, weather = (TRIP_TASK, "FAILED"), (WEATHER_TASK, "SKIPPED", 0)
    else:
        trips = (TRIP_TASK, "SUCCEEDED")
        try:
            gate = gated_weather_refresh(bronze, listing, weather_lines, load_ts, offsets)
            weather = (WEATHER_TASK, gate.outcome, gate.weather_rows)
        except Exception:
            weather = (WEATHER_TASK, "FAILED", 0)
    return bronze.spark.createDataFrame(
        [(*trips, sum(r.rows_loaded for r in results)), weather],
        "task_name string, outcome string, rows_loaded bigint",
    )
