"""Named jobs that run the raw layer end to end over a folder of tables.

Each function takes ``(spark, folder)``. Jobs with side effects work on a raw
layer (:class:`~stagecraft.plans.bronze.Bronze`). Loads and refreshes keep it in
the folder ``root``, where their next run finds what was loaded before; without
one, a fresh layer is made under the session's shared checkpoint folder. A new
layer adopts the folder's load history (and, where the job needs them, its raw
tables) by reference. ``load_ts`` stamps what a job loads; by default it is the next
weekly slot after the newest known load.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import feeds as FD
from ..operators import gold
from ..session import scratch_path
from ..sources import archives
from ..sources.tables import RAW_TABLE_FILES, read_table, table_path
from ..streaming.change_feed import consume_changes
from . import backfill, refresh
from .bronze import Bronze, LoadResult
from .queries import next_weekly_run
from .warehouse import Warehouse

FEED_TABLES = tuple(feed.table_name for feed in FD.FEEDS)
#: Columns of a partial trip delivery, in its own order.
DELIVERED_COLUMNS = ("member_casual", "ride_id", "ended_at", "started_at", "source_file")


def raw_layer(spark: SparkSession, folder: str, purpose: str, root: str | None = None,
              tables: tuple[str, ...] = FEED_TABLES, with_rows: bool = False) -> Bronze:
    """The raw layer in ``root``, or a new one. Its new ``tables`` adopt their part of the folder's
    load history and, with ``with_rows``, the rows that the folder has of them."""
    bronze = Bronze(spark, root or scratch_path(spark, purpose)).create()
    for table_name in tables:
        bronze.adopt_history(table_name, table_path(folder, "load_history"))
        if with_rows:
            bronze.adopt_table(table_name, table_path(folder, RAW_TABLE_FILES[table_name]))
    return bronze


def weekly_slot(bronze: Bronze, folder: str) -> dt.datetime:
    """The next weekly run after the newest load that the folder or the layer knows of."""
    loads = read_table(bronze.spark, folder, "load_history").select(F.max("last_load_time").alias("last_load_time"))
    for table_name in FEED_TABLES:
        loads = loads.union(bronze.commits(table_name).select(F.max("load_ts")))
    return bronze.spark.range(1).select(next_weekly_run(loads)).first()[0]


def _load(spark: SparkSession, folder: str, feeds: tuple[FD.Feed, ...], root: str | None,
          load_ts: dt.datetime | None) -> tuple[Bronze, list[LoadResult]]:
    """Load each feed's new and changed files, by default at the next weekly slot."""
    bronze = raw_layer(spark, folder, "loads", root, tuple(feed.table_name for feed in feeds))
    listing, slot = read_table(spark, folder, "stage_files"), load_ts or weekly_slot(bronze, folder)
    results = []
    for feed in feeds:
        lines = read_table(spark, folder, "weather_lines" if feed == FD.WEATHER_YEAR else "trip_lines")
        results.append(bronze.load(feed, listing, lines, slot))
    return bronze, results


def load_trips_ny(spark: SparkSession, folder: str, root: str | None = None,
                  load_ts: dt.datetime | None = None) -> DataFrame:
    """Run the NY trip load; returns the rows it appended."""
    bronze, (result,) = _load(spark, folder, (FD.NY_TRIPS,), root, load_ts)
    return bronze.load_rows(result)


def load_trips_jc(spark: SparkSession, folder: str, root: str | None = None,
                  load_ts: dt.datetime | None = None) -> DataFrame:
    """Run the JC trip load; returns the rows it appended."""
    bronze, (result,) = _load(spark, folder, (FD.JC_TRIPS,), root, load_ts)
    return bronze.load_rows(result)


def load_weather_year(spark: SparkSession, folder: str, root: str | None = None,
                      load_ts: dt.datetime | None = None) -> DataFrame:
    """Run the yearly weather load; returns the rows it appended."""
    bronze, (result,) = _load(spark, folder, (FD.WEATHER_YEAR,), root, load_ts)
    return bronze.load_rows(result)


def file_load_history(spark: SparkSession, folder: str, root: str | None = None,
                      load_ts: dt.datetime | None = None) -> DataFrame:
    """Run all three loads; returns the history row of each file they attempted."""
    bronze, results = _load(spark, folder, FD.FEEDS, root, load_ts)
    return reduce(DataFrame.unionByName, map(bronze.load_history, results)).drop("md5")


def rejected_trip_records(spark: SparkSession, folder: str, root: str | None = None,
                          load_ts: dt.datetime | None = None) -> DataFrame:
    """Run both trip loads; returns the records they quarantined, with file, line and reason."""
    bronze, results = _load(spark, folder, (FD.NY_TRIPS, FD.JC_TRIPS), root, load_ts)
    return reduce(DataFrame.unionByName, map(bronze.load_rejects, results))


def rejected_weather_records(spark: SparkSession, folder: str, root: str | None = None,
                             load_ts: dt.datetime | None = None) -> DataFrame:
    """Run the yearly weather load; returns the records it quarantined, with file, line and reason."""
    bronze, (result,) = _load(spark, folder, (FD.WEATHER_YEAR,), root, load_ts)
    return bronze.load_rejects(result).drop("table_name", "member")


def refresh_trips(spark: SparkSession, folder: str, root: str | None = None,
                  load_ts: dt.datetime | None = None) -> DataFrame:
    """Weekly parent task: NY load, then JC load; one summary row per table."""
    bronze = raw_layer(spark, folder, "refresh-trips", root, refresh.TRIP_TABLES)
    _, summary = refresh.refresh_trips(
        bronze,
        read_table(spark, folder, "stage_files"),
        read_table(spark, folder, "trip_lines"),
        load_ts or weekly_slot(bronze, folder),
    )
    return summary


def gated_weather_refresh(spark: SparkSession, folder: str, root: str | None = None,
                          offset_ny: dt.datetime | None = None, offset_jc: dt.datetime | None = None,
                          load_ts: dt.datetime | None = None) -> DataFrame:
    """Weekly child task: load weather if the layer has trips that the weather consumer has not
    read. Offsets (load times read up to) stand in for what the layer remembers of the consumer."""
    bronze = raw_layer(spark, folder, "gated-weather", root, with_rows=True)
    outcome = refresh.gated_weather_refresh(
        bronze,
        read_table(spark, folder, "stage_files"),
        read_table(spark, folder, "weather_lines"),
        load_ts or weekly_slot(bronze, folder),
        refresh.Positions(offset_ny, offset_jc),
    )
    return refresh.gate_outcome_frame(bronze, outcome)


def weekly_bronze_refresh(spark: SparkSession, folder: str, root: str | None = None,
                          offset_ny: dt.datetime | None = None, offset_jc: dt.datetime | None = None,
                          load_ts: dt.datetime | None = None) -> DataFrame:
    """The scheduled weekly run: trip task, then the gated weather task."""
    bronze = raw_layer(spark, folder, "weekly", root, with_rows=True)
    return refresh.weekly_bronze_refresh(
        bronze,
        read_table(spark, folder, "stage_files"),
        read_table(spark, folder, "trip_lines"),
        read_table(spark, folder, "weather_lines"),
        load_ts or weekly_slot(bronze, folder),
        refresh.Positions(offset_ny, offset_jc),
    )


def reset_bronze_table(spark: SparkSession, folder: str,
                       table_name: str = FD.JC_TRIPS.table_name) -> DataFrame:
    """Rerun setup with replace on one raw table of an adopted layer."""
    return raw_layer(spark, folder, "reset", tables=(table_name,), with_rows=True).reset(table_name)


def append_by_column_list(spark: SparkSession, folder: str, columns: tuple[str, ...] = DELIVERED_COLUMNS,
                          now: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Append trips that carry only ``columns``, in that order, to the raw JC table;
    returns the appended rows with all columns."""
    bronze = Bronze(spark, root or scratch_path(spark, "append")).create()
    delivery = read_table(spark, folder, "trips_jc")
    result = bronze.append_columns(FD.JC_TRIPS.table_name, delivery.select(*columns), columns, now)
    return bronze.load_rows(result)


def _change_feed(spark: SparkSession, folder: str, table_name: str, offset: dt.datetime | None) -> DataFrame:
    bronze = Bronze(spark, scratch_path(spark, "change-feed")).create()
    bronze.adopt_table(table_name, table_path(folder, RAW_TABLE_FILES[table_name]))
    return consume_changes(bronze, table_name, consumer="weather", offset=offset)


def ny_trip_change_feed(spark: SparkSession, folder: str, offset: dt.datetime | None = None) -> DataFrame:
    """Rows that a new consumer of the NY trip change stream receives, from ``offset`` on."""
    return _change_feed(spark, folder, FD.NY_TRIPS.table_name, offset)


def jc_trip_change_feed(spark: SparkSession, folder: str, offset: dt.datetime | None = None) -> DataFrame:
    """Rows that a new consumer of the JC trip change stream receives, from ``offset`` on."""
    return _change_feed(spark, folder, FD.JC_TRIPS.table_name, offset)


def trip_stream_gate(spark: SparkSession, folder: str, offset_ny: dt.datetime | None = None,
                     offset_jc: dt.datetime | None = None) -> DataFrame:
    """Whether either trip stream has rows for a consumer that has read up to these load times."""
    return refresh.stream_gate(
        read_table(spark, folder, "trips_ny"),
        read_table(spark, folder, "trips_jc"),
        refresh.Positions(offset_ny, offset_jc),
    )


def jc_archive_backfill(spark: SparkSession, folder: str, start: str = "202401", end: str | None = None,
                        load_ts: dt.datetime | None = None, root: str | None = None,
                        landing_dir: str | None = None) -> DataFrame:
    """Bring the monthly JC archives from ZIP bytes to raw trip rows; returns the appended rows.

    ``end`` is the current month by default. With the same ``root`` and ``landing_dir`` a
    later run appends only what has changed.
    """
    bronze = Bronze(spark, root or scratch_path(spark, "backfill")).create()
    result = backfill.backfill_archives(
        bronze, read_table(spark, folder, "source_archives"), landing_dir or f"{bronze.root}/landing",
        start, end or f"{dt.date.today():%Y%m}", load_ts or weekly_slot(bronze, folder),
    )
    return bronze.load_rows(result)


def land_jc_archives(spark: SparkSession, folder: str, start: str = "202401", end: str | None = None,
                     landing_dir: str | None = None) -> DataFrame:
    """Land the CSV member of each month's JC archive, from ``start`` to ``end``
    (by default the newest archive listed), gzip-compressed in ``landing_dir``;
    without one, in a new folder under the session's shared checkpoint folder."""
    listing = read_table(spark, folder, "stage_files")
    if end is None:
        _, last = archives.months_between_files(
            listing.where(F.col("stage") == F.lit("tripdata"))
        )
        end = last or start
    months = archives.month_range(spark, start, end)
    plan = archives.land_plan(months, listing, read_table(spark, folder, "zip_members"))
    return archives.land_planned(
        plan, read_table(spark, folder, "source_archives"), landing_dir or scratch_path(spark, "landing")
    )


def _warehouse(spark: SparkSession, folder: str, root: str | None, tables: tuple[str, ...] = refresh.TRIP_TABLES) -> Warehouse:
    return Warehouse(raw_layer(spark, folder, "warehouse", root, tables, with_rows=True))


def silver_trips(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bring the silver trip table up to date; returns each ride of both cities once, typed."""
    return _warehouse(spark, folder, root).merge_trips()


def silver_weather(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bring the silver weather table up to date and return it."""
    return _warehouse(spark, folder, root, (FD.WEATHER_YEAR.table_name,)).refresh_weather()


def station_hourly_flow(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bikes that leave and reach each station, hour by hour."""
    warehouse = _warehouse(spark, folder, root)
    return warehouse.replace("station_hourly_flow", gold.station_hourly_flow(warehouse.merge_trips()))


def station_dimension(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every station once, with its current name, its position and when it was in use."""
    warehouse = _warehouse(spark, folder, root)
    return warehouse.replace("station_dimension", gold.station_dimension(warehouse.merge_trips()))


def route_ride_times(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """How many rides go from each station to each other one, and how long they usually take."""
    warehouse = _warehouse(spark, folder, root)
    return warehouse.replace("route_ride_times", gold.route_ride_times(warehouse.merge_trips()))


def station_bikes_needed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bikes and free docks that each station needed at midnight to get through each day."""
    warehouse = _warehouse(spark, folder, root)
    return warehouse.replace("station_bikes_needed", gold.station_bikes_needed(warehouse.merge_trips()))


def daily_trips_weather(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Daily trips of each city beside that day's weather."""
    return _warehouse(spark, folder, root, FEED_TABLES).refresh_daily()


def warehouse_refresh(spark: SparkSession, folder: str, root: str | None = None, load_ts: dt.datetime | None = None) -> DataFrame:
    """The whole weekly run, from staged files to the daily table, which is returned.

    When a load fails, silver and gold stay as they were and the run raises an error;
    the next run goes on from the loads that were committed.
    """
    tasks = weekly_bronze_refresh(spark, folder, root := root or scratch_path(spark, "warehouse"), load_ts=load_ts)
    failed = [row.task_name for row in tasks.where("outcome = 'FAILED'").collect()]
    if failed:
        raise RuntimeError(f"not refreshed, because these tasks failed: {', '.join(failed)}")
    return Warehouse(Bronze(spark, root)).refresh_daily()
