"""Audit reports over the raw tables, the load history and the run log.

Every report is a declarative DataFrame plan: filters and projections reach
the Parquet scan, and aggregates run partial-then-final, so only one row per
group crosses the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.paths import last_segment
from ..functions.times import wall_time
from ..feeds import TRACKED_STATIONS


def station_filter(weather: DataFrame, stations: Sequence[str] = TRACKED_STATIONS) -> DataFrame:
    """Observations of the given stations (exact match; null never matches)."""
    return weather.where(F.col("station_id").isin(list(stations)))


def year_of(date_col: str = "observation_date") -> Column:
    """The first four characters of a date written as text."""
    return F.left(F.col(date_col), F.lit(4))


def year_filter(
    weather: DataFrame,
    years: Sequence[str] | None = None,
    between: tuple[str, str] | None = None,
) -> DataFrame:
    """Observations whose date text starts with one of ``years``, or with a
    year between the bounds (inclusive, compared as text)."""
    if years is not None:
        return weather.where(year_of().isin(list(years)))
    lo, hi = between
    exact = year_of().between(lo, hi)
    if len(lo) == 4 and len(hi) == 4 and hi.isdigit() and hi != "9999":
        # For four-character bounds the prefix test equals a plain range on
        # the column, which Parquet statistics can use to skip row groups.
        date = F.col("observation_date")
        upper = str(int(hi) + 1).zfill(4)
        return weather.where((date >= F.lit(lo)) & (date < F.lit(upper)) & exact)
    return weather.where(exact)


def name_ilike_filter(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose ``col`` matches a case-insensitive LIKE pattern."""
    return df.where(F.col(col).ilike(pattern))


def lookback_filter(df: DataFrame, col: str, now: Column | dt.datetime, days: int = 7) -> DataFrame:
    """Rows with ``col`` in ``[now - days, now]``."""
    now_col = now if isinstance(now, Column) else wall_time(now)
    lower = F.timestamp_add("DAY", F.lit(-days), now_col)
    return df.where((F.col(col) >= lower) & (F.col(col) <= now_col))


def rows_per_file(trips: DataFrame) -> DataFrame:
    """Rows per source file, ordered by file."""
    return (
        trips.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .orderBy("source_file")
    )


def bike_type_distribution(trips: DataFrame) -> DataFrame:
    """Trips per bike type (null is a group), largest first."""
    return (
        trips.groupBy("rideable_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last("rideable_type"))
    )


def start_range_by_type(trips: DataFrame) -> DataFrame:
    """Least and greatest start text per rider type and bike type.

    The last two columns are the group keys, named as the report names them.
    """
    return trips.groupBy("member_casual", "rideable_type").agg(
        F.min("started_at").alias("min_start_raw"),
        F.max("started_at").alias("max_start_raw"),
    ).select(
        "min_start_raw",
        "max_start_raw",
        F.col("rideable_type").alias("distinct_bike_types"),
        F.col("member_casual").alias("distinct_user_types"),
    )


def month_of_file(offset: int) -> Column:
    """Six characters of ``source_file`` from a 1-based position."""
    return F.substring(F.col("source_file"), offset, 6)


def rows_per_month(trips: DataFrame, offset: int) -> DataFrame:
    """Rows per month named by the source file (not by ride time)."""
    return trips.groupBy(month_of_file(offset).alias("yyyymm")).agg(
        F.count(F.lit(1)).alias("filas")
    )


# 1-based position of the month in each city's file names.
JC_MONTH_OFFSET = 4
NY_MONTH_OFFSET = 1


def monthly_city_reconciliation(
    jc: DataFrame, ny: DataFrame, missing_as_zero: bool = False
) -> DataFrame:
    """Month-by-month trip counts of both cities, months from file names.

    Each side is aggregated to one row per month before the full outer join,
    so the join moves a handful of rows whatever the table sizes. ``total``
    is null when a city lacks the month unless ``missing_as_zero``.
    """
    c = rows_per_month(jc, JC_MONTH_OFFSET).withColumnRenamed("filas", "jc")
    y = rows_per_month(ny, NY_MONTH_OFFSET).withColumnRenamed("filas", "manhattan")
    joined = c.join(y, on="yyyymm", how="full")
    jc_col, ny_col = F.col("jc"), F.col("manhattan")
    if missing_as_zero:
        total = F.coalesce(jc_col, F.lit(0)) + F.coalesce(ny_col, F.lit(0))
    else:
        total = jc_col + ny_col
    return joined.select("yyyymm", "jc", "manhattan", total.alias("total")).orderBy(
        F.asc_nulls_last("yyyymm")
    )


def table_row_counts(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """One row per labelled table with its row count (0 when empty)."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(label).alias("tabla"), "filas")
        for label, df in tables
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def table_row_counts_total(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """The row counts plus a ``Total`` row, by rolling up the per-table counts."""
    counts = table_row_counts(tables)
    rolled = counts.rollup("tabla").agg(
        F.sum("filas").cast("long").alias("filas"), F.grouping("tabla").alias("_g")
    )
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit("Total")).otherwise(F.col("tabla")).alias("tabla"),
        "filas",
    )


def element_counts(weather: DataFrame, stations: Sequence[str] = TRACKED_STATIONS) -> DataFrame:
    """Observations per element at the given stations, largest first."""
    return (
        station_filter(weather, stations)
        .groupBy("element")
        .agg(F.count(F.lit(1)).alias("num_obs"))
        .orderBy(F.desc("num_obs"), F.asc_nulls_last("element"))
    )


def station_coverage(weather: DataFrame, stations: Sequence[str] = TRACKED_STATIONS) -> DataFrame:
    """Raw first and last date per station and distinct days / 365.

    The distinct count is exact. It is computed as a two-level aggregate
    (station, date) then station, so a station holding most rows is spread
    over many tasks in the first level.
    """
    days = station_filter(weather, stations).select("station_id", "observation_date").distinct()
    return days.groupBy("station_id").agg(
        F.min("observation_date").alias("min_date"),
        F.max("observation_date").alias("max_date"),
        F.round(F.count("observation_date") / F.lit(365.0), 1).alias("num_years"),
    )


def station_year_counts(by_station: DataFrame, by_year: DataFrame,
                        stations: Sequence[str] = TRACKED_STATIONS,
                        years: Sequence[str] = ("2024", "2025", "2026")) -> DataFrame:
    """Observations per station and year from both layouts, stacked.

    Only the yearly side is restricted to the tracked stations; the
    per-station files are tracked stations by construction.
    """
    yyyy = year_of().alias("yyyy")
    side_station = (
        year_filter(by_station, years=years)
        .groupBy("station_id", yyyy)
        .agg(F.count(F.lit(1)).alias("num_obs"))
    )
    side_year = (
        station_filter(year_filter(by_year, between=(min(years), max(years))), stations)
        .groupBy("station_id", year_of().alias("yyyy"))
        .agg(F.count(F.lit(1)).alias("num_obs"))
    )
    return side_station.unionByName(side_year).orderBy(
        F.asc_nulls_last("station_id"), F.asc_nulls_last("yyyy")
    )


def _newest_first(df: DataFrame, ts_col: str, others: Sequence[str]) -> list[Column]:
    return [F.desc_nulls_first(ts_col)] + [F.asc_nulls_last(c) for c in others]


def recent_run_log(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest run-log rows; ties broken on the other columns."""
    order = _newest_first(log, "run_ts", ["task_name", "outcome", "details"])
    return log.orderBy(*order).limit(n)


def recent_task_runs(log: DataFrame, pattern: str = "%tsk%", n: int = 20) -> DataFrame:
    """The ``n`` newest runs whose task name matches ``pattern`` in any case."""
    return recent_run_log(name_ilike_filter(log, "task_name", pattern), n)


COPY_HISTORY_COLUMNS = (
    "table_name",
    "file_name",
    "status",
    "row_count",
    "row_parsed",
    "error_count",
    "first_error_message",
    "last_load_time",
)


def recent_copy_history(
    history: DataFrame,
    table_name: str,
    now: Column | dt.datetime,
    days: int = 7,
    with_row_parsed: bool = True,
) -> DataFrame:
    """One table's load attempts in the last ``days`` days, newest first."""
    cols = [c for c in COPY_HISTORY_COLUMNS if with_row_parsed or c != "row_parsed"]
    rows = lookback_filter(
        history.where(F.col("table_name") == F.lit(table_name)), "last_load_time", now, days
    )
    return rows.select(*cols).orderBy(F.desc("last_load_time"), F.asc("file_name"))


def reloaded_files(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Per raw table and source file: how many loads appended it and how many
    rows each version holds. A changed file is appended again, so ``loads``
    above 1 flags files whose rows appear more than once in the raw table.

    Two-level aggregate: (file, load) first, then file, so one file holding
    most rows is still counted in parallel.
    """
    frames = []
    for label, df in tables:
        per_load = df.groupBy("source_file", "load_ts").agg(F.count(F.lit(1)).alias("n"))
        per_file = per_load.groupBy("source_file").agg(
            F.count("load_ts").alias("loads"),
            F.sum("n").cast("long").alias("total_rows"),
            F.max("load_ts").alias("latest_load_ts"),
            F.max_by("n", "load_ts").cast("long").alias("latest_rows"),
        )
        frames.append(per_file.select(F.lit(label).alias("tabla"), "*"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.orderBy("tabla", F.asc_nulls_last("source_file"))


def current_version(df: DataFrame) -> DataFrame:
    """Rows of the latest load of each source file: the raw table as it would
    read had each changed file replaced its earlier version.

    The per-file latest load time is a small aggregate (one row per file);
    adaptive execution broadcasts it when its measured size allows.
    """
    latest = df.groupBy("source_file").agg(F.max("load_ts").alias("_latest"))
    joined = df.join(
        latest,
        (df["source_file"] == latest["source_file"]) & (df["load_ts"] == latest["_latest"]),
        "left_semi",
    )
    return joined


# A raw trip time: date, time and up to six fractional digits.
TRIP_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _trip_time(col: str) -> Column:
    text = F.col(col)
    return F.when(text.rlike(TRIP_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def trip_time_checks(trips: DataFrame, city: str, month_offset: int) -> DataFrame:
    """Plausibility of the raw trip times, per source file.

    ``bad_times``: rows whose start or end is missing or not a valid
    ``YYYY-MM-DD HH:MM:SS[.ffffff]`` time; ``end_before_start``;
    ``over_a_day``: rides longer than 24 hours; ``outside_month``: starts whose
    ``YYYYMM`` differs from the month in the file name. One aggregate, partial
    before the shuffle, so a file holding most rows is still spread.
    """
    start, end = _trip_time("started_at"), _trip_time("ended_at")
    both = start.isNotNull() & end.isNotNull()
    month = F.date_format(start, "yyyyMM")
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if(~both).alias("bad_times"),
        F.count_if(both & (end < start)).alias("end_before_start"),
        F.count_if(both & (end > F.timestamp_add("HOUR", F.lit(24), start))).alias("over_a_day"),
        F.count_if(start.isNotNull() & (month != month_of_file(month_offset))).alias(
            "outside_month"
        ),
    ).select(F.lit(city).alias("city"), "*")


def load_completeness(history: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that loads reported beside rows found, for each raw table and source file.

    ``tables`` holds the raw tables by name. A history row belongs to the source file
    that its path ends in; a side without the file counts 0.
    """
    reported = history.where(F.col("table_name").isin(*tables)).groupBy(
        "table_name", last_segment(F.col("file_name")).alias("source_file")
    ).agg(F.count("*").alias("attempts"), F.sum("row_count").alias("rows_reported"))
    found = reduce(DataFrame.unionByName, (
        rows.groupBy("source_file").agg(F.count("*").alias("rows_found")).withColumn("table_name", F.lit(name))
        for name, rows in tables.items()
    ))
    same = reported["table_name"].eqNullSafe(found["table_name"]) & reported["source_file"].eqNullSafe(found["source_file"])
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("attempts", "rows_reported", "rows_found")]
    return reported.join(found, same, "full").select(
        F.coalesce(reported["table_name"], found["table_name"]).alias("table_name"),
        F.coalesce(reported["source_file"], found["source_file"]).alias("source_file"),
        *counts,
    ).withColumn("difference", F.col("rows_found") - F.col("rows_reported"))
