"""Incremental file loads: which files to read, and what a load produces.

A load reads the files its feed selects whose content (path and md5) has no
load-history row for its table yet, whatever that row's status: a new file is
read once, and a changed file is read again. Parsing carries on past bad
records: a record is accepted when it has exactly the feed's number of fields
and none is longer than the column width; every other record is rejected,
counted in the load history and kept for review with its file and line.

Everything here is a pure DataFrame plan; :mod:`stagecraft.plans.bronze`
writes the results with a commit protocol.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import wall_time
from ..feeds import STAGE_ROOTS, Feed
from ..functions.paths import last_segment
from ..schemas import MAX_FIELD_CHARS
from ..sources.stages import feed_files
from .records import DEFAULT_BLOCK_LINES, assemble_records, field_columns, validate_records

LOADED = "LOADED"
PARTIALLY_LOADED = "PARTIALLY_LOADED"
LOAD_FAILED = "LOAD_FAILED"


def csv_member_rule(name: Column) -> Column:
    """An archive member is read when its name ends in ``.csv`` (any case)
    and it is not a resource-fork entry under ``__MACOSX``."""
    return F.lower(name).endswith(".csv") & ~name.startswith("__MACOSX")


def zip_member_select(members: DataFrame) -> DataFrame:
    """The CSV members of each archive, flagging the first by position."""
    qualifying = members.where(csv_member_rule(F.col("member_name"))).select(
        "archive", "member_name", "position"
    )
    firsts = qualifying.groupBy("archive").agg(F.min("position").alias("_first"))
    return qualifying.join(firsts, on="archive").select(
        "archive",
        "member_name",
        "position",
        (F.col("position") == F.col("_first")).alias("is_first"),
    )


def files_to_load(
    listing: DataFrame,
    history: DataFrame,
    feed: Feed,
    roots: Mapping[str, str] = STAGE_ROOTS,
) -> DataFrame:
    """The feed's files a load must read now, with ``reason`` NEW or CHANGED.

    Both inputs are small (one row per file), so these joins never touch data.
    """
    files = feed_files(listing, feed, roots).select(
        F.lit(feed.table_name).alias("table_name"),
        F.col("path").alias("file_name"),
        "md5",
    )
    mine = history.where(F.col("table_name") == F.lit(feed.table_name))
    seen = mine.select("file_name", "md5").distinct()
    known_paths = mine.select("file_name").distinct().withColumn("_known", F.lit(True))
    todo = files.join(seen, on=["file_name", "md5"], how="left_anti")
    todo = todo.join(known_paths, on="file_name", how="left")
    return todo.select(
        "table_name",
        "file_name",
        "md5",
        F.when(F.col("_known"), F.lit("CHANGED")).otherwise(F.lit("NEW")).alias("reason"),
    )


def lines_of_files(lines: DataFrame, files: DataFrame, feed: Feed) -> DataFrame:
    """Physical lines of the chosen files (and, for archives, their CSV members)."""
    chosen = files.select(F.lit(feed.stage).alias("stage"), "file_name").distinct()
    picked = lines.join(chosen, on=["stage", "file_name"], how="left_semi")
    if feed.members is not None:
        unreadable_marker = F.col("line_no") == F.lit(0)
        picked = picked.where(csv_member_rule(F.col("member")) | unreadable_marker)
    return picked


def parse_lines(
    lines: DataFrame,
    fields: tuple[str, ...],
    header_lines: int = 1,
    max_chars: int = MAX_FIELD_CHARS,
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> DataFrame:
    """Validated records of the given lines (see :mod:`.records`)."""
    records = assemble_records(lines, header_lines=header_lines, block_lines=block_lines)
    return validate_records(records, fields, max_chars)


def accepted_rows(parsed: DataFrame, fields: tuple[str, ...], load_ts: Column) -> DataFrame:
    """Raw-table rows of the accepted records, with lineage."""
    return parsed.where(F.col("accepted")).select(
        *field_columns(fields),
        last_segment(F.col("file_name")).alias("source_file"),
        load_ts.cast("timestamp_ntz").alias("load_ts"),
    )


def rejected_rows(parsed: DataFrame, table_name: str) -> DataFrame:
    """Quarantine rows of the rejected records."""
    return parsed.where(~F.col("accepted")).select(
        F.lit(table_name).alias("table_name"),
        "file_name",
        "member",
        "line_no",
        "reason",
        "field_count",
        "record",
    )


UNREADABLE = "source object could not be read"


def unreadable_files(lines: DataFrame) -> DataFrame:
    """Files a reader could not read: ``file_name, reason`` (marker line 0)."""
    return (
        lines.where(F.col("line_no") == F.lit(0))
        .groupBy("file_name")
        .agg(F.min(F.col("line").cast("string")).alias("reason"))
    )


def load_history_rows(
    parsed: DataFrame, files: DataFrame, table_name: str, load_ts: Column,
    unreadable: DataFrame | None = None,
) -> DataFrame:
    """One history row per attempted file, including files with no records.

    ``row_parsed = row_count + error_count``; the first error is the one of
    the earliest rejected record (by member, then line). A file that could
    not be read is ``LOAD_FAILED``: whatever was parsed from it before the
    failure counts as errors (at least one), and nothing of it is loaded.
    """
    per_file = parsed.groupBy("file_name").agg(
        F.count_if(F.col("accepted")).alias("row_count"),
        F.count_if(~F.col("accepted")).alias("error_count"),
        F.min_by(
            F.col("error"),
            F.when(~F.col("accepted"), F.struct(F.coalesce("member", F.lit("")), "line_no")),
        ).alias("first_error_message"),
    )
    attempted = files.select("file_name", "md5").distinct()
    joined = attempted.join(per_file, on="file_name", how="left")
    if unreadable is not None:
        joined = joined.join(unreadable, on="file_name", how="left")
        failed = F.col("reason").isNotNull()
        parsed_n = F.coalesce(F.col("row_count"), F.lit(0)) + F.coalesce(F.col("error_count"), F.lit(0))
        joined = joined.select(
            "file_name",
            "md5",
            F.when(failed, F.lit(0)).otherwise(F.col("row_count")).alias("row_count"),
            F.when(failed, F.greatest(parsed_n, F.lit(1))).otherwise(F.col("error_count")).alias(
                "error_count"
            ),
            F.when(failed, F.concat(F.lit(UNREADABLE + ": "), F.col("reason"))).otherwise(
                F.col("first_error_message")
            ).alias("first_error_message"),
        )
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
    errors = F.coalesce(F.col("error_count"), F.lit(0)).cast("long")
    status = (
        F.when((rows == 0) & (errors > 0), F.lit(LOAD_FAILED))
        .when((rows > 0) & (errors > 0), F.lit(PARTIALLY_LOADED))
        .otherwise(F.lit(LOADED))
    )
    return joined.select(
        F.lit(table_name).alias("table_name"),
        "file_name",
        status.alias("status"),
        rows.alias("row_count"),
        (rows + errors).alias("row_parsed"),
        errors.alias("error_count"),
        F.when(errors > 0, F.col("first_error_message")).alias("first_error_message"),
        load_ts.cast("timestamp_ntz").alias("last_load_time"),
        "md5",
    )


def resolve_small(df: DataFrame) -> DataFrame:
    """Evaluate a small plan once and keep it as a local relation.

    The files a load reads are one row per file, so their list is fetched once
    and planned as a literal table (broadcast where it is joined) instead of
    re-running the listing and history joins in every branch of the load plan.
    """
    rows = df.collect()
    return df.sparkSession.createDataFrame(rows, df.schema)


@dataclass
class FeedLoad:
    """What one incremental load of a feed produces."""

    feed: Feed
    files: DataFrame
    parsed: DataFrame
    rows: DataFrame
    rejects: DataFrame
    history: DataFrame


def as_ts(value: Column | dt.datetime) -> Column:
    return value if isinstance(value, Column) else wall_time(value)


def plan_feed_load(
    feed: Feed,
    listing: DataFrame,
    lines: DataFrame,
    history: DataFrame,
    load_ts: Column | dt.datetime,
    roots: Mapping[str, str] = STAGE_ROOTS,
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> FeedLoad:
    """Plan one incremental load: files to read, parsed records and outputs."""
    ts = as_ts(load_ts)
    files = resolve_small(files_to_load(listing, history, feed, roots))
    picked = lines_of_files(lines, files, feed)
    parsed = parse_lines(picked, feed.fields, feed.header_lines, MAX_FIELD_CHARS, block_lines)
    # Files that could not be read: few, so listed once and kept local.
    unreadable = resolve_small(unreadable_files(picked))
    loadable = parsed.join(unreadable.select("file_name"), on="file_name", how="left_anti")
    return FeedLoad(
        feed=feed,
        files=files,
        parsed=parsed,
        rows=accepted_rows(loadable, feed.fields, ts),
        rejects=rejected_rows(parsed, feed.table_name),
        history=load_history_rows(parsed, files, feed.table_name, ts, unreadable),
    )
