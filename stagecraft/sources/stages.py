"""Stage listings: one row per object in a file area.

A listing has the columns ``name, size, md5, last_modified, stage``. It comes
either from a table of listed objects or from :func:`list_stage`, which lists
real files through Spark's ``binaryFile`` source.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import (
    FEEDS,
    STAGE_ROOTS,
    TRACKED_STATION_FILE_PATTERN,
    WEATHER_YEAR_LISTING_PATTERN,
    Feed,
)
from ..functions.paths import full_match, path_in_stage
from ..session import hadoop_path
from .hashes import file_md5

LISTING_COLUMNS = ("name", "size", "md5", "last_modified")


HASHES_SCHEMA = "name string, size long, modified timestamp, md5 string"


def list_stage(
    spark: SparkSession,
    root: str,
    stage: str,
    pattern: str | None = None,
    hashes: str | None = None,
) -> DataFrame:
    """List the files below ``root`` as a stage listing, with their content hashes.

    Names start with ``root`` as given, so loads that are told the same root select them.
    ``pattern`` has to match a file's whole path inside the stage. The listing itself reads only
    metadata; contents are hashed on the executors, in a stream. ``hashes`` is a folder that
    remembers hashes by name, size and time, so that files that have not changed aren't
    read again. ``binaryFile`` skips empty files and names starting with ``_`` or ``.``.
    """
    base = root.rstrip("/")
    path, fs = hadoop_path(spark, base)
    full = fs.makeQualified(path).toString()
    inside = F.substring("path", len(full) + 2, 1 << 30)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select(
        F.concat(F.lit(f"{base}/"), inside).alias("name"), F.col("length").alias("size"), F.col("modificationTime").alias("modified")
    )
    if pattern is not None:
        files = files.where(full_match(F.substring("name", len(base) + 2, 1 << 30), pattern))
    if hashes is None:
        hashed = files.join(_hashed(files), "name")
    else:
        known = ["name", "size", "modified"]
        store, fs = hadoop_path(spark, hashes)
        fs.mkdirs(store)  # an empty folder reads as an empty table
        stored = spark.read.schema(HASHES_SCHEMA).parquet(hashes)
        new = files.join(stored, known, "left_anti")
        new.join(_hashed(new), "name").select(*known, "md5").write.mode("append").parquet(hashes)
        stored = spark.read.schema(HASHES_SCHEMA).parquet(hashes).dropDuplicates(known)
        hashed = files.join(stored, known)
    return hashed.select(
        "name", "size", "md5", F.date_format("modified", "EEE, dd MMM yyyy HH:mm:ss 'GMT'").alias("last_modified"), F.lit(stage).alias("stage")
    )


def _hashed(files: DataFrame) -> DataFrame:
    return file_md5(files.select(F.col("name").alias("path"))).withColumnRenamed("path", "name")


def with_stage_path(listing: DataFrame, roots: Mapping[str, str] = STAGE_ROOTS) -> DataFrame:
    """Add ``path``: the object's path inside its stage."""
    return listing.withColumn("path", path_in_stage(F.col("name"), F.col("stage"), roots))


def stage_list(
    listing: DataFrame,
    stage: str,
    pattern: str | None = None,
    roots: Mapping[str, str] = STAGE_ROOTS,
) -> DataFrame:
    """``LS @stage [PATTERN]``: the stage's objects, optionally those whose
    whole path inside the stage matches ``pattern``."""
    rows = listing.where(F.col("stage") == F.lit(stage))
    if pattern is not None:
        rows = with_stage_path(rows, roots).where(full_match(F.col("path"), pattern))
    return rows.select(*LISTING_COLUMNS)


def feed_of(path_col, stage_col, feeds: tuple[Feed, ...] = FEEDS):
    """Which feed, if any, selects a staged path: ``NY``, ``JC``, ``WEATHER``."""
    labels = {"ny": "NY", "jc": "JC", "weather": "WEATHER"}
    expr = None
    for feed in feeds:
        cond = (stage_col == F.lit(feed.stage)) & full_match(path_col, feed.pattern)
        label = F.lit(labels.get(feed.key, feed.key.upper()))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def feed_file_selection(listing: DataFrame, roots: Mapping[str, str] = STAGE_ROOTS) -> DataFrame:
    """Every listed object with the load that selects it (null if none)."""
    rows = with_stage_path(listing, roots)
    return rows.select("name", feed_of(F.col("path"), F.col("stage")).alias("feed"))


def feed_files(
    listing: DataFrame, feed: Feed, roots: Mapping[str, str] = STAGE_ROOTS
) -> DataFrame:
    """The listed files a feed selects: ``stage, path, name, size, md5``."""
    rows = with_stage_path(listing.where(F.col("stage") == F.lit(feed.stage)), roots)
    rows = rows.where(full_match(F.col("path"), feed.pattern))
    return rows.select("stage", "path", "name", "size", "md5", "last_modified")


def stage_listing_capture(*listings: DataFrame) -> DataFrame:
    """Gather listings into one all-text table (name_stage, size, md5_, last_modify)."""
    frames = [
        df.select(
            F.col("name").alias("name_stage"),
            F.col("size").cast("string").alias("size"),
            F.col("md5").alias("md5_"),
            F.col("last_modified").alias("last_modify"),
        )
        for df in listings
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def weather_layout_capture(listing: DataFrame, roots: Mapping[str, str] = STAGE_ROOTS) -> DataFrame:
    """The capture used to compare weather layouts: yearly files for
    2024-2026 and the per-station files of two tracked stations."""
    by_year = stage_list(listing, "weather_year", WEATHER_YEAR_LISTING_PATTERN, roots)
    by_station = stage_list(listing, "weather_station", TRACKED_STATION_FILE_PATTERN, roots)
    return stage_listing_capture(by_year, by_station)


def capture_as_view(capture: DataFrame, view: str = "stage_size") -> DataFrame:
    """Keep a capture as a session-scoped temporary view and return it."""
    capture.createOrReplaceTempView(view)
    return capture.sparkSession.table(view)


def stage_size_by_layout(capture: DataFrame) -> DataFrame:
    """Total size per layout label, largest first.

    ``total_mb`` keeps the listing's own unit (bytes) despite its name.
    """
    name = F.col("name_stage")
    label = F.when(name.contains("by_year"), F.lit("BY_YEAR")).when(
        name.contains("by_station"), F.lit("BY_STATION")
    )
    return (
        capture.groupBy(label.alias("stage"))
        .agg(F.round(F.sum(F.col("size").cast("long"))).cast("long").alias("total_mb"))
        .orderBy(F.desc("total_mb"))
    )
