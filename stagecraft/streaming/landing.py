"""Continuous loading of files as they land in a stage.

The landing folder is read as a Structured Streaming file source
(``binaryFile``, metadata columns only, so file contents are not read by the
stream itself). Each micro-batch names the newly seen files; ``foreachBatch``
hashes them on the executors, reads their lines with Spark's text source
(falling back to a file-by-file reader that isolates unreadable files) and
runs the feed's incremental load through the raw layer's commit protocol. The stream
checkpoint remembers which files were seen; the load history remembers which
contents were loaded, so a batch replayed after a restart loads nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..feeds import JC_TRIPS, Feed
from ..functions.paths import full_match
from ..operators.loading import resolve_small
from ..plans.bronze import Bronze, LoadResult
from ..sources.hashes import file_md5


# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def landing_stream_load(
    bronze: Bronze,
    landing_dir: str,
    feed: Feed = JC_TRIPS,
    load_ts: dt.datetime | None = None,
    checkpoint: str | None = None,
) -> list[LoadResult]:
    """Load every matching file that has landed under ``landing_dir`` since the last run, then stop."""
    query, results = start_landing_stream(bronze, landing_dir, feed, load_ts, checkpoint, {"availableNow": True})
    query.awaitTermination()
    return results


def start_landing_stream(
    bronze: Bronze,
    landing_dir: str,
    feed: Feed = JC_TRIPS,
    load_ts: dt.datetime | None = None,
    checkpoint: str | None = None,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, list[LoadResult]]:
    """Start loading every matching file that lands under ``landing_dir``, once each.

    ``load_ts`` stamps the rows (default: the time each micro-batch runs), ``trigger``
    sets when batches run. Returns the running query and the list that each batch adds its result to.
    """
    spark = bronze.spark
    root = landing_dir.rstrip("/") + "/"
    results: list[LoadResult] = []

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.select(
            F.col("path"),
            F.substring_index(F.col("path"), root, -1).alias("file_name"),
            F.col("length").alias("size"),
            F.date_format("modificationTime", "EEE, dd MMM yyyy HH:mm:ss 'GMT'").alias(
                "last_modified"
            ),
        ).where(full_match(F.col("file_name"), feed.pattern))
        # One row for each new file, worked out once: later steps would hash the files again.
        hashed = resolve_small(files.join(file_md5(files), on="path"))
        listing = hashed.select(
            F.concat(F.lit(root), F.col("file_name")).alias("name"),
            "size",
            "md5",
            "last_modified",
            F.lit(feed.stage).alias("stage"),
        )
        lines = bronze.file_lines(hashed.select("path", "file_name"), feed.stage)
        ts = load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        results.append(bronze.load(feed, listing, lines, ts, roots={feed.stage: root}))

    stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")  # a file counts as new when it lands, however old its timestamp
        .load(landing_dir)
        .select("path", "length", "modificationTime")
    )
    ckpt = checkpoint or f"{bronze.root}/consumers/landing-{feed.key}/checkpoint"
    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", ckpt)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(), results
