"""From monthly ZIP archives to raw trip rows in one restartable job.

The first step lands the CSV member of every month's archive; the second loads
what landed, with the same parsing, history and quarantine as every other load.
Landed files have equal bytes for equal content, so a rerun loads only months
that have changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..feeds import JC_TRIPS
from ..functions.times import wall_time
from ..sources import archives
from .bronze import Bronze, LoadResult

OUTCOMES = "yyyymm string, folder string, name string, member string, file_name string, size long, md5 string, status string"
BACKFILL_TASK = "BACKFILL_JC_ARCHIVES"


def month_outcomes(bronze: Bronze) -> DataFrame:
    """What every backfill found for each month: ``OUTCOMES`` and ``load_ts`` of its run."""
    return bronze.spark.read.schema(f"{OUTCOMES}, load_ts timestamp_ntz").parquet(f"{bronze.root}/month_outcomes")


def backfill_archives(bronze: Bronze, source: DataFrame, landing_dir: str, start: str, end: str,
                      load_ts: dt.datetime) -> LoadResult:
    """Land and load the JC archives in ``source`` (``name, content``) of the months ``start`` to ``end``.

    Months without an archive (``UNAVAILABLE``), damaged archives (``FAILED``) and those without
    a CSV member (``NO_CSV``) are recorded with all others in :func:`month_outcomes`
    and stop no other month.
    """
    spark, root = bronze.spark, f"{landing_dir.rstrip('/')}/"
    chosen = archives.newest_form(source.select("name"), start, end)
    landed = archives.land_month_files(source.join(chosen, "name"), root)
    outcomes = archives.month_range(spark, start, end).join(landed, "yyyymm", "left").withColumns({
        "status": F.coalesce("status", F.lit("UNAVAILABLE")), "load_ts": wall_time(load_ts),
    })
    # Written once: each archive is unpacked once, and the load starts from what really landed.
    path = f"{bronze.root}/month_outcomes/run={bronze.next_id()}"
    outcomes.write.parquet(path)
    files = spark.read.parquet(path).where(F.col("status") == "LANDED")

    listing = files.select(
        F.concat(F.lit(root), "file_name").alias("name"), "size", "md5",
        F.lit(None).cast("string").alias("last_modified"), F.lit(JC_TRIPS.stage).alias("stage"),
    )
    lines = bronze.file_lines(files.select(F.concat(F.lit(root), "file_name").alias("path"), "file_name"), JC_TRIPS.stage)
    result = bronze.load(JC_TRIPS, listing, lines, load_ts, roots={JC_TRIPS.stage: root})
    counts = spark.read.parquet(path).groupBy("status").count().orderBy("status").collect()
    bronze.log(BACKFILL_TASK, "SUCCEEDED", "; ".join(f"{r['status']}={r['count']}" for r in counts))
    return result
