"""Append-only change feeds over the raw tables.

A consumer reads the rows of loads committed since its last position. The
stream tails the table's commit log, not its data directory, so rows of a load
whose history is not yet committed are never exposed. Each micro-batch names
the newly committed load ids, and only these are recorded for the consumer: its
rows are read from the table itself, nothing is copied. A batch replayed after
a restart records the same ids again, which adds no row; the Structured Streaming
checkpoint keeps the consumer's position in the commit log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import wall_time
from ..plans.bronze import COMMIT_SCHEMA, Bronze


def consumer_dir(bronze: Bronze, table_name: str, consumer: str) -> str:
    gen = bronze.generation(table_name)
    short = bronze._gen_dir("tables", table_name).split("/tables/")[1].split("/")[0]
    return f"{bronze.root}/consumers/{consumer}/{short}/gen={gen}"


def consume_changes(
    bronze: Bronze,
    table_name: str,
    consumer: str,
    offset: dt.datetime | None = None,
) -> DataFrame:
    """Deliver every committed row not yet consumed and return all delivered rows.

    ``offset`` is the load time the consumer had already read up to when it
    first started (null: nothing read). The run uses ``availableNow``: it
    processes what is committed now, then stops.
    """
    spark = bronze.spark
    base = consumer_dir(bronze, table_name, consumer)
    sink = f"{base}/delivered"

    after = F.lit(None).cast("timestamp_ntz") if offset is None else wall_time(offset)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.select("load_id", after.alias("after")).coalesce(1).write.mode("append").parquet(sink)

    commits = spark.readStream.schema(COMMIT_SCHEMA).parquet(
        bronze._gen_dir("commits", table_name)
    )
    query = (
        commits.writeStream.foreachBatch(deliver)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return delivered(bronze, table_name, consumer)


def delivered(bronze: Bronze, table_name: str, consumer: str) -> DataFrame:
    """Every row delivered to the consumer so far (all batches)."""
    table = bronze.table(table_name, with_load_id=True)
    columns = [name for name in table.columns if name != "load_id"]
    path = f"{consumer_dir(bronze, table_name, consumer)}/delivered"
    if not bronze._exists(path):
        return table.select(columns).limit(0)
    taken = bronze.spark.read.schema("load_id long, after timestamp_ntz").parquet(path)
    loads = taken.groupBy("load_id").agg(F.min("after").alias("_after"))
    unread = F.col("_after").isNull() | (F.col("load_ts") > F.col("_after"))
    return table.join(loads, "load_id").where(unread).select(columns)


def consumer_position(bronze: Bronze, table_name: str, consumer: str):
    """The greatest load time delivered to the consumer (null if none)."""
    return delivered(bronze, table_name, consumer).agg(F.max("load_ts")).first()[0]
