"""Materialise intermediate results in the folder all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import hadoop_path, scratch_path

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Drop the shuffle files of each job in this block when it ends.

    For steps that never run again: a later job that reuses a shuffle has to redo it.
    """
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


def staged(df: DataFrame, purpose: str, compression: str = "zstd", folders: list[str] | None = None) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor, and read
    only the columns they use. The new folder is added to ``folders``.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    if folders is not None:
        folders.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_staged(spark: SparkSession, folders: list[str]) -> None:
    """Remove folders that :func:`staged` has just made, once no later step reads them."""
    while folders:
        path, files = hadoop_path(spark, folders.pop())
        files.delete(path, True)
