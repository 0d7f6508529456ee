"""Read the layer's tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table: the stage listing
(``stage_files``), archive directories (``zip_members``), physical lines of
staged files (``trip_lines``, ``weather_lines``), the raw tables already
loaded (``trips_ny``, ``trips_jc``, ``weather_obs``), the load history and
the run log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import LINES_SCHEMA, TRIP_SCHEMA, WEATHER_SCHEMA

RAW_TABLE_FILES = {
    "BRONZE.CITIBIKE_TRIPS_NY": "trips_ny",
    "BRONZE.CITIBIKE_TRIPS_JC": "trips_jc",
    "BRONZE.NOAA_RAW_YEAR": "weather_obs",
}

_RAW_SCHEMAS = {"trips_ny": TRIP_SCHEMA, "trips_jc": TRIP_SCHEMA, "weather_obs": WEATHER_SCHEMA}
_LINE_TABLES = ("trip_lines", "weather_lines")


def as_lines(df: DataFrame) -> DataFrame:
    """Physical lines in the common layout; files outside archives have a null member."""
    cols = []
    for field in LINES_SCHEMA.fields:
        col = F.col(field.name) if field.name in df.columns else F.lit(None)
        cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(cols)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; raw tables are cast to their declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    schema = _RAW_SCHEMAS.get(name)
    if schema is not None:
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if name in _LINE_TABLES:
        df = as_lines(df)
    return df
