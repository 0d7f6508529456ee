"""Declared schemas of the raw layer.

Every payload column is text, exactly as the sources deliver it; types are
applied in later layers. Schemas are declared, never inferred, and CSV fields
bind by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Positional CSV fields of a bike-share trip record, in file order.
TRIP_FIELDS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)

# Positional CSV fields of a daily weather observation, in file order.
WEATHER_FIELDS = (
    "station_id",
    "observation_date",
    "element",
    "data_value",
    "m_flag",
    "q_flag",
    "s_flag",
    "obs_time",
)

# Width of every text column of the raw tables, in characters.
MAX_FIELD_CHARS = 256

def raw_table_schema(fields: tuple[str, ...]) -> T.StructType:
    """Schema of a raw table: the text fields plus lineage."""
    cols = [T.StructField(f, T.StringType(), True) for f in fields]
    cols.append(T.StructField("source_file", T.StringType(), True))
    cols.append(T.StructField("load_ts", T.TimestampNTZType(), True))
    return T.StructType(cols)


TRIP_SCHEMA = raw_table_schema(TRIP_FIELDS)
WEATHER_SCHEMA = raw_table_schema(WEATHER_FIELDS)

# One row per object in a stage listing.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("size", T.LongType(), False),
        T.StructField("md5", T.StringType(), False),
        T.StructField("last_modified", T.StringType(), False),
        T.StructField("stage", T.StringType(), False),
    ]
)

# Physical lines of staged text files; ``member`` is null outside archives.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("member", T.StringType(), True),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.BinaryType(), False),
    ]
)

# One row per file load attempt; ``md5`` identifies the content loaded and
# ``load_id`` the load that wrote the row (0 for imported history).
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("row_parsed", T.LongType(), False),
        T.StructField("error_count", T.LongType(), False),
        T.StructField("first_error_message", T.StringType(), True),
        T.StructField("last_load_time", T.TimestampNTZType(), False),
        T.StructField("md5", T.StringType(), False),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_ts", T.TimestampNTZType(), False),
        T.StructField("task_name", T.StringType(), True),
        T.StructField("outcome", T.StringType(), False),
        T.StructField("details", T.StringType(), True),
    ]
)

# Widths of the run log's text columns.

# The session-scoped capture of stage listings, all text.
# Rejected records kept for review.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("member", T.StringType(), True),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("reason", T.StringType(), False),
        T.StructField("field_count", T.IntegerType(), False),
        T.StructField("record", T.StringType(), False),
    ]
)
