"""Stages and feed presets.

A *stage* is a named file area with a root URI; a file's path inside the
stage is its full name without that root. A *feed* says which stage paths a
load selects (a regular expression that must match the whole path), how its
files are laid out and which raw table receives them.
"""

from __future__ import annotations

from dataclasses import dataclass

from .schemas import TRIP_FIELDS, WEATHER_FIELDS


@dataclass(frozen=True)
class Stage:
    name: str
    root: str


# Stage roots of the deployment: the trip archive source, the internal landing
# area for JC files, and the two layouts of the daily weather source.
STAGES = (
    Stage("tripdata", "s3://trip-archive-src/"),
    Stage("landing", "landing_stage/"),
    Stage("weather_year", "s3://daily-weather-src/csv.gz/by_year/"),
    Stage("weather_station", "s3://daily-weather-src/csv.gz/by_station/"),
)

STAGE_ROOTS = {s.name: s.root for s in STAGES}


@dataclass(frozen=True)
class Feed:
    """One incremental load: which files, how they are read, where they go.

    ``members`` is ``"all"`` for archives whose every CSV member is read and
    ``None`` for plain (possibly gzip) text files. ``source_file`` is the last
    path segment of the staged file (the archive for archives).
    """

    key: str
    table_name: str
    stage: str
    pattern: str
    fields: tuple[str, ...]
    members: str | None = None
    header_lines: int = 1


# The three loads of the raw layer, with the file patterns they select.
NY_TRIPS = Feed(
    key="ny",
    table_name="BRONZE.CITIBIKE_TRIPS_NY",
    stage="tripdata",
    pattern=r"2024[0-9]{2}-citibike-tripdata\.zip|202[5-9][0-9]{2}-citibike-tripdata\.zip",
    fields=TRIP_FIELDS,
    members="all",
)
JC_TRIPS = Feed(
    key="jc",
    table_name="BRONZE.CITIBIKE_TRIPS_JC",
    stage="landing",
    pattern=r".*JC-202[4-9][0-9]{2}-citibike-tripdata\.csv\.gz",
    fields=TRIP_FIELDS,
)
WEATHER_YEAR = Feed(
    key="weather",
    table_name="BRONZE.NOAA_RAW_YEAR",
    stage="weather_year",
    pattern=r".*202[4-6]\.csv\.gz",
    fields=WEATHER_FIELDS,
)

FEEDS = (NY_TRIPS, JC_TRIPS, WEATHER_YEAR)

# Listing patterns used to compare the two weather layouts. In the yearly
# pattern the dots are unescaped and so match any character.
WEATHER_YEAR_LISTING_PATTERN = r".*(2024|2025|2026).csv.gz"
TRACKED_STATION_FILE_PATTERN = r".*(USW00094728|USW00014734)\.csv\.gz"

# Weather stations tracked for the two trip cities.
TRACKED_STATIONS = ("USW00094728", "USW00094789", "USW00014734")

# Short names of the raw tables as the row-count reports label them.
ROW_COUNT_LABELS = (
    ("citibike_trips_ny", "trips_ny"),
    ("citibike_trips_jc", "trips_jc"),
    ("NOAA_RAW_YEAR", "weather_obs"),
)

# Task names of the weekly refresh.
TRIP_TASK = "TSK_BRONZE_CITYBIKE"
WEATHER_TASK = "TSK_BRONZE_NOAA"

# Candidate archive names for a JC month, tried in this order.
JC_ARCHIVE_TEMPLATES = (
    "JC-{yyyymm}-citibike-tripdata.csv.zip",
    "JC-{yyyymm}-citibike-tripdata.zip",
)
