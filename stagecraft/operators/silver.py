"""Typed, de-duplicated ("silver") tables from the raw text tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..feeds import TRACKED_STATIONS
from ..schemas import TRIP_FIELDS

TIMES = ("started_at", "ended_at")
COORDINATES = ("start_lat", "start_lng", "end_lat", "end_lng")
SILVER_TRIP_COLUMNS = ("city", *TRIP_FIELDS, "source_file", "load_ts")

_DIGITS = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"


def time_of(text: Column) -> Column:
    """The date and time that the whole text spells, without a zone; null if it is none."""
    return F.when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))


def number_of(text: Column) -> Column:
    """The decimal number that the whole text spells; null if it is none."""
    return F.when(text.rlike(_DIGITS), text.try_cast("double"))


def latest_rides(trips: DataFrame) -> DataFrame:
    """One row for each ``city`` and ``ride_id``, all others as in ``trips`` (raw text).

    The row with the latest ``load_ts`` stays; among equals the greatest, column by
    column in the order of the raw table, null lowest. Rows without a ride id are left out.
    """
    rest = [name for name in TRIP_FIELDS if name != "ride_id"] + ["source_file"]
    whole = F.struct("load_ts", *rest)
    kept = trips.where(F.col("ride_id").isNotNull()).groupBy("city", "ride_id").agg(F.max(whole).alias("row"))
    return kept.select(*(name if name in ("city", "ride_id") else f"row.{name}" for name in SILVER_TRIP_COLUMNS))


def typed_trips(rides: DataFrame) -> DataFrame:
    """Raw rides with times and coordinates as such; values that are none become null."""
    typed = {name: time_of(F.col(name)) for name in TIMES} | {name: number_of(F.col(name)) for name in COORDINATES}
    return rides.select(*(typed.get(name, F.col(name)).alias(name) for name in SILVER_TRIP_COLUMNS))


def silver_weather(observations: DataFrame, stations: tuple[str, ...] = TRACKED_STATIONS) -> DataFrame:
    """Checked observations of the tracked stations: ``station_id, observation_date, element, data_value, load_ts``.

    Only the latest load of a station, day and element counts. If the provider has
    flagged all its values since, or none is a whole number, the observation is left out.
    """
    keys = ["station_id", "observation_date", "element"]
    value = F.when(F.col("q_flag").isNull() & F.col("data_value").rlike(r"\A-?[0-9]{1,9}\z"), F.col("data_value").try_cast("long"))
    tracked = observations.where(F.col("station_id").isin(*stations)).dropna(subset=keys)
    # Times compare first, so the greatest pair holds the greatest usable value of the latest load.
    newest = tracked.groupBy(*keys).agg(F.max(F.struct("load_ts", value.alias("data_value"))).alias("newest"))
    day = F.when(F.col("observation_date").rlike(r"\A[0-9]{8}\z"), F.try_to_date("observation_date", "yyyyMMdd"))
    return newest.select(
        "station_id", day.alias("observation_date"), "element", "newest.data_value", "newest.load_ts"
    ).dropna(subset=["observation_date", "data_value"])
