"""Analytic ("gold") tables over the silver trips and weather observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The weather station of each city, and the measures taken from it with the source's unit.
CITY_STATIONS = {"NY": "USW00094728", "JC": "USW00014734"}
MEASURES = {"prcp_mm": ("PRCP", 10), "snow_mm": ("SNOW", 1), "tmax_c": ("TMAX", 10), "tmin_c": ("TMIN", 10)}


def station_events(trips: DataFrame) -> DataFrame:
    """Each ride as a departure and an arrival: ``city, station_id, station_name, lat, lng, at, arrives``.

    Ends without a station id are left out.
    """
    ends = [
        F.struct(
            F.col(f"{end}_station_id").alias("station_id"), F.col(f"{end}_station_name").alias("station_name"),
            F.col(f"{end}_lat").alias("lat"), F.col(f"{end}_lng").alias("lng"), F.col(at).alias("at"), F.lit(arrives).alias("arrives"),
        )
        for end, at, arrives in (("start", "started_at", 0), ("end", "ended_at", 1))
    ]
    return trips.select("city", F.inline(F.array(*ends))).where(F.col("station_id").isNotNull())


def station_hourly_flow(trips: DataFrame) -> DataFrame:
    """Departures and arrivals of each station in each hour with at least one of them."""
    events = station_events(trips).where(F.col("at").isNotNull())
    # From the date on, because date_trunc would go through the session's time zone.
    hour = F.timestamp_add("HOUR", F.hour("at"), F.col("at").cast("date").cast("timestamp_ntz")).alias("hour")
    flow = events.groupBy("city", "station_id", hour).agg(
        F.sum(1 - F.col("arrives")).cast("long").alias("departures"), F.sum("arrives").cast("long").alias("arrivals")
    )
    return flow.withColumn("net", F.col("arrivals") - F.col("departures"))


def daily_trips_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Rides of each city and day beside that day's weather, null where there is none."""
    days = trips.where(F.col("started_at").isNotNull()).groupBy("city", F.col("started_at").cast("date").alias("trip_date")).agg(
        F.count("*").alias("trips"),
        *(F.count_if(F.col("member_casual") == kind).alias(f"{kind}_trips") for kind in ("member", "casual")),
    )
    city = F.create_map(*(F.lit(x) for name, station in CITY_STATIONS.items() for x in (station, name)))
    measures = [
        (F.max(F.when(F.col("element") == element, F.col("data_value"))) / F.lit(float(unit))).alias(name)
        for name, (element, unit) in MEASURES.items()
    ]
    by_day = (
        weather.where(F.col("station_id").isin(*CITY_STATIONS.values()))
        .groupBy(F.try_element_at(city, "station_id").alias("city"), F.col("observation_date").alias("trip_date"))
        .agg(*measures)
    )
    return days.join(by_day, ["city", "trip_date"], "left")


def medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of ``value`` for each combination of keys: ``keys, median``.

    Null values don't count; with an even number it is the mean of the middle two. Equal
    values are counted first, so a key with very many rows costs only its different values.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    by_value = Window.partitionBy(*keys)
    placed = counted.select(
        *keys, value, F.sum("_n").over(by_value.orderBy(value)).alias("_last"), "_n", F.sum("_n").over(by_value).alias("_all")
    )
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1

    def holds(place):
        return (F.col("_last") >= place) & (F.col("_last") - F.col("_n") < place)

    middle = placed.groupBy(*keys).agg(F.max(F.when(holds(low), F.col(value))).alias("_low"), F.max(F.when(holds(high), F.col(value))).alias("_high"))
    return middle.select(*keys, ((F.col("_low") + F.col("_high")) / 2).alias("median"))


def station_dimension(trips: DataFrame) -> DataFrame:
    """Every station once: current name, median position, first, last and number of uses."""
    keys = ["city", "station_id"]
    uses = station_events(trips)
    named = F.when(F.col("station_name").isNotNull(), F.struct("at", "station_name"))
    stations = uses.groupBy(*keys).agg(
        F.max(named)["station_name"].alias("station_name"), F.min("at").alias("first_used"), F.max("at").alias("last_used"), F.count("*").alias("uses")
    )
    for name in ("lat", "lng"):
        stations = stations.join(medians(uses, keys, name).withColumnRenamed("median", name), keys, "left")
    return stations.select(*keys, "station_name", "lat", "lng", "first_used", "last_used", "uses")


def route_ride_times(trips: DataFrame) -> DataFrame:
    """Rides from each station to each other one, and their median duration in seconds."""
    keys = ["city", "start_station_id", "end_station_id"]
    seconds = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / 1e6
    rides = trips.dropna(subset=keys).select(*keys, F.when(F.col("ended_at") >= F.col("started_at"), seconds).alias("seconds"))
    routes = rides.groupBy(*keys).agg(F.count("*").alias("trips"), F.count("seconds").alias("timed_trips"))
    return routes.join(medians(rides, keys, "seconds").withColumnRenamed("median", "median_seconds"), keys, "left")


def station_bikes_needed(trips: DataFrame) -> DataFrame:
    """Bikes and free docks that each station needed at midnight to get through the day."""
    events = station_events(trips).where(F.col("at").isNotNull())
    changes = events.groupBy("city", "station_id", "at").agg(F.sum(2 * F.col("arrives") - 1).alias("change"))
    day = F.col("at").cast("date")
    since_midnight = Window.partitionBy("city", "station_id", "day").orderBy("at")
    balances = changes.withColumn("day", day).withColumn("balance", F.sum("change").over(since_midnight))
    return balances.groupBy("city", "station_id", "day").agg(
        F.greatest(-F.min("balance"), F.lit(0)).cast("long").alias("bikes_needed"),
        F.greatest(F.max("balance"), F.lit(0)).cast("long").alias("docks_needed"),
    )
