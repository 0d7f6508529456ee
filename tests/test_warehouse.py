"""Silver and gold tables on small made-up trips and observations."""

import datetime as dt
import os

import pytest

from stagecraft import feeds
from stagecraft.operators import gold, silver
from stagecraft.plans import jobs
from stagecraft.plans.bronze import Bronze
from stagecraft.plans.warehouse import Warehouse
from stagecraft.schemas import WEATHER_SCHEMA

NY, JC = feeds.NY_TRIPS.table_name, feeds.JC_TRIPS.table_name
DAYS = [dt.datetime(2026, 1, day) for day in range(1, 9)]


@pytest.fixture()
def bronze(spark, scratch):
    return Bronze(spark, scratch).create()


def _append(bronze, table, day, *rows):
    columns = ["ride_id", "started_at", "start_lat", "start_station_id"]
    delivery = bronze.spark.createDataFrame(rows, ", ".join(f"{name} string" for name in columns))
    bronze.append_columns(table, delivery, columns, DAYS[day])


def _rides(warehouse):
    return {(r.city, r.ride_id): (r.started_at, r.start_lat, r.start_station_id) for r in warehouse.merge_trips().collect()}


def test_merged_loads_equal_a_full_rebuild(spark, bronze):
    warehouse = Warehouse(bronze)
    assert _rides(warehouse) == {}
    _append(bronze, NY, 1, ("a", "2024-01-31 10:00:00", "40.5", "x"), ("b", "2024-01-02 10:00:00.25", "n/a", "01"), (None, "y", None, None))
    _append(bronze, JC, 1, ("a", "2024-02-30 10:00:00", "-1", None), ("c", None, "1.", "1"))
    first = _rides(warehouse)
    assert first == {
        ("NY", "a"): (dt.datetime(2024, 1, 31, 10), 40.5, "x"), ("NY", "b"): (dt.datetime(2024, 1, 2, 10, 0, 0, 250_000), None, "01"),
        ("JC", "a"): (None, -1.0, None), ("JC", "c"): (None, None, "1"),
    }
    assert _rides(warehouse) == first and warehouse.trips_for_review().count() == 1
    _append(bronze, NY, 3, ("a", "2024-03-01 09:00:00", "41", "z"))  # moves to another month, and alone was in none
    _append(bronze, NY, 0, ("b", "2024-05-01 09:00:00", "41", "older"), ("d", "2024-05-01 09:00:00", None, None))
    _append(bronze, JC, 1, ("c", None, "1.", "0"))  # same time, smaller text
    merged = _rides(warehouse)
    assert merged == first | {("NY", "a"): (dt.datetime(2024, 3, 1, 9), 41.0, "z"), ("NY", "d"): (dt.datetime(2024, 5, 1, 9), None, None)}
    rebuilt = Warehouse(Bronze(spark, bronze.root))
    rebuilt.root += "-rebuilt"
    rebuilt._rides_table = lambda: "rides"
    assert _rides(rebuilt) == merged
    bronze.reset(JC)
    assert {city for city, _ in _rides(warehouse)} == {"NY"}


def test_only_months_with_changed_rides_are_written_again(bronze):
    warehouse = Warehouse(bronze)
    _append(bronze, NY, 1, *((f"{month}-{i}", f"2024-{month:02}-01 00:00:00", None, None) for month in range(1, 7) for i in range(3)))
    _rides(warehouse)
    before = warehouse._current(warehouse._rides_table())
    _append(bronze, NY, 2, ("2-1", "2024-03-05 00:00:00", None, None))
    assert len(_rides(warehouse)) == 18
    after = warehouse._current(warehouse._rides_table())
    assert {part for part in after if after[part] != before[part]} == {"NY_2024-02", "NY_2024-03"}


def test_flagged_newer_observation_removes_the_older_one(spark):
    def row(day, element, value, flag, load, station="USW00094728"):
        return (station, day, element, value, None, flag, None, None, "f", DAYS[load])

    rows = [
        row("20240101", "TMAX", "10", None, 1), row("20240101", "TMAX", "12", "X", 2),
        row("20240102", "TMAX", "10", None, 1), row("20240102", "TMAX", "-5", None, 2), row("20240102", "TMAX", "-7", None, 2), row("20240102", "TMAX", "90", "X", 2),
        row("20240230", "TMAX", "1", None, 1), row("20240103", "TMAX", "1.5", None, 1), row("20240104", None, "1", None, 1),
        row("20240105", "SNOW", "3", None, 1, "USW00000001"),
    ]
    found = silver.silver_weather(spark.createDataFrame(rows * 2, WEATHER_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("USW00094728", dt.date(2024, 1, 2), "TMAX", -5, DAYS[2])]


def test_medians(spark):
    rows = [("a", 1.0), ("a", 4.0), ("a", None), ("b", 2.0), ("b", 2.0), ("b", 9.0), ("c", None), ("d", 1.0), ("d", 1.0), ("d", 5.0), ("d", 7.0)]
    found = gold.medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v")
    assert {r.k: r["median"] for r in found.collect()} == {"a": 2.5, "b": 2.0, "d": 3.0}


def test_weekly_run_equals_tables_built_from_its_raw_layer(spark, sf001, scratch):
    root = os.path.join(scratch, "layer")
    daily = {tuple(r) for r in jobs.warehouse_refresh(spark, sf001, root).collect()}
    assert {tuple(r) for r in jobs.warehouse_refresh(spark, sf001, root).collect()} == daily
    layer = Bronze(spark, root)
    raw = layer.table(NY).selectExpr("'NY' as city", "*").union(layer.table(JC).selectExpr("'JC' as city", "*"))
    trips = silver.typed_trips(silver.latest_rides(raw))
    weather = silver.silver_weather(layer.table(feeds.WEATHER_YEAR.table_name))
    assert {tuple(r) for r in gold.daily_trips_weather(trips, weather).collect()} == daily


def test_failed_load_leaves_the_warehouse_alone(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(Bronze, "load", lambda *args, **kwargs: 1 / 0)
    with pytest.raises(RuntimeError):
        jobs.warehouse_refresh(spark, sf001, os.path.join(scratch, "layer"))
    assert not os.path.exists(os.path.join(scratch, "layer", "warehouse"))
