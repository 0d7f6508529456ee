"""Lifecycle of the raw layer: commits, reruns, crash recovery, reset, feeds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stagecraft import feeds
from stagecraft.plans import refresh
from stagecraft.plans.bronze import Bronze
from stagecraft.schemas import LINES_SCHEMA, LISTING_SCHEMA
from stagecraft.streaming.change_feed import consume_changes, delivered

HEADER = b"ride_id,rideable_type,started_at,ended_at,a,b,c,d,e,f,g,h,member_casual"


def _trip(i):
    return (f"{i},classic_bike,2024-01-01 00:00:00,2024-01-01 00:10:00,Dock,1,Dock,2,"
            "40.7,-73.9,40.7,-73.9,member").encode()


class Stage:
    """A made-up landing stage held as a listing and physical lines."""

    def __init__(self, spark):
        self.spark = spark
        self.files = {}

    def land(self, month, n, md5=None):
        path = f"b/JC-{month}-citibike-tripdata.csv.gz"
        self.files[path] = ([HEADER] + [_trip(i) for i in range(n)], md5 or f"{month}-{n}")

    def listing(self):
        return self.spark.createDataFrame(
            [(f"landing_stage/{p}", len(v[0]), v[1], "Sun, 01 Jan 2026 00:00:00 GMT", "landing")
             for p, v in self.files.items()],
            LISTING_SCHEMA,
        )

    def lines(self):
        rows = [("landing", p, None, no, bytearray(raw))
                for p, (lines, _) in self.files.items()
                for no, raw in enumerate(lines, start=1)]
        return self.spark.createDataFrame(rows, LINES_SCHEMA)


TS1 = dt.datetime(2026, 1, 4, 3, 0)
TS2 = dt.datetime(2026, 1, 11, 3, 0)
JC = feeds.JC_TRIPS.table_name


@pytest.fixture()
def bronze(spark, scratch):
    return Bronze(spark, scratch).create()


def test_rerun_loads_nothing_and_changed_file_loads_again(spark, bronze):
    stage = Stage(spark)
    stage.land("202401", 3)
    stage.land("202402", 2)
    first = bronze.load(feeds.JC_TRIPS, stage.listing(), stage.lines(), TS1)
    assert (first.files, first.rows_loaded) == (2, 5)
    again = bronze.load(feeds.JC_TRIPS, stage.listing(), stage.lines(), TS2)
    assert again.files == 0 and again.load_id is None
    stage.land("202402", 4)
    changed = bronze.load(feeds.JC_TRIPS, stage.listing(), stage.lines(), TS2)
    assert (changed.files, changed.rows_loaded) == (1, 4)
    table = bronze.table(JC)
    assert table.count() == 9
    assert table.where(F.col("load_ts") == F.lit(TS2)).count() == 4
    outcomes = [r["outcome"] for r in bronze.run_log().orderBy("run_ts").collect()]
    assert outcomes == ["SUCCEEDED", "SKIPPED", "SUCCEEDED"]


def test_stop_before_commit_is_invisible_and_retry_loads_once(spark, bronze, monkeypatch):
    stage = Stage(spark)
    stage.land("202401", 3)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(bronze, "_commit", stop)
    with pytest.raises(RuntimeError):
        bronze.load(feeds.JC_TRIPS, stage.listing(), stage.lines(), TS1)
    monkeypatch.undo()
    assert bronze.table(JC).count() == 0
    assert bronze.history(JC).count() == 0
    retry = bronze.load(feeds.JC_TRIPS, stage.listing(), stage.lines(), TS1)
    assert retry.rows_loaded == 3
    assert bronze.table(JC).count() == 3
    assert bronze.history(JC).count() == 1


def test_reset_empties_table_and_history(spark, bronze):
    stage = Stage(spark)
    stage.land("202401", 3)
    bronze.load(feeds.JC_TRIPS, stage.listing(), stage.lines(), TS1)
    out = bronze.reset(JC).first()
    assert (out["rows_removed"], out["history_rows_removed"]) == (3, 1)
    assert bronze.table(JC).count() == 0
    assert bronze.table(JC).columns == [f.name for f in bronze.table(JC).schema.fields]
    assert len(bronze.table(JC).columns) == 15
    again = bronze.load(feeds.JC_TRIPS, stage.listing(), stage.lines(), TS2)
    assert again.rows_loaded == 3


def test_change_feed_delivers_each_row_once(spark, bronze):
    stage = Stage(spark)
    stage.land("202401", 3)
    bronze.load(feeds.JC_TRIPS, stage.listing(), stage.lines(), TS1)
    assert consume_changes(bronze, JC, "c1").count() == 3
    assert consume_changes(bronze, JC, "c1").count() == 3
    stage.land("202402", 2)
    bronze.load(feeds.JC_TRIPS, stage.listing(), stage.lines(), TS2)
    got = consume_changes(bronze, JC, "c1")
    assert got.count() == 5
    assert got.exceptAll(bronze.table(JC)).count() == 0
    late = consume_changes(bronze, JC, "c2", offset=TS1)
    assert late.count() == 2
    assert delivered(bronze, JC, "c1").count() == 5


def test_stream_gate_compares_load_times(spark):
    ny = spark.createDataFrame([("1", TS1)], "ride_id string, load_ts timestamp_ntz")
    jc = spark.createDataFrame([("2", TS2)], "ride_id string, load_ts timestamp_ntz")
    gate = refresh.stream_gate(ny, jc, refresh.Positions(ny=TS1, jc=None)).first()
    assert (gate["ny_has_data"], gate["jc_has_data"], gate["gate_open"]) == (False, True, True)
    assert refresh.stream_gate(ny, jc, refresh.Positions(ny=TS1, jc=TS2)).first()["gate_open"] is False
    empty = spark.createDataFrame([], "ride_id string, load_ts timestamp_ntz")
    assert refresh.stream_gate(empty, empty, refresh.Positions()).first()["gate_open"] is False


def test_every_committed_load_opens_the_weather_gate_once(spark, bronze, monkeypatch):
    listing, lines = spark.createDataFrame([], LISTING_SCHEMA), spark.createDataFrame([], LINES_SCHEMA)

    def run(**offsets):
        out = refresh.gated_weather_refresh(bronze, listing, lines, TS2, refresh.Positions(**offsets))
        return out.outcome, out.ny_pending, out.jc_pending, out.positions

    assert run() == ("SKIPPED", 0, 0, refresh.Positions())
    stage = Stage(spark)
    stage.land("202401", 3)
    bronze.load(feeds.JC_TRIPS, stage.listing(), stage.lines(), TS2)
    monkeypatch.setattr(bronze, "load", lambda *args: 1 / 0)
    for _ in range(2):  # a failed weather load leaves the gate open
        with pytest.raises(ZeroDivisionError):
            run()
    monkeypatch.undo()
    assert bronze.run_log().where(F.col("outcome") == "FAILED").count() == 2
    assert run() == ("SUCCEEDED", 0, 3, refresh.Positions(jc=TS2))
    assert run() == ("SKIPPED", 0, 0, refresh.Positions(jc=TS2))
    stage.land("202402", 2)
    bronze.load(feeds.JC_TRIPS, stage.listing(), stage.lines(), TS1)  # with an older time stamp
    assert run() == ("SUCCEEDED", 0, 2, refresh.Positions(jc=TS2))
    assert run(jc=TS1)[:3] == ("SUCCEEDED", 0, 3)
    bronze.reset(JC)
    assert run() == ("SKIPPED", 0, 0, refresh.Positions())


def test_append_by_column_list(spark, bronze):
    delivery = spark.createDataFrame([("member", "r1", None), ("casual", None, "x.csv")], "a string, b string, c string")
    names = ["member_casual", "ride_id", "source_file"]
    result = bronze.append_columns(JC, delivery, names, TS1)
    turned = bronze.append_columns(JC, delivery.select("c", "a", "b"), ["source_file", "member_casual", "ride_id"], TS1)
    rows, again = (sorted(map(tuple, bronze.load_rows(r).collect()), key=str) for r in (result, turned))
    assert bronze.load_rows(result).columns == bronze.table(JC).columns
    assert rows == again == sorted(
        [("r1", *[None] * 11, "member", None, TS1), (None, *[None] * 11, "casual", "x.csv", TS1)], key=str)
    for wrong in (["ride_id", "ride_id", "source_file"], ["ride_id", "nothing", "source_file"], ["ride_id"]):
        with pytest.raises(ValueError):
            bronze.append_columns(JC, delivery, wrong)
    assert bronze.table(JC).count() == 4
    timed = spark.createDataFrame([(TS2,), (None,)], "t timestamp_ntz")
    assert {r.load_ts for r in bronze.load_rows(bronze.append_columns(JC, timed, ["load_ts"], TS1)).collect()} == {TS2, None}


def test_adopted_table_is_read_by_reference(spark, bronze, scratch):
    import os

    from stagecraft.schemas import TRIP_SCHEMA

    rows = [tuple([str(i)] + [None] * 12 + ["JC-202401-citibike-tripdata.csv.gz", TS1])
            for i in range(4)]
    path = os.path.join(scratch, "existing")
    spark.createDataFrame(rows, TRIP_SCHEMA).write.parquet(path)
    before = sorted(os.listdir(path))
    bronze.adopt_table(JC, path)
    assert bronze.table(JC).count() == 4
    assert not os.path.exists(os.path.join(bronze.root, "tables", "trips_jc", "gen=0", "load_id=0"))
    assert consume_changes(bronze, JC, "c3").count() == 4
    assert consume_changes(bronze, JC, "c4", offset=TS1).count() == 0
    out = bronze.reset(JC).first()
    assert out["rows_removed"] == 4
    assert bronze.table(JC).count() == 0
    assert sorted(os.listdir(path)) == before
