"""What a second run of a job finds, and what cut-off or crowded sources give."""

import io
import os
import zipfile
from email.message import Message

import pytest

from stagecraft.feeds import JC_TRIPS
from stagecraft.operators.audit import trip_time_checks
from stagecraft.plans import jobs, refresh
from stagecraft.plans.bronze import Bronze
from stagecraft.sources import archives


def test_second_load_appends_nothing(spark, sf001, scratch):
    root = os.path.join(scratch, "layer")
    rows = jobs.load_trips_jc(spark, sf001, root).count()
    layer = Bronze(spark, root)
    assert rows > 0 and layer.table(JC_TRIPS.table_name).count() == rows
    assert jobs.load_trips_jc(spark, sf001, root).count() == 0
    assert Bronze(spark, root).table(JC_TRIPS.table_name).count() == rows


def test_weather_gate_is_shut_in_a_week_without_trips(spark, sf001, scratch):
    root = os.path.join(scratch, "layer")
    first = [tuple(row) for row in jobs.weekly_bronze_refresh(spark, sf001, root).collect()]
    assert [outcome for _, outcome, _ in first] == ["SUCCEEDED", "SUCCEEDED"]
    second = [tuple(row) for row in jobs.weekly_bronze_refresh(spark, sf001, root).collect()]
    assert [(outcome, rows) for _, outcome, rows in second] == [("SUCCEEDED", 0), ("SKIPPED", 0)]
    layer = Bronze(spark, root)
    assert refresh.pending_loads(layer, JC_TRIPS.table_name).read_up_to is not None


def test_trips_loaded_by_another_job_open_the_weather_gate(spark, sf001, scratch):
    root = os.path.join(scratch, "layer")
    read = jobs.gated_weather_refresh(spark, sf001, root).first()
    assert read.outcome == "SUCCEEDED" and read.new_offset_jc is not None
    loaded = {r.table_name: r.rows_loaded for r in jobs.refresh_trips(spark, sf001, root, load_ts=read.new_offset_jc).collect()}
    again = jobs.gated_weather_refresh(spark, sf001, root).first()
    assert (again.ny_pending, again.jc_pending, again.weather_rows) == (*loaded.values(), 0) and again.outcome == "SUCCEEDED"
    assert jobs.gated_weather_refresh(spark, sf001, root).first().outcome == "SKIPPED"


def test_short_body_is_no_download(scratch, monkeypatch):
    class Body(io.BytesIO):
        headers = Message()

    Body.headers["Content-Length"] = "10"
    target = os.path.join(scratch, "a.zip")
    monkeypatch.setattr(archives.urllib.request, "urlopen", lambda url, timeout: Body(b"12345"))
    status, size, error = archives._try_fetch("http://host/a.zip", target, 1.0)
    assert (status, size) == ("FAILED", 0) and "5 of 10" in error
    assert os.listdir(scratch) == []


def test_members_of_one_name_land_apart(spark, scratch):
    path = os.path.join(scratch, "a.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for name in ("a/x.csv", "b/x.csv", "../y.csv"):
            archive.writestr(name, name)
    landing = os.path.join(scratch, "landing")
    rows = archives.extract_and_land(spark.createDataFrame([(path,)], "path string"), landing, "all").collect()
    assert {row["landed_name"] for row in rows} == {f"{landing}/{name}.gz" for name in ("a/x.csv", "b/x.csv", "y.csv")}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_trip_times_have_no_zone(spark, zone):
    trips = spark.createDataFrame(
        [("202411-trips.csv", "2024-11-03 00:50:00", "2024-11-03 01:30:00"), ("202411-trips.csv", "2024-03-10 02:30:00", "x")],
        "source_file string, started_at string, ended_at string",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = trip_time_checks(trips, "NY", 1).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row["num_rows"], row["bad_times"], row["end_before_start"], row["outside_month"]) == (2, 1, 0, 1)
