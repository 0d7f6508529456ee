"""Incremental load planning: file choice, history laws and quarantine."""

import datetime as dt

from pyspark.sql import functions as F

from stagecraft import feeds
from stagecraft.operators import loading
from stagecraft.plans import jobs, queries
from stagecraft.schemas import LINES_SCHEMA, LISTING_SCHEMA
from stagecraft.sources.stages import feed_file_selection

TS = dt.datetime(2026, 3, 15, 3, 0)


def test_file_name_selection(spark):
    names = [
        ("s3://trip-archive-src/202401-citibike-tripdata.zip", "tripdata", "NY"),
        ("s3://trip-archive-src/202912-citibike-tripdata.zip", "tripdata", "NY"),
        ("s3://trip-archive-src/202312-citibike-tripdata.zip", "tripdata", None),
        ("s3://trip-archive-src/JC-202401-citibike-tripdata.zip", "tripdata", None),
        ("landing_stage/in/JC-202402-citibike-tripdata.csv.gz", "landing", "JC"),
        ("landing_stage/JC-202402-citibike-tripdata.csv", "landing", None),
        ("s3://daily-weather-src/csv.gz/by_year/2026.csv.gz", "weather_year", "WEATHER"),
        ("s3://daily-weather-src/csv.gz/by_year/2027.csv.gz", "weather_year", None),
    ]
    listing = spark.createDataFrame(
        [(n, 1, "m", "Sun, 01 Jan 2026 00:00:00 GMT", s) for n, s, _ in names], LISTING_SCHEMA
    )
    got = {r["name"]: r["feed"] for r in feed_file_selection(listing).collect()}
    assert got == {n: f for n, _, f in names}


def _listing(spark, files):
    return spark.createDataFrame(
        [(f"landing_stage/{p}", 1, md5, "Sun, 01 Jan 2026 00:00:00 GMT", "landing")
         for p, md5 in files],
        LISTING_SCHEMA,
    )


def _history(spark, rows):
    schema = ("table_name string, file_name string, status string, row_count long, "
              "row_parsed long, error_count long, first_error_message string, "
              "last_load_time timestamp_ntz, md5 string")
    return spark.createDataFrame(
        [(feeds.JC_TRIPS.table_name, p, "LOADED", 1, 1, 0, None, TS, md5) for p, md5 in rows],
        schema,
    )


def test_files_to_load_new_changed_and_done(spark):
    listing = _listing(spark, [
        ("a/JC-202401-citibike-tripdata.csv.gz", "m1"),
        ("a/JC-202402-citibike-tripdata.csv.gz", "m2-new"),
        ("a/JC-202403-citibike-tripdata.csv.gz", "m3"),
        ("notes/a+b c.csv.gz", "m4"),
    ])
    history = _history(spark, [
        ("a/JC-202401-citibike-tripdata.csv.gz", "m1"),
        ("a/JC-202402-citibike-tripdata.csv.gz", "m2-old"),
    ])
    got = {(r["file_name"], r["reason"]) for r in
           loading.files_to_load(listing, history, feeds.JC_TRIPS).collect()}
    assert got == {("a/JC-202402-citibike-tripdata.csv.gz", "CHANGED"),
                   ("a/JC-202403-citibike-tripdata.csv.gz", "NEW")}


def _lines(spark, files):
    rows = []
    for path, lines in files.items():
        for no, raw in enumerate(lines, start=1):
            rows.append(("landing", path, None, no, bytearray(raw)))
    return spark.createDataFrame(rows, LINES_SCHEMA)


# Made-up trip lines for the test: a header, a valid record and a short one.
HEADER = b"ride_id,rideable_type,started_at,ended_at,a,b,c,d,e,f,g,h,member_casual"
GOOD = b"1,electric_bike,2024-01-01 00:00:00,2024-01-01 00:10:00,Dock 1,01.10,,\\N,40.7,-73.9,40.7,-73.9,member"
SHORT = b"2,classic_bike,x,y,z,1,2,3,4,5,6,member"


def test_load_outputs_and_history_laws(spark):
    files = {
        "a/JC-202401-citibike-tripdata.csv.gz": [HEADER, GOOD, SHORT, b"", GOOD],
        "a/JC-202402-citibike-tripdata.csv.gz": [HEADER],
        "a/JC-202403-citibike-tripdata.csv.gz": [HEADER, SHORT],
        "a/JC-202404-citibike-tripdata.csv.gz": [HEADER, b'"' + b"x" * 257 + b'"' + GOOD[1:]],
    }
    listing = _listing(spark, [(p, p[-20:]) for p in files])
    history = _history(spark, [])
    plan = loading.plan_feed_load(feeds.JC_TRIPS, listing, _lines(spark, files), history, TS)
    hist = {r["file_name"]: r for r in plan.history.collect()}
    assert set(hist) == set(files)
    for r in hist.values():
        assert r["row_parsed"] == r["row_count"] + r["error_count"]
        assert (r["first_error_message"] is None) == (r["error_count"] == 0)
        assert r["last_load_time"] == TS
    assert hist["a/JC-202401-citibike-tripdata.csv.gz"]["status"] == "PARTIALLY_LOADED"
    assert hist["a/JC-202401-citibike-tripdata.csv.gz"]["row_count"] == 2
    assert hist["a/JC-202402-citibike-tripdata.csv.gz"]["status"] == "LOADED"
    assert hist["a/JC-202402-citibike-tripdata.csv.gz"]["row_parsed"] == 0
    assert hist["a/JC-202403-citibike-tripdata.csv.gz"]["status"] == "LOAD_FAILED"
    rows = plan.rows.collect()
    assert len(rows) == 2
    assert rows[0]["end_station_name"] is None and rows[0]["end_station_id"] is None
    assert rows[0]["start_station_id"] == "01.10"
    assert {r["source_file"] for r in rows} == {"JC-202401-citibike-tripdata.csv.gz"}
    rejects = {(r["file_name"], r["line_no"]): r for r in plan.rejects.collect()}
    assert rejects[("a/JC-202401-citibike-tripdata.csv.gz", 3)]["reason"] == "FIELD_COUNT"
    assert rejects[("a/JC-202401-citibike-tripdata.csv.gz", 3)]["field_count"] == 12
    assert rejects[("a/JC-202404-citibike-tripdata.csv.gz", 2)]["reason"] == "TOO_LONG"


def test_archive_members_and_source_file(spark):
    rows = []
    for member in ("m_1.csv", "__MACOSX/._m_1.csv", "README.txt", "M_2.CSV"):
        rows += [("tripdata", "202401-citibike-tripdata.zip", member, 1, bytearray(HEADER)),
                 ("tripdata", "202401-citibike-tripdata.zip", member, 2, bytearray(GOOD))]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    listing = spark.createDataFrame(
        [("s3://trip-archive-src/202401-citibike-tripdata.zip", 1, "m", "x", "tripdata")],
        LISTING_SCHEMA,
    )
    plan = loading.plan_feed_load(feeds.NY_TRIPS, listing, lines, _history(spark, []), TS)
    got = plan.rows.collect()
    assert len(got) == 2
    assert {r["source_file"] for r in got} == {"202401-citibike-tripdata.zip"}


def test_file_load_history_covers_attempted_files(spark, sf001):
    hist = jobs.file_load_history(spark, sf001)
    todo = queries.files_to_load(spark, sf001)
    a = {(r["table_name"], r["file_name"]) for r in hist.collect()}
    b = {(r["table_name"], r["file_name"]) for r in todo.collect()}
    assert a == b
    bad = hist.where(F.col("row_parsed") != F.col("row_count") + F.col("error_count")).count()
    assert bad == 0


def test_rejected_records_agree_with_history(spark, sf001):
    hist = jobs.file_load_history(spark, sf001).where(
        F.col("table_name") != feeds.WEATHER_YEAR.table_name
    )
    errors = hist.agg(F.sum("error_count")).first()[0] or 0
    assert jobs.rejected_trip_records(spark, sf001).count() == errors
