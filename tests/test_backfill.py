"""From made-up ZIP archives to raw trip rows."""

import datetime as dt
import gzip
import io
import os
import zipfile

from stagecraft import feeds
from stagecraft.plans.backfill import backfill_archives, month_outcomes
from stagecraft.plans.bronze import Bronze

HEADER = ",".join(f"c{i}" for i in range(13))
TS = dt.datetime(2026, 1, 4, 3)


def _zip(**members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name.replace("__dot__", ".").replace("__in__", "/"), text)
    return buffer.getvalue()


def _csv(*ids, fields=13):
    return "\r\n".join([HEADER, *(",".join([ride, *["NULL"] * (fields - 1)]) for ride in ids)])


def test_archives_become_rows_and_damaged_months_stop_no_other(spark, scratch):
    good = _zip(__MACOSX__in__JC__dot__csv="x", JC__dot__CSV=_csv("a", "a", '"b,\n1"'), z__dot__csv=_csv("never"))
    rows = [
        ("JC-202401-citibike-tripdata.zip", _zip(x__dot__csv=_csv("other form"))), ("JC-202401-citibike-tripdata.csv.zip", good),
        ("b1/JC-202401-citibike-tripdata.zip", _zip(a__in__x__dot__csv=_csv("c") + "\n" + "1,2")),
        ("JC-202402-citibike-tripdata.csv.zip", good[:60]), ("JC-202402-citibike-tripdata.zip", good),
        ("JC-202403-citibike-tripdata.zip", _zip(readme__dot__txt="x")), ("JC-202406-citibike-tripdata.zip", good), ("xJC-202401-citibike-tripdata.zip", good),
    ]
    source = spark.createDataFrame(rows, "name string, content binary")
    layer, landing = Bronze(spark, os.path.join(scratch, "layer")).create(), os.path.join(scratch, "landing")

    def run(source):
        return layer.load_rows(backfill_archives(layer, source, landing, "202401", "202405", TS)).collect()

    loaded = run(source)
    assert sorted(r.ride_id for r in loaded) == ["a", "a", "b,\n1", "c"]
    assert {(r.source_file, r.load_ts, r.member_casual) for r in loaded} == {("JC-202401-citibike-tripdata.csv.gz", TS, None)}
    found = {(r.folder, r.yyyymm): r.status for r in month_outcomes(layer).collect()}
    assert found == {
        ("", "202401"): "LANDED", ("b1/", "202401"): "LANDED", ("", "202402"): "FAILED", ("", "202403"): "NO_CSV",
        (None, "202404"): "UNAVAILABLE", (None, "202405"): "UNAVAILABLE",
    }
    with gzip.open(os.path.join(landing, "JC-202401-citibike-tripdata.csv.gz")) as file:
        assert file.read().decode() == _csv("a", "a", '"b,\n1"')
    history = {r.file_name: (r.status, r.row_count) for r in layer.history(feeds.JC_TRIPS.table_name).collect()}
    assert history == {"JC-202401-citibike-tripdata.csv.gz": ("LOADED", 3), "b1/JC-202401-citibike-tripdata.csv.gz": ("PARTIALLY_LOADED", 1)}
    assert [(r.line_no, r.record) for r in layer.quarantine(feeds.JC_TRIPS.table_name).collect()] == [(3, "1,2")]
    assert run(source) == []
    changed = spark.createDataFrame([("b1/JC-202401-citibike-tripdata.zip", _zip(x__dot__csv=_csv("c", "d")))], source.schema)
    assert sorted(r.ride_id for r in run(changed)) == ["c", "d"]


def test_no_archives(spark, scratch):
    layer = Bronze(spark, scratch).create()
    result = backfill_archives(layer, spark.createDataFrame([], "name string, content binary"), f"{scratch}/landing", "202401", "202402", TS)
    assert result.rows_loaded == 0 and month_outcomes(layer).count() == 2
