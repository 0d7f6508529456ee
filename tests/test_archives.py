"""Months, landing plans, archive extraction, landing and line reading on real files."""

import datetime as dt
import gzip
import hashlib
import io
import os
import zipfile

import pytest

from stagecraft import feeds
from stagecraft.plans import jobs
from stagecraft.plans.bronze import Bronze
from stagecraft.sources import archives, stages
from stagecraft.sources.stages import list_stage
from stagecraft.sources.tables import read_table

CSV = b"ride_id,x\r\n1,a\r\n2,b\r\n"


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)


def test_month_range(spark):
    got = [r["yyyymm"] for r in archives.month_range(spark, "202411", "202502").collect()]
    assert got == ["202411", "202412", "202501", "202502"]
    assert archives.month_range(spark, "202502", "202411").count() == 0
    assert [r[0] for r in archives.month_range(spark, "202401", "202401").collect()] == ["202401"]


def test_extract_and_land_first_member_deterministic(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    a = os.path.join(src, "JC-202401-citibike-tripdata.csv.zip")
    _zip(a, [("__MACOSX/._a.csv", b"junk"), ("notes.txt", b"n"), ("a.CSV", CSV), ("b.csv", b"x")])
    empty = os.path.join(src, "JC-202402-citibike-tripdata.zip")
    _zip(empty, [("readme.txt", b"r")])
    landing = os.path.join(scratch, "landing")
    archives_df = spark.createDataFrame([(a,), (empty,)], "path string")
    out = {r["archive"]: r for r in archives.extract_and_land(archives_df, landing).collect()}
    assert out["JC-202401-citibike-tripdata.csv.zip"]["member"] == "a.CSV"
    assert out["JC-202402-citibike-tripdata.zip"]["status"] == "NO_CSV"
    landed = os.path.join(landing, "a.CSV.gz")
    with gzip.open(landed) as fh:
        assert fh.read() == CSV
    first = hashlib.md5(open(landed, "rb").read()).hexdigest()
    archives.extract_and_land(archives_df, landing).collect()
    assert hashlib.md5(open(landed, "rb").read()).hexdigest() == first
    every = archives.extract_and_land(spark.createDataFrame([(a,)], "path string"),
                                      os.path.join(scratch, "all"), members="all").collect()
    assert sorted(r["member"] for r in every) == ["a.CSV", "b.csv"]


def test_file_lines_reads_gzip_and_zip_members(spark, scratch):
    gz = os.path.join(scratch, "JC-202401-citibike-tripdata.csv.gz")
    with gzip.open(gz, "wb") as fh:
        fh.write(CSV)
    z = os.path.join(scratch, "202401-citibike-tripdata.zip")
    _zip(z, [("m_1.csv", CSV), ("README.txt", b"r\n"), ("m_2.csv", b"h\n1,2")])
    plain = spark.createDataFrame([(gz, "b/" + os.path.basename(gz))], "path string, file_name string")
    got = archives.file_lines(plain, "landing").orderBy("line_no").collect()
    assert [bytes(r["line"]) for r in got] == [b"ride_id,x\r", b"1,a\r", b"2,b\r"]
    assert [r["line_no"] for r in got] == [1, 2, 3]
    zipped = spark.createDataFrame([(z, os.path.basename(z))], "path string, file_name string")
    rows = archives.file_lines(zipped, "tripdata", archives=True).collect()
    assert sorted({r["member"] for r in rows}) == ["m_1.csv", "m_2.csv"]
    assert [bytes(r["line"]) for r in rows if r["member"] == "m_2.csv"] == [b"h", b"1,2"]


def test_archive_fetch_tries_both_names(spark, scratch):
    src = os.path.join(scratch, "source")
    os.makedirs(src)
    _zip(os.path.join(src, "JC-202401-citibike-tripdata.csv.zip"), [("a.csv", CSV)])
    _zip(os.path.join(src, "JC-202402-citibike-tripdata.zip"), [("b.csv", CSV)])
    months = archives.month_range(spark, "202401", "202403")
    dest = os.path.join(scratch, "fetched")
    got = {r["yyyymm"]: r for r in
           archives.archive_fetch(months, f"file://{src}", dest).collect()}
    assert got["202401"]["archive"] == "JC-202401-citibike-tripdata.csv.zip"
    assert got["202402"]["archive"] == "JC-202402-citibike-tripdata.zip"
    assert got["202403"]["status"] == "UNAVAILABLE" and got["202403"]["archive"] is None
    assert os.path.exists(os.path.join(dest, "JC-202402-citibike-tripdata.zip"))
    assert got["202401"]["size"] == os.path.getsize(os.path.join(src, got["202401"]["archive"]))


def test_list_stage_keeps_names_and_matches_whole_path(spark, scratch):
    root = os.path.join(scratch, "stage")
    os.makedirs(os.path.join(root, "notes"))
    for name in ("notes/a+b c.csv.gz", "JC-202401-citibike-tripdata.csv.gz"):
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(b"x")
    rows = list_stage(spark, root, "landing").collect()
    names = sorted(r["name"].rsplit("/", 1)[-1] for r in rows)
    assert names == ["JC-202401-citibike-tripdata.csv.gz", "a+b c.csv.gz"]
    assert all(r["md5"] == hashlib.md5(b"x").hexdigest() for r in rows)
    picked = list_stage(spark, root, "landing", pattern=r".*JC-202[4-9][0-9]{2}-citibike-tripdata\.csv\.gz")
    assert picked.count() == 1


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_files_on_disk_load_once_and_are_hashed_once(spark, scratch, monkeypatch, prefix):
    folder, layer = os.path.join(scratch, "stage"), Bronze(spark, os.path.join(scratch, "layer")).create()
    os.makedirs(os.path.join(folder, "b1"))
    root, hashes = prefix + folder, os.path.join(scratch, "hashes")
    path = os.path.join(folder, "b1", "JC-202401-citibike-tripdata.csv.gz")

    def land(rows):
        with gzip.open(path, "wb") as file:
            file.write(b"header\n" + b"".join(b"%d,,,,,,,,,,,,\n" % i for i in range(rows)))

    def load():
        listing = list_stage(spark, root, "landing", hashes=hashes)
        lines = layer.stage_lines(archives.file_lines(archives.staged_files(listing, "landing", {"landing": root}), "landing"))
        return layer.load(feeds.JC_TRIPS, listing, lines, dt.datetime(2026, 1, 4), roots={"landing": root}).rows_loaded

    land(3)
    assert load() == 3
    with monkeypatch.context() as patched:
        patched.setattr(stages, "file_md5", lambda files: spark.createDataFrame([], "path string, md5 string"))
        assert load() == 0
    land(5)
    assert load() == 5 and layer.table(feeds.JC_TRIPS.table_name).count() == 8


def test_first_member_lines_only(spark, scratch):
    z = os.path.join(scratch, "JC-202401-citibike-tripdata.zip")
    _zip(z, [("__MACOSX/._a.csv", b"x"), ("a.csv", b"h\n1"), ("b.csv", b"h\n2")])
    files = spark.createDataFrame([(z, os.path.basename(z))], "path string, file_name string")
    rows = archives.file_lines(files, "tripdata", archives=True, members="first").collect()
    assert {r["member"] for r in rows} == {"a.csv"}


def test_stage_put_compresses_and_replaces(spark, scratch):
    src = os.path.join(scratch, "JC-202401-citibike-tripdata.csv")
    with open(src, "wb") as fh:
        fh.write(CSV)
    stage = os.path.join(scratch, "stage")
    files = spark.createDataFrame([(src,)], "path string")
    out = archives.stage_put(files, stage).collect()
    target = os.path.join(stage, "JC-202401-citibike-tripdata.csv.gz")
    assert out[0]["target"] == target and out[0]["status"] == "UPLOADED"
    first = open(target, "rb").read()
    assert gzip.decompress(first) == CSV
    archives.stage_put(files, stage).collect()
    assert open(target, "rb").read() == first
    assert sorted(os.listdir(stage)) == ["JC-202401-citibike-tripdata.csv.gz"]


def test_land_monthly_archives(spark, scratch):
    src = os.path.join(scratch, "source")
    os.makedirs(src)
    _zip(os.path.join(src, "JC-202401-citibike-tripdata.csv.zip"), [("JC-202401-citibike-tripdata.csv", CSV)])
    _zip(os.path.join(src, "JC-202402-citibike-tripdata.zip"), [("readme.txt", b"r")])
    out = {r["yyyymm"]: r for r in archives.land_monthly_archives(
        spark, "202401", "202403", f"file://{src}", os.path.join(scratch, "fetched"),
        os.path.join(scratch, "landing")).collect()}
    assert out["202401"]["status"] == "LANDED"
    assert out["202401"]["member"] == "JC-202401-citibike-tripdata.csv"
    assert out["202402"]["status"] == "NO_CSV"
    assert out["202403"]["status"] == "UNAVAILABLE"
    landed = os.path.join(scratch, "landing", "JC-202401-citibike-tripdata.csv.gz")
    assert gzip.decompress(open(landed, "rb").read()) == CSV


def test_corrupt_file_is_reported_and_the_rest_loads(spark, scratch):
    import datetime as dt

    from stagecraft import feeds
    from stagecraft.plans.bronze import Bronze
    from stagecraft.schemas import LISTING_SCHEMA

    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    good = os.path.join(land, "JC-202401-citibike-tripdata.csv.gz")
    row = b"1,classic_bike,2024-01-01 00:00:00,2024-01-01 00:10:00,a,b,c,d,1,2,3,4,member"
    with gzip.open(good, "wb") as fh:
        fh.write(b"header\n" + row + b"\n" + row)
    bad = os.path.join(land, "JC-202402-citibike-tripdata.csv.gz")
    with open(bad, "wb") as fh:
        # Made-up damaged bytes: a gzip header followed by garbage.
        fh.write(b"\x1f\x8b\x08\x00" + b"\x00" * 6 + b"not deflate data at all")
    roots = {"landing": land + "/"}
    listing = spark.createDataFrame(
        [(p, 1, os.path.basename(p), "x", "landing") for p in (good, bad)], LISTING_SCHEMA
    )
    bronze = Bronze(spark, os.path.join(scratch, "bronze")).create()
    lines = bronze.stage_lines(
        archives.file_lines(archives.staged_files(listing, "landing", roots), "landing")
    )
    result = bronze.load(feeds.JC_TRIPS, listing, lines, dt.datetime(2026, 1, 4, 3), roots=roots)
    assert result.rows_loaded == 2 and result.files == 2
    hist = {r["file_name"]: r for r in bronze.history(feeds.JC_TRIPS.table_name).collect()}
    failed = hist["JC-202402-citibike-tripdata.csv.gz"]
    assert failed["status"] == "LOAD_FAILED" and failed["row_count"] == 0
    assert failed["row_parsed"] == failed["error_count"] >= 1
    assert failed["first_error_message"].startswith("source object could not be read")
    assert hist["JC-202401-citibike-tripdata.csv.gz"]["status"] == "LOADED"


def test_text_lines_match_python_reader(spark, scratch):
    """The JVM line reader numbers lines like the Python reader, including a
    plain file split over several tasks and a name with '+' and a space."""
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    body = b"".join(b"%d,x,\"q\"\r\n" % i if i % 7 else b"%d,y\n" % i for i in range(1, 3001))
    with gzip.open(os.path.join(src, "JC-202401-citibike-tripdata.csv.gz"), "wb") as fh:
        fh.write(b"head\n" + body)
    with open(os.path.join(src, "a+b c.csv"), "wb") as fh:
        fh.write(b"head\n" + body + b"last-no-newline")
    paths = [os.path.join(src, n) for n in sorted(os.listdir(src))]
    files = spark.createDataFrame([(p, os.path.basename(p)) for p in paths],
                                  "path string, file_name string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        fast = archives.text_lines(spark, files, "landing", os.path.join(scratch, "staging"))
        got = sorted((r["file_name"], r["line_no"], bytes(r["line"])) for r in fast.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    slow = archives.file_lines(files, "landing")
    want = sorted((r["file_name"], r["line_no"], bytes(r["line"])) for r in slow.collect())
    assert got == want
    assert len(got) == 2 * 3001 + 1


def test_land_jc_archives_writes_the_members(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    rows = {r["yyyymm"]: r for r in jobs.land_jc_archives(spark, sf001, "202405", "202512", landing).collect()}
    assert (min(rows), max(rows), len(rows)) == ("202405", "202512", 20)
    contents = {r["name"]: bytes(r["content"]) for r in read_table(spark, sf001, "source_archives").collect()}
    landed = [r for r in rows.values() if r["status"] == "LANDED"]
    assert landed and sorted(os.listdir(landing)) == sorted(r["landed_name"] for r in landed)
    for r in landed:
        with gzip.open(os.path.join(landing, r["landed_name"])) as fh, \
                zipfile.ZipFile(io.BytesIO(contents[r["archive"]])) as zf:
            assert fh.read() == zf.read(r["member"])
    # The archive of this month was cut off.
    assert rows["202509"]["status"] == "FAILED" and rows["202509"]["landed_name"] is None
    assert rows["202411"]["status"] == "UNAVAILABLE"
    assert jobs.land_jc_archives(spark, sf001, "202502", "202501", landing).count() == 0
