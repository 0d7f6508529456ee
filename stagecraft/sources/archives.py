"""Monthly archives: month manifests, fetching, member extraction, landing.

The fetch / extract / land steps are distributed jobs over a manifest
DataFrame (one row per month or per archive). Each task streams its files
between shared storage and the source in bounded chunks; file bytes never pass
through the driver. Paths are plain local paths or any URI that
``pyarrow.fs`` understands; sources may be ``http(s)://`` or ``file://``.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import re
import urllib.error
import urllib.request
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from http.client import HTTPException

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..feeds import JC_ARCHIVE_TEMPLATES, STAGE_ROOTS
from ..functions.paths import path_in_stage
from ..operators.loading import resolve_small, zip_member_select
from .hashes import CHUNK_BYTES, fs_and_path, open_input

LINE_BATCH = 8192

# What reading a damaged or cut-off file raises.
DAMAGED = (gzip.BadGzipFile, EOFError, zipfile.BadZipFile, zlib.error)

# Line number of the marker row reporting a file that could not be read.
UNREADABLE_LINE_NO = 0


# ---------------------------------------------------------------- months


def month_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Inclusive ``YYYYMM`` months from ``start`` to ``end``; none if start > end."""
    s = F.to_date(F.lit(start), "yyyyMM")
    e = F.to_date(F.lit(end), "yyyyMM")
    seq = F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
    return spark.range(1).select(F.explode(seq).alias("m")).select(
        F.date_format("m", "yyyyMM").alias("yyyymm")
    )


def months_between_files(listing: DataFrame, pattern: str = r"JC-(\d{6})-") -> tuple[str, str]:
    """The first and last month named by listed files (a one-row aggregate)."""
    m = F.regexp_extract(F.col("name"), pattern, 1)
    row = listing.where(m != "").agg(F.min(m), F.max(m)).first()
    return row[0], row[1]


# ---------------------------------------------------------------- landing plan


def land_plan(months: DataFrame, listing: DataFrame, members: DataFrame,
              stage: str = "tripdata", roots=STAGE_ROOTS) -> DataFrame:
    """For each month: the archive to fetch, its CSV member and the landed name.

    The first listed candidate name wins; an archive without a CSV member is
    ``NO_CSV``; a month with no listed archive is ``UNAVAILABLE``.
    """
    root = roots[stage]
    names = F.array(*[
        F.struct(F.lit(i).alias("rank"), F.format_string(t.replace("{yyyymm}", "%s"), "yyyymm")
                 .alias("archive"))
        for i, t in enumerate(JC_ARCHIVE_TEMPLATES)
    ])
    candidates = months.select("yyyymm", F.explode(names).alias("c")).select(
        "yyyymm", "c.rank", "c.archive"
    )
    listed = listing.where(F.col("stage") == F.lit(stage)).select(
        F.substring(F.col("name"), len(root) + 1, 1 << 30).alias("archive")
    )
    found = candidates.join(listed, on="archive", how="left_semi")
    chosen = found.groupBy("yyyymm").agg(F.min_by("archive", "rank").alias("archive"))
    firsts = zip_member_select(members).where(F.col("is_first")).select(
        F.col("archive").alias("_a"), F.col("member_name").alias("member")
    )
    plan = months.join(chosen, on="yyyymm", how="left").join(
        firsts, F.col("archive") == F.col("_a"), how="left"
    )
    status = (
        F.when(F.col("archive").isNull(), F.lit("UNAVAILABLE"))
        .when(F.col("member").isNull(), F.lit("NO_CSV"))
        .otherwise(F.lit("LANDED"))
    )
    landed = status == F.lit("LANDED")
    return plan.select(
        "yyyymm",
        "archive",
        F.when(landed, F.col("member")).alias("member"),
        F.when(landed, F.concat(F.col("member"), F.lit(".gz"))).alias("landed_name"),
        status.alias("status"),
    ).orderBy("yyyymm")


# ---------------------------------------------------------------- storage helpers


def write_atomically(dest_uri: str, chunks: Iterator[bytes]) -> int:
    """Stream chunks to a temporary name beside ``dest_uri``, then rename."""
    fs, path = fs_and_path(dest_uri)
    parent = path.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{uuid.uuid4().hex}.part"
    size = 0
    try:
        with fs.open_output_stream(tmp) as out:
            for chunk in chunks:
                out.write(chunk)
                size += len(chunk)
    except BaseException:
        fs.delete_file(tmp)
        raise
    fs.move(tmp, path)
    return size


# ---------------------------------------------------------------- fetch


def _whole_body(resp) -> Iterator[bytes]:
    """The body in chunks; one that ends before its announced length is an error."""
    announced, size = resp.headers.get("Content-Length"), 0
    while chunk := resp.read(CHUNK_BYTES):
        size += len(chunk)
        yield chunk
    if announced is not None and size < int(announced):
        raise EOFError(f"got {size} of {announced} bytes")


def _try_fetch(url: str, dest: str, timeout: float) -> tuple[str, int, str | None]:
    try:
        resp = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as err:
        if err.code == 404:
            return "NOT_FOUND", 0, None
        return "FAILED", 0, f"HTTP {err.code}"
    except FileNotFoundError:
        return "NOT_FOUND", 0, None
    except urllib.error.URLError as err:
        if isinstance(err.reason, FileNotFoundError):
            return "NOT_FOUND", 0, None
        return "FAILED", 0, str(err.reason)
    with resp:
        try:
            size = write_atomically(dest, _whole_body(resp))
        except (EOFError, OSError, HTTPException) as err:
            return "FAILED", 0, f"{type(err).__name__}: {err}"
    return "FETCHED", size, None


def archive_fetch(months: DataFrame, base_uri: str, dest_dir: str, timeout: float = 120.0,
                  partitions: int | None = None) -> DataFrame:
    """Fetch each month's archive, trying the candidate names in order.

    Not-found moves on to the next name; both missing is ``UNAVAILABLE``;
    any other error is ``FAILED`` with its message (the month is not
    retried within the job). Output: ``yyyymm, archive, status, size, error``.
    """
    base = base_uri.rstrip("/")
    dest = dest_dir.rstrip("/")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for yyyymm in batch["yyyymm"]:
                row = (yyyymm, None, "UNAVAILABLE", 0, None)
                for template in JC_ARCHIVE_TEMPLATES:
                    name = template.format(yyyymm=yyyymm)
                    status, size, error = _try_fetch(f"{base}/{name}", f"{dest}/{name}", timeout)
                    if status == "NOT_FOUND":
                        continue
                    row = (yyyymm, name, status, size, error)
                    break
                out.append(row)
            yield pd.DataFrame(out, columns=["yyyymm", "archive", "status", "size", "error"])

    n = partitions or max(1, months.sparkSession.sparkContext.defaultParallelism)
    return months.repartition(n, "yyyymm").mapInPandas(
        fetch, "yyyymm string, archive string, status string, size long, error string"
    )


# ---------------------------------------------------------------- members and landing


def _csv_members(names: list[str]) -> list[str]:
    return [n for n in names if n.lower().endswith(".csv") and not n.startswith("__MACOSX")]


def _inside(member: str) -> str:
    """The member's path with its folders, without steps that lead out of the target folder."""
    return "/".join(part for part in member.split("/") if part not in ("", ".", ".."))


def extract_and_land(archives: DataFrame, landing_dir: str, members: str = "first",
                     partitions: int | None = None) -> DataFrame:
    """Extract CSV members of archives and land them gzip-compressed.

    ``archives`` has a ``path`` column. ``members`` is ``"first"`` (the first
    CSV member in archive order) or ``"all"``. Each member is written
    unchanged as ``<member>.gz``, in its folder if it has one, with a fixed gzip header time, so equal
    content gives equal bytes; an earlier copy is replaced. An archive
    without a CSV member yields one ``NO_CSV`` row; one that is damaged yields a
    ``FAILED`` row and stops no other.
    """
    landing = landing_dir.rstrip("/")

    def land(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path in batch["path"]:
                archive = path.rsplit("/", 1)[-1]
                try:
                    with open_input(path) as raw, zipfile.ZipFile(raw) as zf:
                        chosen = _csv_members(zf.namelist())
                        if members == "first":
                            chosen = chosen[:1]
                        if not chosen:
                            out.append((archive, None, None, 0, "NO_CSV"))
                        for member in chosen:
                            target = f"{landing}/{_inside(member)}.gz"
                            size = write_atomically(target, _gzip_chunks(zf, member))
                            out.append((archive, member, target, size, "LANDED"))
                except DAMAGED:
                    out.append((archive, None, None, 0, "FAILED"))
            yield pd.DataFrame(
                out, columns=["archive", "member", "landed_name", "size", "status"]
            )

    n = partitions or max(1, archives.sparkSession.sparkContext.defaultParallelism)
    return archives.repartition(n, "path").mapInPandas(
        land, "archive string, member string, landed_name string, size long, status string"
    )


def newest_form(archives: DataFrame, start: str, end: str) -> DataFrame:
    """The archive to take for each folder and month: ``folder, yyyymm, name``.

    ``archives`` has a ``name`` that may begin with a folder. Of the two forms of
    a month's name the first in ``JC_ARCHIVE_TEMPLATES`` wins; other names, and
    months outside ``start`` to ``end``, are left out.
    """
    own = F.substring_index("name", "/", -1)
    month = F.regexp_extract(own, r"^JC-([0-9]{6})-", 1)
    forms = [F.when(own == F.concat(*(month if part == "{yyyymm}" else F.lit(part) for part in re.split(r"(\{yyyymm\})", form))), rank)
             for rank, form in enumerate(JC_ARCHIVE_TEMPLATES)]
    folder = F.substring("name", F.lit(1), F.length("name") - F.length(own))
    known = archives.select(folder.alias("folder"), month.alias("yyyymm"), F.coalesce(*forms).alias("rank"), "name")
    wanted = known.where(F.col("rank").isNotNull() & F.col("yyyymm").between(start, end))
    return wanted.groupBy("folder", "yyyymm").agg(F.min_by("name", "rank").alias("name"))


def land_month_files(archives: DataFrame, landing_dir: str) -> DataFrame:
    """Land the first CSV member of each archive as its month's file: one row per archive with
    ``folder, yyyymm, name, member, file_name, size, md5, status``.

    ``archives`` has ``folder``, ``yyyymm``, ``name`` and the bytes (``content``).
    The member is written unchanged and gzip-compressed to
    ``<folder>JC-<month>-citibike-tripdata.csv.gz`` below ``landing_dir``; equal content gives
    equal bytes. ``status`` is ``LANDED``, ``NO_CSV`` or, for a damaged archive, ``FAILED``.
    """
    landing = landing_dir.rstrip("/")

    def land_one(folder: str, yyyymm: str, content: bytes) -> tuple:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            members = _csv_members(zf.namelist())
            if not members:
                return None, None, None, None, "NO_CSV"
            digest = hashlib.md5()

            def chunks() -> Iterator[bytes]:
                for chunk in _gzip_chunks(zf, members[0]):
                    digest.update(chunk)
                    yield chunk

            file_name = f"{_inside(folder)}/JC-{yyyymm}-citibike-tripdata.csv.gz".lstrip("/")
            size = write_atomically(f"{landing}/{file_name}", chunks())
            return members[0], file_name, size, digest.hexdigest(), "LANDED"

    def land(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                key = [batch[name][row].as_py() for name in ("folder", "yyyymm", "name")]
                try:
                    outcome = land_one(*key[:2], batch["content"][row].as_py() or b"")
                except DAMAGED:
                    outcome = (None, None, None, None, "FAILED")
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*key, *outcome), strict=True))], schema)

    text = ("folder", "yyyymm", "name", "member", "file_name")
    schema = pa.schema([*((c, pa.string()) for c in text), ("size", pa.int64()), ("md5", pa.string()), ("status", pa.string())])
    columns = "folder string, yyyymm string, name string, member string, file_name string, size long, md5 string, status string"
    return archives.select("folder", "yyyymm", "name", "content").repartition("name").mapInArrow(land, columns)


def land_planned(plan: DataFrame, contents: DataFrame, landing_dir: str,
                 partitions: int | None = None) -> DataFrame:
    """Carry out a :func:`land_plan`: write each chosen member to ``landing_dir``.

    ``contents`` has the archives' bytes (``name, content``). Members are written
    as in :func:`extract_and_land`. An archive that is damaged, or lacks the
    member or its bytes, is ``FAILED`` and lands nothing; the other months land.
    """
    landing = landing_dir.rstrip("/")

    def land(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = []
            for archive, member, content in zip(batch["archive"], batch["member"], batch["content"]):
                try:
                    with zipfile.ZipFile(io.BytesIO(content)) as zf:
                        write_atomically(f"{landing}/{_inside(member)}.gz", _gzip_chunks(zf, member))
                except (*DAMAGED, KeyError):
                    continue
                done.append(archive)
            yield pd.DataFrame({"_done": done}, dtype="object")

    # One row per month: resolved once, so the listing is read and each member written exactly once.
    plan = resolve_small(plan)
    n = partitions or max(1, plan.sparkSession.sparkContext.defaultParallelism)
    chosen = contents.withColumnRenamed("name", "archive").join(
        F.broadcast(plan.where(F.col("status") == "LANDED").select("archive", "member")), on="archive"
    )
    written = resolve_small(
        chosen.select("archive", "member", "content").repartition(n, "archive").mapInPandas(land, "_done string")
    )
    failed = (F.col("status") == "LANDED") & F.col("_done").isNull()
    return plan.join(written, F.col("archive") == F.col("_done"), "left").select(
        "yyyymm",
        "archive",
        F.when(~failed, F.col("member")).alias("member"),
        F.when(~failed, F.col("landed_name")).alias("landed_name"),
        F.when(failed, F.lit("FAILED")).otherwise(F.col("status")).alias("status"),
    ).orderBy("yyyymm")


def _gzip_chunks(zf: zipfile.ZipFile, member: str) -> Iterator[bytes]:
    with zf.open(member) as src:
        yield from _gzip_stream(src)


def _gzip_stream(src) -> Iterator[bytes]:
    """Gzip a byte stream in bounded chunks, with a fixed header time so equal
    content gives equal bytes."""
    buf = io.BytesIO()
    with gzip.GzipFile(filename="", mode="wb", fileobj=buf, mtime=0) as gz:
        while True:
            chunk = src.read(CHUNK_BYTES)
            if not chunk:
                break
            gz.write(chunk)
            if buf.tell() >= CHUNK_BYTES:
                yield buf.getvalue()
                buf.seek(0)
                buf.truncate()
    yield buf.getvalue()


def stage_put(files: DataFrame, stage_dir: str, compress: bool = True,
              partitions: int | None = None) -> DataFrame:
    """Land files in a stage under their own names, replacing earlier copies.

    ``files`` has a ``path`` column. With ``compress`` each file is written
    gzip-compressed as ``<name>.gz`` (fixed header time: equal content, equal
    bytes); a name already ending in ``.gz`` is copied as it is. Writes go to
    a temporary name first. Output: ``source, target, size, status``.
    """
    target_dir = stage_dir.rstrip("/")

    def put(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path in batch["path"]:
                name = path.rsplit("/", 1)[-1]
                gzip_it = compress and not name.endswith(".gz")
                target = f"{target_dir}/{name}.gz" if gzip_it else f"{target_dir}/{name}"
                with open_input(path) as src:
                    chunks = (
                        _gzip_stream(src)
                        if gzip_it
                        else iter(lambda: src.read(CHUNK_BYTES), b"")
                    )
                    size = write_atomically(target, chunks)
                out.append((path, target, size, "UPLOADED"))
            yield pd.DataFrame(out, columns=["source", "target", "size", "status"])

    n = partitions or max(1, files.sparkSession.sparkContext.defaultParallelism)
    return files.select("path").repartition(n, "path").mapInPandas(
        put, "source string, target string, size long, status string"
    )


def land_monthly_archives(spark: SparkSession, start: str, end: str, base_uri: str,
                          fetch_dir: str, landing_dir: str) -> DataFrame:
    """Fetch, unpack and land each month's archive as one job.

    One row per month: ``yyyymm, archive, status, member, landed_name``;
    unavailable months are reported, not errors. Fetched archives are kept in
    ``fetch_dir``; the first CSV member of each is landed gzip-compressed in
    ``landing_dir``.
    """
    months = month_range(spark, start, end)
    # One row per month: resolved once, so the fetch runs exactly once.
    fetched = resolve_small(archive_fetch(months, base_uri, fetch_dir))
    ok = fetched.where(F.col("status") == "FETCHED").select(
        F.concat(F.lit(fetch_dir.rstrip("/") + "/"), F.col("archive")).alias("path")
    )
    landed = extract_and_land(ok, landing_dir, members="first").select(
        F.col("archive").alias("_archive"),
        F.col("member"),
        F.col("landed_name"),
        F.col("status").alias("_land_status"),
    )
    joined = fetched.join(landed, fetched["archive"] == landed["_archive"], "left")
    status = F.when(F.col("_land_status").isNotNull(), F.col("_land_status")).otherwise(
        F.col("status")
    )
    return joined.select("yyyymm", "archive", status.alias("status"), "member",
                         "landed_name").orderBy("yyyymm")


# ---------------------------------------------------------------- physical lines of real files


def _numbered(stream, stage, file_name, member) -> Iterator[pd.DataFrame]:
    rows = []
    for no, raw in enumerate(stream, start=1):
        rows.append((stage, file_name, member, no, raw[:-1] if raw.endswith(b"\n") else raw))
        if len(rows) >= LINE_BATCH:
            yield pd.DataFrame(rows, columns=["stage", "file_name", "member", "line_no", "line"])
            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=["stage", "file_name", "member", "line_no", "line"])


LINES_DDL = "stage string, file_name string, member string, line_no long, line binary"


def file_lines(files: DataFrame, stage: str, archives: bool = False,
               partitions: int | None = None, members: str = "all") -> DataFrame:
    """Physical lines of staged files: ``stage, file_name, member, line_no, line``.

    ``files`` has ``path`` (where to read) and ``file_name`` (the path inside
    the stage). Gzip files are decompressed by name; with ``archives`` the CSV
    members of each ZIP archive are read: ``members="all"``, or ``"first"``
    for only the first in archive order. Each task streams one file at a time
    and yields bounded batches.
    """

    def one_file(path: str, file_name: str) -> Iterator[pd.DataFrame]:
        with open_input(path) as raw:
            if archives:
                with zipfile.ZipFile(raw) as zf:
                    chosen = _csv_members(zf.namelist())
                    for member in chosen[:1] if members == "first" else chosen:
                        with zf.open(member) as src:
                            yield from _numbered(src, stage, file_name, member)
            elif path.endswith(".gz"):
                with gzip.GzipFile(fileobj=raw) as src:
                    yield from _numbered(src, stage, file_name, None)
            else:
                yield from _numbered(io.BufferedReader(raw, CHUNK_BYTES), stage, file_name, None)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, file_name in zip(batch["path"], batch["file_name"]):
                try:
                    yield from one_file(path, file_name)
                except DAMAGED as err:
                    # A damaged file is reported, not fatal (an I/O error is: the next
                    # run has to read that file): one
                    # marker line 0 carries the reason (lines start at 1).
                    reason = f"{type(err).__name__}: {err}".encode()
                    yield pd.DataFrame(
                        [(stage, file_name, None, UNREADABLE_LINE_NO, reason)],
                        columns=["stage", "file_name", "member", "line_no", "line"],
                    )

    n = partitions or max(1, files.sparkSession.sparkContext.defaultParallelism)
    return files.select("path", "file_name").repartition(n, "path").mapInPandas(read, LINES_DDL)


def text_lines(spark: SparkSession, files: DataFrame, stage: str, staging_dir: str) -> DataFrame:
    """Physical lines of gzip or plain text files, read by Spark's text source.

    The JVM reads and decompresses (gzip by extension); lines split on
    ``\n`` only, so a trailing ``\r`` stays for the parser to drop. Rows are
    staged once as Parquet with their position in the scan; line numbers
    then come from small aggregates: per file split (``file_block_start``),
    its first position and line count, summed over the earlier splits of the
    file. A large plain file split over many tasks is numbered exactly; no
    line is shuffled. ``files`` has ``path`` and ``file_name`` columns.
    """
    names = files.select(F.col("path").alias("_path"), "file_name")
    paths = [r[0] for r in names.select("_path").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], LINES_DDL)
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").cast("binary").alias("line"),
    )
    raw.write.parquet(staging_dir)
    staged = spark.read.parquet(staging_dir)
    splits = staged.groupBy("_file_path", "_split").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = F.sum("_n").over(
        Window.partitionBy("_file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = splits.withColumn("_before", F.coalesce(before, F.lit(0)))
    numbered = staged.join(splits, on=["_file_path", "_split"])
    # Spark reports local paths as file:/..., the manifest may not.
    # and percent-encodes names ("+" is kept literally, so protect it first).
    local = F.regexp_replace(F.col("_file_path"), "^file:(//)?", "")
    key = F.url_decode(F.replace(local, F.lit("+"), F.lit("%2B")))
    keyed_names = names.select(F.regexp_replace("_path", "^file:(//)?", "").alias("_key"),
                               "file_name")
    out = numbered.join(keyed_names, key == F.col("_key"))
    return out.select(
        F.lit(stage).alias("stage"),
        "file_name",
        F.lit(None).cast("string").alias("member"),
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def staged_files(listing: DataFrame, stage: str, roots=STAGE_ROOTS) -> DataFrame:
    """``path`` and ``file_name`` of a listing's files, ready for :func:`file_lines`."""
    inside = path_in_stage(F.col("name"), F.col("stage"), {stage: roots[stage]})
    return listing.where(F.col("stage") == stage).select(F.col("name").alias("path"), inside.alias("file_name"))
