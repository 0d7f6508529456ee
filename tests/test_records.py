"""Record assembly and validation against the sequential reader in brute_csv."""

import os
import random

import pytest
from pyspark.sql import functions as F

from stagecraft.functions.csvfields import split_record
from stagecraft.operators.loading import parse_lines
from stagecraft.operators.records import assemble_records
from stagecraft.schemas import LINES_SCHEMA, TRIP_FIELDS, WEATHER_FIELDS
from stagecraft.sources.tables import read_table

from brute_csv import classify, null_tokens, records

HEADER = b"a,b,c"

# Made-up lines covering the dialect's corners, one "file" per case.
CASES = {
    "plain": [HEADER, b"1,2,3", b"4,5,6"],
    "quoted": [HEADER, b'"x","y,z","w"', b'"a""b",c,"d"'],
    "multiline": [HEADER, b'1,"two', b"lines\",3", b"4,5,6"],
    "blank_inside_quote": [HEADER, b'1,"a', b"", b'b",3'],
    "blank_between": [HEADER, b"1,2,3", b"", b"\r", b"4,5,6"],
    "crlf": [HEADER + b"\r", b"1,2,3\r", b'"q\r', b'r",2,3\r'],
    "unclosed_to_end": [HEADER, b"1,2,3", b'4,"5', b"6,7", b"8"],
    "tail_after_quote": [HEADER, b'"ab"cd,e,f', b'"a"b"c",d,e'],
    "quote_in_bare": [HEADER, b'ab"c,d,e', b'x,y"z,"w'],
    "bad_bytes": [HEADER, b"caf\xe9,\xe9\xe9,ok"],
    "counts": [HEADER, b"1,2", b"1,2,3,4", b";;", b"NULL,\\N,"],
    "too_long": [HEADER, b"a" * 256 + b",b,c", b"a" * 257 + b",b,c", b'"' + b"q" * 256 + b'",x,y'],
    "escaped_end": [HEADER, b'1,"ab""', b'cd",3'],
    "header_only": [HEADER],
    "empty_quoted": [HEADER, b'"",NULL,"NULL"'],
    "long_field": [HEADER, b'1,"a', b"b", b"c", b"", b"d", b"e", b"f", b'g",3', b"4,5,6"],
    "long_unclosed": [HEADER, b"1,2,3", b'4,"x', b"y", b"z", b"w", b"v"],
}


def _lines_df(spark, cases, member=None):
    rows = []
    for name, lines in cases.items():
        for no, raw in enumerate(lines, start=1):
            rows.append(("test", name, member, no, bytearray(raw)))
    return spark.createDataFrame(rows, LINES_SCHEMA)


def _expected(cases, n):
    out = []
    for name, lines in cases.items():
        for start, text, fields in records(list(enumerate(lines, start=1))):
            ok, reason = classify(fields, n)
            values = tuple(null_tokens(v) for v in fields) if ok else None
            out.append((name, start, text, len(fields), ok, reason, values))
    return sorted(out, key=lambda r: (r[0], r[1]))


def _actual(parsed, n):
    rows = parsed.select(
        "file_name", "line_no", "record", "field_count", "accepted", "reason", "values"
    ).collect()
    out = []
    for r in rows:
        values = tuple(null_tokens(v) for v in r["values"]) if r["accepted"] else None
        out.append((r["file_name"], r["line_no"], r["record"], r["field_count"], r["accepted"],
                    r["reason"], values))
    return sorted(out, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("block_lines", [1 << 17, 2, 3])
def test_handmade_cases_match_sequential_reader(spark, block_lines):
    parsed = parse_lines(_lines_df(spark, CASES), ("a", "b", "c"), block_lines=block_lines)
    assert _actual(parsed, 3) == _expected(CASES, 3)


def test_specific_outcomes(spark):
    parsed = parse_lines(_lines_df(spark, CASES), ("a", "b", "c"))
    by = {(r["file_name"], r["line_no"]): r for r in parsed.collect()}
    assert by[("multiline", 2)]["record"] == '1,"two\nlines",3'
    assert by[("multiline", 2)]["values"] == ["1", "two\nlines", "3"]
    assert by[("quoted", 3)]["values"] == ['a"b', "c", "d"]
    assert by[("bad_bytes", 2)]["values"][0] == "caf�"
    assert by[("bad_bytes", 2)]["values"][1] == "��"
    assert by[("too_long", 2)]["accepted"] is True
    assert by[("too_long", 3)]["reason"] == "TOO_LONG"
    assert by[("too_long", 4)]["accepted"] is True
    assert by[("counts", 2)]["reason"] == "FIELD_COUNT"
    assert by[("unclosed_to_end", 3)]["record"] == '4,"5\n6,7\n8'
    assert ("header_only", 1) not in by
    assert by[("long_field", 2)]["values"] == ["1", "a\nb\nc\n\nd\ne\nf\ng", "3"]
    assert by[("long_field", 10)]["accepted"] is True
    assert ("blank_between", 3) not in by and ("blank_between", 4) not in by
    assert by[("blank_between", 5)]["accepted"] is True


def _table_check(spark, lines, fields, block_lines):
    parsed = parse_lines(lines, fields, block_lines=block_lines)
    got = sorted(
        (r["stage"], r["file_name"], r["member"] or "", r["line_no"], r["record"], r["accepted"],
         r["reason"], r["field_count"])
        for r in parsed.collect()
    )
    groups = {}
    for r in lines.collect():
        groups.setdefault((r["stage"], r["file_name"], r["member"] or ""), []).append(
            (r["line_no"], bytes(r["line"]))
        )
    want = []
    for (stage, file_name, member), file_lines in groups.items():
        for start, text, values in records(file_lines):
            ok, reason = classify(values, len(fields))
            want.append((stage, file_name, member, start, text, ok, reason, len(values)))
    assert got == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trip_lines_match_sequential_reader(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    _table_check(spark, read_table(spark, path, "trip_lines"), TRIP_FIELDS, 1 << 17)


def test_trip_lines_small_blocks(spark, sf001):
    _table_check(spark, read_table(spark, sf001, "trip_lines"), TRIP_FIELDS, 7)


def test_weather_lines_match_sequential_reader(spark, sf001):
    _table_check(spark, read_table(spark, sf001, "weather_lines"), WEATHER_FIELDS, 50)


def test_one_hot_file_is_spread_over_blocks(spark):
    """A single large file is scanned in blocks, not as one task: the
    line-level windows partition by (file, block)."""
    lines = [HEADER] + [b'1,"x\n' if i % 1000 == 0 else b"1,2,3" for i in range(5000)]
    rows = [("test", "big", None, no, bytearray(raw.rstrip(b"\n"))) for no, raw in
            enumerate(lines, start=1)]
    df = spark.createDataFrame(rows, LINES_SCHEMA)
    parsed = parse_lines(df, ("a", "b", "c"), block_lines=256)
    expected = list(records([(no, bytes(r[4])) for no, r in enumerate(rows, start=1)]))
    assert parsed.count() == len(expected)
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "block" in plan
    accepted = parsed.where(F.col("accepted")).count()
    assert accepted == sum(1 for _, _, f in expected if len(f) == 3)


@pytest.mark.parametrize("block_lines", [2, 16_384])
def test_random_files_match_sequential_reader(spark, block_lines):
    """Made-up files of a few lines, many with quotes in odd places; the first
    has a line that closes one quoted field and opens another."""
    rng = random.Random(7)
    files = [[b'1,"a', b'b","c', b'd",4']]
    files += [[bytes(rng.choices(b'",ab', k=rng.randint(0, 8))) for _ in range(rng.randint(1, 5))] for _ in range(400)]
    rows = [("test", f"f{i}", None, no, bytearray(line)) for i, lines in enumerate(files)
            for no, line in enumerate([b"header", *lines], start=1)]
    found = assemble_records(spark.createDataFrame(rows, LINES_SCHEMA), block_lines=block_lines)
    got = {(r.file_name, r.line_no): (r.record, r.fields)
           for r in found.withColumn("fields", split_record(F.col("record"))).collect()}
    expected = {(f"f{i}", no): (text, fields) for i, lines in enumerate(files)
                for no, text, fields in records(list(enumerate([b"header", *lines], start=1)))}
    assert got == expected
