"""Each report query against its reference SQL, run by DuckDB on the same tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from stagecraft.plans import jobs, queries
from stagecraft.plans.sql import reference_sql

TABLES = ["stage_files", "zip_members", "trip_lines", "weather_lines", "trips_ny", "trips_jc",
          "weather_obs", "load_history", "run_log", "source_archives"]
SQL = reference_sql()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def _query(name):
    return getattr(queries, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    got = [tuple(_norm(v) for v in r) for r in _query(name)(spark, path).collect()]
    assert Counter(got) == Counter(_duck(path, SQL[name]))


def test_reconciliation_order_and_nulls(spark, sf001):
    rows = queries.monthly_city_reconciliation(spark, sf001).collect()
    months = [r["yyyymm"] for r in rows]
    assert months == sorted(months)
    for r in rows:
        if r["jc"] is None or r["manhattan"] is None:
            assert r["total"] is None
        else:
            assert r["total"] == r["jc"] + r["manhattan"]


def test_ordered_reports(spark, sf001):
    dist = [r["n"] for r in queries.bike_type_distribution_ny(spark, sf001).collect()]
    assert dist == sorted(dist, reverse=True)
    files = [r["source_file"] for r in queries.rows_per_file_ny(spark, sf001).collect()]
    assert files == sorted(files)
    log = queries.recent_run_log(spark, sf001).collect()
    assert len(log) == 20
    stamps = [r["run_ts"] for r in log]
    assert stamps == sorted(stamps, reverse=True)


def test_row_count_total_is_sum(spark, sf001):
    rows = {r["tabla"]: r["filas"] for r in queries.table_row_counts_total(spark, sf001).collect()}
    assert rows["Total"] == sum(v for k, v in rows.items() if k != "Total")


def test_station_year_counts_sides(spark, sf001):
    rows = queries.station_year_counts(spark, sf001).collect()
    assert rows, "both layouts have tracked-station rows"
    keys = [(r["station_id"], r["yyyy"]) for r in rows]
    assert keys == sorted(keys)
    assert all(r["yyyy"] in ("2024", "2025", "2026") for r in rows)
