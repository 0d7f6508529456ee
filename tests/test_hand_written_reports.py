"""Reports over small tables written out here, with the rows they must give."""

import datetime as dt

from stagecraft.functions.times import wall_time
from stagecraft.operators import audit


def _trips(spark, files):
    return spark.createDataFrame([(f,) for f in files], "source_file string")


def test_monthly_city_reconciliation(spark):
    jc = _trips(spark, ["JC-202401-citibike-tripdata.csv.gz"] * 2 + ["JC-202403-citibike-tripdata.csv.gz"])
    ny = _trips(spark, ["202401-citibike-tripdata.zip"] * 3 + ["202402-citibike-tripdata.zip"])
    rows = [tuple(r) for r in audit.monthly_city_reconciliation(jc, ny).collect()]
    assert rows == [("202401", 2, 3, 5), ("202402", None, 1, None), ("202403", 1, None, None)]


def test_row_counts_with_total(spark):
    tables = [("A", spark.range(3)), ("B", spark.range(0)), ("C", spark.range(4))]
    rows = {r["tabla"]: r["filas"] for r in audit.table_row_counts_total(tables).collect()}
    assert rows == {"A": 3, "B": 0, "C": 4, "Total": 7}


def test_wall_time_ignores_time_zones(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            value = dt.datetime(2026, 3, 8, 2, 30, 0, 5)
            assert spark.range(1).select(wall_time(value)).first()[0] == value
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
