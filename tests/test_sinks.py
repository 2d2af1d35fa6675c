"""Table maintenance on a scratch lake, and period formats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bourse.functions.cells import format_period, scale_units
from bourse.sinks.tables import create_table, delete_where, insert_rows, read_current, update_where

SCHEMA = "stock_id string, stock_name string, list_status string"


def test_create_insert_update_delete(spark, scratch):
    t = create_table(spark, scratch, "stock_info", SCHEMA)
    assert t.count() == 0
    # Made-up companies.
    rows = spark.createDataFrame([("1101", "台泥", "上市"), ("1102", "亞泥", "上市"), ("9999", None, "上市")], SCHEMA)
    assert insert_rows(rows, scratch, "stock_info").count() == 3
    again = create_table(spark, scratch, "stock_info", SCHEMA)
    assert again.count() == 3
    gone = spark.createDataFrame([("1102",)], "stock_id string")
    v1 = update_where(again, gone, "list_status", "下市", scratch, "stock_info")
    assert {r["stock_id"]: r["list_status"] for r in v1.collect()}["1102"] == "下市"
    removed = delete_where(read_current(spark, scratch, "stock_info", SCHEMA), F.col("stock_name").isNull() | (F.col("stock_id") == "1101"), scratch, "stock_info")
    assert sorted(r["stock_id"] for r in removed.collect()) == ["1101", "9999"]
    assert [r["stock_id"] for r in read_current(spark, scratch, "stock_info", SCHEMA).collect()] == ["1102"]


def test_period_formats(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 9), 1234)], "d date, v bigint")
    r = df.select(
        format_period(F.col("d"), "yyyymmdd").alias("a"),
        format_period(F.col("d"), "roc_date").alias("b"),
        format_period(F.col("d"), "roc_month").alias("c"),
        scale_units(F.col("v"), 0.001, 2).alias("lots"),
    ).first()
    assert (r["a"], r["b"], r["c"], r["lots"]) == ("20240209", "113/02/09", "113/02", 1.23)
