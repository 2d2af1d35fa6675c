"""Streaming jobs: several micro-batches with late rows end at the batch
result, and a restart on the same checkpoint changes nothing."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from bourse.plans import screens
from bourse.sinks.tables import read_current
from bourse.streaming import jobs
from oracle import rows_of


def split_flows_lake(spark, small_lake, folder):
    for name in ("stock_category", "daily_stock_price", "stock_info"):
        spark.read.parquet(os.path.join(small_lake, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    flows = spark.read.parquet(os.path.join(small_lake, "daily_institution_trade.parquet"))
    out = os.path.join(folder, "daily_institution_trade.parquet")
    late = F.month("date") == 6
    # One file per year in order, then the June rows of every year arrive last.
    for year in sorted(r[0] for r in flows.select(F.year("date")).distinct().collect()):
        flows.where((F.year("date") == year) & ~late).coalesce(1).write.mode("append").parquet(out)
        time.sleep(1)
    flows.where(late).coalesce(1).write.mode("append").parquet(out)
    return folder


def test_alerts_with_late_batches_equal_batch_screen(spark, small_lake, scratch):
    lake = split_flows_lake(spark, small_lake, os.path.join(scratch, "lake"))
    target = os.path.join(scratch, "alerts")
    streamed = jobs.stream_sector_alerts(spark, lake, target=target)
    want = screens.sector_flow_screen(spark, lake).toPandas()
    got = streamed.toPandas()
    cols = list(want.columns)
    assert rows_of(got, cols) == rows_of(want, cols)
    # A date's group flows are kept, and are those of all its rows.
    days = read_current(spark, target, "sector_days", jobs.DAY_SCHEMA).where("industry_name IS NOT NULL")
    flows = screens.group_flow_daily(spark, lake).where("subindustry_name IS NULL")
    assert days.select("date", "industry_name").distinct().count() == days.count()
    assert days.agg(F.sum("flow")).first()[0] == flows.agg(F.sum("flow")).first()[0]
    again = jobs.stream_sector_alerts(spark, lake, target=target).toPandas()
    assert rows_of(again, cols) == rows_of(want, cols)


def test_quote_stream_restart_adds_nothing(spark, small_lake, scratch):
    first = jobs.stream_ingest_quotes(spark, small_lake, target=scratch)
    n = first.count()
    assert first.groupBy("date", "stock_id").count().where("count > 1").count() == 0
    second = jobs.stream_ingest_quotes(spark, small_lake, target=scratch)
    assert second.count() == n
