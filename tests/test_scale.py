"""Jobs read and shuffle large tables no more often than they need to."""

from __future__ import annotations

import os

import pytest

from bourse.plans.backtests import strategy_search
from bourse.plans.trading import rebalance_orders
from bourse.streaming.jobs import stream_sector_alerts

pytestmark = pytest.mark.usefixtures("nothing_cached")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]


def test_settings_are_evaluated_before_the_curves(spark, small_lake):
    assert "foreigner_balance" not in plan(strategy_search(spark, small_lake))


def test_orders_read_prices_once(spark, small_lake):
    assert plan(rebalance_orders(spark, small_lake)).count("daily_stock_price.parquet") == 1


def test_a_backlog_of_files_is_one_batch(spark, small_lake, scratch):
    for name in ("stock_category", "daily_stock_price", "daily_institution_trade"):
        spark.read.parquet(f"{small_lake}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    stream_sector_alerts(spark, scratch, checkpoint=f"{scratch}/progress")
    assert [f for f in os.listdir(f"{scratch}/progress/commits") if f.isdigit()] == ["0"]
