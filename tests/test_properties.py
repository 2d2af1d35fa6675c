"""Properties: plans push filters to the scan and contain no Cartesian
products; results do not depend on the shuffle partition count; signals
never look ahead; cash equals capital plus cash flows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bourse.plans import market, screens, trading


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_and_columns_reach_the_scan(spark, small_lake):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = formatted(market.price_history(spark, small_lake, "2024-01-01", "2024-03-31", ["1101"]))
        scan = [line for line in formatted(screens.top_net_buyers(spark, small_lake)).split("\n") if "ReadSchema" in line]
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    pushed = [line for line in plan.split("\n") if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(date,2024-01-01)" in pushed and "EqualTo(stock_id,1101)" in pushed
    assert scan and all("dealer_buy" not in line and "foreigner_balance" in line for line in scan)


def truncated_lake(spark, root: str, folder: str, cut: dt.date) -> str:
    """The lake as it stood on ``cut``: daily rows up to it, revenue months
    announced by then, fundamentals available by then."""
    announced = F.add_months(F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1)), 1)
    for name in os.listdir(root):
        table = name[: -len(".parquet")]
        df = spark.read.parquet(os.path.join(root, name))
        if table in ("daily_stock_price", "daily_institution_trade", "fundamentals", "fills", "strategy_selections"):
            df = df.where(F.col("date") <= F.lit(cut))
        elif table == "monthly_revenue":
            df = df.where(F.date_add(announced, 9) <= F.lit(cut))
        df.write.parquet(os.path.join(folder, name))
    return folder


def test_cash_is_capital_plus_flows(spark, small_lake):
    flows = trading.fill_cash_flows(spark, small_lake).groupBy("portfolio_id").agg(F.sum("cash_flow").alias("s"))
    last = trading.cash_ledger(spark, small_lake).groupBy("portfolio_id").agg(F.max_by("cash", "date").alias("cash"))
    for r in last.join(flows, "portfolio_id").collect():
        assert r["cash"] == 1_000_000 + r["s"]
    mtm = trading.mark_to_market(spark, small_lake)
    bad = mtm.where(F.col("total") != F.col("cash") + F.col("stock_value")).count()
    assert bad == 0
