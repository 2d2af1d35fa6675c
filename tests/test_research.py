"""Rules over panels on hand-worked rows, and laws of the research tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from lake import write_lake
from pyspark.sql import functions as F

from bourse.operators.rules import Panels
from bourse.plans import research

DAYS = [dt.date(2024, 1, d) for d in range(1, 6)]
# Made-up closes and volumes of one stock on five dates.
ROWS = [(DAYS[0], "1", "1.00", 3), (DAYS[1], "1", "2.00", 0), (DAYS[2], "1", "2.01", None), (DAYS[3], "1", None, 7), (DAYS[4], "1", "1.67", 2)]


@pytest.mark.parametrize(
    ("rule", "days"),
    [
        (lambda p: p.close > 2, [2]),
        (lambda p: p.close != 2, [0, 2, 3, 4]),  # true where there is no close
        (lambda p: p.close == 2, [1]),
        (lambda p: p.close / p.volume > 0.3, [0, 4]),  # by 0: no value
        (lambda p: -p.close / (p.volume - 3) > 0.5, [1, 4]),  # a negative divisor
        (lambda p: 6 / p.volume == 2, [0]),
        (lambda p: p.close.mean(3) == Decimal("1.67"), [2]),  # 5.01 / 3, exactly
        (lambda p: p.close.mean(3) != Decimal("1.67"), [0, 1, 3, 4]),
        (lambda p: p.close.ago(2) == 1, [2]),
        (lambda p: p.close.ago(1).mean(2) == 1.5, [2]),
        (lambda p: p.close.mean(2).ago(1) == 1.5, [2]),
        (lambda p: 1 - p.close < 0, [1, 2, 4]),
        (lambda p: (p.volume > 1) & ((p.close < 1.5) | (p.volume == 7)), [0, 3]),
    ],
)
def test_rules(spark, rule, days):
    rows = [(d, s, c and Decimal(c), v) for d, s, c, v in ROWS]
    panels = Panels(spark.createDataFrame(rows, "date date, stock_id string, close decimal(7,2), volume bigint"))
    assert sorted(r.date for r in panels.select({"a": rule}).collect()) == [DAYS[i] for i in days]


def test_rules_share_their_looks_back(spark):
    panels = Panels(spark.createDataFrame([(DAYS[0], "1", 1)], "date date, stock_id string, volume bigint"))
    panels.select({"a": lambda p: p.volume > p.volume.mean(5), "b": lambda p: p.volume < 2 * p.volume.mean(5)})
    assert [len(looks) for looks in panels.looks] == [1]
    with pytest.raises(AttributeError):
        panels.select({"a": lambda p: p.price > 1})


def test_strategies_share_one_shuffle_of_prices(spark, small_lake, nothing_cached):
    plan = research.rule_strategy_signals(spark, small_lake)._jdf.queryExecution().executedPlan().toString()
    by_stock = [line for line in plan.split("Initial Plan")[-1].splitlines() if "Exchange hashpartitioning(stock_id" in line]
    assert len([line for line in by_stock if "REPARTITION_BY_COL" in line]) == 1


def test_later_months_do_not_change_earlier_dates(spark, scratch):
    price = lambda day: (day, "1", 1, 1, None, None, None, Decimal(5), None, 1)
    days = [dt.date(2024, 3, 11), dt.date(2024, 4, 9), dt.date(2024, 4, 10), dt.date(2024, 5, 10)]
    months = [(2024, 2, "1", 100, None), (2024, 3, "1", 150, None), (2024, 4, "2", 7, None)]
    seen = {}
    for n in (2, 3):
        root = write_lake(spark, f"{scratch}/{n}", {
            "daily_stock_price": [price(d) for d in days],
            "daily_institution_trade": [],
            "fundamentals": [(days[1], "1", 3.0, float("nan"))],
            "monthly_revenue": months[:n],
            "closed_date": [(dt.date(2024, 1, 1), "2024", "x")],
        })
        seen[n] = {r.date: (r.revenue, r.revenue_mom, r.roe, r.pb) for r in research.research_panel(spark, root).collect()}
    assert seen[2] == {days[0]: (100, None, None, None), days[1]: (100, None, 3.0, None), days[2]: (150, 0.5, 3.0, None), days[3]: (150, 0.5, 3.0, None)}
    # Once April is out for another stock, this one has no current month.
    assert seen[3] == seen[2] | {days[3]: (None, None, 3.0, None)}


def test_adjusted_closes_grow_by_the_exchange_reference(spark, small_lake):
    prices = spark.read.parquet(f"{small_lake}/daily_stock_price.parquet").where("close - spread > 0").select("date", "stock_id", "close", "spread").distinct()
    rows = research.adjusted_prices(spark, small_lake).join(prices, ["date", "stock_id"], "left").toPandas().dropna(subset=["adj_close"])
    for _, stock in rows.sort_values("date").groupby("stock_id"):
        grown = stock["adj_close"] / stock["adj_close"].shift()
        stated = stock["close"].astype(float) / (stock["close"].astype(float) - stock["spread"].astype(float))
        known = stated.notna() & grown.notna()
        assert abs(grown[known] / stated[known] - 1).max() < 1e-9
        assert stock["factor"].iloc[-1] == 1


def test_average_cost_begins_anew_after_selling_out():
    # Made-up trades: buy 10 at 2 and 30 at 4, sell 20, a day without trade, sell more than held, buy 5 at 6.
    days = pd.DataFrame({"date": DAYS, "stock_id": "1", "price": [2.0, 4.0, None, 5.0, 6.0], "adj_close": [2.0, None, 7.0, 5.0, 9.0]})
    none = dict.fromkeys([f"{i}_{s}" for i in research.INVESTORS[1:] for s in ("buy", "sell")], 0)
    flows = pd.DataFrame({"date": DAYS, "stock_id": "1", "foreigner_buy": [10, 30, 99, 0, 5], "foreigner_sell": [0, 20, 0, 50, 0], **none})
    got = research.average_costs(days, flows)
    assert got[["date", "shares", "cost"]].to_numpy().tolist() == [[DAYS[0], 10, 2.0], [DAYS[1], 20, 3.5], [DAYS[2], 20, 3.5], [DAYS[4], 5, 6.0]]
    assert got["gain"].tolist()[2:] == [1.0, 0.5]
