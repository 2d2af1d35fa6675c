"""Trade and ledger jobs on small made-up selections and fills, with the
worked examples of the sizing and cash rules."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from bourse.plans import trading
from lake import write_lake

D = dt.date


def prices(rows):
    return [(d, s, 1000, 1000, Decimal(o), Decimal(o), Decimal(c), Decimal(c), Decimal("0"), 1) for d, s, o, c in rows]


def test_sizing_and_fallback_examples(spark, tmp_path):
    # Made-up strategy: three stocks join on one date, opens 50, 100, 700.
    sel = [(D(2024, 1, 2), s, "demo", True) for s in ("A", "B", "C")] + [(D(2024, 1, 3), "A", "demo", True)]
    sel += [(D(2024, 1, 2), "D", "two", True), (D(2024, 1, 2), "E", "two", True)]
    px = prices([(D(2024, 1, 2), "A", "50", "51"), (D(2024, 1, 2), "B", "100", "99"), (D(2024, 1, 2), "C", "700", "690"),
                 (D(2024, 1, 2), "D", "50", "50"), (D(2024, 1, 2), "E", "100", "100")])
    root = write_lake(spark, str(tmp_path), {"strategy_selections": sel, "daily_stock_price": px})
    lots = {r["strategy_name"]: r for r in trading.size_equal_lots(spark, root).collect()}
    assert lots["two"]["lots"] == 5 and lots["two"]["cost"] == Decimal("751068.750000")
    assert lots["demo"]["lots"] == 0
    alloc = trading.allocate_within_budget(spark, root).orderBy("open").collect()
    assert [r["stock_id"] for r in alloc] == ["A", "B"]
    assert alloc[-1]["cumulative_cost"] == Decimal("150213.750000")


def test_round_trips_orders_and_win_ratio(spark, tmp_path):
    # Made-up history: X held 2 sessions then dropped, Y still held.
    days = [D(2024, 1, d) for d in (2, 3, 4, 5)]
    sel = [
        (days[0], "X", "s", True), (days[1], "X", "s", True), (days[2], "X", "s", False),
        (days[1], "Y", "s", True), (days[3], "Y", "s", True), (days[3], None, "s", True),
    ]
    px = prices([(days[0], "X", "10", "10"), (days[2], "X", "11", "12"), (days[1], "Y", "5", "5")])
    root = write_lake(spark, str(tmp_path), {"strategy_selections": sel, "daily_stock_price": px})
    trips = {(r["stock_id"], r["date_buy"]): r for r in trading.round_trips(spark, root).collect()}
    assert trips[("X", days[0])]["date_sell"] == days[2] and trips[("X", days[0])]["close"] == Decimal("12.00")
    assert trips[("Y", days[1])]["date_sell"] == days[2]
    assert trips[("Y", days[3])]["date_sell"] is None
    orders = {(r["date"], r["stock_id"], r["side"]) for r in trading.rebalance_orders(spark, root).collect()}
    assert (days[0], "X", "buy") in orders and (days[2], "X", "sell") in orders
    ratio = trading.strategy_win_ratio(spark, root).collect()[0]
    assert (ratio["trips"], ratio["closed"], ratio["wins"]) == (3, 2, 1)
    assert ratio["win_ratio"] == Decimal("0.50")


def test_cash_and_mark_to_market(spark, tmp_path):
    # Made-up portfolio: buy 2 lots at 10, sell 1 at 12 two sessions later;
    # the stock has no quote on the middle session (fallback to the last close).
    fills = [("p", D(2024, 1, 2), "A", "buy", Decimal("10"), 2), ("p", D(2024, 1, 4), "A", " SELL ", Decimal("12"), 1)]
    px = prices([(D(2024, 1, 2), "A", "10", "10.5"), (D(2024, 1, 4), "A", "12", "12"), (D(2024, 1, 5), "B", "1", "1")])
    closed = [(D(2024, 1, 1), "2024", "New year")]
    root = write_lake(spark, str(tmp_path), {"fills": fills, "daily_stock_price": px, "closed_date": closed})
    flows = {r["side"]: r["cash_flow"] for r in trading.fill_cash_flows(spark, root).collect()}
    assert flows["buy"] == Decimal("-20028.500000")
    assert flows["sell"] == Decimal("11946.900000")
    ledger = {r["date"]: r for r in trading.mark_to_market(spark, root).collect()}
    assert sorted(ledger) == [D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 4), D(2024, 1, 5)]
    assert ledger[D(2024, 1, 3)]["stock_value"] == Decimal("21000.000000")
    assert ledger[D(2024, 1, 4)]["sold_ids"] == ["A"] and ledger[D(2024, 1, 4)]["held_ids"] == ["A"]
    assert ledger[D(2024, 1, 5)]["cash"] == Decimal("1000000") - Decimal("20028.5") + Decimal("11946.9")
    assert ledger[D(2024, 1, 5)]["stock_value"] == Decimal("12000.000000")
    pos = {r["date"]: r for r in trading.position_ledger(spark, root).collect()}
    assert pos[D(2024, 1, 4)]["held"] == 1 and pos[D(2024, 1, 4)]["cost"] == Decimal("10.000000")


def test_sales_use_the_oldest_lots(spark, tmp_path):
    """Against a plain queue, with made-up fills that also sell too much."""
    pick = random.Random(8)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    fills = [
        (pick.choice("pq"), pick.choice(days), pick.choice("12"), pick.choice(["buy", "sell", " SELL"]), Decimal(pick.randint(1, 4)), pick.choice([-1, 0, 1, 1, 2, 5]))
        for _ in range(400)
    ]
    expected: Counter = Counter()
    for key in {(f[0], f[2]) for f in fills}:
        held: list = []
        mine = [(d, "buy" == s, p, n) for a, d, b, s, p, n in fills if (a, b) == key and n > 0]
        for day, buys, price, lots in sorted(mine):
            for _ in range(lots):
                if buys:
                    held.append((day, price))
                elif held:
                    expected[(*key, *held.pop(0), day, price)] += 1
    root = write_lake(spark, str(tmp_path), {"fills": fills})
    found = {tuple(r)[:6]: r for r in trading.realized_profit(spark, root).collect()}
    assert {k: r.lots for k, r in found.items()} == expected
    for (_, _, bought, cost, sold, price), r in found.items():
        assert r.profit == 1000 * r.lots * (price * Decimal("0.995575") - cost * Decimal("1.001425"))
        assert r.days_held == (sold - bought).days


def test_monthly_profits_add_up_to_the_change_of_total(spark, small_lake):
    profits = trading.portfolio_attribution(spark, small_lake).groupBy("portfolio_id").agg(F.sum("profit").alias("profit"))
    ends = trading.mark_to_market(spark, small_lake).groupBy("portfolio_id").agg(F.max_by("total", "date").alias("total"))
    both = ends.join(profits, "portfolio_id").collect()
    assert both and all(r.total - trading.CAPITAL == r.profit for r in both)
