"""Trade and portfolio operators over selection histories and fills.

Selections become round trips with the gaps-and-islands identity: over a
stock's selected positions on its strategy's date axis, ``axis_no -
row_number`` is constant within a run, so each run is one trip found by one
window partitioned by (strategy, stock) and one aggregate. Ledgers partition
by portfolio (or portfolio and stock) and pre-aggregate fills per date before
any running sum, so a window group holds at most one row per session.
Money stays in exact decimals; rounding happens only in the final columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


LOT = 1000
COMMISSION = Decimal("0.001425")
SALE_TAX = Decimal("0.003")
CAPITAL = Decimal("1000000")
RESERVE_RATIO = Decimal("0.2")
MONEY = "decimal(24,6)"


def dec(value) -> Column:
    """An exact decimal literal."""
    d = Decimal(str(value))
    scale = max(0, -d.as_tuple().exponent)
    digits = max(len(d.as_tuple().digits), scale + 1)
    return F.lit(d).cast(f"decimal({max(digits, 1)},{scale})")


def selection_axis(sel: DataFrame, start=None, end=None) -> tuple[DataFrame, DataFrame]:
    """(axis, picked) of a selections table.

    axis: (strategy_name, date, axis_no), each strategy's distinct dates in
    [start, end] numbered from 1. picked: distinct (strategy_name, date,
    stock_id, axis_no) where any row of the key has select_status true.
    Rows with a NULL stock_id or strategy_name are ignored.
    """
    s = sel.where(F.col("stock_id").isNotNull() & F.col("strategy_name").isNotNull() & F.col("date").isNotNull())
    if start is not None:
        s = s.where(F.col("date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        s = s.where(F.col("date") <= F.lit(str(end)).cast("date"))
    dates = s.select("strategy_name", "date").distinct()
    axis = dates.withColumn(
        "axis_no", F.row_number().over(Window.partitionBy("strategy_name").orderBy("date")).cast("int")
    )
    # Stored selections compress so well that one file can hold more rows than a
    # task can group, so they are dealt out first and then only sorted.
    rows = s.where(F.col("select_status")).select("strategy_name", "date", "stock_id").join(F.broadcast(axis), ["strategy_name", "date"])
    history = Window.partitionBy("strategy_name", "stock_id").orderBy("axis_no")
    repeat = F.col("axis_no").eqNullSafe(F.lag("axis_no").over(history))
    picked = rows.withColumn("_repeat", repeat).where(~F.col("_repeat")).drop("_repeat")
    return axis, picked


def selection_runs(axis: DataFrame, picked: DataFrame) -> DataFrame:
    """Trips: (strategy_name, stock_id, date_buy, date_sell) with date_sell the
    first axis date after the run, NULL while the run is still open."""
    w = Window.partitionBy("strategy_name", "stock_id").orderBy("axis_no")
    isl = picked.withColumn("_island", F.col("axis_no") - F.row_number().over(w))
    runs = isl.groupBy("strategy_name", "stock_id", "_island").agg(
        F.min("date").alias("date_buy"), (F.max("axis_no") + 1).alias("_exit_no")
    )
    exits = axis.select("strategy_name", F.col("axis_no").alias("_exit_no"), F.col("date").alias("date_sell"))
    return runs.join(exits, ["strategy_name", "_exit_no"], "left").select(
        "strategy_name", "stock_id", "date_buy", "date_sell"
    )


def price_points(prices: DataFrame) -> DataFrame:
    """One (date, stock_id, open, close) per key; reload repeats collapse."""
    return prices.where(F.col("stock_id").isNotNull()).groupBy("date", "stock_id").agg(
        F.max("open").alias("open"), F.max("close").alias("close")
    )


def attach_trip_prices(trips: DataFrame, points: DataFrame) -> DataFrame:
    """Entry open on date_buy and exit close on date_sell (left joins)."""
    o = points.select(F.col("date").alias("date_buy"), "stock_id", "open")
    c = points.select(F.col("date").alias("date_sell"), "stock_id", "close")
    return trips.join(o, ["date_buy", "stock_id"], "left").join(c, ["date_sell", "stock_id"], "left")


def rebalance(trips: DataFrame, prices: DataFrame) -> DataFrame:
    """Orders: buy at the open when a stock joins the selection (open > 0),
    sell at the close when it leaves (close present). Repeats of a price row
    collapse after the join, when only those of orders are left."""
    sides = F.array(
        F.struct(F.col("date_buy").alias("date"), F.lit("buy").alias("side")), F.struct(F.col("date_sell").alias("date"), F.lit("sell").alias("side"))
    )
    orders = trips.select("strategy_name", "stock_id", F.explode(sides).alias("order")).select("strategy_name", "stock_id", "order.*")
    price = F.when(F.col("side") == "sell", F.col("close")).when(F.col("open") > 0, F.col("open"))
    priced = orders.join(prices.select("date", "stock_id", "open", "close"), ["date", "stock_id"]).withColumn("price", price)
    return priced.where("price IS NOT NULL").groupBy("strategy_name", "date", "stock_id", "side").agg(F.max("price").alias("price"))


def equal_lots(buys: DataFrame, cash=CAPITAL, capital=CAPITAL, reserve_ratio=RESERVE_RATIO, commission=COMMISSION) -> DataFrame:
    """Per (strategy_name, date): the same lot count for every buy,
    max(0, floor((cash - reserve) / (1000 x sum of opens))), and its cost
    with commission. Integral division on decimals is exact."""
    spare = Decimal(str(cash)) - Decimal(str(capital)) * Decimal(str(reserve_ratio))
    g = buys.groupBy("strategy_name", "date").agg(
        F.count(F.lit(1)).alias("buys"), F.sum("price").cast("decimal(20,2)").alias("open_sum")
    )
    lots = F.expr(f"CAST({spare} AS DECIMAL(38,6)) div (CAST(open_sum AS DECIMAL(38,2)) * {LOT})")
    g = g.withColumn("lots", F.when(F.col("open_sum") > 0, F.greatest(lots, F.lit(0))).otherwise(F.lit(0)).cast("bigint"))
    cost = (F.col("lots").cast("decimal(20,0)") * F.lit(LOT) * F.col("open_sum") * (dec(1) + dec(commission))).cast(MONEY)
    return g.withColumn("cost", cost)


def within_budget(
    buys: DataFrame, cap=Decimal("200000"), commission=COMMISSION, order: str = "from_low", seed: int = 0
) -> DataFrame:
    """One lot each, in ``order`` ('from_low': cheapest open first,
    'from_high': dearest first, 'random': a seeded hash of the id), ties to
    the smaller id, while the cumulative cost with commission stays within
    ``cap``. Costs are positive, so the rows under the cap are exactly the
    longest prefix."""
    keys = {
        "from_low": [F.col("price").asc()],
        "from_high": [F.col("price").desc()],
        "random": [F.xxhash64(F.lit(seed), F.col("stock_id"))],
    }[order]
    w = Window.partitionBy("strategy_name", "date").orderBy(*keys, "stock_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    cost = (F.col("price") * F.lit(LOT) * (dec(1) + dec(commission))).cast(MONEY)
    out = buys.withColumn("cumulative_cost", F.sum(cost).over(w).cast(MONEY))
    return out.where(F.col("cumulative_cost") <= dec(cap)).select(
        "strategy_name", "date", "stock_id", F.col("price").alias("open"), F.lit(1).cast("bigint").alias("lots"), "cumulative_cost"
    )


def normalized_fills(fills: DataFrame) -> DataFrame:
    """Fills with side lower-cased and trimmed; other sides dropped."""
    side = F.lower(F.trim(F.col("side")))
    return fills.withColumn("side", side).where(F.col("side").isin("buy", "sell"))


def cash_flow(commission=COMMISSION, tax=SALE_TAX) -> Column:
    """-amount x (1 + c) for a buy, +amount x (1 - c - tax) for a sale."""
    amount = F.col("lots").cast("decimal(20,0)") * F.lit(LOT) * F.col("price")
    buy = -(amount * (dec(1) + dec(commission)))
    sell = amount * (dec(1) - dec(commission) - dec(tax))
    return F.when(F.col("side") == "buy", buy).otherwise(sell).cast(MONEY)


def daily_cash(flows: DataFrame, capital=CAPITAL) -> DataFrame:
    """(portfolio_id, date, day_flow, cash): a running sum over each
    portfolio's fill dates after a per-date pre-aggregation."""
    day = flows.groupBy("portfolio_id", "date").agg(F.sum("cash_flow").cast(MONEY).alias("day_flow"))
    w = Window.partitionBy("portfolio_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return day.withColumn("cash", (dec(capital) + F.sum("day_flow").over(w)).cast(MONEY))


def positions(fills: DataFrame) -> DataFrame:
    """Per (portfolio, stock, date): lots bought and sold, lots held after,
    price of the latest buy (lots-weighted on its day) and the day's
    lots-weighted sale price."""
    is_buy = F.col("side") == "buy"
    is_sell = F.col("side") == "sell"
    day = fills.groupBy("portfolio_id", "stock_id", "date").agg(
        F.coalesce(F.sum(F.when(is_buy, F.col("lots"))), F.lit(0)).alias("bought"),
        F.coalesce(F.sum(F.when(is_sell, F.col("lots"))), F.lit(0)).alias("sold"),
        F.sum(F.when(is_buy, F.col("price") * F.col("lots"))).alias("_bv"),
        F.sum(F.when(is_sell, F.col("price") * F.col("lots"))).alias("_sv"),
    )
    day = day.select(
        "*",
        F.when(F.col("bought") > 0, (F.col("_bv") / F.col("bought")).cast("decimal(20,6)")).alias("_buy_px"),
        F.when(F.col("sold") > 0, (F.col("_sv") / F.col("sold")).cast("decimal(20,6)")).alias("sale_price"),
    )
    w = Window.partitionBy("portfolio_id", "stock_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return day.select(
        "portfolio_id",
        "stock_id",
        "date",
        F.col("bought").cast("bigint").alias("bought"),
        F.col("sold").cast("bigint").alias("sold"),
        F.sum(F.col("bought") - F.col("sold")).over(w).cast("bigint").alias("held"),
        F.last("_buy_px", ignorenulls=True).over(w).alias("cost"),
        "sale_price",
    )


def match_oldest_first(fills: DataFrame, keys: Sequence[str] = ("portfolio_id", "stock_id")) -> DataFrame:
    """Match sold lots with the oldest lots held: (*keys, buy_date, buy_price,
    sell_date, sell_price, lots).

    Number the lots of a stock in the order bought and, apart, in the order
    sold; equal numbers belong together. So buys and sales are ranges of lot
    numbers, and cutting them at each other's ends gives the matches. On one date sales
    come first, then lower prices. Of a sale, only lots held at that point
    count: with all lots bought before it (B) and sold up to it (S), the lots
    really sold are S plus the least B - S so far, if that is negative.
    """
    # Fills alike in all but lots are one, so a group has a row for each date and price.
    rows = fills.where("lots > 0").groupBy(*keys, "date", "side", "price").agg(F.sum("lots").alias("lots"))
    w = Window.partitionBy(*keys).orderBy("date", F.col("side") == "buy", "price")
    until, before = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    amount = lambda side: F.when(F.col("side") == side, F.col("lots")).otherwise(0)
    totals = rows.withColumns({"bought": F.sum(amount("buy")).over(until), "sold": F.sum(amount("sell")).over(until)})
    over = F.min(F.when(F.col("side") == "sell", F.col("bought") - F.col("sold")))
    real = lambda sold, frame: sold + F.least(F.lit(0), over.over(frame))
    ends = totals.withColumns({"sold_end": real(F.col("sold"), until), "sold_start": F.coalesce(real(F.col("sold") - F.col("lots"), before), F.lit(0))})
    fill = F.struct("date", "price")
    cuts = (
        ends.where("side = 'buy' OR sold_end > sold_start")
        .withColumn("end", F.when(F.col("side") == "buy", F.col("bought")).otherwise(F.col("sold_end")))
        .groupBy(*keys, "end")
        .agg(F.max(F.when(F.col("side") == "buy", fill)).alias("buy"), F.max(F.when(F.col("side") == "sell", fill)).alias("sell"))
    )
    down = Window.partitionBy(*keys).orderBy(F.col("end").desc())
    # Going down, the last range end met is that of the range a lot lies in.
    inside = {side: F.last(side, ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, 0)) for side in ("buy", "sell")}
    lots = F.col("end") - F.coalesce(F.lead("end").over(down), F.lit(0))
    matched = cuts.withColumns({**inside, "lots": lots}).where("buy IS NOT NULL AND sell IS NOT NULL")
    ends_of = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("buy", "sell") for c in ("date", "price")]
    return matched.select(*keys, *ends_of, "lots").groupBy(*keys, "buy_date", "buy_price", "sell_date", "sell_price").agg(F.sum("lots").alias("lots"))
