"""Strategy and portfolio jobs: selection lists, round trips, orders, sizing,
cash and position ledgers, daily valuation and stop-loss exits.

Every job covers all strategies (or portfolios) and all dates in one plan.
Selection histories shuffle by (strategy, stock), ledgers by portfolio, and
calendars and strategy date axes are small broadcast dimensions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.functions.calendar import day_range, sessions
from bourse.operators.panels import day_index, expand_intervals, number_axis
from bourse.operators.trades import (
    CAPITAL,
    COMMISSION,
    LOT,
    MONEY,
    SALE_TAX,
    attach_trip_prices,
    cash_flow,
    daily_cash,
    dec,
    equal_lots,
    match_oldest_first,
    normalized_fills,
    positions,
    price_points,
    rebalance,
    selection_axis,
    selection_runs,
    within_budget,
)
from bourse.sources.tables import read_table

STOP_LOSS = Decimal("0.10")
SIDE_FEE = COMMISSION / 3


def _selections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(
        spark, root, "strategy_selections", ("date", "stock_id", "strategy_name", "select_status")
    )


def _points(spark: SparkSession, root: str) -> DataFrame:
    return price_points(read_table(spark, root, "daily_stock_price", ("date", "stock_id", "open", "close")))


def trips(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    axis, picked = selection_axis(_selections(spark, root), start, end)
    return selection_runs(axis, picked)


def selection_lists(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per strategy and axis date, the sorted selected ids (empty if none)."""
    axis, picked = selection_axis(_selections(spark, root), start, end)
    lists = picked.groupBy("strategy_name", "date").agg(F.sort_array(F.collect_set("stock_id")).alias("stock_ids"))
    out = axis.join(lists, ["strategy_name", "date"], "left")
    return out.select(
        "strategy_name", "date", F.coalesce("stock_ids", F.array().cast("array<string>")).alias("stock_ids")
    )


def round_trips(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Entry at the open on joining the selection, exit at the close on
    leaving it; open trips have no exit."""
    t = attach_trip_prices(trips(spark, root, start, end), _points(spark, root))
    return t.select("strategy_name", "stock_id", "date_buy", "date_sell", "open", "close")


def strategy_win_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per strategy: trips, closed trips, wins (exit close > entry open) and
    the win ratio rounded half-even to 2 places in integer arithmetic."""
    t = round_trips(spark, root)
    closed = F.col("date_sell").isNotNull()
    g = t.groupBy("strategy_name").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(closed).alias("closed"),
        F.count_if(closed & F.coalesce(F.col("close") > F.col("open"), F.lit(False))).alias("wins"),
    )
    # q = floor(100 w / c); round up when the remainder passes half, or is
    # exactly half and q is odd.
    q = F.expr("(wins * 100) div closed")
    r = F.col("wins") * 100 - q * F.col("closed")
    up = (r * 2 > F.col("closed")) | ((r * 2 == F.col("closed")) & (q % 2 == 1))
    hundredths = q + F.when(up, 1).otherwise(0)
    ratio = F.when(F.col("closed") > 0, (hundredths.cast("decimal(5,0)") / F.lit(100)).cast("decimal(3,2)"))
    return g.select("strategy_name", "trips", "closed", "wins", ratio.alias("win_ratio"))


def rebalance_orders(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Daily orders per strategy: sells of stocks that left the selection at
    the close, buys of stocks that joined it at the open."""
    return rebalance(trips(spark, root, start, end), read_table(spark, root, "daily_stock_price", ("date", "stock_id", "open", "close")))


def size_equal_lots(spark: SparkSession, root: str, capital=CAPITAL) -> DataFrame:
    """Equal lots per buy of each rebalancing date from the cash above the
    reserve, and the cost with commission."""
    buys = rebalance_orders(spark, root).where(F.col("side") == "buy")
    return equal_lots(buys, cash=capital, capital=capital).select(
        "strategy_name", "date", "buys", "open_sum", "lots", "cost"
    )


def allocate_within_budget(spark: SparkSession, root: str, cap=Decimal("200000"), capital=CAPITAL) -> DataFrame:
    """For dates where equal sizing gives 0 lots: one lot each, cheapest
    first, within the cap."""
    buys = rebalance_orders(spark, root).where(F.col("side") == "buy")
    zero = equal_lots(buys, cash=capital, capital=capital).where(F.col("lots") == 0).select("strategy_name", "date")
    return within_budget(buys.join(zero, ["strategy_name", "date"], "left_semi"), cap)


def _fills(spark: SparkSession, root: str) -> DataFrame:
    f = read_table(spark, root, "fills", ("portfolio_id", "date", "stock_id", "side", "price", "lots"))
    return normalized_fills(f)


def fill_cash_flows(spark: SparkSession, root: str, commission=COMMISSION, tax=SALE_TAX) -> DataFrame:
    """Signed cash flow of every fill, commission and sale tax included."""
    f = _fills(spark, root)
    return f.select("portfolio_id", "date", "stock_id", "side", "price", "lots", cash_flow(commission, tax).alias("cash_flow"))


def cash_ledger(spark: SparkSession, root: str, capital=CAPITAL) -> DataFrame:
    """Cash after each portfolio's fill dates, from the initial capital."""
    return daily_cash(fill_cash_flows(spark, root), capital).select("portfolio_id", "date", "day_flow", "cash")


def realized_profit(spark: SparkSession, root: str, commission=COMMISSION, tax=SALE_TAX) -> DataFrame:
    """Profit of every sale against the oldest lots its portfolio held, after
    commission on both sides and sale tax."""
    proceeds = F.col("sell_price") * (dec(1) - dec(commission) - dec(tax)) - F.col("buy_price") * (dec(1) + dec(commission))
    return match_oldest_first(_fills(spark, root)).select(
        "portfolio_id",
        "stock_id",
        "buy_date",
        "buy_price",
        "sell_date",
        "sell_price",
        "lots",
        (F.col("lots").cast("decimal(14,0)") * F.lit(LOT) * proceeds).cast(MONEY).alias("profit"),
        F.date_diff("sell_date", "buy_date").alias("days_held"),
    )


def position_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Lots bought, sold and held, latest buy price and sale price per
    portfolio, stock and fill date."""
    return positions(_fills(spark, root))


def valued_holdings(spark: SparkSession, root: str, lookback: int = 5) -> tuple[DataFrame, int, DataFrame, DataFrame] | None:
    """(calendar, last session, fills, holdings), all by session number:
    ``holdings`` has the value ``_v`` of every stock that a portfolio holds
    after a session, at the close, else the latest close of the ``lookback``
    previous sessions, else 0. None without fills or prices.

    Fills, positions and prices are mapped to session numbers of a broadcast
    calendar. Holdings and quotes become validity intervals that are exploded
    over session numbers, so each join is an equi-join on (stock, session)
    and the work is proportional to the position-days.
    """
    flows = fill_cash_flows(spark, root)
    stored = read_table(spark, root, "daily_stock_price", ("date", "stock_id", "close"))
    span = stored.agg(F.min("date"), F.max("date")).first()
    prices = stored.where(F.col("close").isNotNull() & F.col("stock_id").isNotNull())
    first_fill = flows.agg(F.min("date")).first()[0]
    if span[1] is None or first_fill is None:
        return None
    closed = read_table(spark, root, "closed_date", ("date",))
    cal = number_axis(sessions(closed, day_range(spark, min(span[0], first_fill), span[1])), "session_no")
    cal = F.broadcast(cal)
    last_no = cal.agg(F.max("session_no")).first()[0]
    # Effective session of a fill: the first session on or after its date.
    idx = F.broadcast(
        day_index(cal.withColumnRenamed("session_no", "axis_no"), flows.select("date")).select(
            F.col("day").alias("date"), (F.col("before") + 1).alias("session_no")
        )
    )
    # Used several times (starts, cash, positions, sales): computed once.
    fl = flows.join(idx, "date").where(F.col("session_no") <= last_no).cache()

    signed = F.when(F.col("side") == "buy", F.col("lots")).otherwise(-F.col("lots"))
    chg = fl.groupBy("portfolio_id", "stock_id", "session_no").agg(F.sum(signed).alias("chg"))
    wpos = Window.partitionBy("portfolio_id", "stock_id").orderBy("session_no")
    pos = chg.select(
        "portfolio_id",
        "stock_id",
        "session_no",
        F.sum("chg").over(wpos.rowsBetween(Window.unboundedPreceding, 0)).alias("lots"),
        F.lead("session_no").over(wpos).alias("_next"),
    ).where(F.col("lots") > 0)
    held = pos.select(
        "portfolio_id",
        "stock_id",
        "lots",
        F.explode(F.sequence("session_no", F.coalesce(F.col("_next") - 1, F.lit(last_no)))).alias("session_no"),
    )

    quotes = prices.join(cal, "date").groupBy("stock_id", "session_no").agg(F.max("close").alias("close"))
    wq = Window.partitionBy("stock_id").orderBy("session_no")
    quotes = quotes.withColumn("_next", F.lead("session_no").over(wq))
    reach = F.least(F.coalesce(F.col("_next") - 1, F.lit(last_no)), F.col("session_no") + lookback)
    filled = quotes.select("stock_id", "close", F.explode(F.sequence("session_no", reach)).alias("session_no"))

    valued = held.join(filled, ["stock_id", "session_no"], "left").select(
        "portfolio_id",
        "session_no",
        "stock_id",
        (F.col("lots").cast("decimal(20,0)") * F.lit(LOT) * F.coalesce(F.col("close"), dec("0.00"))).alias("_v"),
    )
    return cal, last_no, fl, valued


def mark_to_market(spark: SparkSession, root: str, capital=CAPITAL, lookback: int = 5) -> DataFrame:
    """Daily valuation of every portfolio from its first fill to the last
    price date: cash, held lots at the close (else the latest close of the
    ``lookback`` previous sessions, else 0), total, held and sold ids."""
    books = valued_holdings(spark, root, lookback)
    if books is None:
        return spark.createDataFrame(
            [],
            "portfolio_id string, date date, cash decimal(24,6), stock_value decimal(24,6), "
            "total decimal(24,6), held_ids array<string>, sold_ids array<string>",
        )
    cal, last_no, fl, valued = books

    starts = fl.groupBy("portfolio_id").agg(F.min("session_no").alias("s0"))
    dense = starts.select("portfolio_id", F.explode(F.sequence("s0", F.lit(last_no))).alias("session_no"))

    day_flow = fl.groupBy("portfolio_id", "session_no").agg(F.sum("cash_flow").alias("flow"))
    wcash = Window.partitionBy("portfolio_id").orderBy("session_no").rowsBetween(Window.unboundedPreceding, 0)
    cash = dense.join(day_flow, ["portfolio_id", "session_no"], "left").select(
        "portfolio_id",
        "session_no",
        (dec(capital) + F.coalesce(F.sum("flow").over(wcash), dec(0))).cast(MONEY).alias("cash"),
    )

    book = valued.groupBy("portfolio_id", "session_no").agg(
        F.sum("_v").cast(MONEY).alias("stock_value"), F.sort_array(F.collect_set("stock_id")).alias("held_ids")
    )
    sold = (
        fl.where(F.col("side") == "sell")
        .groupBy("portfolio_id", "session_no")
        .agg(F.sort_array(F.collect_set("stock_id")).alias("sold_ids"))
    )
    out = cash.join(book, ["portfolio_id", "session_no"], "left").join(sold, ["portfolio_id", "session_no"], "left")
    out = out.join(cal, "session_no")
    sv = F.coalesce(F.col("stock_value"), dec(0)).cast(MONEY)
    empty = F.array().cast("array<string>")
    return out.select(
        "portfolio_id",
        "date",
        "cash",
        sv.alias("stock_value"),
        (F.col("cash") + sv).cast(MONEY).alias("total"),
        F.coalesce("held_ids", empty).alias("held_ids"),
        F.coalesce("sold_ids", empty).alias("sold_ids"),
    )


def portfolio_attribution(spark: SparkSession, root: str, capital=CAPITAL, lookback: int = 5) -> DataFrame:
    """Profit of every portfolio and month by industry, after fees and tax,
    and its share of what the portfolio was worth when the month began.

    A stock's profit is its value at the month's last session, less that at
    the last session before, plus the cash flows of its fills in between. So
    a month's profits add up to the portfolio's change in total value, and
    its opening value is the capital and all earlier profits.
    """
    books = valued_holdings(spark, root, lookback)
    if books is None:
        return spark.createDataFrame([], "portfolio_id string, month date, industry_name string, profit decimal(24,6), contribution double")
    cal, _, fills, valued = books
    months = cal.select("session_no", F.trunc("date", "month").alias("month"))
    ends = months.groupBy("month").agg(F.max("session_no").alias("session_no"))
    ends = ends.withColumn("next", F.lead("month").over(Window.orderBy("month")))  # a row a month
    held = valued.join(F.broadcast(ends), "session_no")
    parts = (
        held.select("portfolio_id", "month", "stock_id", F.col("_v").cast(MONEY).alias("profit"))
        .unionByName(held.where("next IS NOT NULL").select("portfolio_id", F.col("next").alias("month"), "stock_id", (-F.col("_v")).cast(MONEY).alias("profit")))
        .unionByName(fills.join(F.broadcast(months), "session_no").select("portfolio_id", "month", "stock_id", F.col("cash_flow").alias("profit")))
    )
    stocks = parts.groupBy("portfolio_id", "month", "stock_id").agg(F.sum("profit").alias("profit"))
    info = read_table(spark, root, "stock_info", ("stock_id", "industry_name"))
    out = stocks.join(info, "stock_id", "left").groupBy("portfolio_id", "month", "industry_name").agg(F.sum("profit").cast(MONEY).alias("profit"))
    before = Window.partitionBy("portfolio_id").orderBy(F.months_between("month", F.lit("1970-01-01")).cast("int")).rangeBetween(Window.unboundedPreceding, -1)
    opening = dec(capital) + F.coalesce(F.sum("profit").over(before), dec(0))
    return out.withColumn("contribution", F.try_divide(F.col("profit").cast("double"), opening.cast("double")))


def stop_loss_exits(spark: SparkSession, root: str, loss=STOP_LOSS, fee=SIDE_FEE) -> DataFrame:
    """Round trips with a stop loss: exit at the first close at least
    ``loss`` below the entry open, else at the signal's exit.

    Each trip is expanded over the price-date axis from entry to its signal
    exit (or the end), equi-joined to the stock's quotes, and the first
    breaching date is a min per trip: the work is proportional to the days
    the trips are open.
    """
    points = _points(spark, root)
    t = attach_trip_prices(trips(spark, root), points).where(F.col("open").isNotNull())
    axis = number_axis(points.select("date"))
    key = ("strategy_name", "stock_id", "date_buy")
    iv = t.select(*key, "open", F.date_add("date_sell", 1).alias("_end"))
    days = expand_intervals(iv, axis, start="date_buy", end="_end", keep=(*key, "open"))
    threshold = F.col("open") * (dec(1) - dec(loss))
    hits = (
        days.select(*key, "open", "date")
        .join(points.select("date", "stock_id", F.col("close").alias("_c")), ["date", "stock_id"])
        .where(F.col("_c") <= threshold)
        .groupBy(*key)
        .agg(F.min("date").alias("stop_date"))
    )
    j = t.join(hits, list(key), "left")
    stop = F.col("stop_date").isNotNull()
    out = j.select(
        *key,
        "open",
        F.when(stop, F.col("stop_date")).otherwise(F.col("date_sell")).alias("exit_date"),
        F.when(stop, "stop").when(F.col("date_sell").isNotNull(), "signal").otherwise("open").alias("reason"),
        "close",
    )
    closes = points.select(F.col("date").alias("exit_date"), "stock_id", F.col("close").alias("exit_close"))
    out = out.join(closes, ["exit_date", "stock_id"], "left")
    f = float(fee)
    ret = F.col("exit_close").cast("double") * (1 - f) / (F.col("open").cast("double") * (1 + f)) - 1
    return out.select(*key, "open", "exit_date", "reason", "exit_close", ret.alias("trip_return"))


# ------------------------------------------------------------------ oracles

_SEL_SQL = """
s AS (SELECT * FROM strategy_selections
      WHERE stock_id IS NOT NULL AND strategy_name IS NOT NULL AND date IS NOT NULL),
ax AS (SELECT strategy_name, date, row_number() OVER (PARTITION BY strategy_name ORDER BY date) AS n
       FROM (SELECT DISTINCT strategy_name, date FROM s)),
pk AS (SELECT DISTINCT s.strategy_name, s.date, s.stock_id, ax.n FROM s JOIN ax USING (strategy_name, date)
       WHERE s.select_status),
isl AS (SELECT *, n - row_number() OVER (PARTITION BY strategy_name, stock_id ORDER BY n) AS g FROM pk),
runs AS (SELECT strategy_name, stock_id, min(date) AS date_buy, max(n) + 1 AS xn FROM isl
         GROUP BY strategy_name, stock_id, g),
tr AS (SELECT r.strategy_name, r.stock_id, r.date_buy, ax.date AS date_sell
       FROM runs r LEFT JOIN ax ON ax.strategy_name = r.strategy_name AND ax.n = r.xn),
pp AS (SELECT date, stock_id, max(open) AS open, max(close) AS close FROM daily_stock_price
       WHERE stock_id IS NOT NULL GROUP BY ALL),
rt AS (SELECT tr.*, o.open, c.close FROM tr
       LEFT JOIN pp o ON o.date = tr.date_buy AND o.stock_id = tr.stock_id
       LEFT JOIN pp c ON c.date = tr.date_sell AND c.stock_id = tr.stock_id)"""

SELECTION_LISTS_SQL = f"""
WITH {_SEL_SQL}
SELECT ax.strategy_name, ax.date,
       coalesce(list_sort(list_distinct(list(pk.stock_id) FILTER (WHERE pk.stock_id IS NOT NULL))), []::VARCHAR[]) AS stock_ids
FROM ax LEFT JOIN pk USING (strategy_name, date)
GROUP BY ax.strategy_name, ax.date
"""

ROUND_TRIPS_SQL = f"""
WITH {_SEL_SQL}
SELECT strategy_name, stock_id, date_buy, date_sell, open, close FROM rt
"""

STRATEGY_WIN_RATIO_SQL = f"""
WITH {_SEL_SQL},
g AS (SELECT strategy_name, count(*) AS trips, count(date_sell) AS closed,
             count(*) FILTER (WHERE date_sell IS NOT NULL AND close > open) AS wins
      FROM rt GROUP BY strategy_name)
SELECT strategy_name, trips, closed, wins,
       CASE WHEN closed > 0 THEN round_even(wins::DECIMAL(18,0) / closed::DECIMAL(18,0), 2)::DECIMAL(3,2) END AS win_ratio
FROM g
"""

REBALANCE_ORDERS_SQL = f"""
WITH {_SEL_SQL}
SELECT strategy_name, date_buy AS date, stock_id, 'buy' AS side, open AS price FROM rt WHERE open > 0
UNION ALL
SELECT strategy_name, date_sell, stock_id, 'sell', close FROM rt
WHERE date_sell IS NOT NULL AND close IS NOT NULL
"""

SIZE_EQUAL_LOTS_SQL = f"""
WITH {_SEL_SQL},
b AS (SELECT strategy_name, date_buy AS date, count(*) AS buys, sum(open)::DECIMAL(20,2) AS open_sum
      FROM rt WHERE open > 0 GROUP BY ALL),
l AS (SELECT *, greatest(floor(800000::DECIMAL(38,6) / (open_sum * 1000)), 0)::BIGINT AS lots FROM b)
SELECT strategy_name, date, buys, open_sum, lots,
       (lots * 1000 * open_sum * 1.001425)::DECIMAL(24,6) AS cost FROM l
"""

ALLOCATE_WITHIN_BUDGET_SQL = f"""
WITH {_SEL_SQL},
bu AS (SELECT strategy_name, date_buy AS date, stock_id, open FROM rt WHERE open > 0),
b AS (SELECT strategy_name, date, sum(open)::DECIMAL(20,2) AS open_sum FROM bu GROUP BY ALL),
z AS (SELECT strategy_name, date FROM b WHERE floor(800000::DECIMAL(38,6) / (open_sum * 1000)) <= 0),
c AS (SELECT bu.*, sum((open * 1000 * 1.001425)::DECIMAL(24,6)) OVER (
        PARTITION BY bu.strategy_name, bu.date ORDER BY open, stock_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_cost
      FROM bu JOIN z USING (strategy_name, date))
SELECT strategy_name, date, stock_id, open, 1::BIGINT AS lots, cumulative_cost::DECIMAL(24,6) AS cumulative_cost
FROM c WHERE cumulative_cost <= 200000
"""

_FILLS_SQL = """
f AS (SELECT portfolio_id, date, stock_id, lower(trim(side)) AS side, price, lots FROM fills
      WHERE lower(trim(side)) IN ('buy', 'sell')),
cf AS (SELECT *, (CASE WHEN side = 'buy' THEN -(lots * 1000 * price * 1.001425)
                      ELSE lots * 1000 * price * (1 - 0.001425 - 0.003) END)::DECIMAL(24,6) AS cash_flow
       FROM f)"""

FILL_CASH_FLOWS_SQL = f"""
WITH {_FILLS_SQL}
SELECT portfolio_id, date, stock_id, side, price, lots, cash_flow FROM cf
"""

CASH_LEDGER_SQL = f"""
WITH {_FILLS_SQL},
d AS (SELECT portfolio_id, date, sum(cash_flow)::DECIMAL(24,6) AS day_flow FROM cf GROUP BY ALL)
SELECT portfolio_id, date, day_flow,
       (1000000 + sum(day_flow) OVER (PARTITION BY portfolio_id ORDER BY date))::DECIMAL(24,6) AS cash
FROM d
"""

POSITION_LEDGER_SQL = f"""
WITH {_FILLS_SQL},
d AS (SELECT portfolio_id, stock_id, date,
             coalesce(sum(lots) FILTER (WHERE side = 'buy'), 0) AS bought,
             coalesce(sum(lots) FILTER (WHERE side = 'sell'), 0) AS sold,
             (sum(price * lots) FILTER (WHERE side = 'buy'))::DECIMAL(38,6)
               / nullif(coalesce(sum(lots) FILTER (WHERE side = 'buy'), 0), 0) AS bpx,
             (sum(price * lots) FILTER (WHERE side = 'sell'))::DECIMAL(38,6)
               / nullif(coalesce(sum(lots) FILTER (WHERE side = 'sell'), 0), 0) AS spx
      FROM f GROUP BY ALL)
SELECT portfolio_id, stock_id, date, bought::BIGINT AS bought, sold::BIGINT AS sold,
       sum(bought - sold) OVER w::BIGINT AS held,
       last(bpx::DECIMAL(20,6) IGNORE NULLS) OVER w AS cost,
       spx::DECIMAL(20,6) AS sale_price
FROM d
WINDOW w AS (PARTITION BY portfolio_id, stock_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

STOP_LOSS_EXITS_SQL = f"""
WITH {_SEL_SQL},
t AS (SELECT * FROM rt WHERE open IS NOT NULL),
h AS (SELECT t.strategy_name, t.stock_id, t.date_buy, min(p.date) AS stop_date
      FROM t JOIN pp p ON p.stock_id = t.stock_id AND p.date >= t.date_buy
                      AND (t.date_sell IS NULL OR p.date <= t.date_sell) AND p.close <= t.open * 0.9
      GROUP BY ALL),
x AS (SELECT t.*, h.stop_date,
             CASE WHEN h.stop_date IS NOT NULL THEN h.stop_date ELSE t.date_sell END AS exit_date,
             CASE WHEN h.stop_date IS NOT NULL THEN 'stop' WHEN t.date_sell IS NOT NULL THEN 'signal'
                  ELSE 'open' END AS reason
      FROM t LEFT JOIN h USING (strategy_name, stock_id, date_buy))
SELECT x.strategy_name, x.stock_id, x.date_buy, x.open, x.exit_date, x.reason, c.close AS exit_close,
       c.close::DOUBLE * (1 - 0.000475) / (x.open::DOUBLE * (1 + 0.000475)) - 1 AS trip_return
FROM x LEFT JOIN pp c ON c.date = x.exit_date AND c.stock_id = x.stock_id
"""

_VALUATION_SQL = f"""
{_FILLS_SQL},
b AS (SELECT min(date) AS d0, max(date) AS d1 FROM daily_stock_price),
c AS (
  SELECT d::DATE AS date FROM generate_series((SELECT least(d0, (SELECT min(date) FROM f)) FROM b),
                                              (SELECT d1 FROM b), INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5 AND d::DATE NOT IN (SELECT date FROM closed_date WHERE date IS NOT NULL)),
cal AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM c),
fs AS (SELECT cf.*, (SELECT min(n) FROM cal WHERE cal.date >= cf.date) AS n FROM cf),
pf AS (SELECT portfolio_id, min(n) AS n0 FROM fs GROUP BY portfolio_id),
dense AS (SELECT pf.portfolio_id, cal.n, cal.date FROM pf JOIN cal ON cal.n >= pf.n0),
cash AS (
  SELECT d.portfolio_id, d.n, d.date,
         (1000000 + coalesce((SELECT sum(cash_flow) FROM fs WHERE fs.portfolio_id = d.portfolio_id AND fs.n <= d.n), 0))::DECIMAL(24,6) AS cash
  FROM dense d),
hold AS (
  SELECT d.portfolio_id, d.n, fs.stock_id,
         sum(CASE WHEN fs.side = 'buy' THEN fs.lots ELSE -fs.lots END) AS lots
  FROM dense d JOIN fs ON fs.portfolio_id = d.portfolio_id AND fs.n <= d.n
  GROUP BY ALL HAVING sum(CASE WHEN fs.side = 'buy' THEN fs.lots ELSE -fs.lots END) > 0),
q AS (SELECT p.stock_id, cal.n, max(p.close) AS close FROM daily_stock_price p JOIN cal USING (date)
      WHERE p.close IS NOT NULL AND p.stock_id IS NOT NULL GROUP BY ALL),
val AS (
  SELECT h.portfolio_id, h.n, h.stock_id, h.lots,
         coalesce((SELECT arg_max(q.close, q.n) FROM q WHERE q.stock_id = h.stock_id AND q.n BETWEEN h.n - 5 AND h.n), 0) AS px
  FROM hold h),
book AS (SELECT portfolio_id, n, sum(lots * 1000 * px) AS sv, list_sort(list(DISTINCT stock_id)) AS held_ids
         FROM val GROUP BY ALL),
sold AS (SELECT portfolio_id, n, list_sort(list(DISTINCT stock_id)) AS sold_ids FROM fs WHERE side = 'sell' GROUP BY ALL)"""

MARK_TO_MARKET_SQL = f"""
WITH {_VALUATION_SQL}
SELECT c.portfolio_id, c.date, c.cash, coalesce(b.sv, 0)::DECIMAL(24,6) AS stock_value,
       (c.cash + coalesce(b.sv, 0))::DECIMAL(24,6) AS total,
       coalesce(b.held_ids, []::VARCHAR[]) AS held_ids, coalesce(s.sold_ids, []::VARCHAR[]) AS sold_ids
FROM cash c LEFT JOIN book b USING (portfolio_id, n) LEFT JOIN sold s USING (portfolio_id, n)
"""

PORTFOLIO_ATTRIBUTION_SQL = f"""
WITH {_VALUATION_SQL},
m AS (SELECT *, lag(e) OVER (ORDER BY month) AS s FROM (SELECT date_trunc('month', date)::DATE AS month, max(n) AS e FROM cal GROUP BY ALL)),
x AS (SELECT portfolio_id, month, stock_id, (lots * 1000 * px)::DECIMAL(24,6) AS profit FROM val JOIN m ON val.n = m.e
      UNION ALL SELECT portfolio_id, month, stock_id, (-lots * 1000 * px)::DECIMAL(24,6) FROM val JOIN m ON val.n = m.s
      UNION ALL SELECT portfolio_id, month, stock_id, cash_flow FROM fs JOIN m ON fs.n > coalesce(m.s, 0) AND fs.n <= m.e),
total AS (SELECT c.portfolio_id, c.n, c.cash + coalesce(b.sv, 0) AS total FROM cash c LEFT JOIN book b USING (portfolio_id, n))
SELECT x.portfolio_id, x.month, i.industry_name, sum(x.profit)::DECIMAL(24,6) AS profit,
       sum(x.profit)::DOUBLE / nullif(coalesce(any_value(t.total), 1000000), 0)::DOUBLE AS contribution
FROM x JOIN m USING (month) LEFT JOIN total t ON t.portfolio_id = x.portfolio_id AND t.n = m.s LEFT JOIN stock_info i ON i.stock_id = x.stock_id
GROUP BY x.portfolio_id, x.month, i.industry_name
"""


def portfolio_drawdown(spark: SparkSession, root: str, capital=CAPITAL) -> DataFrame:
    """Per portfolio and session: total value, daily return against the
    previous session's total, running peak and drawdown from that peak.

    Built on the daily valuation; the running peak is a running max per
    portfolio over its sessions (one bounded group per portfolio)."""
    v = mark_to_market(spark, root, capital).select("portfolio_id", "date", "total")
    w = Window.partitionBy("portfolio_id").orderBy("date")
    prev = F.lag("total").over(w)
    peak = F.max("total").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return v.select(
        "portfolio_id",
        "date",
        "total",
        (F.try_divide(F.col("total").cast("double"), prev.cast("double")) - 1).alias("daily_return"),
        peak.alias("peak"),
        (F.try_divide(F.col("total").cast("double"), peak.cast("double")) - 1).alias("drawdown"),
    )


def strategy_trip_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per strategy: closed trips with both prices, their mean gross return
    (exit close / entry open - 1) and mean holding period in calendar days."""
    t = round_trips(spark, root).where(
        F.col("date_sell").isNotNull() & F.col("open").isNotNull() & F.col("close").isNotNull() & (F.col("open") > 0)
    )
    ret = F.col("close").cast("double") / F.col("open").cast("double") - 1
    return t.groupBy("strategy_name").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(ret).alias("mean_return"),
        F.avg(F.datediff("date_sell", "date_buy").cast("double")).alias("mean_days"),
    )


PORTFOLIO_DRAWDOWN_SQL = f"""
WITH v AS ({MARK_TO_MARKET_SQL})
SELECT portfolio_id, date, total,
       total::DOUBLE / nullif(lag(total) OVER w, 0)::DOUBLE - 1 AS daily_return,
       max(total) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak,
       total::DOUBLE / nullif(max(total) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::DOUBLE - 1 AS drawdown
FROM v WINDOW w AS (PARTITION BY portfolio_id ORDER BY date)
"""

STRATEGY_TRIP_STATS_SQL = f"""
WITH {_SEL_SQL}
SELECT strategy_name, count(*) AS trips, avg(close::DOUBLE / open::DOUBLE - 1) AS mean_return,
       avg((date_sell - date_buy)::DOUBLE) AS mean_days
FROM rt WHERE date_sell IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL AND open > 0
GROUP BY strategy_name
"""
