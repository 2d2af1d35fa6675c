"""Tables for research: point-in-time measures side by side, strategies
written as rules over them, and prices without false jumps."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.operators.common import date_axis
from bourse.operators.prices import dedupe_quotes
from bourse.operators.rules import Panels, Test
from bourse.plans.signals import _CAL_SQL, _FUND_SQL, fundamentals_rows, month_no, revenue_by_month, session_calendar, visible_months, with_growth
from bourse.sources.tables import PRICE_COLUMNS, read_table

MEASURES = {
    "close": "decimal(7,2)",
    "volume": "bigint",
    "foreigner_balance": "bigint",
    "roe": "double",
    "pb": "double",
    "revenue": "bigint",
    "revenue_mom": "double",
    "revenue_yoy": "double",
}


def _events(spark: SparkSession, root: str) -> DataFrame:
    """Everything that becomes known about a stock, by the date from which it
    is: quotes, flows, quarterly figures and announced months."""
    ranked = ("turnover", "volume", "value", "close", "open", "high", "low", "spread")
    quotes = read_table(spark, root, "daily_stock_price", ("date", "stock_id", *ranked)).select("date", "stock_id", F.struct(*ranked).alias("quote"))
    flows = read_table(spark, root, "daily_institution_trade", ("date", "stock_id", "foreigner_balance"))
    figures = fundamentals_rows(spark, root).select("date", "stock_id", F.struct("roe", "pb").alias("figures"))

    growth = with_growth(revenue_by_month(spark, root))
    months = visible_months(growth.select("year", "month").distinct(), session_calendar(spark, root))
    # A month counts until the next one is visible, also for stocks that have
    # no row for the next. There are twelve months a year, so few rows.
    later = Window.orderBy(month_no(F.col("year"), F.col("month")))
    spans = months.where("visible_from IS NOT NULL").select("year", "month", "visible_from", F.lead("visible_from").over(later).alias("until"))
    revenue = growth.join(F.broadcast(spans), ["year", "month"]).select(
        F.col("visible_from").alias("date"), "stock_id", F.struct("mi", "until", F.col("rev").alias("revenue"), "mom", "yoy").alias("month")
    )
    events = quotes
    for more in (flows, figures, revenue):
        events = events.unionByName(more, allowMissingColumns=True)
    return events.where("stock_id IS NOT NULL")


def research_panel(spark: SparkSession, root: str) -> DataFrame:
    """Each quoted date and stock with the figures known by then: close and
    volume, foreign net flow, return on equity, price to book, and the latest
    announced month's revenue and growth.

    One pass over each stock's events in date order carries the latest figures
    forward, so measures of all frequencies share one shuffle. A later
    publication never changes an earlier date.
    """
    daily = (
        _events(spark, root)
        .repartition("stock_id")
        .groupBy("stock_id", "date")
        .agg(*[F.max(c).alias(c) for c in ("quote", "foreigner_balance", "figures", "month")])
    )
    so_far = Window.partitionBy("stock_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    known = daily.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in ("figures", "month")}).where("quote IS NOT NULL")
    month = F.when(F.col("month.until").isNull() | (F.col("date") < F.col("month.until")), F.col("month"))
    return known.select(
        "date",
        "stock_id",
        "quote.close",
        "quote.volume",
        "foreigner_balance",
        "figures.roe",
        "figures.pb",
        month["revenue"].alias("revenue"),
        month["mom"].alias("revenue_mom"),
        month["yoy"].alias("revenue_yoy"),
    )


def on_every_date(panel: DataFrame, axis: DataFrame) -> DataFrame:
    """The panel with a row for every stock and axis date, NULL where it had
    none. Each row also makes those missing before it, and a stock's last
    row those after it, so the work is the size of the result."""
    w = Window.partitionBy("stock_id").orderBy("axis_no")
    numbered = axis.withColumn("last_no", F.max("axis_no").over(Window.partitionBy()))
    placed = panel.join(F.broadcast(numbered), "date").withColumns(
        {
            "from_no": F.coalesce(F.lag("axis_no").over(w) + 1, F.lit(1)),
            "to_no": F.when(F.lead("axis_no").over(w).isNull(), F.col("last_no")).otherwise(F.col("axis_no")),
        }
    )
    values = [c for c in panel.columns if c not in ("date", "stock_id")]
    every = placed.select("stock_id", "axis_no", *values, F.explode(F.sequence("from_no", "to_no")).alias("no"))
    own = F.col("no") == F.col("axis_no")
    dates = F.broadcast(axis.select("date", F.col("axis_no").alias("no")))
    return every.select("stock_id", "no", *[F.when(own, F.col(c)).alias(c) for c in values]).join(dates, "no").select("date", "stock_id", *values)


#: Strategies by name, each a rule over the measures of the research panel.
RULES: dict[str, Callable[[Panels], Test]] = {
    "cheap_growth": lambda p: (p.pb < 2) & (p.roe > 5) & (p.revenue_yoy > 0),
    "flow_breakout": lambda p: (p.close > p.close.mean(20)) & (p.volume > 1.5 * p.volume.mean(20)) & (p.foreigner_balance > 0),
    "rebound": lambda p: (p.close < 0.9 * p.close.ago(20)) & ((p.foreigner_balance > 0) | (p.revenue_mom > 0)),
}


def rule_strategy_signals(spark: SparkSession, root: str, rules: dict[str, Callable[[Panels], Test]] | None = None) -> DataFrame:
    """(strategy_name, date, stock_id) wherever a strategy's rule holds.

    Comparing with a missing value is false, but true for ``!=``. All rules
    run in one pass over the same panel.
    """
    axis = date_axis(read_table(spark, root, "daily_stock_price", ("date",)))
    dense = on_every_date(research_panel(spark, root), axis)
    return Panels(dense).select(RULES if rules is None else rules).select("strategy_name", "date", "stock_id")


def quotes_with_factor(spark: SparkSession, root: str) -> DataFrame:
    """Every price row with its ``factor``, partitioned by stock.

    On such a day the exchange's reference price (close - spread) differs from
    the last close. The factor of a row is the product of these ratios over
    all later days of its stock, so the latest prices stay as they are.
    """
    rows = dedupe_quotes(read_table(spark, root, "daily_stock_price", PRICE_COLUMNS).repartition("stock_id"))
    stock = Window.partitionBy("stock_id")
    last_close = F.last("close", ignorenulls=True).over(stock.orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
    reference = F.col("close") - F.col("spread")
    known = (reference > 0) & (F.col("last_close") > 0)
    ratio = F.when(known, reference.cast("double") / F.col("last_close").cast("double")).otherwise(1.0)
    later = stock.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product("ratio").over(later), F.lit(1.0))
    return rows.withColumn("last_close", last_close).withColumn("ratio", ratio).withColumn("factor", factor).drop("last_close", "ratio")


def adjusted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Open, high, low and close of every price row, adjusted backwards for
    ex-rights days."""
    prices = [(F.col(c) * F.col("factor")).alias(f"adj_{c}") for c in ("open", "high", "low", "close")]
    return quotes_with_factor(spark, root).select("date", "stock_id", "factor", *prices)


INVESTORS = ("foreigner", "dealer", "investment_trust")


def average_costs(days: pd.DataFrame, flows: pd.DataFrame) -> pd.DataFrame:
    """What each investor holds of one stock after each day, and its average
    price. A purchase moves the average, a sale does not; who has sold out
    begins anew."""
    days = days.sort_values("date", ignore_index=True)
    flows = flows.drop(columns="stock_id").groupby("date").max().reindex(days["date"], fill_value=0)
    found = []
    for investor in INVESTORS:
        held, cost, after = 0, 0.0, []
        for price, bought, sold in zip(days["price"], flows[f"{investor}_buy"].tolist(), flows[f"{investor}_sell"].tolist(), strict=True):
            if price > 0:  # a day with trade
                if bought:
                    cost = (held * cost + bought * price) / (held + bought)
                held = max(held + bought - sold, 0)
            after.append((held, cost))
        shares, costs = zip(*after, strict=True) if after else ((), ())
        found.append(days[["date", "stock_id", "adj_close"]].assign(investor=investor, shares=shares, cost=costs))
    out = pd.concat(found)
    out = out[out["shares"] > 0]
    return out.assign(gain=out["adj_close"] / out["cost"] - 1)[["date", "stock_id", "investor", "shares", "cost", "gain"]]


def institution_cost_basis(spark: SparkSession, root: str) -> DataFrame:
    """Shares that each kind of institution has built up in a stock, their
    average cost and the gain on them, per session, in adjusted prices.

    An average cost depends on every earlier day, so each stock's days, which
    are few, are followed in order; both tables are shuffled once, by stock.
    """
    amounts = [f"{i}_{side}" for i in INVESTORS for side in ("buy", "sell")]
    flows = read_table(spark, root, "daily_institution_trade", ("date", "stock_id", *amounts)).where("stock_id IS NOT NULL")
    flows = flows.select("date", "stock_id", *[F.greatest(F.coalesce(a, F.lit(0)), F.lit(0)).alias(a) for a in amounts])
    traded = (F.col("volume") > 0) & (F.col("value") > 0)
    days = quotes_with_factor(spark, root).select(
        "date",
        "stock_id",
        F.when(traded, F.col("value") / F.col("volume") * F.col("factor")).alias("price"),
        (F.col("close") * F.col("factor")).alias("adj_close"),
    )
    schema = "date date, stock_id string, investor string, shares bigint, cost double, gain double"
    return days.groupBy("stock_id").cogroup(flows.groupBy("stock_id")).applyInPandas(average_costs, schema)


_ONE_ROW_SQL = """
q AS (SELECT * FROM daily_stock_price WHERE stock_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY date, stock_id ORDER BY turnover DESC NULLS LAST, volume DESC NULLS LAST,
        value DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
        spread DESC NULLS LAST) = 1)"""

_RESEARCH_SQL = f"""
WITH {_CAL_SQL},
{_FUND_SQL},
{_ONE_ROW_SQL},
fl AS (SELECT date, stock_id, max(foreigner_balance) AS foreigner_balance FROM daily_institution_trade GROUP BY ALL),
rv AS (SELECT stock_id, year, month, max(monthly_revenue) AS rev, year * 12 + month - 1 AS mi FROM monthly_revenue
       WHERE stock_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL),
lm AS (SELECT a.date, max(v.year * 12 + v.month - 1) AS mi FROM ax a JOIN vis v ON v.visible_from <= a.date GROUP BY a.date),
research AS (
  SELECT q.date, q.stock_id, q.close, q.volume, fl.foreigner_balance, p.roe, p.pb, r.rev AS revenue,
    CASE WHEN m1.rev <> 0 THEN r.rev::DOUBLE / m1.rev::DOUBLE - 1 END AS revenue_mom,
    CASE WHEN m12.rev <> 0 THEN r.rev::DOUBLE / m12.rev::DOUBLE - 1 END AS revenue_yoy
  FROM q LEFT JOIN fl USING (date, stock_id) LEFT JOIN p USING (date, stock_id) LEFT JOIN lm USING (date)
  LEFT JOIN rv r ON r.stock_id = q.stock_id AND r.mi = lm.mi
  LEFT JOIN rv m1 ON m1.stock_id = q.stock_id AND m1.mi = lm.mi - 1
  LEFT JOIN rv m12 ON m12.stock_id = q.stock_id AND m12.mi = lm.mi - 12)"""

RESEARCH_PANEL_SQL = f"{_RESEARCH_SQL} SELECT * FROM research"

RULE_STRATEGY_SIGNALS_SQL = f"""{_RESEARCH_SQL},
d AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM ax),
x AS (
  SELECT research.*, (SELECT o.close FROM research o JOIN d e USING (date) WHERE o.stock_id = research.stock_id AND e.n = d.n - 20) AS ago,
    count(close) OVER w AS nc, sum(close) OVER w AS sc, count(volume) OVER w AS nv, sum(volume) OVER w AS sv
  FROM research JOIN d USING (date)
  WINDOW w AS (PARTITION BY stock_id ORDER BY n RANGE BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT 'cheap_growth' AS strategy_name, date, stock_id FROM x WHERE pb < 2 AND roe > 5 AND revenue_yoy > 0
UNION ALL SELECT 'flow_breakout', date, stock_id FROM x
WHERE nc = 20 AND nv = 20 AND 20 * close > sc AND 40 * volume::HUGEINT > 3 * sv AND foreigner_balance > 0
UNION ALL SELECT 'rebound', date, stock_id FROM x WHERE 10 * close < 9 * ago AND (foreigner_balance > 0 OR revenue_mom > 0)
"""

ADJUSTED_PRICES_SQL = f"""
WITH {_ONE_ROW_SQL},
s AS (SELECT date, stock_id, close, spread, lag(close) OVER (PARTITION BY stock_id ORDER BY date) AS last FROM q WHERE close IS NOT NULL),
r AS (SELECT date, stock_id, CASE WHEN last > 0 AND close - spread > 0 THEN (close - spread)::DOUBLE / last::DOUBLE ELSE 1 END AS r FROM s),
f AS (SELECT q.*, coalesce(exp(sum(ln(r.r)) OVER (PARTITION BY q.stock_id ORDER BY q.date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), 1) AS factor
      FROM q LEFT JOIN r USING (date, stock_id))
SELECT date, stock_id, factor, open * factor AS adj_open, high * factor AS adj_high, low * factor AS adj_low, close * factor AS adj_close FROM f
"""

INSTITUTION_COST_BASIS_SQL = f"""
WITH RECURSIVE adj AS ({ADJUSTED_PRICES_SQL}),
{_ONE_ROW_SQL},
f AS (
  {" UNION ALL ".join(f"SELECT date, stock_id, '{i}' AS investor, greatest(max({i}_buy), 0) AS b, greatest(max({i}_sell), 0) AS s FROM daily_institution_trade GROUP BY ALL" for i in INVESTORS)}),
d AS (
  SELECT q.date, q.stock_id, i.investor, a.adj_close, row_number() OVER (PARTITION BY q.stock_id, i.investor ORDER BY q.date) AS n,
    CASE WHEN q.volume > 0 AND q.value > 0 THEN coalesce(f.b, 0) ELSE 0 END AS b, CASE WHEN q.volume > 0 AND q.value > 0 THEN coalesce(f.s, 0) ELSE 0 END AS s,
    CASE WHEN q.volume > 0 THEN q.value::DOUBLE / q.volume * a.factor END AS price
  FROM q JOIN adj a USING (date, stock_id) CROSS JOIN (SELECT DISTINCT investor FROM f) i
  LEFT JOIN f ON f.date = q.date AND f.stock_id = q.stock_id AND f.investor = i.investor),
r AS (
  SELECT DISTINCT stock_id, investor, 0::BIGINT AS n, 0::BIGINT AS shares, 0::DOUBLE AS cost FROM d
  UNION ALL
  SELECT d.stock_id, d.investor, d.n, greatest(r.shares + d.b - d.s, 0)::BIGINT,
    CASE WHEN d.b > 0 THEN (r.shares * r.cost + d.b * d.price) / (r.shares + d.b) ELSE r.cost END
  FROM r JOIN d ON d.stock_id = r.stock_id AND d.investor = r.investor AND d.n = r.n + 1)
SELECT date, stock_id, investor, shares, cost, adj_close / cost - 1 AS gain FROM r JOIN d USING (stock_id, investor, n) WHERE shares > 0
"""
