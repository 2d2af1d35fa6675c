"""How strategies, factors and screens would have done.

Strategies are held as equally weighted portfolios that change at the session
after a selection. All strategies are computed in one plan: holdings meet the
day's returns once, by (date, stock), and everything after that has one row
per strategy and session.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.operators.common import date_axis
from bourse.operators.panels import expand_intervals, number_axis
from bourse.operators.prices import daily_return, dedupe_quotes
from bourse.operators.trades import COMMISSION, SALE_TAX, selection_axis
from bourse.plans.research import _ONE_ROW_SQL, _RESEARCH_SQL, ADJUSTED_PRICES_SQL, adjusted_prices, rule_strategy_signals
from bourse.plans.screens import SECTOR_FLOW_SCREEN_SQL, sector_flow_screen
from bourse.plans.signals import FACTOR_DECILE_SCORES_SQL, fundamentals_panel, price_axis, quarter_ends, with_decile_scores
from bourse.plans.trading import _SEL_SQL
from bourse.session import run_dir
from bourse.sinks.tables import write_new
from bourse.sources.tables import PRICE_COLUMNS, read_table

YEAR = 252  # sessions
HORIZONS = (1, 5, 20)


def equity_curves(
    axis: DataFrame, picked: DataFrame, prices: DataFrame, to_last_price: bool = False, commission=COMMISSION, tax=SALE_TAX
) -> DataFrame:
    """(strategy_name, date, gross, cost, equity) for every price date after a
    strategy's first date, through its last (or the last price date).

    ``axis`` numbers the dates on which each strategy selects, also if it
    selects nothing; ``picked`` has the stocks it selects there. On each
    session it holds what it selected on its latest date before. ``gross`` is
    the mean return of these stocks; a missing return counts as 0, like
    holding nothing. ``cost`` is paid on the weights bought and sold since the
    session before.
    """
    key = ["strategy_name", "axis_no"]
    strategy = Window.partitionBy("strategy_name")
    counts = picked.groupBy(*key).agg(F.count(F.lit(1)).alias("held"))
    spans = axis.join(counts, key, "left").withColumns(
        {"valid_from": F.date_add("date", 1), "valid_to": F.date_add(F.lead("date").over(strategy.orderBy("axis_no")), 1), "held": F.coalesce("held", F.lit(0))}
    )
    if not to_last_price:
        spans = spans.where("valid_to IS NOT NULL")
    spans = spans.withColumnRenamed("axis_no", "selection")
    days = expand_intervals(spans, number_axis(prices.select("date")), keep=("strategy_name", "selection", "held"))
    days = days.select("strategy_name", "selection", "held", "date")

    # Selections that are never held (no session before the next) change nothing.
    used = days.groupBy("strategy_name", "selection", "held").agg(F.min("date").alias("date"))
    used = used.withColumn("turn", F.row_number().over(strategy.orderBy("selection")))
    stocks = picked.select("strategy_name", F.col("axis_no").alias("selection"), "stock_id")
    weights = stocks.join(used, ["strategy_name", "selection"]).select("strategy_name", "turn", "stock_id", (1 / F.col("held")).alias("weight"))
    gone = weights.select("strategy_name", (F.col("turn") + 1).alias("turn"), "stock_id", (-F.col("weight")).alias("weight"))
    changes = weights.unionByName(gone).groupBy("strategy_name", "turn", "stock_id").agg(F.sum("weight").alias("change"))
    c, sale = float(commission), float(commission + tax)
    fee = F.when(F.col("change") > 0, F.col("change") * c).otherwise(-F.col("change") * sale)
    costs = changes.groupBy("strategy_name", "turn").agg(F.sum(fee).alias("cost"))
    costs = used.join(costs, ["strategy_name", "turn"]).select("strategy_name", "date", "cost")

    moves = dedupe_quotes(prices).select("date", "stock_id", daily_return().alias("move")).where("move IS NOT NULL")
    gains = days.join(stocks, ["strategy_name", "selection"]).join(moves, ["date", "stock_id"]).groupBy("strategy_name", "date").agg(F.sum("move").alias("gain"))
    zero = F.lit(0.0)
    out = days.join(gains, ["strategy_name", "date"], "left").join(costs, ["strategy_name", "date"], "left").select(
        "strategy_name",
        "date",
        F.coalesce(F.col("gain") / F.nullif("held", F.lit(0)), zero).alias("gross"),
        F.coalesce("cost", zero).alias("cost"),
    )
    so_far = strategy.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumn("equity", F.product(1 + F.col("gross") - F.col("cost")).over(so_far))


def curve_figures(curves: DataFrame) -> DataFrame:
    """One row per strategy: sessions, total and annual return, volatility and
    the largest fall from an earlier peak, the start included."""
    so_far = Window.partitionBy("strategy_name").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.greatest(F.lit(1.0), F.max("equity").over(so_far))
    end = F.max_by("equity", "date")
    return curves.withColumn("fall", 1 - F.col("equity") / peak).groupBy("strategy_name").agg(
        F.count(F.lit(1)).alias("sessions"),
        (end - 1).alias("total_return"),
        (F.pow(end, YEAR / F.count(F.lit(1))) - 1).alias("annual_return"),
        (F.stddev_samp(F.col("gross") - F.col("cost")) * YEAR**0.5).alias("volatility"),
        F.max("fall").alias("max_drawdown"),
    )


def strategy_backtest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Return, risk and drawdown of every stored strategy after costs. The
    daily curves are kept as table ``strategy_curves`` of ``target``."""
    selections = read_table(spark, root, "strategy_selections", ("date", "stock_id", "strategy_name", "select_status"))
    curves = equity_curves(*selection_axis(selections), read_table(spark, root, "daily_stock_price", PRICE_COLUMNS))
    return curve_figures(write_new(curves, target or run_dir(spark, "lake"), "strategy_curves"))


def strategy_search(
    spark: SparkSession, root: str, average_days=(5, 10, 20, 60, 120), volume_factors=("1.0", "1.5", "2.0"), steps=(5, 10, 30), target: str | None = None
) -> DataFrame:
    """Yearly return of every setting of the flow breakout rule, and which one
    its past would have chosen.

    A year's choice is the setting with the best return over all earlier
    years, so later prices and flows never change it. The rule is evaluated
    for all settings in one pass over the panel, and what it selects is kept as
    table ``setting_selections`` of ``target``.
    """
    def rule(days: int, factor: Decimal):
        return lambda p: (p.close > p.close.mean(days)) & (p.volume > factor * p.volume.mean(days)) & (p.foreigner_balance > 0)

    settings = {f"{days} {factor}": rule(days, Decimal(factor)) for days in average_days for factor in volume_factors}
    prices = read_table(spark, root, "daily_stock_price", PRICE_COLUMNS)
    step = F.explode(F.array(*[F.lit(s) for s in steps])).alias("step")
    dates = date_axis(prices, name="day_no").select("date", "day_no", step).where((F.col("day_no") - 1) % F.col("step") == 0)
    dates = dates.withColumn("axis_no", F.row_number().over(Window.partitionBy("step").orderBy("date")))
    name = F.concat_ws(" ", "rule", "step").alias("strategy_name")
    axis = dates.select("*", F.explode(F.array(*[F.lit(s) for s in settings])).alias("rule")).select(name, "date", "axis_no")
    found = rule_strategy_signals(spark, root, settings).withColumnRenamed("strategy_name", "rule")
    # Stored, since the curves read the selections several times.
    found = write_new(found.join(F.broadcast(dates.select("date").distinct()), "date", "left_semi"), target or run_dir(spark, "lake"), "setting_selections")
    picked = found.join(F.broadcast(dates), "date").select(name, "date", "stock_id", "axis_no")

    yearly = equity_curves(axis, picked, prices, to_last_price=True).groupBy("strategy_name", F.year("date").alias("year"))
    by_year = Window.partitionBy("strategy_name").orderBy("year")
    before = F.lag("closing").over(by_year)
    part = F.split("strategy_name", " ")
    out = yearly.agg(F.max_by("equity", "date").alias("closing")).select(
        part[0].cast("int").alias("average_days"),
        part[1].cast("decimal(2,1)").alias("volume_factor"),
        part[2].cast("int").alias("step"),
        "year",
        (F.col("closing") / F.coalesce(before, F.lit(1.0)) - 1).alias("year_return"),
        (before - 1).alias("past_return"),
    )
    best = Window.partitionBy("year").orderBy(F.round("past_return", 9).desc_nulls_last(), "average_days", "volume_factor", "step")
    return out.withColumn("chosen", F.col("past_return").isNotNull() & (F.row_number().over(best) == 1))


def factor_decile_returns(spark: SparkSession, root: str) -> DataFrame:
    """Next quarter's mean return of the stocks in each decile of return on
    equity ('roe') and price to book ('pb'), 10 being best in both.

    A stock that is delisted during the quarter counts with its last close.
    """
    axis = price_axis(spark, root)
    ends = number_axis(quarter_ends(axis))
    panel = fundamentals_panel(spark, root, ends).where("roe IS NOT NULL OR pb IS NOT NULL")
    scores = with_decile_scores(panel).select(
        "date", "stock_id", F.explode(F.create_map(F.lit("roe"), F.col("roe_score"), F.lit("pb"), F.col("pb_score"))).alias("factor", "decile")
    ).where("decile IS NOT NULL")

    # Every price date belongs to the quarter that began at the formation date
    # before it; a formation date also begins its own.
    last = F.last("formed", ignorenulls=True).over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
    marks = axis.join(F.broadcast(ends.select("date", F.col("date").alias("formed"))), "date", "left")
    dates = marks.select("date", last.alias("period")).where("period IS NOT NULL").select("date", F.col("period").alias("formed"), F.lit(False).alias("start"))
    dates = dates.unionByName(ends.select("date", F.col("date").alias("formed"), F.lit(True).alias("start")))
    closes = adjusted_prices(spark, root).where("adj_close IS NOT NULL").select("date", "stock_id", "adj_close")
    growth = (
        closes.join(F.broadcast(dates), "date")
        .groupBy("stock_id", "formed")
        .agg(F.max(F.when(F.col("start"), F.col("adj_close"))).alias("first"), F.max_by("adj_close", F.when(~F.col("start"), F.col("date"))).alias("last"), F.count_if(~F.col("start")).alias("later"))
        .where("first > 0 AND later > 0")
        .select(F.col("formed").alias("date"), "stock_id", (F.col("last") / F.col("first") - 1).alias("growth"))
    )
    groups = scores.join(growth, ["date", "stock_id"]).groupBy("date", "factor", "decile").agg(F.count(F.lit(1)).alias("stocks"), F.sum("growth").alias("total"))
    everyone = Window.partitionBy("date", "factor")
    mean = F.col("total") / F.col("stocks")
    return groups.select(
        "date", "factor", "decile", "stocks", mean.alias("mean_return"), (mean - F.sum("total").over(everyone) / F.sum("stocks").over(everyone)).alias("excess")
    )


def forward_returns(spark: SparkSession, root: str, horizons=HORIZONS) -> DataFrame:
    """(date, stock_id, after_<h>...): from the open of the first price date
    after ``date`` to the close of the h-th; NULL without both prices."""
    axis = date_axis(read_table(spark, root, "daily_stock_price", ("date",)))
    rows = adjusted_prices(spark, root).select("date", "stock_id", "adj_open", "adj_close").join(F.broadcast(axis), "date")
    stock = Window.partitionBy("stock_id").orderBy("axis_no")

    def after(h: int) -> Column:
        close = F.first("adj_close").over(stock.rangeBetween(h - 1, h - 1))
        return F.when((F.col("adj_open") != 0) & (close != 0), close / F.col("adj_open") - 1).alias(f"after_{h}")

    before = axis.select(F.col("date").alias("from"), (F.col("axis_no") + 1).alias("axis_no"))
    out = rows.select("stock_id", "axis_no", *[after(h) for h in horizons]).join(F.broadcast(before), "axis_no")
    return out.select(F.col("from").alias("date"), "stock_id", *[f"after_{h}" for h in horizons])


def leader_forward_returns(spark: SparkSession, root: str, horizons=HORIZONS) -> DataFrame:
    """Returns after the picks of the sector screen against the mean of all
    stocks from the same date, per year and holding time."""
    returns = forward_returns(spark, root, horizons)
    picks = sector_flow_screen(spark, root).select("date", "stock_id")
    market = returns.groupBy("date").agg(*[F.avg(f"after_{h}").alias(f"market_{h}") for h in horizons])
    # One row a date.
    joined = picks.join(returns, ["date", "stock_id"], "left").join(F.broadcast(market), "date", "left")
    each = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"after_{h}").alias("own"), F.col(f"market_{h}").alias("market")) for h in horizons]))
    rows = joined.select(F.year("date").alias("year"), each.alias("r")).select("year", "r.*")
    return rows.groupBy("year", "horizon").agg(
        F.count(F.lit(1)).alias("picks"), F.count("own").alias("priced"), F.avg("own").alias("mean_return"), F.avg(F.col("own") - F.col("market")).alias("mean_excess")
    )


# Daily curves of the strategies whose dates are in ax and selections in pk,
# with every day's weights compared one by one.
_CURVE_SQL = """
px AS (SELECT DISTINCT date FROM daily_stock_price WHERE date IS NOT NULL),
span AS (SELECT strategy_name, min(date) AS lo, {last} AS hi FROM ax GROUP BY ALL),
days AS (SELECT d.strategy_name, d.date, a.n, row_number() OVER (PARTITION BY d.strategy_name ORDER BY d.date) AS k
         FROM (SELECT strategy_name, date FROM span JOIN px ON date > lo AND date <= hi) d
         ASOF JOIN ax a ON a.strategy_name = d.strategy_name AND d.date > a.date),
hold AS (SELECT d.strategy_name, d.date, d.k, p.stock_id, 1.0::DOUBLE / count(*) OVER (PARTITION BY d.strategy_name, d.k) AS w
         FROM days d JOIN pk p ON p.strategy_name = d.strategy_name AND p.n = d.n),
chg AS (SELECT coalesce(a.strategy_name, b.strategy_name) AS strategy_name, coalesce(a.k, b.k + 1) AS k, coalesce(a.w, 0) - coalesce(b.w, 0) AS dw
        FROM hold a FULL JOIN hold b ON b.strategy_name = a.strategy_name AND b.stock_id = a.stock_id AND b.k + 1 = a.k),
fee AS (SELECT strategy_name, k, sum(CASE WHEN dw > 0 THEN dw * 0.001425 ELSE -dw * 0.004425 END) AS cost FROM chg GROUP BY ALL),
gain AS (SELECT h.strategy_name, h.k, avg(CASE WHEN close <> spread THEN spread::DOUBLE / (close - spread)::DOUBLE ELSE 0 END) AS gross
         FROM hold h LEFT JOIN q USING (date, stock_id) GROUP BY ALL),
net AS (SELECT d.strategy_name, d.date, coalesce(g.gross, 0) - coalesce(f.cost, 0) AS net
        FROM days d LEFT JOIN gain g USING (strategy_name, k) LEFT JOIN fee f USING (strategy_name, k)),
curve AS (SELECT *, product(1 + net) OVER (PARTITION BY strategy_name ORDER BY date) AS equity FROM net)"""

STRATEGY_BACKTEST_SQL = f"""
WITH {_SEL_SQL}, {_ONE_ROW_SQL}, {_CURVE_SQL.format(last="max(date)")},
top AS (SELECT *, greatest(1, max(equity) OVER (PARTITION BY strategy_name ORDER BY date)) AS peak FROM curve)
SELECT strategy_name, count(*) AS sessions, arg_max(equity, date) - 1 AS total_return, arg_max(equity, date) ^ (252.0 / count(*)) - 1 AS annual_return,
       stddev_samp(net) * sqrt(252) AS volatility, max((peak - equity) / peak) AS max_drawdown
FROM top GROUP BY strategy_name
"""

_SETTINGS_SQL = " UNION ALL ".join(
    f"""SELECT {n} AS days, f.v AS factor, date, stock_id FROM (
      SELECT r.*, count(close) OVER w AS nc, sum(close) OVER w AS sc, count(volume) OVER w AS nv, sum(volume) OVER w AS sv
      FROM research r JOIN no USING (date) WINDOW w AS (PARTITION BY stock_id ORDER BY no.n RANGE BETWEEN {n - 1} PRECEDING AND CURRENT ROW)),
      (VALUES (1.0), (1.5), (2.0)) f(v)
    WHERE nc = {n} AND nv = {n} AND {n} * close > sc AND {2 * n} * volume::HUGEINT > (2 * f.v)::INT * sv AND foreigner_balance > 0"""
    for n in (5, 10, 20, 60, 120)
)

STRATEGY_SEARCH_SQL = f"""{_RESEARCH_SQL},
no AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM ax),
hits AS ({_SETTINGS_SQL}),
every AS (SELECT DISTINCT days, factor, step, days || ' ' || factor || ' ' || step AS strategy_name
          FROM (VALUES (5), (10), (20), (60), (120)) d(days), (VALUES (1.0), (1.5), (2.0)) f(factor), (VALUES (5), (10), (30)) s(step)),
result AS (
  WITH ax AS (SELECT e.strategy_name, no.date, no.n FROM every e JOIN no ON (no.n - 1) % e.step = 0),
  pk AS (SELECT e.strategy_name, no.n, h.stock_id FROM every e JOIN hits h USING (days, factor) JOIN no ON no.date = h.date AND (no.n - 1) % e.step = 0),
  {_CURVE_SQL.format(last="(SELECT max(date) FROM px)")}
  SELECT strategy_name, year(date)::INT AS year, arg_max(equity, date) AS closing FROM curve GROUP BY ALL),
past AS (SELECT e.days, e.factor, e.step, r.year, r.closing, lag(r.closing) OVER (PARTITION BY strategy_name ORDER BY r.year) AS opening
         FROM result r JOIN every e USING (strategy_name))
SELECT days AS average_days, factor::DECIMAL(2,1) AS volume_factor, step, year, closing / coalesce(opening, 1) - 1 AS year_return, opening - 1 AS past_return,
       opening IS NOT NULL AND row_number() OVER (PARTITION BY year ORDER BY round(opening - 1, 9) DESC NULLS LAST, days, factor, step) = 1 AS chosen
FROM past
"""

FACTOR_DECILE_RETURNS_SQL = f"""
WITH score AS ({FACTOR_DECILE_SCORES_SQL}), adj AS ({ADJUSTED_PRICES_SQL}),
form AS (SELECT max(date) AS date FROM daily_stock_price WHERE date IS NOT NULL GROUP BY date_trunc('quarter', date)),
period AS (SELECT date, lead(date) OVER (ORDER BY date) AS until FROM form),
growth AS (
  SELECT p.date, a.stock_id, arg_max(b.adj_close, b.date) / any_value(a.adj_close) - 1 AS growth
  FROM period p JOIN adj a ON a.date = p.date AND a.adj_close > 0
  JOIN adj b ON b.stock_id = a.stock_id AND b.date > p.date AND b.date <= p.until AND b.adj_close IS NOT NULL GROUP BY ALL),
r AS (SELECT date, 'roe' AS factor, roe_score AS decile, growth FROM score JOIN growth USING (date, stock_id) WHERE roe_score IS NOT NULL
      UNION ALL SELECT date, 'pb', pb_score, growth FROM score JOIN growth USING (date, stock_id) WHERE pb_score IS NOT NULL),
market AS (SELECT date, factor, avg(growth) AS mean FROM r GROUP BY ALL)
SELECT date, factor, decile, count(*) AS stocks, avg(growth) AS mean_return, avg(growth) - any_value(mean) AS excess
FROM r JOIN market USING (date, factor) GROUP BY date, factor, decile
"""

LEADER_FORWARD_RETURNS_SQL = f"""
WITH pick AS ({SECTOR_FLOW_SCREEN_SQL}), adj AS ({ADJUSTED_PRICES_SQL}),
no AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM daily_stock_price WHERE date IS NOT NULL)),
a AS (SELECT * FROM adj JOIN no USING (date)),
fwd AS (SELECT d.date, h.h, o.stock_id, CASE WHEN o.adj_open <> 0 AND c.adj_close <> 0 THEN c.adj_close / o.adj_open - 1 END AS own
        FROM no d, (VALUES (1), (5), (20)) h(h) JOIN a o ON o.n = d.n + 1 JOIN a c ON c.stock_id = o.stock_id AND c.n = d.n + h.h),
market AS (SELECT date, h, avg(own) AS mean FROM fwd GROUP BY ALL)
SELECT year(p.date)::INT AS year, h.h AS horizon, count(*) AS picks, count(own) AS priced, avg(own) AS mean_return, avg(own - mean) AS mean_excess
FROM pick p CROSS JOIN (VALUES (1), (5), (20)) h(h) LEFT JOIN fwd f ON f.date = p.date AND f.stock_id = p.stock_id AND f.h = h.h
LEFT JOIN market m ON m.date = p.date AND m.h = h.h GROUP BY ALL
"""
