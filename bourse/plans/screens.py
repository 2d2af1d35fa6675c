"""Sector money-flow screens and flow reports.

Every job reads the stored flow table (and taxonomy / prices where needed) of a
lake and covers all dates in one pass: the date axis is the flow table's
distinct dates, group sums are partial aggregates, streaks and leaders are
windows partitioned by group or by (date, group).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.operators.common import date_axis, top_n_per_group
from bourse.operators.flows import (
    INDUSTRY,
    SUBINDUSTRY,
    group_flow,
    group_leaders,
    memberships,
    net_flow,
    rising_streak,
)
from bourse.operators.prices import daily_return
from bourse.sources.tables import read_table

DEFAULT_SOURCE = "chainmap"
QUOTE_COLUMNS = ("open", "high", "low", "close", "volume", "spread")
NET_INPUTS = ("date", "stock_id", "foreigner_balance", "dealer_balance", "investment_trust_balance")


def _flows(spark: SparkSession, root: str, columns=NET_INPUTS) -> DataFrame:
    return read_table(spark, root, "daily_institution_trade", columns)


def quotes_of(prices: DataFrame, picks: DataFrame) -> DataFrame:
    """The distinct quote rows of the picked (date, stock_id) keys.

    The picks (leaders: at most one per group and date) are semi-joined into
    the price scan before the de-duplication, so only those rows are
    shuffled, never the whole price table; the semi join broadcasts the keys
    when their count is proven small.
    """
    keys = picks.select("date", "stock_id").distinct()
    return prices.select("date", "stock_id", *QUOTE_COLUMNS).join(keys, ["date", "stock_id"], "left_semi").distinct()


def _quotes(spark: SparkSession, root: str, picks: DataFrame) -> DataFrame:
    return quotes_of(read_table(spark, root, "daily_stock_price", ("date", "stock_id", *QUOTE_COLUMNS)), picks)


def firing_groups(nets: DataFrame, axis: DataFrame, members: DataFrame, group_cols, n: int = 3) -> DataFrame:
    """(date, *group, flow) for groups whose flow rose ``n`` axis steps running."""
    gf = group_flow(nets, members, group_cols)
    streak = rising_streak(gf, axis, group_cols, "flow", n)
    return streak.where("fires").select("date", *group_cols, "flow")


def sector_screen(flows: DataFrame, category: DataFrame, prices: DataFrame, source: str = DEFAULT_SOURCE, streak: int = 3) -> DataFrame:
    """The sector screen over given flow, taxonomy and price frames."""
    flows = flows.select(*NET_INPUTS)
    nets = net_flow(flows)
    axis = date_axis(flows)
    members = memberships(category, source)
    firing = firing_groups(nets, axis, members, INDUSTRY, streak)
    return quoted_leaders(group_leaders(firing, nets, members, INDUSTRY), prices)


def quoted_leaders(leaders: DataFrame, prices: DataFrame) -> DataFrame:
    """Each leader (date, industry_name, stock_id, net) with its quote.

    A stock leading several industries on a date is one row; ``industries``
    lists them sorted and joined by '/'.
    """
    folded = leaders.groupBy("date", "stock_id").agg(
        F.array_join(F.sort_array(F.collect_set("industry_name")), "/").alias("industries"),
        F.max("net").alias("net_flow"),
    )
    out = folded.join(quotes_of(prices, folded), ["date", "stock_id"])
    return out.select(
        "date",
        "stock_id",
        "industries",
        "net_flow",
        *QUOTE_COLUMNS,
        daily_return().alias("daily_return"),
    )


def sector_flow_screen(spark: SparkSession, root: str, source: str = DEFAULT_SOURCE, streak: int = 3) -> DataFrame:
    """Industries whose net three-institution flow rose ``streak`` sessions
    running, each one's top stock that day and its quote, for every date."""
    return sector_screen(
        _flows(spark, root),
        read_table(spark, root, "stock_category"),
        read_table(spark, root, "daily_stock_price", ("date", "stock_id", *QUOTE_COLUMNS)),
        source,
        streak,
    )


def subindustry_flow_screen(
    spark: SparkSession, root: str, source: str = DEFAULT_SOURCE, streak: int = 3
) -> DataFrame:
    """The sector screen with (industry, sub-industry) pairs as groups."""
    flows = _flows(spark, root)
    nets = net_flow(flows)
    axis = date_axis(flows)
    members = memberships(read_table(spark, root, "stock_category"), source)
    firing = firing_groups(nets, axis, members, SUBINDUSTRY, streak)
    leaders = group_leaders(firing, nets, members, SUBINDUSTRY)
    out = leaders.join(_quotes(spark, root, leaders), ["date", "stock_id"])
    return out.select(
        "date",
        "industry_name",
        "subindustry_name",
        "stock_id",
        F.col("net").alias("net_flow"),
        *QUOTE_COLUMNS,
        daily_return().alias("daily_return"),
    )


def group_history(
    spark: SparkSession, root: str, group_cols=INDUSTRY, source: str = DEFAULT_SOURCE, k: int = 10, window: int = 10
) -> DataFrame:
    """For each axis date, the flow of its k strongest firing groups over the
    ``window`` axis dates ending there (NULL where the group had none)."""
    flows = _flows(spark, root)
    nets = net_flow(flows)
    axis = date_axis(flows)
    members = memberships(read_table(spark, root, "stock_category"), source)
    gf = group_flow(nets, members, group_cols)
    fired = rising_streak(gf, axis, group_cols, "flow", 3).where("fires")
    top = top_n_per_group(fired, ["date"], [F.col("flow").desc(), *[F.col(c) for c in group_cols]], k)
    # Each anchor expands to the window's axis numbers: an equi-join on the
    # broadcast axis instead of a range join.
    hist = top.select(
        F.col("date").alias("anchor_date"),
        *group_cols,
        F.explode(
            F.sequence(F.greatest(F.col("axis_no") - (window - 1), F.lit(1)), F.col("axis_no"))
        ).alias("axis_no"),
    ).join(F.broadcast(axis), "axis_no")
    return hist.join(gf.select("date", *group_cols, "flow"), ["date", *group_cols], "left").select(
        "anchor_date", *group_cols, "date", "flow"
    )


def top_group_history(
    spark: SparkSession, root: str, source: str = DEFAULT_SOURCE, k: int = 10, window: int = 10
) -> DataFrame:
    """Flow history of the k strongest firing industries of every date."""
    return group_history(spark, root, INDUSTRY, source, k, window)


def subindustry_group_history(
    spark: SparkSession, root: str, source: str = DEFAULT_SOURCE, k: int = 10, window: int = 10
) -> DataFrame:
    """Flow history of the k strongest firing (industry, sub-industry)
    groups of every date, for the sub-industry view of the dashboard."""
    return group_history(spark, root, SUBINDUSTRY, source, k, window)


def group_flow_daily(spark: SparkSession, root: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Daily net flow per industry (subindustry_name NULL) and per sub-industry."""
    nets = net_flow(_flows(spark, root))
    members = memberships(read_table(spark, root, "stock_category"), source)
    ind = group_flow(nets, members, INDUSTRY).withColumn("subindustry_name", F.lit(None).cast("string"))
    sub = group_flow(nets, members, SUBINDUSTRY)
    cols = ("date", "industry_name", "subindustry_name", "flow", "members")
    return ind.select(*cols).unionByName(sub.select(*cols))


def industry_flow_matrix(spark: SparkSession, root: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Wide date x industry matrix of net flow, one column per industry.

    The pivot values are the taxonomy's industry names (a small dimension), so
    Spark does not need a separate pass to discover them.
    """
    nets = net_flow(_flows(spark, root))
    members = memberships(read_table(spark, root, "stock_category"), source)
    names = [r[0] for r in members.select("industry_name").distinct().orderBy("industry_name").collect()]
    gf = group_flow(nets, members, INDUSTRY)
    return gf.groupBy("date").pivot("industry_name", names).agg(F.first("flow")).orderBy("date")


def top_net_buyers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per date, the k stocks with the largest non-NULL net flow."""
    nets = net_flow(_flows(spark, root)).where(F.col("net").isNotNull() & F.col("stock_id").isNotNull())
    ranked = top_n_per_group(nets, ["date"], [F.col("net").desc(), F.col("stock_id")], k, "rank")
    return ranked.select("date", F.col("rank").cast("int"), "stock_id", F.col("net").alias("net_flow"))


def flow_buy_streaks(spark: SparkSession, root: str, min_run: int = 3) -> DataFrame:
    """(date, stock_id, run_length) where foreigners net bought at least
    ``min_run`` consecutive axis dates ending at the date.

    Runs are found with the gaps-and-islands identity: over a stock's positive
    dates, axis_no - row_number is constant within a run.
    """
    flows = _flows(spark, root, ("date", "stock_id", "foreigner_balance")).distinct()
    axis = date_axis(flows)
    pos = (
        flows.where(F.col("foreigner_balance") > 0)
        .select("date", "stock_id")
        .distinct()
        .join(F.broadcast(axis), "date")
    )
    w = Window.partitionBy("stock_id").orderBy("axis_no")
    runs = pos.withColumn("_island", F.col("axis_no") - F.row_number().over(w))
    wr = Window.partitionBy("stock_id", "_island").orderBy("axis_no")
    out = runs.withColumn("run_length", F.row_number().over(wr).cast("int"))
    return out.where(F.col("run_length") >= min_run).select("date", "stock_id", "run_length")


def approx_active_stock_counts(
    spark: SparkSession, root: str, precision: int = 14
) -> DataFrame:
    """Approximate distinct active stocks per (year, month, exchange industry).

    A HyperLogLog sketch of 2^``precision`` registers per group merges
    map-side, so the shuffle carries one sketch per group and partition rather
    than every (stock, day) pair. Small groups are counted exactly.
    """
    flows = _flows(spark, root, ("date", "stock_id"))
    info = read_table(spark, root, "stock_info", ("stock_id", "industry_name")).distinct()
    active = flows.where(F.col("stock_id").isNotNull()).select(
        F.year("date").alias("year"), F.month("date").alias("month"), "stock_id"
    )
    joined = active.join(info, "stock_id", "left")
    keys = ["year", "month", "industry_name"]
    out = joined.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("stock_id", F.lit(precision))).alias("active_stocks")
    )
    return out.select(
        F.col("year").cast("int"), F.col("month").cast("int"), "industry_name", "active_stocks"
    )


def nearest_sessions(
    spark: SparkSession, root: str, anchor: str | dt.date = "2024-11-29", n: int = 10
) -> DataFrame:
    """The n flow-table dates closest to ``anchor`` on either side, ties to the
    earlier date; ``distance`` is date - anchor in days."""
    a = F.lit(str(anchor)).cast("date")
    dates = _flows(spark, root, ("date",)).distinct()
    d = dates.select("date", F.datediff("date", a).alias("distance"))
    return d.orderBy(F.abs("distance"), "date").limit(n)


# DuckDB statements of what the screens return, used as independent checks.
_NETS_SQL = """
nets AS (
  SELECT DISTINCT date, stock_id,
         foreigner_balance + dealer_balance + investment_trust_balance AS net
  FROM daily_institution_trade),
axis AS (
  SELECT date, row_number() OVER (ORDER BY date) AS axis_no
  FROM (SELECT DISTINCT date FROM daily_institution_trade)),
mem AS (SELECT DISTINCT * FROM stock_category WHERE source = 'chainmap')"""

SECTOR_FLOW_SCREEN_SQL = f"""
WITH {_NETS_SQL},
gf AS (
  SELECT n.date, m.industry_name, sum(n.net) AS flow
  FROM nets n JOIN mem m USING (stock_id) WHERE n.net IS NOT NULL GROUP BY ALL),
s AS (
  SELECT g.*, a.axis_no,
         lag(flow, 1) OVER w AS f1, lag(flow, 2) OVER w AS f2, lag(flow, 3) OVER w AS f3,
         lag(a.axis_no, 3) OVER w AS a3
  FROM gf g JOIN axis a USING (date)
  WINDOW w AS (PARTITION BY industry_name ORDER BY a.axis_no)),
fire AS (SELECT date, industry_name FROM s
         WHERE axis_no - a3 = 3 AND flow > f1 AND f1 > f2 AND f2 > f3),
cand AS (
  SELECT f.date, f.industry_name, n.stock_id, n.net,
         row_number() OVER (PARTITION BY f.date, f.industry_name
                            ORDER BY n.net DESC, n.stock_id) AS rn
  FROM fire f
  JOIN (SELECT DISTINCT industry_name, stock_id FROM mem) m USING (industry_name)
  JOIN nets n ON n.date = f.date AND n.stock_id = m.stock_id
  WHERE n.net IS NOT NULL),
leaders AS (
  SELECT date, stock_id, string_agg(industry_name, '/' ORDER BY industry_name) AS industries,
         max(net) AS net_flow
  FROM cand WHERE rn = 1 GROUP BY ALL)
SELECT l.date, l.stock_id, l.industries, l.net_flow, p.open, p.high, p.low, p.close,
       p.volume, p.spread,
       CASE WHEN p.close - p.spread <> 0
            THEN p.spread::DOUBLE / (p.close - p.spread)::DOUBLE END AS daily_return
FROM leaders l
JOIN (SELECT DISTINCT date, stock_id, open, high, low, close, volume, spread
      FROM daily_stock_price) p USING (date, stock_id)
"""

SUBINDUSTRY_FLOW_SCREEN_SQL = f"""
WITH {_NETS_SQL},
gf AS (
  SELECT n.date, m.industry_name, m.subindustry_name, sum(n.net) AS flow
  FROM nets n JOIN mem m USING (stock_id) WHERE n.net IS NOT NULL GROUP BY ALL),
s AS (
  SELECT g.*, a.axis_no,
         lag(flow, 1) OVER w AS f1, lag(flow, 2) OVER w AS f2, lag(flow, 3) OVER w AS f3,
         lag(a.axis_no, 3) OVER w AS a3
  FROM gf g JOIN axis a USING (date)
  WINDOW w AS (PARTITION BY industry_name, subindustry_name ORDER BY a.axis_no)),
fire AS (SELECT date, industry_name, subindustry_name FROM s
         WHERE axis_no - a3 = 3 AND flow > f1 AND f1 > f2 AND f2 > f3),
cand AS (
  SELECT f.date, f.industry_name, f.subindustry_name, n.stock_id, n.net,
         row_number() OVER (PARTITION BY f.date, f.industry_name, f.subindustry_name
                            ORDER BY n.net DESC, n.stock_id) AS rn
  FROM fire f
  JOIN (SELECT DISTINCT industry_name, subindustry_name, stock_id FROM mem) m
    USING (industry_name, subindustry_name)
  JOIN nets n ON n.date = f.date AND n.stock_id = m.stock_id
  WHERE n.net IS NOT NULL)
SELECT c.date, c.industry_name, c.subindustry_name, c.stock_id, c.net AS net_flow,
       p.open, p.high, p.low, p.close, p.volume, p.spread,
       CASE WHEN p.close - p.spread <> 0
            THEN p.spread::DOUBLE / (p.close - p.spread)::DOUBLE END AS daily_return
FROM cand c
JOIN (SELECT DISTINCT date, stock_id, open, high, low, close, volume, spread
      FROM daily_stock_price) p USING (date, stock_id)
WHERE c.rn = 1
"""

TOP_GROUP_HISTORY_SQL = f"""
WITH {_NETS_SQL},
gf AS (
  SELECT n.date, m.industry_name, sum(n.net) AS flow
  FROM nets n JOIN mem m USING (stock_id) WHERE n.net IS NOT NULL GROUP BY ALL),
s AS (
  SELECT g.*, a.axis_no,
         lag(flow, 1) OVER w AS f1, lag(flow, 2) OVER w AS f2, lag(flow, 3) OVER w AS f3,
         lag(a.axis_no, 3) OVER w AS a3
  FROM gf g JOIN axis a USING (date)
  WINDOW w AS (PARTITION BY industry_name ORDER BY a.axis_no)),
fire AS (SELECT date, industry_name, axis_no, flow FROM s
         WHERE axis_no - a3 = 3 AND flow > f1 AND f1 > f2 AND f2 > f3),
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY flow DESC, industry_name) AS rn
    FROM fire) WHERE rn <= 10)
SELECT t.date AS anchor_date, t.industry_name, a.date, g.flow
FROM top t
JOIN axis a ON a.axis_no BETWEEN t.axis_no - 9 AND t.axis_no
LEFT JOIN gf g ON g.date = a.date AND g.industry_name = t.industry_name
"""

GROUP_FLOW_DAILY_SQL = f"""
WITH {_NETS_SQL}
SELECT n.date, m.industry_name, NULL::VARCHAR AS subindustry_name,
       sum(n.net) AS flow, count(*) AS members
FROM nets n JOIN mem m USING (stock_id) WHERE n.net IS NOT NULL
GROUP BY n.date, m.industry_name
UNION ALL
SELECT n.date, m.industry_name, m.subindustry_name, sum(n.net) AS flow, count(*) AS members
FROM nets n JOIN mem m USING (stock_id) WHERE n.net IS NOT NULL
GROUP BY n.date, m.industry_name, m.subindustry_name
"""

TOP_NET_BUYERS_SQL = f"""
WITH {_NETS_SQL},
r AS (SELECT date, stock_id, net,
             row_number() OVER (PARTITION BY date ORDER BY net DESC, stock_id) AS rank
      FROM nets WHERE net IS NOT NULL AND stock_id IS NOT NULL)
SELECT date, rank::INTEGER AS rank, stock_id, net AS net_flow FROM r WHERE rank <= 10
"""

FLOW_BUY_STREAKS_SQL = """
WITH axis AS (
  SELECT date, row_number() OVER (ORDER BY date) AS axis_no
  FROM (SELECT DISTINCT date FROM daily_institution_trade)),
pos AS (
  SELECT DISTINCT t.date, t.stock_id, a.axis_no
  FROM daily_institution_trade t JOIN axis a USING (date)
  WHERE t.foreigner_balance > 0),
isl AS (
  SELECT *, axis_no - row_number() OVER (PARTITION BY stock_id ORDER BY axis_no) AS g FROM pos),
runs AS (
  SELECT date, stock_id,
         row_number() OVER (PARTITION BY stock_id, g ORDER BY axis_no)::INTEGER AS run_length
  FROM isl)
SELECT * FROM runs WHERE run_length >= 3
"""


NEAREST_SESSIONS_SQL = """
SELECT date, (date - DATE '2024-11-29')::INTEGER AS distance
FROM (SELECT DISTINCT date FROM daily_institution_trade)
ORDER BY abs(date - DATE '2024-11-29'), date
LIMIT 10
"""

SUBINDUSTRY_GROUP_HISTORY_SQL = f"""
WITH {_NETS_SQL},
gf AS (
  SELECT n.date, m.industry_name, m.subindustry_name, sum(n.net) AS flow
  FROM nets n JOIN mem m USING (stock_id) WHERE n.net IS NOT NULL GROUP BY ALL),
s AS (
  SELECT g.*, a.axis_no,
         lag(flow, 1) OVER w AS f1, lag(flow, 2) OVER w AS f2, lag(flow, 3) OVER w AS f3,
         lag(a.axis_no, 3) OVER w AS a3
  FROM gf g JOIN axis a USING (date)
  WINDOW w AS (PARTITION BY industry_name, subindustry_name ORDER BY a.axis_no)),
fire AS (SELECT date, industry_name, subindustry_name, axis_no, flow FROM s
         WHERE axis_no - a3 = 3 AND flow > f1 AND f1 > f2 AND f2 > f3),
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY flow DESC, industry_name, subindustry_name) AS rn
    FROM fire) WHERE rn <= 10)
SELECT t.date AS anchor_date, t.industry_name, t.subindustry_name, a.date, g.flow
FROM top t
JOIN axis a ON a.axis_no BETWEEN t.axis_no - 9 AND t.axis_no
LEFT JOIN gf g ON g.date = a.date AND g.industry_name = t.industry_name AND g.subindustry_name = t.subindustry_name
"""

INDUSTRY_FLOW_MATRIX_SQL = f"""
WITH {_NETS_SQL},
gf AS (
  SELECT n.date, m.industry_name, sum(n.net)::BIGINT AS flow
  FROM nets n JOIN mem m USING (stock_id) WHERE n.net IS NOT NULL GROUP BY ALL)
PIVOT gf ON industry_name USING first(flow) GROUP BY date ORDER BY date
"""
