"""Tables behind the dashboard's charts, and checks of the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.functions.calendar import is_weekday
from bourse.operators.common import date_axis, safe_ratio
from bourse.operators.flows import INDUSTRY, SUBINDUSTRY, group_leaders, memberships, net_flow
from bourse.operators.prices import daily_return, dedupe_quotes
from bourse.plans.feeds import decode_holidays
from bourse.plans.research import _ONE_ROW_SQL
from bourse.plans.screens import _NETS_SQL, DEFAULT_SOURCE, NET_INPUTS, firing_groups, group_flow_daily
from bourse.sources.tables import PRICE_COLUMNS, read_table

NODES = ("list_type", "industry_name", "stock_id")


def capital_flow_tree(spark: SparkSession, root: str) -> DataFrame:
    """Traded value and net institutional money of every date, as a tree: the
    whole market, its two markets, their industries and the stocks.

    Every node has the sums of its stocks and its share of the parent's value;
    names below a node's own level are NULL.
    """
    prices = dedupe_quotes(read_table(spark, root, "daily_stock_price", PRICE_COLUMNS))
    nets = net_flow(read_table(spark, root, "daily_institution_trade", NET_INPUTS)).groupBy("date", "stock_id").agg(F.sum("net").alias("net"))
    names = read_table(spark, root, "stock_info", NODES)
    amount = (F.col("net").cast("decimal(20,0)") * F.col("close")).cast("decimal(28,2)")
    leaves = prices.join(names, "stock_id").join(nets, ["date", "stock_id"], "left").select(
        "date", *NODES, F.coalesce("value", F.lit(0)).alias("value"), F.coalesce(amount, F.lit(0)).alias("net_amount")
    )
    levels = [["date", *NODES[:k]] for k in range(4)]
    nodes = leaves.groupingSets([[F.col(c) for c in level] for level in levels], "date", *NODES).agg(
        F.sum("value").alias("value"), F.sum("net_amount").cast("decimal(28,2)").alias("net_amount"), F.grouping_id().alias("level")
    )
    # Siblings add up to their parent, so its value needs no join.
    siblings = Window.partitionBy("date", "level", *[F.when(F.col("level") < low, F.col(c)) for low, c in ((3, NODES[0]), (1, NODES[1]))])
    share = F.when(F.col("level") < 7, safe_ratio(F.col("value"), F.sum("value").over(siblings)))
    return nodes.select("date", *NODES, "value", "net_amount", share.alias("share"))


def group_flow_momentum(spark: SparkSession, root: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Net flow of every industry and sub-industry with its signed change since
    the previous date and the number of dates it has been rising.

    A rise from a negative flow is positive. A date without a flow ends a run.
    """
    axis = date_axis(read_table(spark, root, "daily_institution_trade", ("date",)))
    group = Window.partitionBy(*SUBINDUSTRY).orderBy("axis_no")
    flows = group_flow_daily(spark, root, source).join(F.broadcast(axis), "date")
    previous = F.when(F.lag("axis_no").over(group) == F.col("axis_no") - 1, F.lag("flow").over(group))
    rose = F.coalesce(F.col("flow") > F.col("previous_flow"), F.lit(False))
    stopped = F.max(F.when(~rose, F.col("axis_no"))).over(group.rowsBetween(Window.unboundedPreceding, 0))
    out = flows.withColumn("previous_flow", previous).withColumn("stopped", stopped)
    return out.select(
        "date",
        *SUBINDUSTRY,
        "flow",
        "previous_flow",
        safe_ratio(F.col("flow") - F.col("previous_flow"), F.abs("previous_flow")).alias("change"),
        (F.col("axis_no") - F.col("stopped")).cast("bigint").alias("rises"),
    )


def quote_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days between a stock's first and last quote on which it has
    none, with the reason: weekend, closed market, or missing."""
    days = read_table(spark, root, "daily_stock_price", ("date", "stock_id")).where("stock_id IS NOT NULL").distinct()
    after = F.lead("date").over(Window.partitionBy("stock_id").orderBy("date"))
    gaps = days.withColumn("after", after).where("after > date_add(date, 1)")
    gaps = gaps.select("stock_id", F.explode(F.sequence(F.date_add("date", 1), F.date_sub("after", 1))).alias("date"))
    closed = read_table(spark, root, "closed_date", ("date",)).distinct().withColumn("closed", F.lit(True))
    reason = F.when(~is_weekday(), "weekend").when(F.col("closed"), "closed").otherwise("missing")
    return gaps.join(F.broadcast(closed), "date", "left").select("stock_id", "date", reason.alias("reason"))


def closed_date_audit(spark: SparkSession, root: str) -> DataFrame:
    """Market closures that only the stored calendar or only the published
    yearly calendars have, and whether anything was traded on the day.

    Only years that both sides cover are compared. A stored closure with
    trades is false; a published one with trades was withdrawn.
    """
    notice = F.coalesce(F.col("holiday").contains("交易日"), F.lit(False))
    sides = {"stored": read_table(spark, root, "closed_date", ("date", "holiday")), "published": decode_holidays(spark, root).where(~notice).select("date", "holiday")}
    both = None
    for side, rows in sides.items():
        both = rows.withColumn("side", F.lit(side)) if both is None else both.union(rows.withColumn("side", F.lit(side)))
    # A calendar has at most a row for each day and name.
    names = F.array_join(F.sort_array(F.collect_set("holiday")), "/")
    days = both.groupBy("date").agg(F.count_distinct("side").alias("sides"), F.min("side").alias("side"), F.when(F.count("holiday") > 0, names).alias("holiday"))
    years = both.groupBy(F.year("date").alias("year")).agg(F.count_distinct("side").alias("sides")).where("sides = 2").select("year")
    odd = days.where("sides = 1").join(F.broadcast(years), F.year("date") == F.col("year"), "left_semi")
    traded = read_table(spark, root, "daily_stock_price", ("date", "volume")).where("volume > 0").select("date").distinct().withColumn("traded", F.lit(True))
    return odd.join(traded, "date", "left").select("date", "side", "holiday", F.coalesce("traded", F.lit(False)).alias("traded"))


def sector_leader_report(spark: SparkSession, root: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Leaders of all firing industries and sub-industries of every date, each
    once a level, with the labels of the groups it leads and its quote."""
    flows = read_table(spark, root, "daily_institution_trade", NET_INPUTS)
    nets, axis = net_flow(flows), date_axis(flows)
    members = memberships(read_table(spark, root, "stock_category"), source)
    names = lambda column, mark: F.array_join(F.sort_array(F.collect_set(column)), mark)
    below = members.groupBy("industry_name", "stock_id").agg(names("subindustry_name", "|").alias("below"))

    def led(groups: tuple[str, ...]) -> DataFrame:
        return group_leaders(firing_groups(nets, axis, members, groups), nets, members, groups)

    # Each industry is followed by the stock's sub-industries there.
    industries = led(INDUSTRY).join(below, ["industry_name", "stock_id"]).groupBy("date", "stock_id").agg(
        F.max("net").alias("total_balance"), F.sort_array(F.collect_set(F.struct("industry_name", "below"))).alias("led")
    )
    label = lambda field: F.array_join(F.transform("led", lambda x: x[field]), "/")
    leaders = industries.select("date", F.lit("industry").alias("level"), "stock_id", "total_balance", label("industry_name").alias("industry_name"), label("below").alias("subindustry_name")).unionByName(
        led(SUBINDUSTRY).groupBy("date", "stock_id").agg(
            F.lit("subindustry").alias("level"), F.max("net").alias("total_balance"), names("industry_name", "/").alias("industry_name"), names("subindustry_name", "/").alias("subindustry_name")
        )
    )
    outer = "^[\\s\\x{3000}]+|[\\s\\x{3000}]+$"
    called = members.groupBy("stock_id").agg(F.min(F.regexp_replace("stock_name", outer, "")).alias("stock_name"))
    picked = read_table(spark, root, "daily_stock_price", PRICE_COLUMNS).join(leaders.select("date", "stock_id").distinct(), ["date", "stock_id"], "left_semi")
    return leaders.join(dedupe_quotes(picked), ["date", "stock_id"]).join(called, "stock_id").select(
        "date", "level", "stock_id", "stock_name", *SUBINDUSTRY, "open", "high", "low", "close", "volume", "value", "spread", daily_return().alias("pct"), "total_balance"
    )


CAPITAL_FLOW_TREE_SQL = f"""
WITH {_ONE_ROW_SQL},
net AS (SELECT date, stock_id, sum(n) AS net FROM (
  SELECT DISTINCT date, stock_id, foreigner_balance + dealer_balance + investment_trust_balance AS n FROM daily_institution_trade) GROUP BY ALL),
leaf AS (SELECT q.date, i.list_type, i.industry_name, q.stock_id, coalesce(q.value, 0) AS value, coalesce(net.net * q.close, 0)::DECIMAL(28,2) AS amount
         FROM q JOIN stock_info i USING (stock_id) LEFT JOIN net USING (date, stock_id)),
l0 AS (SELECT date, sum(value) AS value, sum(amount) AS amount FROM leaf GROUP BY ALL),
l1 AS (SELECT date, list_type, sum(value) AS value, sum(amount) AS amount FROM leaf GROUP BY ALL),
l2 AS (SELECT date, list_type, industry_name, sum(value) AS value, sum(amount) AS amount FROM leaf GROUP BY ALL)
SELECT date, NULL AS list_type, NULL AS industry_name, NULL AS stock_id, value::BIGINT AS value, amount AS net_amount, NULL::DOUBLE AS share FROM l0
UNION ALL SELECT date, list_type, NULL, NULL, l1.value, l1.amount, CASE WHEN l0.value <> 0 THEN l1.value / l0.value END FROM l1 JOIN l0 USING (date)
UNION ALL SELECT date, list_type, industry_name, NULL, l2.value, l2.amount, CASE WHEN l1.value <> 0 THEN l2.value / l1.value END FROM l2 JOIN l1 USING (date, list_type)
UNION ALL SELECT date, list_type, industry_name, stock_id, leaf.value, leaf.amount, CASE WHEN l2.value <> 0 THEN leaf.value / l2.value END
FROM leaf JOIN l2 USING (date, list_type, industry_name)
"""

GROUP_FLOW_MOMENTUM_SQL = f"""
WITH {_NETS_SQL},
gf AS (
  SELECT date, industry_name, NULL::VARCHAR AS subindustry_name, sum(net) AS flow FROM nets JOIN mem USING (stock_id) WHERE net IS NOT NULL GROUP BY ALL
  UNION ALL SELECT date, industry_name, subindustry_name, sum(net) FROM nets JOIN mem USING (stock_id) WHERE net IS NOT NULL GROUP BY ALL),
p AS (SELECT g.*, a.axis_no, b.flow AS previous FROM gf g JOIN axis a USING (date) LEFT JOIN (SELECT gf.*, axis_no FROM gf JOIN axis USING (date)) b
      ON b.axis_no = a.axis_no - 1 AND b.industry_name = g.industry_name AND b.subindustry_name IS NOT DISTINCT FROM g.subindustry_name),
r AS (SELECT *, sum(CASE WHEN flow > previous THEN 0 ELSE 1 END) OVER (PARTITION BY industry_name, subindustry_name ORDER BY axis_no) AS run FROM p)
SELECT date, industry_name, subindustry_name, flow, previous AS previous_flow,
  CASE WHEN previous <> 0 THEN (flow - previous)::DOUBLE / abs(previous) END AS change,
  count(*) OVER (PARTITION BY industry_name, subindustry_name, run ORDER BY axis_no) - 1 AS rises
FROM r
"""

QUOTE_GAP_DAYS_SQL = """
WITH s AS (SELECT stock_id, min(date) AS a, max(date) AS b FROM daily_stock_price WHERE stock_id IS NOT NULL GROUP BY stock_id),
d AS (SELECT stock_id, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS date FROM s)
SELECT stock_id, date, CASE WHEN isodow(date) > 5 THEN 'weekend' WHEN date IN (SELECT date FROM closed_date) THEN 'closed' ELSE 'missing' END AS reason
FROM d ANTI JOIN daily_stock_price USING (stock_id, date)
"""

SECTOR_LEADER_REPORT_SQL = f"""
WITH {_NETS_SQL},
{_ONE_ROW_SQL},
gm AS (SELECT DISTINCT industry_name AS g, NULL::VARCHAR AS h, stock_id, industry_name, 'industry' AS level, subindustry_name AS part FROM mem
       UNION ALL SELECT DISTINCT industry_name, subindustry_name, stock_id, industry_name, 'subindustry', subindustry_name FROM mem),
gf AS (
  SELECT 'industry' AS level, n.date, industry_name AS g, NULL::VARCHAR AS h, sum(net) AS flow FROM nets n JOIN mem USING (stock_id) WHERE net IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'subindustry', n.date, industry_name, subindustry_name, sum(net) FROM nets n JOIN mem USING (stock_id) WHERE net IS NOT NULL GROUP BY ALL),
s AS (SELECT gf.*, a.axis_no, lag(flow, 1) OVER w AS f1, lag(flow, 2) OVER w AS f2, lag(flow, 3) OVER w AS f3, lag(a.axis_no, 3) OVER w AS a3
      FROM gf JOIN axis a USING (date) WINDOW w AS (PARTITION BY level, g, h ORDER BY a.axis_no)),
lead AS (
  SELECT s.level, s.date, s.g, s.h, m.stock_id, n.net
  FROM s JOIN (SELECT DISTINCT level, g, h, stock_id FROM gm) m ON m.level = s.level AND m.g = s.g AND m.h IS NOT DISTINCT FROM s.h
  JOIN nets n ON n.date = s.date AND n.stock_id = m.stock_id
  WHERE axis_no - a3 = 3 AND flow > f1 AND f1 > f2 AND f2 > f3 AND n.net IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.level, s.date, s.g, s.h ORDER BY n.net DESC, m.stock_id) = 1),
sub AS (SELECT industry_name, stock_id, string_agg(DISTINCT subindustry_name, '|' ORDER BY subindustry_name) AS subs FROM mem GROUP BY ALL),
l AS (SELECT level, date, lead.stock_id, max(net) AS total_balance, string_agg(DISTINCT g, '/' ORDER BY g) AS industry_name,
        CASE WHEN level = 'subindustry' THEN string_agg(DISTINCT h, '/' ORDER BY h) ELSE string_agg(subs, '/' ORDER BY g) END AS subindustry_name
      FROM lead JOIN sub ON sub.industry_name = lead.g AND sub.stock_id = lead.stock_id GROUP BY level, date, lead.stock_id),
nm AS (SELECT stock_id, min(trim(stock_name, ' 　')) AS stock_name FROM mem GROUP BY stock_id)
SELECT l.date, level, stock_id, stock_name, industry_name, subindustry_name, open, high, low, close, volume, value, spread,
  CASE WHEN close - spread <> 0 THEN spread::DOUBLE / (close - spread)::DOUBLE END AS pct, total_balance
FROM l JOIN q USING (date, stock_id) JOIN nm USING (stock_id)
"""
