"""Running a lake from day to day: the nightly update and the repair of stored
quotes."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.plans import ingest
from bourse.plans.feeds import LISTED_QUOTE_CELLS_SQL, OTC_QUOTE_CELLS_SQL, quote_bodies_sql
from bourse.session import run_dir
from bourse.sinks.tables import Lake, append_rows, read_current, staged, swap_partitions, write_versioned
from bourse.sources.tables import PRICE_COLUMNS, PRICE_SCHEMA, WATERMARK_SCHEMA, payloads

LOADS = {
    "daily_stock_price": ingest.ingest_prices,
    "daily_institution_trade": ingest.ingest_flows,
    "daily_total_trade": ingest.ingest_market_totals,
    "daily_institution_total_trade": ingest.ingest_flow_summary,
    "daily_total_return_index": ingest.ingest_indices,
}


def daily_update(spark: SparkSession, root: str, target: str | None = None, run_date: str | dt.date = "2024-12-31") -> DataFrame:
    """Load every daily table that is behind ``run_date`` from its landed
    payloads; returns one row per such table.

    Each load commits on its own. One that fails is written to the
    ``load_failures`` table with its reason, shows no loaded rows and stays
    due, while the others still load. A second run loads nothing twice.
    """
    target, day = target or run_dir(spark, "lake"), dt.date.fromisoformat(str(run_date))
    due = ingest.stale_tables(spark, root, day, target).where(F.col("table_name").isin(list(LOADS)))
    report = []
    for table, watermark in sorted(tuple(r) for r in due.collect()):
        try:
            loaded = LOADS[table](spark, root, target, to_date=day)
            counts = loaded.agg(F.count_distinct("date"), F.count("*"), F.min("date"), F.max("date")).first()
        except Exception as error:
            logging.getLogger(__name__).exception("load of %s failed", table)
            append_rows(spark.createDataFrame([(table, day, str(error)[:2000])], "table_name string, run_date date, reason string"), target, "load_failures")
            counts = (0, 0, None, None)
        report.append((table, watermark, *counts))
    return spark.createDataFrame(report, "table_name string, watermark date, dates_loaded bigint, rows_loaded bigint, first_date date, last_date date")


def repair_price_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge late and corrected quotes into daily_stock_price and leave one
    row for each date and stock; returns the changes.

    Only sessions up to the load log's date are touched, and of these only the
    partitions with a change are written; all become visible in one step.
    The changes are appended to ``daily_stock_price_changes`` before it, so
    none goes unlogged; a run stopped in between logs them again. Rows
    without a stock stay. If ``target`` is another folder than the lake and
    has no price table yet, it gets a whole one.
    """
    lake = Lake(spark, root, target or run_dir(spark, "lake"))
    own = read_current(spark, lake.target, "daily_stock_price", PRICE_SCHEMA)
    stored = own if own is not None else Lake(spark, root).read("daily_stock_price", PRICE_SCHEMA)
    raw = payloads(spark, root, "quotes").where(F.col("as_of") <= F.lit(lake.watermark("daily_stock_price")))
    _, landed = ingest.complete_quotes(lake, ingest.feed_bodies(raw, "quotes", None))

    # Equal rows are counted first, so a key with very many copies is one row
    # for each that differs. The landed row wins, then the fullest stored one.
    both = stored.withColumns({"landed": F.lit(0), "n": F.lit(1)}).unionByName(landed.withColumns({"landed": F.lit(1), "n": F.lit(0)}))
    rows = both.where("stock_id IS NOT NULL").groupBy(*PRICE_COLUMNS).agg(F.max("landed").alias("landed"), F.sum("n").alias("n"))
    rank = F.struct("landed", "turnover", "volume", "value", "close", "open", "high", "low", "spread")
    merged = rows.groupBy("date", "stock_id").agg(F.max(rank).alias("new"), F.max_by("n", rank).alias("same"), F.sum("n").alias("n"))
    action = F.when(F.col("n") == 0, "insert").when(F.col("same") > 0, "delete").otherwise("update")
    changes = staged(
        merged.where("n != 1 OR same != 1").select(
            "date",
            "stock_id",
            action.alias("action"),
            F.when(F.col("same") > 0, F.col("n") - 1).otherwise(F.col("n")).alias("removed"),
            *[F.col(f"new.{c}").alias(c) for c in PRICE_COLUMNS[2:]],
        ),
        "price-changes",
    )
    touched = changes.select("date").distinct()  # at most one row for each calendar day
    if touched.isEmpty() and (own is not None or lake.target == lake.root):
        return changes
    append_rows(changes.withColumn("repaired_at", F.current_timestamp()), lake.target, "daily_stock_price_changes")
    new = changes.select(*PRICE_COLUMNS)
    keys = changes.select("date", "stock_id")
    if own is None and lake.target != lake.root:
        write_versioned(stored.join(keys, ["date", "stock_id"], "left_anti").select(*PRICE_COLUMNS).union(new), lake.target, "daily_stock_price")
    else:
        rest = stored.join(F.broadcast(touched), "date", "left_semi").join(keys, ["date", "stock_id"], "left_anti")
        swap_partitions(rest.select(*PRICE_COLUMNS).union(new), lake.target, "daily_stock_price", "date")
    return changes


REPAIR_PRICE_HISTORY_SQL = f"""
WITH b AS ({quote_bodies_sql("as_of <= (SELECT max(latest_date) FROM latest_updated_date WHERE table_name = 'daily_stock_price')")}),
best AS (SELECT * FROM b WHERE ok QUALIFY row_number() OVER (PARTITION BY market, as_of, url ORDER BY fetched_at DESC) = 1),
seen AS (SELECT DISTINCT market, as_of, url FROM b),
mk AS (SELECT s.market, s.as_of, bool_and(bs.url IS NOT NULL) AS allv, sum(len(bs.rows)) AS n
       FROM seen s LEFT JOIN best bs USING (market, as_of, url) GROUP BY s.market, s.as_of),
ready AS (SELECT as_of FROM mk WHERE allv AND n > 0 GROUP BY as_of HAVING count(*) = 2),
r AS (SELECT market, as_of, unnest(rows) AS c FROM best WHERE as_of IN (SELECT as_of FROM ready)),
l AS (SELECT {LISTED_QUOTE_CELLS_SQL} FROM r WHERE market = 'listed'
      UNION SELECT {OTC_QUOTE_CELLS_SQL} FROM r WHERE market = 'otc'),
every AS (SELECT {", ".join(PRICE_COLUMNS)}, 1 AS landed FROM l WHERE stock_id IN (SELECT trim(stock_id) FROM stock_info)
          UNION ALL SELECT {", ".join(PRICE_COLUMNS)}, 0 FROM daily_stock_price WHERE stock_id IS NOT NULL),
new AS (SELECT * FROM every QUALIFY row_number() OVER (PARTITION BY date, stock_id ORDER BY landed DESC,
  {", ".join(f"{c} DESC NULLS LAST" for c in ("turnover", "volume", "value", "close", "open", "high", "low", "spread"))}) = 1),
n AS (
  SELECT new.*, (SELECT count(*) FROM daily_stock_price s WHERE s.date = new.date AND s.stock_id = new.stock_id) AS stored,
    (SELECT count(*) FROM daily_stock_price s WHERE s.date = new.date AND s.stock_id = new.stock_id
     AND {" AND ".join(f"s.{c} IS NOT DISTINCT FROM new.{c}" for c in PRICE_COLUMNS[2:])}) AS same
  FROM new)
SELECT date, stock_id, CASE WHEN stored = 0 THEN 'insert' WHEN same > 0 THEN 'delete' ELSE 'update' END AS action,
  CASE WHEN same > 0 THEN stored - 1 ELSE stored END AS removed, {", ".join(PRICE_COLUMNS[2:])}
FROM n WHERE stored <> 1 OR same <> 1
"""
