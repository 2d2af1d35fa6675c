"""Price-table reports: returns, extents, gaps, rankings, snapshots and the
trading calendar."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.calendar import trading_calendar as make_calendar
from bourse.operators.common import safe_ratio, top_n_per_group
from bourse.operators.prices import candle, daily_return, dedupe_quotes, missing_sessions, rising, stock_extent
from bourse.sources.tables import LIST_TYPE_LISTED, LIST_TYPE_OTC, PRICE_COLUMNS, read_table


def _prices(spark: SparkSession, root: str, columns: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    return read_table(spark, root, "daily_stock_price", columns)


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct price row: return from the signed change, candle, sign."""
    p = _prices(spark, root, ("date", "stock_id", "open", "close", "spread")).distinct()
    return p.select(
        "date",
        "stock_id",
        daily_return().alias("daily_return"),
        candle().alias("candle"),
        rising().alias("rising"),
    )


def excess_return_vs_market(spark: SparkSession, root: str) -> DataFrame:
    """Stock return minus its own market's index return on the same date.

    The market table has one row per date and the security master one row per
    stock; both are dimensions.
    """
    p = _prices(spark, root, ("date", "stock_id", "close", "spread")).distinct()
    info = read_table(spark, root, "stock_info", ("stock_id", "list_type")).distinct()
    # A date stored more than once counts once: the row with the
    # largest values, so one with figures comes before one without.
    totals = read_table(spark, root, "daily_total_trade").select("date", "taiex_index", "taiex_spread", "tpex_index", "tpex_spread")
    mkt = totals.groupBy("date").agg(F.max(F.struct(*totals.columns[1:])).alias("m")).select("date", "m.*").select(
        "date",
        safe_ratio(F.col("taiex_spread"), F.col("taiex_index") - F.col("taiex_spread")).alias("taiex_ret"),
        safe_ratio(F.col("tpex_spread"), F.col("tpex_index") - F.col("tpex_spread")).alias("tpex_ret"),
    )
    joined = p.join(info, "stock_id").join(mkt, "date", "left")
    market_return = (
        F.when(F.col("list_type") == LIST_TYPE_LISTED, F.col("taiex_ret"))
        .when(F.col("list_type") == LIST_TYPE_OTC, F.col("tpex_ret"))
    )
    out = joined.select("date", "stock_id", daily_return().alias("stock_return"), market_return.alias("market_return"))
    return out.withColumn("excess", F.col("stock_return") - F.col("market_return"))


def stock_extent_report(spark: SparkSession, root: str) -> DataFrame:
    """Per stock: first and last quoted date, close and volume range, sessions."""
    return stock_extent(_prices(spark, root, ("date", "stock_id", "close", "volume")))


def missing_quote_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions strictly inside each stock's quoted span without a price row."""
    return missing_sessions(_prices(spark, root, ("date", "stock_id")), read_table(spark, root, "closed_date"))


def daily_most_active(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per date, the k stocks with the largest traded value."""
    p = _prices(spark, root, ("date", "stock_id", "value")).distinct().where(
        F.col("value").isNotNull() & F.col("stock_id").isNotNull()
    )
    ranked = top_n_per_group(p, ["date"], [F.col("value").desc(), F.col("stock_id")], k, "rank")
    return ranked.select("date", F.col("rank").cast("int"), "stock_id", "value")


def price_history(
    spark: SparkSession,
    root: str,
    start: str | dt.date = "2000-01-01",
    end: str | dt.date = "2024-12-31",
    ids: Sequence[str] | None = None,
) -> DataFrame:
    """Stored price rows in [start, end] (optionally for some ids), repeats kept.

    The range and id predicates reach the Parquet scan as pushed filters.
    """
    p = _prices(spark, root).where(F.col("date").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))
    if ids is not None:
        p = p.where(F.col("stock_id").isin(list(ids)))
    return p


def quote_snapshot(
    spark: SparkSession, root: str, date: str | dt.date = "2024-11-29", ids: Sequence[str] | None = None
) -> DataFrame:
    """One date's OHLC, volume, value and change for the listed ids."""
    p = _prices(spark, root).where(F.col("date") == F.lit(str(date)).cast("date"))
    if ids is not None:
        p = p.where(F.col("stock_id").isin(list(ids)))
    return p.select("date", "stock_id", "open", "high", "low", "close", "volume", "value", "spread").distinct()


def dedupe_quotes_job(spark: SparkSession, root: str) -> DataFrame:
    """One price row per (date, stock_id), preferring the most complete row."""
    return dedupe_quotes(_prices(spark, root)).select(*PRICE_COLUMNS)


def trading_calendar(
    spark: SparkSession, root: str, start: str | dt.date = "2019-01-02", end: str | dt.date = "2024-12-31"
) -> DataFrame:
    """Sessions in [start, end] with their running session number."""
    return make_calendar(spark, read_table(spark, root, "closed_date", ("date",)), start, end)


DAILY_RETURNS_SQL = """
SELECT date, stock_id,
       CASE WHEN close - spread <> 0 THEN spread::DOUBLE / (close - spread)::DOUBLE END AS daily_return,
       CASE WHEN close > open THEN 'up' WHEN close < open THEN 'down'
            WHEN close = open THEN 'flat' END AS candle,
       spread >= 0 AS rising
FROM (SELECT DISTINCT date, stock_id, open, close, spread FROM daily_stock_price)
"""

EXCESS_RETURN_VS_MARKET_SQL = """
WITH p AS (SELECT DISTINCT date, stock_id, close, spread FROM daily_stock_price),
m AS (
  SELECT date,
    CASE WHEN taiex_index - taiex_spread <> 0
         THEN taiex_spread::DOUBLE / (taiex_index - taiex_spread)::DOUBLE END AS taiex_ret,
    CASE WHEN tpex_index - tpex_spread <> 0
         THEN tpex_spread::DOUBLE / (tpex_index - tpex_spread)::DOUBLE END AS tpex_ret
  FROM (SELECT * FROM daily_total_trade QUALIFY row_number() OVER (
    PARTITION BY date ORDER BY taiex_index DESC NULLS LAST, taiex_spread DESC NULLS LAST,
      tpex_index DESC NULLS LAST, tpex_spread DESC NULLS LAST) = 1)),
j AS (
  SELECT p.date, p.stock_id,
    CASE WHEN p.close - p.spread <> 0 THEN p.spread::DOUBLE / (p.close - p.spread)::DOUBLE END AS stock_return,
    CASE WHEN i.list_type = '上市' THEN m.taiex_ret WHEN i.list_type = '上櫃' THEN m.tpex_ret END AS market_return
  FROM p JOIN (SELECT DISTINCT stock_id, list_type FROM stock_info) i USING (stock_id)
  LEFT JOIN m USING (date))
SELECT *, stock_return - market_return AS excess FROM j
"""

STOCK_EXTENT_SQL = """
SELECT stock_id, min(date) AS first_date, max(date) AS last_date, min(close) AS min_close,
       max(close) AS max_close, min(volume) AS min_volume, max(volume) AS max_volume,
       count(DISTINCT date) AS sessions
FROM daily_stock_price WHERE stock_id IS NOT NULL GROUP BY stock_id
"""

MISSING_QUOTE_SESSIONS_SQL = """
WITH spans AS (SELECT stock_id, min(date) AS d0, max(date) AS d1 FROM daily_stock_price
               WHERE stock_id IS NOT NULL GROUP BY stock_id),
days AS (SELECT unnest(generate_series((SELECT min(d0) FROM spans), (SELECT max(d1) FROM spans),
                                       INTERVAL 1 DAY))::DATE AS date),
sess AS (SELECT date FROM days WHERE isodow(date) <= 5
         AND date NOT IN (SELECT date FROM closed_date WHERE date IS NOT NULL))
SELECT s.stock_id, c.date FROM spans s JOIN sess c ON c.date > s.d0 AND c.date < s.d1
WHERE NOT EXISTS (SELECT 1 FROM daily_stock_price p WHERE p.stock_id = s.stock_id AND p.date = c.date)
"""

DAILY_MOST_ACTIVE_SQL = """
SELECT date, rank::INTEGER AS rank, stock_id, value FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY value DESC, stock_id) AS rank
  FROM (SELECT DISTINCT date, stock_id, value FROM daily_stock_price
        WHERE value IS NOT NULL AND stock_id IS NOT NULL))
WHERE rank <= 20
"""

PRICE_HISTORY_SQL = """
SELECT * FROM daily_stock_price WHERE date BETWEEN DATE '2000-01-01' AND DATE '2024-12-31'
"""

QUOTE_SNAPSHOT_SQL = """
SELECT DISTINCT date, stock_id, open, high, low, close, volume, value, spread
FROM daily_stock_price WHERE date = DATE '2024-11-29'
"""

DEDUPE_QUOTES_SQL = """
SELECT date, stock_id, volume, value, open, high, low, close, spread, turnover FROM (
  SELECT *, row_number() OVER (PARTITION BY date, stock_id ORDER BY
    turnover DESC NULLS LAST, volume DESC NULLS LAST, value DESC NULLS LAST, close DESC NULLS LAST,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, spread DESC NULLS LAST) AS rn
  FROM daily_stock_price WHERE stock_id IS NOT NULL)
WHERE rn = 1
"""

TRADING_CALENDAR_SQL = """
SELECT date, row_number() OVER (ORDER BY date)::INTEGER AS session_no FROM (
  SELECT unnest(generate_series(DATE '2019-01-02', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS date)
WHERE isodow(date) <= 5 AND date NOT IN (SELECT date FROM closed_date WHERE date IS NOT NULL)
"""
