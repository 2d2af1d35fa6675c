"""Price-row operators: de-duplication, returns, candles, extents and gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.calendar import day_index
from bourse.functions.calendar import sessions as cal_sessions
from bourse.operators.common import first_by_order, safe_ratio


def daily_return(spread: Column | str = "spread", close: Column | str = "close") -> Column:
    """spread / (close - spread): the change over the reference price."""
    s = F.col(spread) if isinstance(spread, str) else spread
    c = F.col(close) if isinstance(close, str) else close
    return safe_ratio(s, c - s)


def candle(open_: Column | str = "open", close: Column | str = "close") -> Column:
    """'up', 'down' or 'flat' by close against open; NULL if either is NULL."""
    o = F.col(open_) if isinstance(open_, str) else open_
    c = F.col(close) if isinstance(close, str) else close
    return F.when(c > o, "up").when(c < o, "down").when(c == o, "flat")


def rising(spread: Column | str = "spread") -> Column:
    """True when the signed change is >= 0 (zero counts as rising)."""
    s = F.col(spread) if isinstance(spread, str) else spread
    return s >= 0


def dedupe_quotes(prices: DataFrame) -> DataFrame:
    """One row per (date, stock_id): the largest by (turnover, volume, value,
    close, open, high, low, spread) with NULLs smallest."""
    order = [
        F.col(c).desc_nulls_last()
        for c in ("turnover", "volume", "value", "close", "open", "high", "low", "spread")
    ]
    return first_by_order(prices.where(F.col("stock_id").isNotNull()), ["date", "stock_id"], order)


def stock_extent(prices: DataFrame) -> DataFrame:
    """Per stock: first/last date, close and volume range, distinct sessions."""
    return (
        prices.where(F.col("stock_id").isNotNull())
        .groupBy("stock_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.min("volume").alias("min_volume"),
            F.max("volume").alias("max_volume"),
            F.count_distinct("date").alias("sessions"),
        )
    )


def missing_sessions(prices: DataFrame, closed: DataFrame) -> DataFrame:
    """(stock_id, date) for sessions strictly inside a stock's quoted span
    without a price row (a no-trade row with NULL prices counts as present).

    Each span becomes a range of session numbers through a dense day index; the
    range is exploded and joined back to the calendar on the session number, an
    equi-join on a broadcast dimension, so the work is proportional to the
    spans' sessions rather than stocks x calendar.
    """
    quoted = prices.where(F.col("stock_id").isNotNull()).select("stock_id", "date").distinct()
    spans = quoted.groupBy("stock_id").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    days = spans.agg(F.min("d0").alias("a"), F.max("d1").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("date")
    )
    cal = cal_sessions(closed, days)
    cal = cal.withColumn("session_no", F.row_number().over(Window.orderBy("date")))
    idx = F.broadcast(day_index(days, cal))
    lo = idx.select(F.col("date").alias("d0"), (F.col("sessions_upto") + 1).alias("lo"))
    hi = idx.select(
        F.col("date").alias("d1"),
        (F.col("sessions_upto") - F.col("is_session").cast("int")).alias("hi"),
    )
    nums = (
        spans.join(lo, "d0")
        .join(hi, "d1")
        .where(F.col("lo") <= F.col("hi"))
        .select("stock_id", F.explode(F.sequence("lo", "hi")).alias("session_no"))
    )
    inside = nums.join(F.broadcast(cal), "session_no").select("stock_id", "date")
    return inside.join(quoted, ["stock_id", "date"], "left_anti")


