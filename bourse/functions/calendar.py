"""Trading calendars and period generators.

Calendars are small tables generated with ``sequence`` + ``explode``; they hold at
most one row per calendar day and are broadcast into fact-table joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Revenue of month M is announced on this day of month M + 1.
ANNOUNCE_DAY = 10
# Announcement dates that moved away from the 10th: (year, month) -> date.
ANNOUNCE_OVERRIDES = {(2020, 1): "2020-02-15", (2022, 1): "2022-02-14"}


def _lit_date(d: str | dt.date) -> Column:
    return F.lit(d if isinstance(d, str) else d.isoformat()).cast("date")


def day_range(spark: SparkSession, start: str | dt.date | Column, end: str | dt.date | Column) -> DataFrame:
    """One row per calendar day in [start, end]; empty if start > end."""
    s = start if isinstance(start, Column) else _lit_date(start)
    e = end if isinstance(end, Column) else _lit_date(end)
    seq = F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(seq).alias("date"))


def is_weekday(d: Column | str = "date") -> Column:
    c = F.col(d) if isinstance(d, str) else d
    return F.weekday(c) < 5


def sessions(closed: DataFrame, days: DataFrame) -> DataFrame:
    """Weekdays of ``days`` not in ``closed`` (whatever the holiday name)."""
    shut = closed.select("date").where(F.col("date").isNotNull()).distinct()
    return days.where(is_weekday("date")).join(F.broadcast(shut), "date", "left_anti")


def trading_calendar(
    spark: SparkSession, closed: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """(date, session_no): sessions in [start, end] numbered from 1."""
    cal = sessions(closed, day_range(spark, start, end))
    return cal.withColumn("session_no", F.row_number().over(Window.orderBy("date")).cast("int"))


def day_index(days: DataFrame, cal: DataFrame) -> DataFrame:
    """(date, sessions_upto, is_session) for every calendar day of ``days``:
    the number of sessions on or before the day."""
    marked = days.join(F.broadcast(cal.select("date", F.lit(True).alias("is_session"))), "date", "left")
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return marked.select(
        "date",
        F.sum(F.when(F.col("is_session"), 1).otherwise(0)).over(w).alias("sessions_upto"),
        F.coalesce(F.col("is_session"), F.lit(False)).alias("is_session"),
    )


def announcement_date(year: Column, month: Column) -> Column:
    """The revenue announcement day of (year, month): the 10th of the next month,
    or an override."""
    first_next = F.add_months(F.make_date(year.cast("int"), month.cast("int"), F.lit(1)), 1)
    base = F.date_add(first_next, ANNOUNCE_DAY - 1)
    expr = base
    for (y, m), d in ANNOUNCE_OVERRIDES.items():
        expr = F.when((year == y) & (month == m), _lit_date(d)).otherwise(expr)
    return expr


