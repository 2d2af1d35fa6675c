"""Panel algebra on long (date, stock_id, value) tables.

A wide panel (dates x stocks) is kept long. Point-in-time lookups ("the
latest row at or before each date") are resolved without range joins: each
source row gets a validity interval [its date, the next row's date) from a
per-key ``lead``, the interval is mapped to positions on the target date axis
through a small day index, and the positions are exploded and equi-joined
back to the axis. The work is proportional to the output panel, and every
join against the axis or the day index is a broadcast of a table with at most
one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def number_axis(dates: DataFrame, name: str = "axis_no") -> DataFrame:
    """(date, axis_no): distinct non-NULL dates numbered 1, 2, ... in order.

    A date axis has one row per calendar day at most, so the global ordered
    window runs over a few thousand rows whatever the fact table's size.
    """
    d = dates.select("date").where(F.col("date").isNotNull()).distinct()
    # Cached: an axis is small and is probed (bounds, size) and joined
    # several times by one job.
    return d.withColumn(name, F.row_number().over(Window.orderBy("date")).cast("int")).cache()


def day_index(axis: DataFrame, starts: DataFrame, name: str = "axis_no") -> DataFrame:
    """(day, before, total): for every calendar day from the earliest of
    ``starts`` and the axis through the later of the last start and the day
    after the last axis date, the number of axis dates strictly before it;
    ``total`` is the axis size.

    The bounds come from one aggregate and the days from ``sequence``, so the
    index is built without any driver round trip; it has one row per calendar
    day and is meant to be broadcast.
    """
    col = starts.columns[0]
    points = starts.select(F.col(col).alias("d")).unionByName(axis.select(F.col("date").alias("d"))).unionByName(
        axis.select(F.date_add("date", 1).alias("d"))
    )
    bounds = points.where(F.col("d").isNotNull()).agg(F.min("d").alias("d0"), F.max("d").alias("d1"))
    days = bounds.select(
        F.explode(
            F.when(F.col("d0") <= F.col("d1"), F.sequence("d0", "d1")).otherwise(F.array().cast("array<date>"))
        ).alias("day")
    )
    marks = days.join(F.broadcast(axis.select(F.col("date").alias("day"), F.lit(1).alias("_on"))), "day", "left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    out = marks.select(
        "day",
        F.coalesce(F.sum("_on").over(w), F.lit(0)).cast("int").alias("before"),
        F.coalesce(F.sum("_on").over(Window.partitionBy()), F.lit(0)).cast("int").alias("total"),
    )
    return out.cache()


def expand_intervals(
    intervals: DataFrame,
    axis: DataFrame,
    start: str = "valid_from",
    end: str = "valid_to",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rows of ``intervals`` repeated for every axis date in [start, end).

    ``end`` NULL means open-ended (through the last axis date). Returns the
    ``keep`` columns plus ``date`` and ``axis_no``. Bounds are turned into
    axis positions by equi-joins on the broadcast day index, so no range join
    or Cartesian product is planned.
    """
    idx = F.broadcast(day_index(axis, intervals.select(start).where(F.col(start).isNotNull())))
    lo = idx.select(F.col("day").alias("_s"), (F.col("before") + 1).alias("_lo"), F.col("total").alias("_total"))
    hi = idx.select(F.col("day").alias("_e"), F.col("before").alias("_hi"))
    iv = intervals.where(F.col(start).isNotNull()).select(
        *keep, F.col(start).alias("_s"), F.col(end).alias("_e")
    )
    iv = iv.join(lo, "_s").join(hi, "_e", "left")
    # Open ends, and ends past the index, run to the last axis date.
    iv = iv.select(*keep, "_lo", F.coalesce("_hi", "_total").alias("_hi")).where(F.col("_lo") <= F.col("_hi"))
    pos = iv.select(*keep, F.explode(F.sequence("_lo", "_hi")).alias("axis_no"))
    return pos.join(F.broadcast(axis), "axis_no")


def validity(df: DataFrame, keys: Sequence[str], order: str = "date") -> DataFrame:
    """Add ``valid_from`` (= ``order``) and ``valid_to`` (the next row's
    ``order`` for the same keys, NULL for the last row)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("valid_from", F.col(order)).withColumn("valid_to", F.lead(order).over(w))


def asof_panel(
    rows: DataFrame, axis: DataFrame, keys: Sequence[str], values: Sequence[str], order: str = "date"
) -> DataFrame:
    """Each axis date gets, per key, the latest row with ``order`` <= date.

    ``rows`` must have one row per (keys, order). The row's values are taken as
    they are (a NULL stays NULL; older rows do not fill it). Keys appear from
    their first row onwards.
    """
    v = validity(rows.select(*keys, order, *values), keys, order)
    out = expand_intervals(v, axis, keep=(*keys, *values, "valid_from"))
    return out.withColumnRenamed("valid_from", "source_date")


def first_on_or_after(dates: DataFrame, col: str, calendar: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the first calendar date on or after ``col`` (NULL if the
    calendar ends before it). ``calendar`` has a ``date`` column; it is
    numbered and broadcast, and the lookup is an equi-join on the day index."""
    axis = number_axis(calendar)
    idx = F.broadcast(day_index(axis, dates.select(col).where(F.col(col).isNotNull())))
    pos = dates.join(idx.select(F.col("day").alias(col), (F.col("before") + 1).alias("_pos")), col, "left")
    hit = F.broadcast(axis.select(F.col("axis_no").alias("_pos"), F.col("date").alias(out)))
    return pos.join(hit, "_pos", "left").drop("_pos")


def decile_bin(value: Column, edges: Column) -> Column:
    """Number of the inner edges (all but the first and last) strictly below
    ``value``: a right-closed quantile bin, 0 to 9."""
    inner = F.slice(edges, 2, F.size(edges) - 2)
    return F.size(F.filter(inner, lambda e: e < value))


def broadcast_series(panel: DataFrame, series: DataFrame, on: str = "date") -> DataFrame:
    """Apply one value per date to every stock (no forward fill)."""
    return panel.join(series, on, "left")
