"""Small building blocks shared by the operators: date axes,
de-duplication and ordered picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def date_axis(df: DataFrame, date_col: str = "date", name: str = "axis_no") -> DataFrame:
    """Distinct dates of ``df`` numbered 1, 2, ... in date order.

    A date axis holds one row per calendar day at most (a few thousand over
    decades), so the single ordered window over it is small whatever the fact
    table's size; the distinct is partially aggregated before its shuffle.
    """
    dates = df.select(F.col(date_col).alias("date")).where(F.col("date").isNotNull()).distinct()
    return dates.withColumn(name, F.row_number().over(Window.orderBy("date")))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Collapse exact repeats (e.g. a reloaded day) to one row."""
    return df.distinct()


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under an explicit, total order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str | None = None
) -> DataFrame:
    """Rows ranked 1..n per key under ``order`` (Spark plans this as a
    window group limit, so each partition keeps only n rows per key)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    if rank_col:
        return out.withColumnRenamed("_rn", rank_col)
    return out.drop("_rn")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when either is NULL or den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))
