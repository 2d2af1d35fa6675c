"""Institutional flow operators: net three-institution flow, taxonomy group sums,
rising-streak tests and group leaders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


INDUSTRY = ("industry_name",)
SUBINDUSTRY = ("industry_name", "subindustry_name")


def net_flow(flows: DataFrame) -> DataFrame:
    """(date, stock_id, net): foreigner + dealer + investment trust balance.

    NULL when any of the three is NULL. Exact repeats of a stored row count once.
    """
    net = F.col("foreigner_balance") + F.col("dealer_balance") + F.col("investment_trust_balance")
    return flows.select("date", "stock_id", net.alias("net")).distinct()


def memberships(category: DataFrame, source: str) -> DataFrame:
    """Distinct taxonomy rows of one source; a stock may sit in many groups."""
    return category.where(F.col("source") == source).distinct()


def group_flow(nets: DataFrame, members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(date, *group_cols, flow, members): sum of non-NULL net per group and date.

    Each membership row counts once, so a stock in k sub-industries of one
    industry counts k times at industry level. Groups without any member net on
    a date get no row. The membership side is a dimension and is broadcast when
    its size is proven small; the aggregate combines map-side before shuffling.
    """
    m = members.select(*group_cols, "stock_id")
    joined = nets.where(F.col("net").isNotNull()).join(m, "stock_id")
    return joined.groupBy("date", *group_cols).agg(
        F.sum("net").alias("flow"), F.count(F.lit(1)).alias("members")
    )


def rising_streak(
    series: DataFrame, axis: DataFrame, keys: Sequence[str], value: str, n: int = 3
) -> DataFrame:
    """Flag rows whose value rose strictly ``n`` axis steps running.

    ``series`` has one row per (date, *keys) where the value exists. A row fires
    when the n previous axis dates all have a value and the n+1 values strictly
    increase; a gap in the axis breaks the run. Adds ``fires`` (boolean).
    """
    w = Window.partitionBy(*keys).orderBy("axis_no")
    s = series.join(F.broadcast(axis), "date")
    conds = [F.col("axis_no") - F.lag("axis_no", n).over(w) == n]
    prev = F.col(value)
    for k in range(1, n + 1):
        lagged = F.lag(value, k).over(w)
        conds.append(prev > lagged)
        prev = lagged
    fires = conds[0]
    for c in conds[1:]:
        fires = fires & c
    return s.withColumn("fires", F.coalesce(fires, F.lit(False)))


def group_leaders(
    firing: DataFrame, nets: DataFrame, members: DataFrame, group_cols: Sequence[str], k: int = 1
) -> DataFrame:
    """Top-k members by net on each firing (date, group); ties to the smaller id."""
    m = members.select(*group_cols, "stock_id").distinct()
    cands = firing.select("date", *group_cols).join(m, list(group_cols)).join(
        nets.where(F.col("net").isNotNull()), ["date", "stock_id"]
    )
    w = Window.partitionBy("date", *group_cols).orderBy(F.col("net").desc(), F.col("stock_id"))
    return cands.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


