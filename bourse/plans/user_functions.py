"""Jobs running user-supplied functions over the stored panels."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators.udf import CrossSection, apply_cross_section, apply_indicator
from bourse.plans.signals import fundamentals_panel, price_axis
from bourse.sources.tables import read_table


def rolling_zscore(series: pd.Series, n: int = 20) -> pd.Series:
    """Example indicator: distance of a value from its n-row mean, in
    n-row standard deviations (NaN until n values exist)."""
    mean = series.rolling(n, min_periods=n).mean()
    std = series.rolling(n, min_periods=n).std(ddof=0)
    return (series - mean) / std.where(std > 0)


def _merge_moments(a: Sequence[float], b: Sequence[float]) -> Sequence[float]:
    n = a[0] + b[0]
    gap = b[1] - a[1]
    return n, a[1] + gap * b[0] / n, a[2] + b[2] + gap * gap * a[0] * b[0] / n


#: Example cross-section: distance from the date's mean, in standard
#: deviations (NaN if all values are equal). The summary is the number of
#: values, their mean and the sum of squared distances from it.
STANDARD_SCORE = CrossSection(
    add=lambda v: (len(v), v.mean(), ((v - v.mean()) ** 2).sum()),
    merge=_merge_moments,
    finish=lambda v, s: (v - s[1]) / ((s[2] / s[0]) ** 0.5 or float("nan")),
)


def apply_user_indicator(
    spark: SparkSession, root: str, func: Callable[[pd.Series], pd.Series] = rolling_zscore, column: str = "close"
) -> DataFrame:
    """Run ``func`` over every stock's date-ordered ``column`` values."""
    p = read_table(spark, root, "daily_stock_price", ("date", "stock_id", column)).distinct()
    p = p.where(F.col("stock_id").isNotNull() & F.col(column).isNotNull()).withColumnRenamed(column, "value")
    return apply_indicator(p, func).select("date", "stock_id", "value", "indicator")


def apply_cross_section_function(
    spark: SparkSession, root: str, func: CrossSection = STANDARD_SCORE, factor: str = "pb"
) -> DataFrame:
    """Run ``func`` across all stocks of each session on the point-in-time
    fundamentals ``factor`` (the latest figure available that day)."""
    panel = fundamentals_panel(spark, root, price_axis(spark, root))
    p = panel.where(F.col(factor).isNotNull()).select("date", "stock_id", F.col(factor).alias("value"))
    return apply_cross_section(p, func).select("date", "stock_id", "value", "result")
