"""The signal jobs against pandas restatements of their rules, and the
approximate jobs against exact counts and ranks."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from bourse.plans import screens


def test_approx_counts_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = screens.approx_active_stock_counts(spark, root)
    flows = spark.read.parquet(os.path.join(root, "daily_institution_trade.parquet"))
    info = spark.read.parquet(os.path.join(root, "stock_info.parquet")).select("stock_id", "industry_name")
    exact = (
        flows.where(F.col("stock_id").isNotNull())
        .join(info, "stock_id", "left")
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "industry_name")
        .agg(F.count_distinct("stock_id").alias("exact"))
    )
    keys = ["year", "month", "industry_name"]
    j = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys], "full").collect()
    assert all(r["exact"] is not None and r["active_stocks"] is not None for r in j)
    for r in j:
        if r["exact"] <= 20:
            assert r["active_stocks"] == r["exact"]
        else:
            assert abs(r["active_stocks"] - r["exact"]) <= 0.05 * r["exact"]
