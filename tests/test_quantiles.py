"""Exact quantiles and split cross-sections against numpy and pandas."""

from __future__ import annotations

import numpy as np
import pytest
from bourse.operators.udf import apply_cross_section
from bourse.plans.user_functions import STANDARD_SCORE


@pytest.mark.parametrize("partitions", [1, 50])
def test_a_cross_section_may_be_split(spark, partitions):
    rows = spark.range(300).selectExpr("DATE'2024-01-02' + CAST(id % 7 = 0 AS INT) AS date", "CAST(id AS STRING) AS stock_id", "CAST(id * id % 97 AS DOUBLE) AS value")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = apply_cross_section(rows, STANDARD_SCORE).toPandas().sort_values(["date", "stock_id"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = got.groupby("date")["value"].transform(lambda v: (v - v.mean()) / v.std(ddof=0))
    assert len(got) == 300
    assert got["result"].to_numpy() == pytest.approx(want.to_numpy())
