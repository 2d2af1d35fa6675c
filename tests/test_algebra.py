"""Panel algebra on small made-up panels with gaps and missing cells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bourse.operators import algebra

D = dt.date


def panel(spark, rows, type_="double"):
    return spark.createDataFrame(rows, f"date date, stock_id string, value {type_}")


def as_dict(df):
    return {(r["date"], r["stock_id"]): r["value"] for r in df.collect()}


def test_align_takes_latest_axis_cell_without_filling(spark):
    # Made-up panels: a has dates 1, 3; b has dates 2, 3; stock Z only in a.
    a = panel(spark, [(D(2024, 1, 1), "X", 1.0), (D(2024, 1, 3), "X", None), (D(2024, 1, 1), "Z", 5.0)])
    b = panel(spark, [(D(2024, 1, 2), "X", 10.0), (D(2024, 1, 3), "X", 30.0)])
    out = {(r["date"], r["stock_id"]): (r["a"], r["b"]) for r in algebra.align(a, b).collect()}
    assert out == {(D(2024, 1, 2), "X"): (1.0, 10.0), (D(2024, 1, 3), "X"): (None, 30.0)}


def test_compare_defaults_and_arithmetic(spark):
    a = panel(spark, [(D(2024, 1, 1), "X", 1.0), (D(2024, 1, 1), "Y", None)])
    b = panel(spark, [(D(2024, 1, 1), "X", 2.0), (D(2024, 1, 1), "Y", 2.0)])
    assert as_dict(algebra.compare(a, "<", b)) == {(D(2024, 1, 1), "X"): True, (D(2024, 1, 1), "Y"): False}
    assert as_dict(algebra.compare(a, "!=", b))[(D(2024, 1, 1), "Y")] is True
    assert as_dict(algebra.arithmetic(a, "/", 0))[(D(2024, 1, 1), "X")] is None
    flags = panel(spark, [(D(2024, 1, 1), "X", True)], "boolean")
    assert as_dict(algebra.arithmetic(flags, "*", 3))[(D(2024, 1, 1), "X")] == 3


def test_windows_count_axis_rows_and_break_on_gaps(spark):
    # Made-up series: X rises every day but has no row on day 3 of the axis.
    days = [D(2024, 1, d) for d in range(1, 7)]
    rows = [(d, "X", float(i)) for i, d in enumerate(days) if i != 2] + [(d, "Y", float(i)) for i, d in enumerate(days)]
    p = panel(spark, rows)
    streak = as_dict(algebra.rising_streak(p, 3))
    assert streak[(days[5], "Y")] is True and streak[(days[4], "X")] is False and streak[(days[5], "X")] is False
    ma = as_dict(algebra.sma(p, 2))
    assert ma[(days[3], "X")] is None and ma[(days[4], "X")] == 3.5
    assert as_dict(algebra.lag(p, 1))[(days[3], "X")] is None
    assert as_dict(algebra.lag(p, 1, axis="stock"))[(days[3], "X")] == 1.0
    assert as_dict(algebra.pct_change(p, 1))[(days[5], "Y")] == 5.0 / 4.0 - 1


def test_deciles_and_topk(spark):
    # Made-up cross-section: values 1, 2, 4, 8 give higher-is-better scores 1, 4, 7, 10.
    p = panel(spark, [(D(2024, 1, 1), s, v) for s, v in zip("ABCD", (1.0, 2.0, 4.0, 8.0))])
    assert sorted(as_dict(algebra.decile_score(p)).values()) == [1, 4, 7, 10]
    top = as_dict(algebra.top_k_mask(p, 2))
    assert [k[1] for k, v in sorted(top.items()) if v] == ["C", "D"]


def test_signal_edges(spark):
    days = [D(2024, 1, d) for d in range(1, 5)]
    s = panel(spark, [(days[0], "X", True), (days[1], "X", True), (days[2], "X", False), (days[3], "X", True)], "boolean")
    edges = sorted((r["date"], r["edge"]) for r in algebra.signal_edges(s).collect())
    assert edges == [(days[0], "entry"), (days[2], "exit"), (days[3], "entry")]


def test_rolling_high_change_and_logic(spark):
    days = [D(2024, 1, d) for d in range(1, 8)]
    p = panel(spark, [(d, "X", v) for d, v in zip(days, (1.0, 3.0, 2.0, 4.0, 4.0, -2.0, -1.0))])
    hi = {r["date"]: (r["high"], r["at_high"]) for r in algebra.rolling_high(p, 3, 2).collect()}
    assert hi[days[0]] == (None, False) and hi[days[3]] == (4.0, True) and hi[days[5]] == (4.0, False)
    ch = as_dict(algebra.signed_change(p))
    assert ch[(days[6], "X")] == 0.5  # from -2 to -1 is a rise of half the magnitude
    up = algebra.compare(p, ">", 2.0)
    small = algebra.compare(p, "<", 0.0)
    either = as_dict(algebra.logic(up, "or", small))
    assert [either[(d, "X")] for d in days] == [False, True, False, True, True, True, True]
    score = as_dict(algebra.weighted_score([p, p], ["0.6", "0.4"]))
    assert float(score[(days[1], "X")]) == 3.0


def test_sampling_reshaping_and_sets(spark):
    days = [D(2024, m, 28) for m in range(1, 8)]
    p = panel(spark, [(d, s, float(i)) for i, d in enumerate(days) for s in ("X", "Y")])
    assert sorted({r["date"] for r in algebra.every_nth_date(p, 3).collect()}) == [days[0], days[3], days[6]]
    assert sorted({r["date"] for r in algebra.period_end_sample(p, "quarter").collect()}) == [days[2], days[5], days[6]]
    wide = algebra.to_wide(p, ["X", "Y"])
    assert wide.columns == ["date", "X", "Y"] and wide.count() == 7
    long = algebra.to_long(wide, ["date"], ["X", "Y"], "stock_id")
    assert sorted(map(tuple, long.collect())) == sorted((r["date"], r["stock_id"], r["value"]) for r in p.collect())
    top = algebra.sort_limit(p, [F.col("value").desc(), F.col("stock_id")], 3, 1).collect()
    assert [(r["stock_id"], r["value"]) for r in top] == [("Y", 6.0), ("X", 5.0), ("Y", 5.0)]
    gaps = algebra.gap_dates(spark.createDataFrame([(D(2024, 1, 1), "X"), (D(2024, 1, 4), "X")], "date date, stock_id string"))
    assert sorted(r["date"] for r in gaps.collect()) == [D(2024, 1, 2), D(2024, 1, 3)]
    a = spark.createDataFrame([(D(2024, 1, 1),), (D(2024, 1, 2),)], "date date")
    b = spark.createDataFrame([(D(2024, 1, 2),), (D(2024, 1, 3),)], "date date")
    assert [r["date"] for r in algebra.complete_dates(a, b).collect()] == [D(2024, 1, 2)]
    folded = algebra.fold_labels(
        spark.createDataFrame([("X", "b", 1.0), ("X", "a", 3.0), ("X", "b", 2.0)], "stock_id string, label string, v double"),
        ["stock_id"], "label", "v", "|",
    ).collect()[0]
    assert folded["label"] == "a|b" and folded["v"] == 2.0
    diff = algebra.snapshot_diff(
        spark.createDataFrame([("a", ""), ("b", None)], "k string, stream string"),
        spark.createDataFrame([("a", None), ("c", None)], "k string, stream string"),
        empty_as_null=("stream",),
    )
    assert sorted((r["k"], r["side"]) for r in diff.collect()) == [("b", "added"), ("c", "removed")]


def test_named_panels_reach_the_scan(spark, small_lake):
    from bourse.sources.tables import load_panel, scan_table

    p = load_panel(spark, small_lake, "close", "2024-01-01", "2024-03-31", ["1101", "00063"])
    plan = p._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date" in plan
    assert set(p.columns) == {"date", "stock_id", "value"}
    t = scan_table(spark, small_lake, "stock_info", ["stock_id"], F.col("list_status") == "上市")
    assert t.columns == ["stock_id"]
