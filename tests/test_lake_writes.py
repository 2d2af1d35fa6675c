"""Writes into the lake that is read: all other rows stay readable."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
import pytest
from lake import SCHEMAS, write_lake

from bourse.plans.market import excess_return_vs_market
from bourse.sinks import tables
from bourse.sinks.tables import Lake, append_watermark, replace_partitions, write_versioned
from bourse.sources.tables import read_table

DAY, NEXT = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
# Made-up selections of two strategies.
STORED = [(DAY, "0050", "first", True), (DAY, "2330", "second", False), (NEXT, "2330", "second", None)]


@pytest.mark.parametrize("single_file", [True, False])
def test_a_slice_replaces_only_itself(spark, scratch, single_file):
    if single_file:
        pd.DataFrame(STORED, columns=["date", "stock_id", "strategy_name", "select_status"]).to_parquet(os.path.join(scratch, "strategy_selections.parquet"))
    else:
        write_lake(spark, scratch, {"strategy_selections": STORED})
    for status in (True, False):  # the second write meets the new layout
        new = spark.createDataFrame([(DAY, "0051", "third", status)], SCHEMAS["strategy_selections"])
        assert [tuple(r) for r in replace_partitions(new, scratch, "strategy_selections", ["strategy_name"]).where("strategy_name = 'third'").collect()] == [(DAY, "0051", "third", status)]
        for found in (read_table(spark, scratch, "strategy_selections"), Lake(spark, scratch).read("strategy_selections")):
            assert found.columns == ["date", "stock_id", "strategy_name", "select_status"]
            assert sorted(map(str, found.collect())) == sorted(map(str, spark.createDataFrame([*STORED, (DAY, "0051", "third", status)], SCHEMAS["strategy_selections"]).collect()))


def test_a_new_version_takes_the_place_of_the_old(spark, scratch):
    write_lake(spark, scratch, {"stock_info": [("1", "a", "1", "x", "上市", "上市")]})
    for name in ("b", "c"):
        write_versioned(spark.createDataFrame([("1", name, "1", "x", "上市", "上市")], SCHEMAS["stock_info"]), scratch, "stock_info")
        assert [r.stock_name for r in Lake(spark, scratch).read("stock_info").collect()] == [name]


def test_the_load_log_grows_from_a_single_file(spark, scratch):
    pd.DataFrame([("t", DAY, "daily")], columns=["table_name", "latest_date", "frequency"]).to_parquet(os.path.join(scratch, "latest_updated_date.parquet"))
    append_watermark(spark, scratch, "t", NEXT, "daily")
    append_watermark(spark, scratch, "u", NEXT, "daily")
    assert Lake(spark, scratch).watermark("t") == NEXT
    assert read_table(spark, scratch, "latest_updated_date").count() == 3


def test_a_repeated_market_day_does_not_repeat_returns(spark, scratch):
    price = (DAY, "1", 1, 1, None, None, None, None, None, 1)
    write_lake(spark, scratch, {"daily_stock_price": [price], "stock_info": [("1", "a", "1", "x", "上市", "上市")]})
    totals = "date date, taiex_index decimal(7,2), taiex_spread decimal(7,2), tpex_index decimal(7,2), tpex_spread decimal(7,2)"
    ten, one = Decimal(10), Decimal(1)
    spark.createDataFrame([(DAY, ten, one, None, None), (DAY, None, None, None, None)], totals).write.parquet(os.path.join(scratch, "daily_total_trade.parquet"))
    found = excess_return_vs_market(spark, scratch).collect()
    assert [r.market_return for r in found] == [pytest.approx(1 / 9)]


@pytest.mark.parametrize("single_file", [True, False])
def test_a_merge_shows_all_its_changes_or_none(spark, scratch, single_file, monkeypatch):
    columns = ["date", "stock_id", "strategy_name", "select_status"]
    if single_file:
        pd.DataFrame(STORED, columns=columns).to_parquet(os.path.join(scratch, "strategy_selections.parquet"))
    else:
        write_lake(spark, scratch, {"strategy_selections": STORED})
    rows = lambda: sorted(map(tuple, read_table(spark, scratch, "strategy_selections").collect()), key=str)
    new = [(DAY, "0050", "first", False), (DAY, "9999", "first", None)]
    merged = spark.createDataFrame(new, SCHEMAS["strategy_selections"])
    wanted = sorted([*new, STORED[2]], key=str)

    def stop(*_):
        raise RuntimeError("stopped")

    # Stopped before the step, then between the step and the move.
    for place, seen in (("point_to", sorted(STORED, key=str)), ("_overwrite_partitions", wanted)):
        with monkeypatch.context() as m:
            m.setattr(tables, place, stop)
            with pytest.raises(RuntimeError):
                tables.swap_partitions(merged, scratch, "strategy_selections", "date")
            assert rows() == seen
    tables.swap_partitions(merged, scratch, "strategy_selections", "date")
    assert rows() == wanted
    more = spark.createDataFrame([(NEXT, "1", "first", True)], SCHEMAS["strategy_selections"])
    assert tables.insert_rows(more, scratch, "strategy_selections").count() == 1
    assert rows() == sorted([*wanted, (NEXT, "1", "first", True)], key=str)
    assert tables.create_table(spark, scratch, "strategy_selections", SCHEMAS["strategy_selections"]).count() == 4
    tables.write_new(more, scratch, "strategy_selections")
    assert rows() == [(NEXT, "1", "first", True)]
