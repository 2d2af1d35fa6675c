"""The nightly update and the repair of stored quotes, run more than once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bourse.plans import upkeep
from bourse.sources.tables import read_table

DAY = dt.date(2024, 12, 31)


def test_one_failing_load_leaves_the_others_committed(spark, small_lake, scratch, monkeypatch):
    spark.catalog.clearCache()

    def fail(*_, **__):
        raise ValueError("made up for this test")

    with monkeypatch.context() as m:
        m.setitem(upkeep.LOADS, "daily_total_trade", fail)
        first = {r.table_name: r for r in upkeep.daily_update(spark, small_lake, scratch).collect()}
    assert set(first) == set(upkeep.LOADS)
    assert tuple(first["daily_total_trade"])[2:] == (0, 0, None, None)
    assert [r.table_name for r in spark.read.parquet(f"{scratch}/load_failures.parquet").collect()] == ["daily_total_trade"]
    for table, load in upkeep.LOADS.items():
        if table != "daily_total_trade":
            alone = load(spark, small_lake, f"{scratch}/alone", to_date=DAY)
            assert tuple(first[table])[2:] == tuple(alone.agg(F.count_distinct("date"), F.count("*"), F.min("date"), F.max("date")).first())
            assert first[table].rows_loaded > 0
    second = {r.table_name: r for r in upkeep.daily_update(spark, small_lake, scratch).collect()}
    assert second["daily_total_trade"].rows_loaded > 0
    assert all(r.rows_loaded == 0 for t, r in second.items() if t != "daily_total_trade")
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_repair_leaves_one_row_for_each_key(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    changes = upkeep.repair_price_history(spark, root, scratch)
    made = {(r.date, r.stock_id): r for r in changes.collect()}
    assert {r.action for r in made.values()} >= {"delete", "update"}
    old, new = read_table(spark, root, "daily_stock_price"), read_table(spark, scratch, "daily_stock_price")
    keys = changes.select("date", "stock_id")
    same = lambda df: df.join(keys, ["date", "stock_id"], "left_anti")
    assert same(old).exceptAll(same(new)).isEmpty() and same(new).exceptAll(same(old)).isEmpty()
    assert new.where("stock_id IS NOT NULL").groupBy("date", "stock_id").count().where("count > 1").isEmpty()
    assert new.count() == old.count() - sum(r.removed for r in made.values()) + sum(r.action != "delete" for r in made.values())
    assert spark.read.parquet(f"{scratch}/daily_stock_price_changes.parquet").count() == len(made)
    assert upkeep.repair_price_history(spark, root, scratch).isEmpty()

    # A correction that lands later changes one day of the table alone.
    day, stock = new.where("stock_id IS NOT NULL AND close IS NOT NULL").select("date", "stock_id").first()
    repeated = new.where((F.col("date") == day) & (F.col("stock_id") == stock))
    from bourse.sinks.tables import insert_rows

    insert_rows(repeated, scratch, "daily_stock_price")
    again = upkeep.repair_price_history(spark, root, scratch).collect()
    assert [(r.date, r.stock_id, r.action, r.removed) for r in again] == [(day, stock, "delete", 1)]
    assert read_table(spark, scratch, "daily_stock_price").count() == new.count()
