"""Reports without a SQL statement: checked by round trips and pandas."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from bourse.plans import feeds, reports, screens, user_functions
from lake import write_lake

T = dt.datetime(2024, 12, 20, 4, 0)


def test_industry_matrix_is_pivot_of_group_flow(spark, small_lake):
    wide = screens.industry_flow_matrix(spark, small_lake)
    long = screens.group_flow_daily(spark, small_lake).where(F.col("subindustry_name").isNull())
    melted = wide.unpivot("date", [c for c in wide.columns if c != "date"], "industry_name", "flow").where(F.col("flow").isNotNull())
    a = sorted(map(tuple, melted.select("date", "industry_name", "flow").collect()))
    b = sorted(map(tuple, long.select("date", "industry_name", "flow").collect()))
    assert a == b


def test_user_indicator_matches_pandas(spark, small_lake):
    got = user_functions.apply_user_indicator(spark, small_lake).toPandas()
    p = pd.read_parquet(os.path.join(small_lake, "daily_stock_price.parquet"))[["date", "stock_id", "close"]].drop_duplicates()
    p = p.dropna().sort_values(["stock_id", "date"])
    p["close"] = p["close"].astype(float)
    want = p.groupby("stock_id", group_keys=False)["close"].apply(user_functions.rolling_zscore)
    p["want"] = want
    m = got.merge(p, on=["date", "stock_id"])
    assert len(m) == len(got) == len(p)
    diff = (m["indicator"] - m["want"]).abs()
    assert ((diff < 1e-9) | (m["indicator"].isna() & m["want"].isna())).all()


def test_taxonomy_pages_literal(spark, tmp_path):
    # Made-up taxonomy pages: one staged industry, one ranking-only industry.
    index = ('<html><nav><a class="industry-item" href="/industry/1"><h2>半導體</h2></a>'
             '<a class="industry-item" href="/industry/2"><h2>生技</h2></a></nav></html>')
    staged = ('<div class="industry-box-subtitle">上游</div><div class="industry-stream">'
              '<div class="industry-stream-sub-industry-name">IC設計</div><ul class="industry-stream-item">'
              '<li><a class="industry-stream-company" href="/c/1">2454 聯發 科 </a></li></ul></div>')
    ranking = ('<ul class="industry-ranking-item"><li><a href="/c/2">4743 合一</a></li>'
               '<li class="industry-ranking-sub-industry">新藥</li></ul>')
    rows = [
        ("taxonomy_index", None, dt.date(2024, 12, 20), T, "https://tax.example/industry", index),
        ("taxonomy_detail", None, dt.date(2024, 12, 20), T, "https://tax.example/industry/1?page=1", "<p>old</p>"),
        ("taxonomy_detail", None, dt.date(2024, 12, 20), T + dt.timedelta(minutes=1), "https://tax.example/industry/1?page=1", staged),
        ("taxonomy_detail", None, dt.date(2024, 12, 20), T, "https://tax.example/industry/2?page=1", ranking),
    ]
    root = write_lake(spark, str(tmp_path), {"landed_payloads": rows})
    out = sorted(tuple(r) for r in feeds.decode_taxonomy(spark, root).collect())
    assert out == [
        ("chainmap", "半導體", "上游", "IC設計", "2454", "聯發 科 ", "https://tax.example/industry/1"),
        ("chainmap", "生技", None, "新藥", "4743", "合一", "https://tax.example/industry/2"),
    ]


def test_calendar_audit_reads_archived_closures(spark, scratch):
    """Made-up calendars: one closure withdrawn, one never published."""
    day = lambda month, d, year=2021: dt.date(year, month, d)
    fetched = dt.datetime(2020, 12, 20)
    old = "title\n名稱, 日期,星期,說明\n新年,1月1日,五,x\n春節,2月10日2月11日,三四,x\n開始交易日,2月17日,三,x\n缺,3月1日,,x\n"
    new = "title\n名稱,日期\n元旦,1月1日\n"
    landed = lambda year, body: ("holidays", "listed", dt.date(year, 1, 1), fetched, f"u{year}", body)
    price = lambda d, volume: (d, "1", volume, 1, None, None, None, None, None, 1)
    root = write_lake(spark, scratch, {
        "landed_archive": [landed(2021, old)],
        "landed_payloads": [landed(2022, new)],
        "closed_date": [(day(1, 1), "2021", "a"), (day(2, 10), "2021", None), (day(7, 2), "2021", "typhoon"), (day(7, 2), "2021", "b"), (day(5, 5, 2019), "2019", "x")],
        "daily_stock_price": [price(day(2, 11), 5), price(day(7, 2), 0)],
    })
    assert sorted(tuple(r) for r in reports.closed_date_audit(spark, root).collect()) == [(day(2, 11), "published", "春節", True), (day(7, 2), "stored", "b/typhoon", False)]
    assert {(r.date, r.holiday) for r in feeds.decode_holidays(spark, root).collect()} == {
        (day(1, 1), "新年"), (day(2, 10), "春節"), (day(2, 11), "春節"), (day(2, 17), "開始交易日"), (day(1, 1, 2022), "元旦")
    }
