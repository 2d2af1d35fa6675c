"""Decoders on literal made-up payloads, and the incremental loads' rerun
and reject behaviour on the smallest lake."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from bourse.plans import feeds
from lake import write_lake

T = dt.datetime(2024, 12, 3, 1, 0)


def landed(rows):
    return {"landed_payloads": rows}


def test_listed_quotes_literal_body(spark, tmp_path):
    # Made-up listed quote body: a truncated copy fetched first, then a full one.
    cells = ["1101", "台泥", "1,234,000", "500", "40,000,000", "32.10", "32.50", "31.90", "32.00",
             "<p style= color:green>-</p>", "0.40", "31.95", "1", "32.00", "2", "10.5"]
    notrade = ["2330", "台積", "0", "0", "0", "--", "--", "--", "--", "<p> X</p>", "0.00"] + ["0"] * 5
    body = json.dumps({"stat": "OK", "fields9": ["f"] * 16, "data9": [cells, notrade]}, ensure_ascii=False)
    rows = [
        ("quotes", "listed", dt.date(2024, 12, 2), T, "u?page=1", body[:50]),
        ("quotes", "listed", dt.date(2024, 12, 2), T + dt.timedelta(minutes=5), "u?page=1", body),
        ("quotes", "listed", dt.date(2024, 12, 2), T, "u?page=2", json.dumps({"stat": "很抱歉"})),
    ]
    root = write_lake(spark, str(tmp_path), landed(rows))
    out = {r["stock_id"]: r for r in feeds.decode_listed_quotes(spark, root).collect()}
    assert out["1101"]["volume"] == 1234000 and out["1101"]["turnover"] == 500
    assert out["1101"]["spread"] == Decimal("-0.40") and out["1101"]["close"] == Decimal("32.00")
    assert out["2330"]["open"] is None and out["2330"]["spread"] == Decimal("0.00")
    audit = {(r["url"], r["fetched_at"]): r["status"] for r in feeds.payload_layout_audit(spark, root, str(tmp_path / "rej")).collect()}
    assert sorted(audit.values()) == ["no_data", "ok", "unparsable"]


def test_otc_flows_and_summary_literal(spark, tmp_path):
    # Made-up otc bodies.
    flow = ["6488", "環球晶"] + [f"{i},000" for i in range(1, 22)] + ["-1,000", "0"]
    summary = [["外資及陸資　(不含自營商)　(元)", "10", "4", "999"], ["投信", "3", "5", "0"], ["合計", "1", "1", "0"]]
    rows = [
        ("flows", "otc", dt.date(2024, 12, 2), T, "f", json.dumps({"reportDate": "113/12/02", "aaData": [flow]}, ensure_ascii=False)),
        ("flow_summary", "otc", dt.date(2024, 12, 2), T, "s", json.dumps({"aaData": summary}, ensure_ascii=False)),
    ]
    root = write_lake(spark, str(tmp_path), landed(rows))
    f = feeds.decode_otc_flows(spark, root).collect()[0]
    assert (f["foreign_investor_buy"], f["foreigner_balance"], f["dealer_balance"]) == (1000, 9000, 21000)
    s = {r["class"]: r for r in feeds.decode_otc_flow_summary(spark, root).collect()}
    assert set(s) == {"foreign_investor", "investment_trust"}
    assert s["foreign_investor"]["balance"] == 6 and s["investment_trust"]["balance"] == -2


def test_revenue_csv_with_quoted_note(spark, tmp_path):
    # Made-up revenue file: a note holding a comma, a doubled quote and a line break.
    body = ("出表日期,資料年月,公司代號,公司名稱,產業別,營業收入-當月營收,備註\r\n"
            '113/12/3,113/2,1101 ,台泥,水泥,"1,234","說明,含""引號""\n第二行"\r\n'
            "113/12/3,113/2,1102,亞泥,水泥,,\r\n")
    rows = [("revenue", "listed", dt.date(2024, 2, 1), T, "r", body)]
    root = write_lake(spark, str(tmp_path), landed(rows))
    out = {r["stock_id"]: r for r in feeds.decode_monthly_revenue(spark, root).collect()}
    assert out["1101"]["monthly_revenue"] == 1234000 and out["1101"]["year"] == 2024 and out["1101"]["month"] == 2
    assert out["1101"]["note"] == '說明,含"引號"\n第二行'
    assert out["1102"]["monthly_revenue"] is None and out["1102"]["note"] is None


def test_holidays_both_layouts(spark, tmp_path):
    # Made-up holiday files: the current layout and the old packed layout.
    new = "114年市場開休市日期\r\n名稱,日期,星期,說明\r\n開國紀念日,1月1日,三,放假\r\n農曆春節前最後交易日,1月22日,三,交易\r\n不存在,2月30日,一,錯\r\n"
    old = "101年市場開休市日期\r\n名稱, 日期,星期,說明\r\n春節,1月23日1月24日（星期二）,一,放假\r\n端午節,6月23日,,\r\n"
    rows = [("holidays", "listed", dt.date(2025, 1, 1), T, "n", new), ("holidays", "listed", dt.date(2012, 1, 1), T, "o", old)]
    root = write_lake(spark, str(tmp_path), landed(rows))
    out = sorted((r["date"], r["holiday"]) for r in feeds.decode_holidays(spark, root).collect())
    assert out == [
        (dt.date(2012, 1, 23), "春節"), (dt.date(2012, 1, 24), "春節"),
        (dt.date(2025, 1, 1), "開國紀念日"), (dt.date(2025, 1, 22), "農曆春節前最後交易日"),
    ]


def test_listed_bodies_without_a_header_count_except_quotes(spark, tmp_path):
    # Made-up listed totals: no header beside the rows.
    day = ["113/12/02", "1,000", "2,000", "30", "100.50", "-1.25"]
    rows = [
        ("totals", "listed", dt.date(2024, 12, 1), T, "t", json.dumps({"stat": "OK", "data": [day]})),
        ("quotes", "listed", dt.date(2024, 12, 2), T, "q", json.dumps({"stat": "OK", "data9": [["1"] * 16]})),
        ("totals", "listed", dt.date(2024, 11, 1), T, "n", json.dumps({"stat": "OK"})),
    ]
    root = write_lake(spark, str(tmp_path), landed(rows))
    assert feeds.decode_listed_totals(spark, root).count() == 1
    assert feeds.decode_listed_quotes(spark, root).count() == 0


def test_audit_has_every_landed_row(spark, tmp_path):
    # Made-up bodies without a market, and one page landed twice, broken once.
    page = "<html><body><nav></nav></body></html>"
    rows = [
        ("flows", None, dt.date(2024, 12, 2), T, "f", json.dumps({"aaData": []})),
        ("flows", None, dt.date(2024, 12, 2), T, "g", '{"aaData": ['),
        ("taxonomy_index", None, dt.date(2024, 12, 2), T, "p", page),
        ("taxonomy_index", None, dt.date(2024, 12, 2), T + dt.timedelta(minutes=5), "p", None),
    ]
    root = write_lake(spark, str(tmp_path), landed(rows))
    found = feeds.payload_layout_audit(spark, root, str(tmp_path / "rej")).collect()
    assert sorted((r["url"], r["status"]) for r in found) == [("f", "bad_layout"), ("g", "unparsable"), ("p", "ok"), ("p", "unparsable")]
