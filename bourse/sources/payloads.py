"""Decoders of landed exchange payloads.

Landed responses sit in one table ``(feed, market, as_of, fetched_at, url,
body)``. Every decoder is one Spark job over all landed periods at once:

1. parse each body (``from_json`` with a corrupt-record column for JSON;
   the stdlib csv / html parsers in a pandas batch function for CSV and HTML,
   the only places where Python touches the data),
2. check its layout (status, header count, width of every row),
3. keep, per (as_of, url), the latest-fetched body among the valid ones
   (a truncated copy fetched before a complete one, or a corrected
   re-publication, is resolved here),
4. explode the rows and type the cells with Column expressions.

Bodies are independent, so parsing is a narrow map; the only shuffle is the
per-(as_of, url) pick, whose groups hold the few copies of one response.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.codes import industry_name_of
from bourse.sources.tables import FLOW_CLASSES, LIST_TYPE_LISTED, LIST_TYPE_OTC

# Row widths and JSON keys of each JSON feed and market.
JSON_LAYOUTS = {
    ("quotes", "listed"): ("data9", "fields9", 16),
    ("quotes", "otc"): ("aaData", None, 17),
    ("flows", "listed"): ("data", "fields", 19),
    ("flows", "otc"): ("aaData", None, 25),
    ("totals", "listed"): ("data", "fields", 6),
    ("totals", "otc"): ("aaData", None, 6),
    ("flow_summary", "listed"): ("data", "fields", 4),
    ("flow_summary", "otc"): ("aaData", None, 4),
    ("index", "listed"): ("data", "fields", 5),
    ("index", "otc"): ("aaData", None, 6),
}

# Required header columns of the CSV feeds.
REVENUE_COLUMNS = ("資料年月", "公司代號", "營業收入-當月營收", "備註")
MASTER_COLUMNS = ("公司代號", "公司簡稱", "產業別")
HOLIDAY_NAME, HOLIDAY_DATE, HOLIDAY_DATE_OLD = "名稱", "日期", " 日期"

# Investor-class labels of the market-wide flow summary, per market, and the
# class each maps to (labels not listed, such as the total 合計, are dropped).
LISTED_SUMMARY_LABELS = {
    "外資及陸資(不含外資自營商)": "foreign_investor",
    "外資自營商": "foreign_dealer_self",
    "投信": "investment_trust",
    "自營商(自行買賣)": "dealer_self",
    "自營商(避險)": "dealer_hedging",
}
OTC_SUMMARY_LABELS = {
    "外資及陸資(不含自營商)": "foreign_investor",
    "外資自營商": "foreign_dealer_self",
    "投信": "investment_trust",
    "自營商(自行買賣)": "dealer_self",
    "自營商(避險)": "dealer_hedging",
}

PAYLOAD_KEY = ("feed", "market", "as_of", "url", "fetched_at")


# ------------------------------------------------------------------ cells


def try_cast(col: Column | str, type_: str) -> Column:
    """Cast that yields NULL instead of failing."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(type_)


def number(cell: Column, type_: str = "bigint") -> Column:
    """Text with thousands separators to a number; NULL if it does not parse."""
    return try_cast(F.regexp_replace(F.trim(cell), ",", ""), type_)


def roc_date(cell: Column) -> Column:
    """ROC 'yyy/MM/dd' (year - 1911) to a date; the year is converted before
    parsing so that leap days parse. NULL if malformed."""
    parts = F.split(F.trim(cell), "/")
    year = try_cast(parts.getItem(0), "int") + 1911
    text = F.concat_ws("/", year.cast("string"), parts.getItem(1), parts.getItem(2))
    return F.when(F.size(parts) == 3, F.try_to_date(text, "yyyy/M/d"))


def markup_sign(cell: Column) -> Column:
    """-1 when the text between the tags of a sign cell is '-', else 1."""
    text = F.regexp_extract(cell, ">([^<]*)<", 1)
    return F.when(F.trim(text) == "-", F.lit(-1)).otherwise(F.lit(1))


def cell(i: int) -> Column:
    return F.col("row").getItem(i)


# ------------------------------------------------------------------ JSON bodies


def json_bodies(raw: DataFrame, feed: str, market: str, check_header: bool = True) -> DataFrame:
    """Landed bodies of one JSON feed and market with parse and layout
    verdicts: adds ``rows`` (array of string arrays) and ``status``
    ('ok', 'no_data', 'bad_layout', 'unparsable'). ``check_header`` also asks
    a listed body for a header as wide as its rows."""
    rows_key, header_key, width = JSON_LAYOUTS[(feed, market)]
    fields = ["stat string", f"{rows_key} array<array<string>>", "_corrupt string"]
    if header_key:
        fields.insert(1, f"{header_key} array<string>")
    parsed = raw.where((F.col("feed") == feed) & (F.col("market") == market)).withColumn(
        "_j", F.from_json("body", ", ".join(fields), {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    )
    rows = F.col(f"_j.{rows_key}")
    unparsable = F.col("_j").isNull() | F.col("_j._corrupt").isNotNull()
    widths_ok = F.coalesce(F.forall(F.coalesce(rows, F.array().cast("array<array<string>>")), lambda r: F.size(r) == width), F.lit(True))
    if market == "listed":
        no_data = F.coalesce(F.col("_j.stat") != "OK", F.lit(True))
        header_ok = F.size(F.col(f"_j.{header_key}")) == width
        layout_ok = widths_ok & F.coalesce(header_ok, F.lit(False)) if check_header else widths_ok & rows.isNotNull()
    else:
        no_data = F.coalesce(F.size(rows) == 0, F.lit(True))
        layout_ok = widths_ok
    status = (
        F.when(unparsable, "unparsable").when(no_data, "no_data").when(~layout_ok, "bad_layout").otherwise("ok")
    )
    return parsed.select(*PAYLOAD_KEY, rows.alias("rows"), status.alias("status"))


def latest_valid(bodies: DataFrame, ok: Column | None = None) -> DataFrame:
    """Per (as_of, url), the latest-fetched body among the valid ones."""
    ok = F.col("status") == "ok" if ok is None else ok
    w = Window.partitionBy("market", "as_of", "url").orderBy(F.col("fetched_at").desc())
    return bodies.where(ok).withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def exploded(bodies: DataFrame) -> DataFrame:
    """One row per data row: the body's key columns plus ``row``."""
    return bodies.select(*PAYLOAD_KEY, F.explode("rows").alias("row"))


def listed_quote_rows(rows: DataFrame) -> DataFrame:
    spread = number(cell(10), "decimal(7,2)") * markup_sign(cell(9))
    return rows.select(
        F.col("as_of").alias("date"),
        F.trim(cell(0)).alias("stock_id"),
        number(cell(2)).alias("volume"),
        number(cell(4)).alias("value"),
        number(cell(5), "decimal(7,2)").alias("open"),
        number(cell(6), "decimal(7,2)").alias("high"),
        number(cell(7), "decimal(7,2)").alias("low"),
        number(cell(8), "decimal(7,2)").alias("close"),
        spread.cast("decimal(7,2)").alias("spread"),
        number(cell(3)).alias("turnover"),
    )


def otc_quote_rows(rows: DataFrame) -> DataFrame:
    change = F.trim(cell(3))
    spread = F.when(change.rlike("[0-9]"), number(change, "decimal(7,2)"))
    return rows.select(
        F.col("as_of").alias("date"),
        F.trim(cell(0)).alias("stock_id"),
        number(cell(7)).alias("volume"),
        number(cell(8)).alias("value"),
        number(cell(4), "decimal(7,2)").alias("open"),
        number(cell(5), "decimal(7,2)").alias("high"),
        number(cell(6), "decimal(7,2)").alias("low"),
        number(cell(2), "decimal(7,2)").alias("close"),
        spread.alias("spread"),
        number(cell(9)).alias("turnover"),
    )


def flow_columns(measures: dict[str, tuple[Column, Column, Column]]) -> list[Column]:
    out = []
    for c in FLOW_CLASSES:
        b, s, n = measures[c]
        out += [b.alias(f"{c}_buy"), s.alias(f"{c}_sell"), n.alias(f"{c}_balance")]
    return out


def listed_flow_rows(rows: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """19-cell rows: buy and sell of the five base classes; foreigner and
    dealer are sums; every balance is buy - sell."""
    base = {
        "foreign_investor": (2, 3),
        "foreign_dealer_self": (5, 6),
        "investment_trust": (8, 9),
        "dealer_self": (12, 13),
        "dealer_hedging": (15, 16),
    }
    bs = {k: (number(cell(b)), number(cell(s))) for k, (b, s) in base.items()}
    bs["foreigner"] = (bs["foreign_investor"][0] + bs["foreign_dealer_self"][0], bs["foreign_investor"][1] + bs["foreign_dealer_self"][1])
    bs["dealer"] = (bs["dealer_self"][0] + bs["dealer_hedging"][0], bs["dealer_self"][1] + bs["dealer_hedging"][1])
    measures = {k: (b, s, b - s) for k, (b, s) in bs.items()}
    return rows.select(F.col("as_of").alias("date"), F.trim(cell(0)).alias("stock_id"), *flow_columns(measures), *extra)


def reported_dealer_net() -> Column:
    """The dealer net as the listed flow feed reports it (cell 11)."""
    return number(cell(11)).alias("reported_dealer_net")


def otc_flow_rows(rows: DataFrame) -> DataFrame:
    """25-cell rows: every class's buy, sell and net as reported."""
    start = {
        "foreign_investor": 2,
        "foreign_dealer_self": 5,
        "foreigner": 8,
        "investment_trust": 11,
        "dealer_self": 14,
        "dealer_hedging": 17,
        "dealer": 20,
    }
    measures = {k: (number(cell(i)), number(cell(i + 1)), number(cell(i + 2))) for k, i in start.items()}
    return rows.select(F.col("as_of").alias("date"), F.trim(cell(0)).alias("stock_id"), *flow_columns(measures))


def totals_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        roc_date(cell(0)).alias("date"),
        number(cell(1)).alias("volume"),
        number(cell(2)).alias("value"),
        number(cell(3)).alias("turnover"),
        number(cell(4), "decimal(7,2)").alias("index"),
        number(cell(5), "decimal(7,2)").alias("spread"),
        "fetched_at",
    )


def index_rows(rows: DataFrame, gregorian: bool) -> DataFrame:
    d = F.try_to_date(F.trim(cell(0)), "yyyy/MM/dd") if gregorian else roc_date(cell(0))
    return rows.select(
        d.alias("date"),
        number(cell(1), "decimal(8,2)").alias("open"),
        number(cell(2), "decimal(8,2)").alias("high"),
        number(cell(3), "decimal(8,2)").alias("low"),
        number(cell(4), "decimal(8,2)").alias("close"),
        "fetched_at",
    )


def latest_per_date(df: DataFrame) -> DataFrame:
    """One row per date: the one from the body fetched last."""
    w = Window.partitionBy("date").orderBy(F.col("fetched_at").desc())
    out = df.where(F.col("date").isNotNull()).withColumn("_r", F.row_number().over(w))
    return out.where("_r = 1").drop("_r", "fetched_at")


def normalize_label(label: Column) -> Column:
    """Drop every U+3000 and a trailing unit suffix '(元)'."""
    no_space = F.regexp_replace(label, "　", "")
    return F.regexp_replace(F.trim(no_space), "\\(元\\)$", "")


def summary_rows(rows: DataFrame, market: str) -> DataFrame:
    labels = LISTED_SUMMARY_LABELS if market == "listed" else OTC_SUMMARY_LABELS
    mapping = F.create_map(*[x for kv in labels.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    label = F.trim(cell(0)) if market == "listed" else normalize_label(cell(0))
    buy, sell = number(cell(1)), number(cell(2))
    balance = number(cell(3)) if market == "listed" else buy - sell
    out = rows.select(
        F.col("as_of").alias("date"),
        F.try_element_at(mapping, label).alias("class"),
        buy.alias("buy"),
        sell.alias("sell"),
        balance.alias("balance"),
    )
    return out.where(F.col("class").isNotNull())


def decode_json_feed(raw: DataFrame, feed: str, market: str) -> DataFrame:
    """Typed rows of the latest valid bodies of a JSON feed."""
    rows = exploded(latest_valid(json_bodies(raw, feed, market, check_header=feed == "quotes")))
    if feed == "quotes":
        return (listed_quote_rows(rows) if market == "listed" else otc_quote_rows(rows)).distinct()
    if feed == "flows":
        return (listed_flow_rows(rows) if market == "listed" else otc_flow_rows(rows)).distinct()
    if feed == "totals":
        return latest_per_date(totals_rows(rows))
    if feed == "index":
        return latest_per_date(index_rows(rows, gregorian=market == "otc"))
    if feed == "flow_summary":
        return summary_rows(rows, market)
    raise ValueError(f"unknown JSON feed {feed!r}")


# ------------------------------------------------------------------ CSV bodies

CSV_OUT = (
    "feed string, market string, as_of date, url string, fetched_at timestamp, "
    "status string, rec_no int, record map<string,string>"
)


def _csv_parse(body: str, skip_lines: int) -> tuple[list[str], list[list[str]]] | None:
    """Header and records of a CSV text, or None if it does not parse."""
    try:
        text = body
        for _ in range(skip_lines):
            nl = text.find("\n")
            if nl < 0:
                return None
            text = text[nl + 1 :]
        reader = csv.reader(io.StringIO(text, newline=""), strict=True)
        rows = [r for r in reader]
    except csv.Error:
        return None
    if not rows:
        return None
    return rows[0], [r for r in rows[1:] if r]


def csv_records(raw: DataFrame, feed: str, required: Sequence[str] | None, skip_lines: int = 0, any_of=None) -> DataFrame:
    """One row per CSV record of the feed's bodies as a header-keyed map,
    plus one status row per body that does not parse or lacks ``required``
    columns (``any_of``: at least one of these columns). Parsing runs in
    Arrow batches with the stdlib csv reader; bodies are independent, so no
    shuffle is involved."""
    req = tuple(required or ())
    alts = tuple(any_of or ())

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                key = (rec.feed, rec.market, rec.as_of, rec.url, rec.fetched_at)
                parsed = _csv_parse(rec.body, skip_lines) if isinstance(rec.body, str) else None
                if parsed is None:
                    out.append((*key, "unparsable", None, None))
                    continue
                header, records = parsed
                if any(c not in header for c in req) or (alts and not any(c in header for c in alts)):
                    out.append((*key, "bad_layout", None, None))
                    continue
                out.append((*key, "ok", -1, None))
                for i, r in enumerate(records):
                    out.append((*key, "ok", i, {h: (r[j] if j < len(r) else None) for j, h in enumerate(header)}))
            yield pd.DataFrame(
                out, columns=["feed", "market", "as_of", "url", "fetched_at", "status", "rec_no", "record"]
            )

    src = raw.where(F.col("feed") == feed).select(*PAYLOAD_KEY, "body")
    return src.mapInPandas(parse, CSV_OUT)


def csv_bodies(records: DataFrame) -> DataFrame:
    """One verdict row per body (the -1 marker or the failure row)."""
    return records.where(F.col("rec_no").isNull() | (F.col("rec_no") == -1)).select(*PAYLOAD_KEY, "status")


def latest_valid_records(records: DataFrame, per: Sequence[str] = ("market", "as_of", "url")) -> DataFrame:
    """Records of the latest-fetched valid body per (market, as_of, url)
    (or per the given key columns)."""
    bodies = csv_bodies(records).where(F.col("status") == "ok")
    w = Window.partitionBy(*per).orderBy(F.col("fetched_at").desc())
    best = bodies.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*PAYLOAD_KEY)
    return records.where(F.col("rec_no") >= 0).join(best, list(PAYLOAD_KEY), "left_semi")


def field(name: str) -> Column:
    return F.col("record").getItem(name)


def decode_revenue_records(records: DataFrame) -> DataFrame:
    ym = F.split(F.trim(field("資料年月")), "/")
    amount = number(field("營業收入-當月營收"))
    note = field("備註")
    return records.select(
        (try_cast(ym.getItem(0), "int") + 1911).cast("smallint").alias("year"),
        try_cast(ym.getItem(1), "smallint").alias("month"),
        F.trim(field("公司代號")).alias("stock_id"),
        (amount * 1000).alias("monthly_revenue"),
        F.when(note != "", note).alias("note"),
    )


def decode_master_records(records: DataFrame) -> DataFrame:
    code = F.regexp_replace(F.trim(field("產業別")), "^0+(?=.)", "")
    return records.select(
        F.trim(field("公司代號")).alias("stock_id"),
        field("公司簡稱").alias("stock_name"),
        code.alias("industry_id"),
        industry_name_of(code).alias("industry_name"),
        F.when(F.col("market") == "listed", F.lit(LIST_TYPE_LISTED))
        .when(F.col("market") == "otc", F.lit(LIST_TYPE_OTC))
        .alias("list_type"),
        "as_of",
    )


def decode_holiday_records(records: DataFrame) -> DataFrame:
    """Current layout: one date per record. Old layout (' 日期'): records with
    an empty field are dropped and each 'M月D日' in the cell is one date."""
    old = field(HOLIDAY_DATE_OLD).isNotNull()
    complete = F.forall(F.map_values("record"), lambda v: v.isNotNull() & (F.trim(v) != ""))
    text = F.when(old, field(HOLIDAY_DATE_OLD)).otherwise(field(HOLIDAY_DATE))
    days = F.when(
        old,
        F.regexp_extract_all(text, F.lit("([0-9]+月[0-9]+日)"), 1),
    ).otherwise(F.array(F.regexp_extract(text, "^\\s*([0-9]+月[0-9]+日)", 1)))
    kept = records.where(~old | complete)
    year = F.year("as_of")
    ex = kept.select("as_of", field(HOLIDAY_NAME).alias("holiday"), F.explode(days).alias("md"))
    md = F.regexp_extract("md", "([0-9]+)月([0-9]+)日", 0)
    month = try_cast(F.regexp_extract("md", "([0-9]+)月", 1), "int")
    day = try_cast(F.regexp_extract("md", "月([0-9]+)日", 1), "int")
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")
    out = ex.where(md != "").select(date.alias("date"), year.cast("string").alias("year"), "holiday")
    return out.where(F.col("date").isNotNull())
