"""Feed decoding jobs over the landed payload table, and the payload audit.

Each decode job covers every landed period of its feed in one plan; see
:mod:`bourse.sources.payloads` for the parse / validate / pick / explode
steps. The audit classifies every landed row and sets the failures aside in
a reject table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.session import run_dir
from bourse.sinks.tables import quarantine
from bourse.sources.payloads import (
    LISTED_SUMMARY_LABELS,
    OTC_SUMMARY_LABELS,
    HOLIDAY_DATE,
    HOLIDAY_DATE_OLD,
    HOLIDAY_NAME,
    JSON_LAYOUTS,
    MASTER_COLUMNS,
    PAYLOAD_KEY,
    REVENUE_COLUMNS,
    csv_records,
    decode_holiday_records,
    decode_json_feed,
    decode_master_records,
    decode_revenue_records,
    json_bodies,
    latest_valid_records,
)
from bourse.sources.tables import all_payloads, payloads, read_table
from bourse.sources.taxonomy import decode_taxonomy_pages, page_entries

DEFAULT_SOURCE = "chainmap"


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return payloads(spark, root)


def decode_listed_quotes(spark: SparkSession, root: str) -> DataFrame:
    return decode_json_feed(_raw(spark, root), "quotes", "listed")


def decode_otc_quotes(spark: SparkSession, root: str) -> DataFrame:
    return decode_json_feed(_raw(spark, root), "quotes", "otc")


def decode_listed_flows(spark: SparkSession, root: str) -> DataFrame:
    return decode_json_feed(_raw(spark, root), "flows", "listed")


def decode_otc_flows(spark: SparkSession, root: str) -> DataFrame:
    return decode_json_feed(_raw(spark, root), "flows", "otc")


def decode_listed_totals(spark: SparkSession, root: str) -> DataFrame:
    return decode_json_feed(_raw(spark, root), "totals", "listed")


def decode_otc_totals(spark: SparkSession, root: str) -> DataFrame:
    return decode_json_feed(_raw(spark, root), "totals", "otc")


def decode_listed_flow_summary(spark: SparkSession, root: str) -> DataFrame:
    return decode_json_feed(_raw(spark, root), "flow_summary", "listed")


def decode_otc_flow_summary(spark: SparkSession, root: str) -> DataFrame:
    return decode_json_feed(_raw(spark, root), "flow_summary", "otc")


def decode_listed_index(spark: SparkSession, root: str) -> DataFrame:
    return decode_json_feed(_raw(spark, root), "index", "listed")


def decode_otc_index(spark: SparkSession, root: str) -> DataFrame:
    return decode_json_feed(_raw(spark, root), "index", "otc")


def revenue_records(raw: DataFrame) -> DataFrame:
    return csv_records(raw.where(F.col("market").isin("listed", "otc")), "revenue", REVENUE_COLUMNS)


def decode_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue CSVs of both markets to (year, month, stock_id, revenue, note)."""
    return decode_revenue_records(latest_valid_records(revenue_records(_raw(spark, root))))


def master_records(raw: DataFrame) -> DataFrame:
    return csv_records(raw.where(F.col("market").isin("listed", "otc")), "security_master", MASTER_COLUMNS)


def security_snapshot(raw: DataFrame, latest_as_of_only: bool = True) -> DataFrame:
    """Decoded company rows of the latest valid master bodies: per (market,
    as_of, url) keeping only the latest as_of, or else per (market, url)."""
    per = ("market", "as_of", "url") if latest_as_of_only else ("market", "url")
    rows = decode_master_records(latest_valid_records(master_records(raw), per))
    if latest_as_of_only:
        last = rows.agg(F.max("as_of").alias("as_of"))
        rows = rows.join(F.broadcast(last), "as_of", "left_semi")
    return rows.drop("as_of")


def decode_security_master(spark: SparkSession, root: str) -> DataFrame:
    """Company list CSVs of both markets to security master rows."""
    return security_snapshot(_raw(spark, root)).distinct()


def holiday_records(raw: DataFrame) -> DataFrame:
    return csv_records(
        raw.where(F.col("market") == "listed"), "holidays", (HOLIDAY_NAME,), skip_lines=1, any_of=(HOLIDAY_DATE, HOLIDAY_DATE_OLD)
    )


def decode_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Holiday calendar CSVs (current and old layout), archived ones too, to
    dated entries."""
    return decode_holiday_records(latest_valid_records(holiday_records(all_payloads(spark, root)))).distinct()


def decode_taxonomy(spark: SparkSession, root: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Taxonomy index and detail pages to membership rows."""
    return decode_taxonomy_pages(_raw(spark, root), source)


def payload_layout_audit(spark: SparkSession, root: str, reject_dir: str | None = None) -> DataFrame:
    """Status of every distinct landed row ('ok', 'no_data', 'bad_layout',
    'unparsable') and its data row count; non-ok rows go to a reject table."""
    raw = _raw(spark, root).distinct()
    parts = []
    for feed, market in JSON_LAYOUTS:
        b = json_bodies(raw, feed, market)
        parts.append(
            b.select(*PAYLOAD_KEY, "status", F.when(F.col("status") == "ok", F.size("rows")).otherwise(0).cast("bigint").alias("rows"))
        )
    # Without a market no layout applies, so a body that parses has a bad one.
    no_market = raw.where(F.col("feed").isin(sorted({feed for feed, _ in JSON_LAYOUTS})) & F.col("market").isNull())
    parts.append(
        no_market.select(
            *PAYLOAD_KEY,
            F.when(F.try_parse_json("body").isNull(), "unparsable").otherwise("bad_layout").alias("status"),
            F.lit(0).cast("bigint").alias("rows"),
        )
    )
    csv_parts = (revenue_records(raw), master_records(raw), holiday_records(raw))
    for rec in csv_parts:
        counts = rec.groupBy(*PAYLOAD_KEY).agg(
            F.first(F.when(F.col("rec_no").isNull() | (F.col("rec_no") < 0), F.col("status")), ignorenulls=True).alias("status"),
            F.count_if(F.col("rec_no") >= 0).cast("bigint").alias("rows"),
        )
        parts.append(counts)
    pages = raw.where(F.col("feed").isin("taxonomy_index", "taxonomy_detail"))
    pages = pages.withColumn("page", F.to_json(F.struct(*PAYLOAD_KEY)))  # a url can be fetched more than once
    entries = page_entries(pages.select(F.col("page").alias("url"), "body")).withColumnRenamed("url", "page")
    page_status = entries.groupBy("page").agg(
        F.when(F.max(F.col("kind") == "unparsable"), "unparsable").otherwise("ok").alias("status"),
        F.count_if(F.col("kind") != "unparsable").cast("bigint").alias("rows"),
    )
    parts.append(pages.select(*PAYLOAD_KEY, "page").join(page_status, "page", "left").select(
        *PAYLOAD_KEY, F.coalesce("status", F.lit("ok")).alias("status"), F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows")
    ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select(*PAYLOAD_KEY, "status", F.when(F.col("status") == "ok", F.col("rows")).otherwise(0).cast("bigint").alias("rows"))
    out = out.distinct()
    folder = reject_dir or run_dir(spark, "rejects")
    quarantine(out.where(F.col("status") != "ok"), folder, "rejected_payloads")
    return out


def listing_changes(spark: SparkSession, root: str) -> DataFrame:
    """Ids delisted since the security master (in it, not in the latest
    snapshot) and ids newly listed (in the snapshot, not in it)."""
    current = read_table(spark, root, "stock_info", ("stock_id",)).select(F.trim("stock_id").alias("stock_id")).distinct()
    snap = security_snapshot(_raw(spark, root), latest_as_of_only=False).select("stock_id").where(F.col("stock_id").isNotNull()).distinct()
    gone = current.join(snap, "stock_id", "left_anti").withColumn("change", F.lit("delisted"))
    new = snap.join(current, "stock_id", "left_anti").withColumn("change", F.lit("new"))
    return gone.unionByName(new)


# ------------------------------------------------------------------ SQL statements
#
# DuckDB statements of what the JSON decoders return, written from the feed
# layouts independently of the Spark parsing, as checks of the decoders.


def _json_bodies_sql(feed: str, market: str) -> str:
    rows_key, header_key, width = JSON_LAYOUTS[(feed, market)]
    widths = f"coalesce(list_bool_and(list_transform(rows, lambda x: len(x) = {width})), true)"
    if market == "listed":
        valid = f"stat = 'OK' AND {widths}"
        if feed == "quotes":
            valid += f" AND json_array_length(json_extract(body, '$.{header_key}')) = {width}"
    else:
        valid = f"len(rows) > 0 AND {widths}"
    return f"""
p AS (
  SELECT as_of, fetched_at, url, body, json_extract_string(body, '$.stat') AS stat,
         TRY_CAST(json_extract(body, '$.{rows_key}') AS VARCHAR[][]) AS rows
  FROM landed_payloads
  WHERE feed = '{feed}' AND market = '{market}' AND json_valid(body)),
best AS (
  SELECT * FROM p WHERE rows IS NOT NULL AND {valid}
  QUALIFY row_number() OVER (PARTITION BY as_of, url ORDER BY fetched_at DESC) = 1),
r AS (SELECT as_of, fetched_at, unnest(rows) AS c FROM best)"""


def _n(i: int, t: str = "BIGINT") -> str:
    return f"TRY_CAST(replace(trim(c[{i + 1}]), ',', '') AS {t})"


def _roc(i: int) -> str:
    parts = f"string_split(trim(c[{i + 1}]), '/')"
    return (
        f"TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST({parts}[1] AS INTEGER) + 1911, "
        f"TRY_CAST({parts}[2] AS INTEGER), TRY_CAST({parts}[3] AS INTEGER)) AS DATE)"
    )


_P = "DECIMAL(7,2)"

LISTED_QUOTE_CELLS_SQL = f"""as_of AS date, trim(c[1]) AS stock_id, {_n(2)} AS volume, {_n(4)} AS value,
  {_n(5, _P)} AS open, {_n(6, _P)} AS high, {_n(7, _P)} AS low, {_n(8, _P)} AS close,
  (CASE WHEN trim(regexp_extract(c[10], '>([^<]*)<', 1)) = '-' THEN -1 ELSE 1 END * {_n(10, _P)})::{_P} AS spread,
  {_n(3)} AS turnover"""

OTC_QUOTE_CELLS_SQL = f"""as_of AS date, trim(c[1]) AS stock_id, {_n(7)} AS volume, {_n(8)} AS value,
  {_n(4, _P)} AS open, {_n(5, _P)} AS high, {_n(6, _P)} AS low, {_n(2, _P)} AS close,
  CASE WHEN regexp_matches(c[4], '[0-9]') THEN {_n(3, _P)} END AS spread, {_n(9)} AS turnover"""

DECODE_LISTED_QUOTES_SQL = f"""
WITH {_json_bodies_sql("quotes", "listed")}
SELECT DISTINCT {LISTED_QUOTE_CELLS_SQL}
FROM r
"""

DECODE_OTC_QUOTES_SQL = f"""
WITH {_json_bodies_sql("quotes", "otc")}
SELECT DISTINCT {OTC_QUOTE_CELLS_SQL}
FROM r
"""


def feed_bodies_sql(feed: str, where: str = "TRUE") -> str:
    """Both markets' bodies of a JSON feed with a validity flag, for the loads."""
    parts = []
    for market in ("listed", "otc"):
        rows_key, header_key, width = JSON_LAYOUTS[(feed, market)]
        rows = f"TRY_CAST(json_extract(body, '$.{rows_key}') AS VARCHAR[][])"
        widths = f"coalesce(list_bool_and(list_transform({rows}, lambda x: len(x) = {width})), true)"
        if market == "listed":
            cond = f"json_extract_string(body, '$.stat') = 'OK' AND json_array_length(json_extract(body, '$.{header_key}')) = {width}"
        else:
            cond = f"len({rows}) > 0"
        parts.append(
            f"""SELECT market, as_of, fetched_at, url,
         CASE WHEN json_valid(body) THEN {rows} END AS rows,
         CASE WHEN json_valid(body) THEN coalesce({rows} IS NOT NULL AND {cond} AND {widths}, false) ELSE false END AS ok
  FROM landed_payloads WHERE feed = '{feed}' AND market = '{market}' AND {where}"""
        )
    return "\n  UNION ALL\n  ".join(parts)


def quote_bodies_sql(where: str = "TRUE") -> str:
    """Both markets' quote bodies with a validity flag, for the loads."""
    return feed_bodies_sql("quotes", where)


def _flow_sql(cells: dict[str, tuple[str, str, str]]) -> str:
    out = []
    for c in ("foreigner", "foreign_investor", "foreign_dealer_self", "dealer", "dealer_self", "dealer_hedging", "investment_trust"):
        b, s, n = cells[c]
        out += [f"{b} AS {c}_buy", f"{s} AS {c}_sell", f"{n} AS {c}_balance"]
    return ",\n  ".join(out)


def _listed_flow_cells() -> dict[str, tuple[str, str, str]]:
    base = {"foreign_investor": (2, 3), "foreign_dealer_self": (5, 6), "investment_trust": (8, 9), "dealer_self": (12, 13), "dealer_hedging": (15, 16)}
    cells = {k: (_n(b), _n(s), f"({_n(b)} - {_n(s)})") for k, (b, s) in base.items()}
    for total, (x, y) in {"foreigner": ("foreign_investor", "foreign_dealer_self"), "dealer": ("dealer_self", "dealer_hedging")}.items():
        b = f"({cells[x][0]} + {cells[y][0]})"
        s = f"({cells[x][1]} + {cells[y][1]})"
        cells[total] = (b, s, f"({b} - {s})")
    return cells


LISTED_FLOW_CELLS_SQL = f"""as_of AS date, trim(c[1]) AS stock_id,
  {_flow_sql(_listed_flow_cells())}"""

OTC_FLOW_CELLS_SQL = f"""as_of AS date, trim(c[1]) AS stock_id,
  {_flow_sql({k: (_n(i), _n(i + 1), _n(i + 2)) for k, i in {"foreign_investor": 2, "foreign_dealer_self": 5, "foreigner": 8, "investment_trust": 11, "dealer_self": 14, "dealer_hedging": 17, "dealer": 20}.items()})}"""

DECODE_LISTED_FLOWS_SQL = f"""
WITH {_json_bodies_sql("flows", "listed")}
SELECT DISTINCT as_of AS date, trim(c[1]) AS stock_id,
  {_flow_sql(_listed_flow_cells())}
FROM r
"""

DECODE_OTC_FLOWS_SQL = f"""
WITH {_json_bodies_sql("flows", "otc")}
SELECT DISTINCT as_of AS date, trim(c[1]) AS stock_id,
  {_flow_sql({k: (_n(i), _n(i + 1), _n(i + 2)) for k, i in {"foreign_investor": 2, "foreign_dealer_self": 5, "foreigner": 8, "investment_trust": 11, "dealer_self": 14, "dealer_hedging": 17, "dealer": 20}.items()})}
FROM r
"""


def _totals_sql(market: str) -> str:
    return f"""
WITH {_json_bodies_sql("totals", market)}
SELECT date, volume, value, turnover, "index", spread FROM (
  SELECT {_roc(0)} AS date, {_n(1)} AS volume, {_n(2)} AS value, {_n(3)} AS turnover,
         {_n(4, _P)} AS "index", {_n(5, _P)} AS spread, fetched_at FROM r)
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC) = 1
"""


def _index_sql(market: str) -> str:
    d = _roc(0) if market == "listed" else "TRY_CAST(strptime(trim(c[1]), '%Y/%m/%d') AS DATE)"
    q = "DECIMAL(8,2)"
    return f"""
WITH {_json_bodies_sql("index", market)}
SELECT date, open, high, low, close FROM (
  SELECT {d} AS date, {_n(1, q)} AS open, {_n(2, q)} AS high, {_n(3, q)} AS low, {_n(4, q)} AS close, fetched_at FROM r)
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC) = 1
"""


def _summary_sql(market: str) -> str:
    labels = LISTED_SUMMARY_LABELS if market == "listed" else OTC_SUMMARY_LABELS
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in labels.items())
    label = "trim(c[1])" if market == "listed" else "regexp_replace(trim(replace(c[1], '　', '')), '\\(元\\)$', '')"
    balance = _n(3) if market == "listed" else f"({_n(1)} - {_n(2)})"
    return f"""
WITH {_json_bodies_sql("flow_summary", market)}
SELECT * FROM (
  SELECT as_of AS date, CASE {label} {cases} END AS class, {_n(1)} AS buy, {_n(2)} AS sell, {balance} AS balance FROM r)
WHERE class IS NOT NULL
"""


DECODE_LISTED_TOTALS_SQL = _totals_sql("listed")
DECODE_OTC_TOTALS_SQL = _totals_sql("otc")
DECODE_LISTED_INDEX_SQL = _index_sql("listed")
DECODE_OTC_INDEX_SQL = _index_sql("otc")
DECODE_LISTED_FLOW_SUMMARY_SQL = _summary_sql("listed")
DECODE_OTC_FLOW_SUMMARY_SQL = _summary_sql("otc")


def totals_cells_sql() -> str:
    return (
        f"{_roc(0)} AS date, {_n(1)} AS volume, {_n(2)} AS value, {_n(3)} AS turnover, "
        f"{_n(4, _P)} AS \"index\", {_n(5, _P)} AS spread"
    )


def index_cells_sql(market: str) -> str:
    d = _roc(0) if market == "listed" else "TRY_CAST(strptime(trim(c[1]), '%Y/%m/%d') AS DATE)"
    q = "DECIMAL(8,2)"
    return f"{d} AS date, {_n(1, q)} AS open, {_n(2, q)} AS high, {_n(3, q)} AS low, {_n(4, q)} AS close"


def summary_cells_sql(market: str) -> str:
    labels = LISTED_SUMMARY_LABELS if market == "listed" else OTC_SUMMARY_LABELS
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in labels.items())
    label = "trim(c[1])" if market == "listed" else "regexp_replace(trim(replace(c[1], '　', '')), '\\(元\\)$', '')"
    balance = _n(3) if market == "listed" else f"({_n(1)} - {_n(2)})"
    return f"as_of AS date, CASE {label} {cases} END AS class, {_n(1)} AS buy, {_n(2)} AS sell, {balance} AS balance"
