"""Stored tables of the equity lake: names, schemas and readers.

A lake is a folder holding one Parquet dataset per table at ``{root}/{name}.parquet``
(a single file or a directory of part files). Readers select columns early so the
scan's ``ReadSchema`` carries only what a job needs.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

# Investor classes of the per-stock flow table, in stored column order.
FLOW_CLASSES = (
    "foreigner",
    "foreign_investor",
    "foreign_dealer_self",
    "dealer",
    "dealer_self",
    "dealer_hedging",
    "investment_trust",
)
FLOW_MEASURES = ("buy", "sell", "balance")
FLOW_COLUMNS = tuple(f"{c}_{m}" for c in FLOW_CLASSES for m in FLOW_MEASURES)

PRICE_COLUMNS = (
    "date",
    "stock_id",
    "volume",
    "value",
    "open",
    "high",
    "low",
    "close",
    "spread",
    "turnover",
)

PRICE_SCHEMA = (
    "date date, stock_id string, volume bigint, value bigint, open decimal(7,2), "
    "high decimal(7,2), low decimal(7,2), close decimal(7,2), spread decimal(7,2), turnover bigint"
)
FLOW_SCHEMA = "date date, stock_id string, " + ", ".join(f"{c} bigint" for c in FLOW_COLUMNS)
REVENUE_SCHEMA = "year smallint, month smallint, stock_id string, monthly_revenue bigint, note string"
STOCK_INFO_SCHEMA = (
    "stock_id string, stock_name string, industry_id string, industry_name string, "
    "list_type string, list_status string"
)
CATEGORY_SCHEMA = (
    "source string, industry_name string, stream string, subindustry_name string, "
    "stock_id string, stock_name string, link string"
)
HOLIDAY_SCHEMA = "date date, year string, holiday string"
WATERMARK_SCHEMA = "table_name string, latest_date date, frequency string"

# Logical keys of the stored tables.
TABLE_KEYS = {
    "daily_stock_price": ("date", "stock_id"),
    "daily_institution_trade": ("date", "stock_id"),
    "monthly_revenue": ("year", "month", "stock_id"),
    "stock_info": ("stock_id",),
    "daily_total_trade": ("date",),
    "strategy_selections": ("date", "stock_id", "strategy_name"),
}

# Listing types as stored in stock_info.list_type and the market each trades on.
LIST_TYPE_LISTED = "上市"
LIST_TYPE_OTC = "上櫃"
# Listing status values of stock_info.list_status.
STATUS_ACTIVE = "上市"
STATUS_DELISTED = "下市"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def versions_path(root: str, name: str) -> str:
    """Where rewritten versions of a table lie, beside the table as it came."""
    return f"{root.rstrip('/')}/{name}.versions"


POINTER_SCHEMA = "version string, schema string, pending string, column string, values array<string>"


def current_pointer(spark: SparkSession, root: str, name: str) -> Row | None:
    """What the pointer beside a table says, if the table has one."""
    try:
        return spark.read.schema(POINTER_SCHEMA).json(f"{versions_path(root, name)}/current").first()
    except AnalysisException:
        return None


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as its last writer left it: the version that the pointer beside
    it names, or the table's own files if nothing has rewritten them.

    The pointer can also name partitions that lie ready in a folder of their
    own; they stand in for those of the same ``values`` in the table.
    """
    pointer, versions = current_pointer(spark, root, name), versions_path(root, name)
    if pointer is None:
        return spark.read.parquet(table_path(root, name))
    schema = StructType.fromJson(json.loads(pointer.schema))
    read = lambda path: spark.read.schema(schema).parquet(path).select(*schema.names)
    table = read(f"{versions}/{pointer.version}" if pointer.version else table_path(root, name))
    if pointer.pending is None:
        return table
    replaced = F.coalesce(F.col(pointer.column).cast("string").isin(pointer["values"]), F.lit(False))
    return table.where(~replaced).union(read(f"{versions}/{pointer.pending}"))


def read_table(
    spark: SparkSession, root: str, name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read one stored table, optionally projecting columns."""
    df = stored_table(spark, root, name)
    if columns is not None:
        df = df.select(*columns)
    return df


def payloads(spark: SparkSession, root: str, feed: str | None = None, market: str | None = None) -> DataFrame:
    """Landed payload rows, filtered to one feed (and market) at the scan."""
    df = read_table(spark, root, "landed_payloads").withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp")
    )
    if feed is not None:
        df = df.where(F.col("feed") == feed)
    if market is not None:
        df = df.where(F.col("market") == market)
    return df


def all_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed payload rows together with those moved to the archive, if the
    lake has one."""
    landed = payloads(spark, root)
    try:
        archive = read_table(spark, root, "landed_archive")
    except AnalysisException:
        return landed
    return landed.unionByName(archive.select(*[F.col(c).cast(landed.schema[c].dataType) for c in landed.columns]))


# Measures a strategy can ask for by name: (table, column). Monthly revenue
# and fundamentals are aligned to sessions by their own point-in-time rules
# (see the signals plans); these are the daily ones.
MEASURES = {
    "foreign_net": ("daily_institution_trade", "foreigner_balance"),
    "trust_net": ("daily_institution_trade", "investment_trust_balance"),
    "dealer_net": ("daily_institution_trade", "dealer_balance"),
    "volume": ("daily_stock_price", "volume"),
    "value": ("daily_stock_price", "value"),
    "close": ("daily_stock_price", "close"),
    "open": ("daily_stock_price", "open"),
    "roe": ("fundamentals", "roe"),
    "pb": ("fundamentals", "pb"),
}


def scan_table(
    spark: SparkSession, root: str, name: str, columns: Iterable[str] | None = None, where: Column | None = None
) -> DataFrame:
    """A stored table with optional projection and predicate (both reach the
    Parquet scan)."""
    df = read_table(spark, root, name, columns)
    return df.where(where) if where is not None else df


def load_panel(
    spark: SparkSession, root: str, measure: str, start=None, end=None, ids: Iterable[str] | None = None
) -> DataFrame:
    """A named measure as a panel (date, stock_id, value), filtered at the scan."""
    table, column = MEASURES[measure]
    df = read_table(spark, root, table, ("date", "stock_id", column))
    if start is not None:
        df = df.where(F.col("date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(str(end)).cast("date"))
    if ids is not None:
        df = df.where(F.col("stock_id").isin(list(ids)))
    return df.select("date", "stock_id", F.col(column).alias("value")).distinct()
