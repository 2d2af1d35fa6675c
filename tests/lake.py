"""Build small lakes of made-up rows for tests."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from bourse.sources.tables import (
    CATEGORY_SCHEMA,
    FLOW_SCHEMA,
    HOLIDAY_SCHEMA,
    PRICE_SCHEMA,
    REVENUE_SCHEMA,
    STOCK_INFO_SCHEMA,
    WATERMARK_SCHEMA,
)

SCHEMAS = {
    "daily_stock_price": PRICE_SCHEMA,
    "daily_institution_trade": FLOW_SCHEMA,
    "monthly_revenue": REVENUE_SCHEMA,
    "stock_info": STOCK_INFO_SCHEMA,
    "stock_category": CATEGORY_SCHEMA,
    "closed_date": HOLIDAY_SCHEMA,
    "latest_updated_date": WATERMARK_SCHEMA,
    "fundamentals": "date date, stock_id string, roe double, pb double",
    "strategy_selections": "date date, stock_id string, strategy_name string, select_status boolean",
    "fills": "portfolio_id string, date date, stock_id string, side string, price decimal(7,2), lots bigint",
    "landed_payloads": "feed string, market string, as_of date, fetched_at timestamp, url string, body string",
    "landed_archive": "feed string, market string, as_of date, fetched_at timestamp, url string, body string",
}


def write_lake(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows as ``{folder}/{name}.parquet``."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
