"""Data-quality operators: rule checks, key violations and quarantine splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def price_rules() -> tuple[tuple[str, Column], ...]:
    """Price-row rules (name, condition), in the order reported."""
    any_price = F.col("open").isNotNull() | F.col("high").isNotNull() | F.col("low").isNotNull() | F.col("close").isNotNull()
    return (
        ("null_stock_id", F.col("stock_id").isNull()),
        ("id_too_long", F.length("stock_id") > 6),
        ("negative", (F.col("volume") < 0) | (F.col("value") < 0) | (F.col("turnover") < 0)),
        ("prices_without_volume", (F.col("volume") == 0) & any_price),
        ("high_below_low", F.col("high") < F.col("low")),
        ("close_outside_range", (F.col("close") < F.col("low")) | (F.col("close") > F.col("high"))),
    )


def broken_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of rules that fire; a rule with a NULL operand does not."""
    return F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    )


def check_constraints(df: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """``df`` with a ``broken`` array column of fired rule names."""
    return df.withColumn("broken", broken_rules(rules if rules is not None else price_rules()))


def key_text(keys: Sequence[str]) -> Column:
    """Key values cast to text joined by '|' (NULL as empty)."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def duplicate_keys(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """(table_name, key, rows, distinct_rows) for key values with more than one row.

    Rows are shuffled once, by key; only those of repeated keys are compared.
    """
    repeated = df.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys))).where(F.col("_rows") > 1)
    per_key = repeated.distinct().groupBy(*keys, F.col("_rows").alias("rows")).agg(F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.select(
        F.lit(table_name).alias("table_name"), key_text(keys).alias("key"), "rows", "distinct_rows"
    )


def duplicate_key_report(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    out = None
    for name, (df, keys) in tables.items():
        part = duplicate_keys(df, name, keys)
        out = part if out is None else out.unionByName(part)
    return out
