"""User-function surface: run a user's indicator per stock or a user's
cross-sectional function per date.

An indicator is a pandas callable over a stock's history, which one task can
hold. A date has as many rows as there are stocks, so a function across them
comes in parts that are merged.
A callable over Columns is applied with ``DataFrame.transform`` and stays in
the JVM, which is the fast path whenever the function can be written with
Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_indicator(
    panel: DataFrame, func: Callable[[pd.Series], pd.Series], value: str = "value", out: str = "indicator", by: str = "stock_id", order: str = "date"
) -> DataFrame:
    """Run ``func`` over each ``by`` group's ``order``-sorted ``value`` series;
    adds ``out`` (double). ``func`` receives and returns a pandas Series of
    the same length."""
    keep = [by, order, value]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        res = func(pdf[value].astype("float64"))
        pdf[out] = pd.Series(res, index=pdf.index).astype("float64")
        return pdf

    src = panel.select(*keep).withColumn(value, panel[value].cast("double"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in src.schema.fields) + f", `{out}` double"
    return src.groupBy(by).applyInPandas(run, schema=schema)


@dataclass(frozen=True)
class CrossSection:
    """A function across all stocks of a date, in three parts, so that the
    stocks of one date can be spread over many tasks.

    ``add`` sums up some of the date's values in a few numbers, ``merge``
    joins two such summaries, and ``finish`` returns a result for each value,
    given the summary of all of them. The parts must not depend on how the
    values are divided.
    """

    add: Callable[[pd.Series], Sequence[float]]
    merge: Callable[[Sequence[float], Sequence[float]], Sequence[float]]
    finish: Callable[[pd.Series, Sequence[float]], pd.Series]


def apply_cross_section(
    panel: DataFrame, func: CrossSection, value: str = "value", out: str = "result", by: str = "date", key: str = "stock_id"
) -> DataFrame:
    """Run ``func`` across all keys of each ``by`` group; adds ``out`` (double).

    Rows are dealt by ranges of (``by``, ``key``), so a large group is cut.
    Only its summaries, one for each task, come together.
    """
    rows = panel.select(by, key, F.col(value).cast("double").alias(value)).repartitionByRange(by, key).sortWithinPartitions(by)
    kind = {f.name: f.dataType.simpleString() for f in rows.schema.fields}

    def sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {}
        for batch in batches:
            for group, part in batch.groupby(by)[value]:
                new = func.add(part)
                found[group] = func.merge(found[group], new) if group in found else new
        yield pd.DataFrame({by: list(found), "summary": [[float(x) for x in s] for s in found.values()]})

    def join_up(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({by: parts[by].iloc[:1], "summary": [[float(x) for x in reduce(func.merge, parts["summary"])]]})

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [func.finish(part[value], part["summary"].iloc[0]) for _, part in batch.groupby(by)]
            yield batch.drop(columns="summary").assign(**{out: pd.concat(results) if results else pd.Series(dtype="float64")})

    summary = f"`{by}` {kind[by]}, summary array<double>"
    whole = rows.mapInPandas(sum_up, summary).groupBy(by).applyInPandas(join_up, summary)
    columns = ", ".join(f"`{c}` {kind[c]}" for c in (by, key, value))
    return rows.join(F.broadcast(whole), by).select(by, key, value, "summary").mapInPandas(finish, f"{columns}, `{out}` double")


def apply_columns(panel: DataFrame, func: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a DataFrame-to-DataFrame function written with Spark expressions."""
    return panel.transform(func)
