"""Column functions for feed cells and report formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_period(date: Column, style: str) -> Column:
    """A date as a feed's period key: 'yyyymmdd' (20241202), 'yyyymm'
    (202412), 'roc_date' (113/12/02) or 'roc_month' (113/12)."""
    roc = (F.year(date) - 1911).cast("string")
    if style == "yyyymmdd":
        return F.date_format(date, "yyyyMMdd")
    if style == "yyyymm":
        return F.date_format(date, "yyyyMM")
    if style == "roc_date":
        return F.concat_ws("/", roc, F.date_format(date, "MM"), F.date_format(date, "dd"))
    if style == "roc_month":
        return F.concat_ws("/", roc, F.date_format(date, "MM"))
    raise ValueError(f"unknown period style {style!r}")


def split_fields(text: Column, sep: str = " ", limit: int = 2) -> Column:
    """Split 'id name' text into at most ``limit`` parts."""
    return F.split(text, sep, limit)


def join_ids(ids: Column, sep: str = ",") -> Column:
    """An id list as one text cell."""
    return F.array_join(ids, sep)


def scale_units(value: Column, factor: int | float, places: int | None = None) -> Column:
    """Multiply (thousands to units) or divide (shares to lots, factor < 1)
    and optionally round half-even to ``places``."""
    out = value * F.lit(factor)
    return F.bround(out, places) if places is not None else out
