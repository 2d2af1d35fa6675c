"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def compare(spark_df, root: str, sql: str, rel: float = 1e-9, exclude_sql: str | None = None, key: str = "stock_id") -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows (floats within rel).

    ``exclude_sql`` lists ``key`` values whose result is not defined by the
    job's rules (e.g. a stock with conflicting rows); both sides drop them.
    """
    got = spark_df.toPandas()
    want = duckdb_frame(root, sql)
    if exclude_sql:
        drop = set(duckdb_frame(root, exclude_sql)[key].dropna())
        got = got[~got[key].isin(drop)]
        want = want[~want[key].isin(drop)]
    cols = list(got.columns)
    if list(want.columns) != cols:
        return False, f"columns differ: {cols} vs {list(want.columns)}"
    a, b = rows_of(got, cols), rows_of(want, cols)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            return False, f"first difference: spark {x} vs sql {y}"
    return True, f"{len(a)} rows match"
