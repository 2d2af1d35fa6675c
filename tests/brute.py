"""Straightforward pandas restatements of the signal rules, used to check
the Spark jobs on small lakes. They loop and pivot freely: clarity over speed."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd

OVERRIDES = {(2020, 1): dt.date(2020, 2, 15), (2022, 1): dt.date(2022, 2, 14)}


def table(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def sessions(root: str) -> list[dt.date]:
    closed = set(pd.to_datetime(table(root, "closed_date")["date"]).dt.date)
    years = [d.year for d in closed]
    d, end, out = dt.date(min(years), 1, 1), dt.date(max(years), 12, 31), []
    while d <= end:
        if d.weekday() < 5 and d not in closed:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def visible_from(year: int, month: int, cal: list[dt.date]):
    ann = OVERRIDES.get((year, month))
    if ann is None:
        ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
        ann = dt.date(ny, nm, 10)
    later = [d for d in cal if d >= ann]
    return later[0] if later else None


def monthly_revenue(root: str) -> pd.DataFrame:
    r = table(root, "monthly_revenue").dropna(subset=["stock_id", "year", "month"])
    g = r.groupby(["stock_id", "year", "month"], as_index=False)["monthly_revenue"].max()
    g["mi"] = g["year"].astype(int) * 12 + g["month"].astype(int) - 1
    return g


def latest_visible(rev: pd.DataFrame, cal, dates, value: str) -> dict:
    """{(date, stock): value of the latest visible month}"""
    vis = {(y, m): visible_from(int(y), int(m), cal) for y, m in set(zip(rev["year"], rev["month"]))}
    out = {}
    for sid, grp in rev.groupby("stock_id"):
        months = sorted(((vis[(y, m)], mi, v) for y, m, mi, v in zip(grp["year"], grp["month"], grp["mi"], grp[value]) if vis[(y, m)] is not None))
        for d in dates:
            seen = [(mi, v) for vf, mi, v in months if vf <= d]
            if seen:
                out[(d, sid)] = max(seen)[1]
    return out


def flow_momentum(root: str, period: int = 30) -> set:
    p = table(root, "daily_stock_price")
    f = table(root, "daily_institution_trade")
    axis = sorted(set(pd.to_datetime(p["date"].dropna()).dt.date))
    stocks = sorted(set(p["stock_id"].dropna()) & set(f["stock_id"].dropna()))
    p = p.assign(date=pd.to_datetime(p["date"]).dt.date)
    f = f.assign(date=pd.to_datetime(f["date"]).dt.date)
    vol = p.dropna(subset=["stock_id"]).groupby(["date", "stock_id"])["volume"].max().unstack().reindex(index=axis, columns=stocks)
    fb = f.dropna(subset=["stock_id"]).groupby(["date", "stock_id"])["foreigner_balance"].max().unstack().reindex(index=axis, columns=stocks)
    fb, vol = fb.astype(float), vol.astype(float)
    c1 = fb.rolling(5).mean() > fb.rolling(10).mean()
    c2 = vol >= vol.rolling(5).mean()
    rev = monthly_revenue(root)
    rev = rev.sort_values(["stock_id", "mi"])
    by = {(s, mi): v for s, mi, v in zip(rev["stock_id"], rev["mi"], rev["monthly_revenue"])}

    def growth(s, mi):
        a, b = by.get((s, mi)), by.get((s, mi - 1))
        if a is None or b is None or pd.isna(a) or pd.isna(b) or b == 0:
            return None
        return a / b - 1

    rev["rise3"] = [all((g := growth(s, mi - k)) is not None and g > 0 for k in range(3)) for s, mi in zip(rev["stock_id"], rev["mi"])]
    cal = sessions(root)
    sampled = axis[::period]
    rise = latest_visible(rev, cal, sampled, "rise3")
    out = set()
    for d in sampled:
        for s in stocks:
            if bool(c1.at[d, s]) and bool(c2.at[d, s]) and rise.get((d, s), False):
                out.add((d, s))
    return out


def deciles(values: pd.Series) -> np.ndarray:
    return np.quantile(values.to_numpy(dtype=float), [i / 10 for i in range(11)])


def bin_of(v, edges) -> int:
    return int(sum(1 for e in edges[1:10] if e < v))


def value_quality(root: str, k: int = 10) -> set:
    p = table(root, "daily_stock_price")
    axis = sorted(set(pd.to_datetime(p["date"].dropna()).dt.date))
    q_end = {}
    for d in axis:
        key = (d.year, (d.month - 1) // 3)
        q_end[key] = max(q_end.get(key, d), d)
    ends = sorted(q_end.values())
    fu = table(root, "fundamentals")
    fu = fu.assign(date=pd.to_datetime(fu["date"]).dt.date)
    fu["roe"] = fu["roe"].where(~fu["roe"].isna())
    fu["pb"] = fu["pb"].where(~fu["pb"].isna())
    fu = fu.groupby(["stock_id", "date"], as_index=False)[["roe", "pb"]].max()
    rev = monthly_revenue(root).sort_values(["stock_id", "mi"])
    by = {(s, mi): v for s, mi, v in zip(rev["stock_id"], rev["mi"], rev["monthly_revenue"])}

    def rev2(s, mi):
        a, b = by.get((s, mi)), by.get((s, mi - 1))
        if a is None or b is None or pd.isna(a) or pd.isna(b):
            return None
        return a + b

    tests = []
    for s, mi in zip(rev["stock_id"], rev["mi"]):
        cur = rev2(s, mi)
        window = [x for x in (rev2(s, mi - j) for j in range(12)) if x is not None]
        tests.append(cur is not None and len(window) >= 6 and cur == max(window))
    rev["test"] = tests
    cal = sessions(root)
    test_at = latest_visible(rev, cal, ends, "test")
    picks = set()
    for d in ends:
        latest = fu[fu["date"] <= d].sort_values("date").groupby("stock_id").tail(1)
        latest = latest[latest["roe"].notna() | latest["pb"].notna()]
        if latest.empty:
            continue
        re_, pe = latest["roe"].dropna(), latest["pb"].dropna()
        redges = deciles(re_) if len(re_) else None
        pedges = deciles(pe) if len(pe) else None
        vals = []
        for s, roe, pb in zip(latest["stock_id"], latest["roe"], latest["pb"]):
            if pd.isna(roe) or pd.isna(pb):
                continue
            score = (6 * (bin_of(roe, redges) + 1) + 4 * (10 - bin_of(pb, pedges))) / 10
            vals.append((-(score if test_at.get((d, s), False) else 0.0), s))
        for _, s in sorted(vals)[:k]:
            picks.add((d, s))
    return picks
