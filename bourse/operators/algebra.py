"""Panel algebra on long panels.

A panel is a DataFrame ``(date, stock_id, value)``: the long form of a wide
dates x stocks matrix. Operators that combine two panels first align them
(as-of, on the union of their date axes), then apply a Column expression, so
each binary operator costs one equi-join on (date, stock). Time-series
operators count rows of the panel's date axis, not calendar days: a range
frame over axis numbers treats a date without a row as a missing value, which
is what the wide form would hold, without densifying the panel. Per-date
operators (ranks, deciles, top-k) partition by date, so a group is one
session's stocks.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.panels import asof_panel, decile_bin, number_axis
from bourse.operators.quantiles import exact_quantiles

KEYS = ("date", "stock_id")

_COMPARE: Mapping[str, Callable[[Column, Column], Column]] = {
    "<": operator.lt,
    ">": operator.gt,
    "<=": operator.le,
    ">=": operator.ge,
    "==": operator.eq,
    "!=": operator.ne,
}


def as_panel(df: DataFrame, value: str, date: str = "date", key: str = "stock_id") -> DataFrame:
    """Project a table to a panel (date, stock_id, value)."""
    return df.select(F.col(date).alias("date"), F.col(key).alias("stock_id"), F.col(value).alias("value"))


def with_axis(panel: DataFrame, axis: DataFrame | None = None) -> DataFrame:
    """Add ``axis_no`` from the panel's own date axis (or the one given)."""
    ax = axis if axis is not None else number_axis(panel)
    return panel.join(F.broadcast(ax), "date")


def common_axes(a: DataFrame, b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dates, stocks): the union of both date axes from the later first
    date, and the stocks present in both panels."""
    da, db = a.select("date").distinct(), b.select("date").distinct()
    firsts = [d.agg(F.min("date")).first()[0] for d in (da, db)]
    start = max(firsts) if None not in firsts else None
    dates = da.unionByName(db).distinct()
    dates = dates.where(F.col("date") >= F.lit(start)) if start is not None else dates.limit(0)
    stocks = a.select("stock_id").distinct().intersect(b.select("stock_id").distinct())
    return dates, stocks


def align(a: DataFrame, b: DataFrame) -> DataFrame:
    """(date, stock_id, a, b): both panels on the union of their axes (from
    the later first date) for the stocks in both; each side takes its own
    latest axis date at or before the date, and that date's cell (no filling
    from older rows)."""
    dates, stocks = common_axes(a, b)
    union = number_axis(dates)
    src = {}
    for name, p in (("a", a), ("b", b)):
        ax = p.select("date").distinct().withColumn("_k", F.lit(1))
        src[name] = asof_panel(ax, union, ["_k"], [], "date").select("date", F.col("source_date").alias(f"_d{name}"))
    dmap = F.broadcast(union.join(src["a"], "date", "left").join(src["b"], "date", "left"))
    n = union.agg(F.max("axis_no")).first()[0] or 0
    dense = stocks.select("stock_id", F.explode(F.sequence(F.lit(1), F.lit(max(n, 1)))).alias("axis_no"))
    dense = dense.join(dmap, "axis_no") if n else dense.limit(0).join(dmap, "axis_no")
    ja = a.select(F.col("date").alias("_da"), "stock_id", F.col("value").alias("a"))
    jb = b.select(F.col("date").alias("_db"), "stock_id", F.col("value").alias("b"))
    out = dense.join(ja, ["_da", "stock_id"], "left").join(jb, ["_db", "stock_id"], "left")
    return out.select("date", "stock_id", "a", "b")


def _binary(a: DataFrame, b: DataFrame | object, expr: Callable[[Column, Column], Column]) -> DataFrame:
    if isinstance(b, DataFrame):
        j = align(a, b)
        return j.select("date", "stock_id", expr(F.col("a"), F.col("b")).alias("value"))
    return a.select("date", "stock_id", expr(F.col("value"), F.lit(b)).alias("value"))


def compare(a: DataFrame, op: str, b: DataFrame | object) -> DataFrame:
    """Boolean panel of ``a op b``; a missing value gives false (true for !=)."""
    default = F.lit(op == "!=")
    return _binary(a, b, lambda x, y: F.coalesce(_COMPARE[op](x, y), default))


def numeric(panel: DataFrame) -> DataFrame:
    """A boolean panel as 0 / 1; other panels unchanged."""
    if dict(panel.dtypes).get("value") == "boolean":
        return panel.withColumn("value", F.col("value").cast("int"))
    return panel


def arithmetic(a: DataFrame, op: str, b: DataFrame | object) -> DataFrame:
    """``a op b`` for op in + - * / with a panel or a scalar; booleans act
    as 0 / 1; division by zero gives NULL."""
    fns = {"+": operator.add, "-": operator.sub, "*": operator.mul, "/": F.try_divide}
    if op not in fns:
        raise ValueError(f"unknown operator {op!r}")
    other = numeric(b) if isinstance(b, DataFrame) else (int(b) if isinstance(b, bool) else b)
    return _binary(numeric(a), other, fns[op])


def logic(a: DataFrame, op: str, b: DataFrame) -> DataFrame:
    """AND / OR of two boolean panels after alignment; NULL counts as false."""
    f = {"and": operator.and_, "&": operator.and_, "or": operator.or_, "|": operator.or_}[op]
    return _binary(a, b, lambda x, y: f(F.coalesce(x, F.lit(False)), F.coalesce(y, F.lit(False))))


def weighted_score(panels: Sequence[DataFrame], weights: Sequence[float | str]) -> DataFrame:
    """Exact decimal linear combination of aligned panels (NULL if any input
    is NULL), e.g. 0.6 x ROE score + 0.4 x P/B score."""
    out = panels[0].select("date", "stock_id", F.col("value").alias("_v0"))
    for i, p in enumerate(panels[1:], start=1):
        out = out.join(p.select("date", "stock_id", F.col("value").alias(f"_v{i}")), list(KEYS))
    total = None
    for i, w in enumerate(weights):
        d = Decimal(str(w))
        term = F.col(f"_v{i}").cast("decimal(20,6)") * F.lit(d)
        total = term if total is None else total + term
    return out.select("date", "stock_id", total.alias("value"))


# ------------------------------------------------------------------ windows


def _frame_panel(panel: DataFrame, axis: str) -> tuple[DataFrame, Window]:
    """The panel with an order column and the per-stock window over it:
    ``axis='panel'`` numbers the panel's date axis (a missing date is a gap),
    ``axis='stock'`` numbers each stock's own rows."""
    if axis == "panel":
        p = with_axis(panel)
    elif axis == "stock":
        p = panel.withColumn("axis_no", F.row_number().over(Window.partitionBy("stock_id").orderBy("date")))
    else:
        raise ValueError("axis must be 'panel' or 'stock'")
    return p, Window.partitionBy("stock_id").orderBy("axis_no")


def shift(panel: DataFrame, n: int, axis: str = "panel") -> DataFrame:
    """Value n axis rows earlier (n > 0, a lag) or -n rows later (a lead)."""
    p, w = _frame_panel(panel, axis)
    return p.select("date", "stock_id", F.first("value").over(w.rangeBetween(-n, -n)).alias("value"))


def lag(panel: DataFrame, n: int = 1, axis: str = "panel") -> DataFrame:
    return shift(panel, n, axis)


def lead(panel: DataFrame, n: int = 1, axis: str = "panel") -> DataFrame:
    return shift(panel, -n, axis)


def rolling(panel: DataFrame, n: int, agg: str = "avg", min_periods: int | None = None, axis: str = "panel") -> DataFrame:
    """Rolling ``agg`` (avg, max, min, sum) over the last n axis rows; NULL
    unless ``min_periods`` (default n) values are present."""
    p, w = _frame_panel(panel, axis)
    frame = w.rangeBetween(1 - n, 0)
    fn = {"avg": F.avg, "max": F.max, "min": F.min, "sum": F.sum}[agg]
    need = n if min_periods is None else min_periods
    return p.select("date", "stock_id", F.when(F.count("value").over(frame) >= need, fn("value").over(frame)).alias("value"))


def sma(panel: DataFrame, n: int, min_periods: int | None = None, axis: str = "panel") -> DataFrame:
    return rolling(panel, n, "avg", min_periods, axis)


def rolling_high(panel: DataFrame, n: int = 12, min_periods: int = 6, axis: str = "panel") -> DataFrame:
    """(date, stock_id, value, high, at_high): the rolling maximum and whether
    the value equals it."""
    p, w = _frame_panel(panel, axis)
    frame = w.rangeBetween(1 - n, 0)
    high = F.when(F.count("value").over(frame) >= min_periods, F.max("value").over(frame))
    out = p.select("date", "stock_id", "value", high.alias("high"))
    return out.withColumn("at_high", F.coalesce(F.col("value") == F.col("high"), F.lit(False)))


def pct_change(panel: DataFrame, n: int = 1, axis: str = "panel") -> DataFrame:
    """x / x n rows earlier - 1; NULL across a gap or a zero."""
    p, w = _frame_panel(panel, axis)
    prev = F.first("value").over(w.rangeBetween(-n, -n))
    return p.select("date", "stock_id", (F.try_divide(F.col("value").cast("double"), prev.cast("double")) - 1).alias("value"))


def signed_change(panel: DataFrame, axis: str = "panel") -> DataFrame:
    """(x - previous) / |previous|, which keeps its sign for negative flows."""
    p, w = _frame_panel(panel, axis)
    prev = F.first("value").over(w.rangeBetween(-1, -1))
    return p.select(
        "date", "stock_id", F.try_divide((F.col("value") - prev).cast("double"), F.abs(prev).cast("double")).alias("value")
    )


def rising_streak(panel: DataFrame, n: int = 3, axis: str = "panel") -> DataFrame:
    """True where the last n changes are all rises (n + 1 values, no gap)."""
    p, w = _frame_panel(panel, axis)
    up = F.coalesce(F.col("value") > F.first("value").over(w.rangeBetween(-1, -1)), F.lit(False))
    p = p.withColumn("_up", up)
    return p.select("date", "stock_id", (F.count_if("_up").over(w.rangeBetween(1 - n, 0)) == n).alias("value"))


def consecutive(panel: DataFrame, direction: str = "rise", n: int = 3, axis: str = "panel") -> DataFrame:
    """True where the value (already a change) is > 0 ('rise') or < 0
    ('fall') on each of the last n axis rows."""
    p, w = _frame_panel(panel, axis)
    hit = F.col("value") > 0 if direction == "rise" else F.col("value") < 0
    p = p.withColumn("_hit", F.coalesce(hit, F.lit(False)))
    return p.select("date", "stock_id", (F.count_if("_hit").over(w.rangeBetween(1 - n, 0)) == n).alias("value"))


def decile_score(panel: DataFrame, higher_is_better: bool = True) -> DataFrame:
    """Per date, right-closed quantile bins 0-9 over non-missing values;
    score = bin + 1 when higher is better, else 10 - bin."""
    v = panel.where(F.col("value").isNotNull())
    edges = exact_quantiles(v, ["date"], "value").select("date", F.col("edges").alias("_e"))
    b = decile_bin(F.col("value"), F.col("_e"))
    score = b + 1 if higher_is_better else F.lit(10) - b
    return v.join(edges, "date").select("date", "stock_id", score.cast("int").alias("value"))


def every_nth_date(panel: DataFrame, period: int) -> DataFrame:
    """Rows on axis rows 0, period, 2 x period ... of the panel's axis."""
    ax = number_axis(panel)
    keep = ax.where(((F.col("axis_no") - 1) % period) == 0).select("date")
    return panel.join(F.broadcast(keep), "date", "left_semi")


def period_end_sample(panel: DataFrame, unit: str = "quarter") -> DataFrame:
    """Rows on the last axis date of each calendar ``unit``."""
    ends = panel.select("date").distinct().groupBy(F.date_trunc(unit, "date")).agg(F.max("date").alias("date"))
    return panel.join(F.broadcast(ends.select("date")), "date", "left_semi")


def top_k_mask(panel: DataFrame, k: int = 10) -> DataFrame:
    """True for the k largest non-missing values per date (ties to the
    smaller id), false elsewhere."""
    w = Window.partitionBy("date").orderBy(F.col("value").desc_nulls_last(), F.col("stock_id"))
    rn = F.row_number().over(w)
    return panel.select("date", "stock_id", (F.col("value").isNotNull() & (rn <= k)).alias("value"))


def signal_edges(signal: DataFrame) -> DataFrame:
    """(date, stock_id, edge): 'entry' where a stock becomes true on the
    signal's date axis (every true stock on the first date enters), 'exit'
    on the first axis date after a run of trues."""
    p = with_axis(signal)
    on = p.where(F.coalesce(F.col("value"), F.lit(False)))
    w = Window.partitionBy("stock_id").orderBy("axis_no")
    runs = on.withColumn("_isl", F.col("axis_no") - F.row_number().over(w)).groupBy("stock_id", "_isl").agg(
        F.min("axis_no").alias("_in"), (F.max("axis_no") + 1).alias("_out")
    )
    ax = F.broadcast(number_axis(signal))
    entries = runs.join(ax.withColumnRenamed("axis_no", "_in"), "_in").select("date", "stock_id", F.lit("entry").alias("edge"))
    exits = runs.join(ax.withColumnRenamed("axis_no", "_out"), "_out").select("date", "stock_id", F.lit("exit").alias("edge"))
    return entries.unionByName(exits)


# ------------------------------------------------------------------ reshaping and sets


def sort_limit(df: DataFrame, order: Sequence[Column], n: int | None = None, offset: int = 0) -> DataFrame:
    """Sorted rows, skipping ``offset`` and keeping ``n`` (a top-k report)."""
    out = df.orderBy(*order)
    if offset:
        out = out.offset(offset)
    return out.limit(n) if n is not None else out


def to_wide(panel: DataFrame, values: Sequence[str], key: str = "stock_id") -> DataFrame:
    """Date x key matrix with one column per listed key value (for output)."""
    return panel.groupBy("date").pivot(key, list(values)).agg(F.first("value")).orderBy("date")


def to_long(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "measure", value: str = "value") -> DataFrame:
    """Melt columns into (ids..., measure, value), keeping missing cells."""
    return df.unpivot(list(ids), list(columns), name, value)


def fold_labels(df: DataFrame, keys: Sequence[str], label: str, value: str, sep: str) -> DataFrame:
    """Per key: the mean of ``value`` and the distinct labels sorted and
    joined by ``sep`` (as for stocks in several sub-industries)."""
    return df.groupBy(*keys).agg(
        F.avg(value).alias(value), F.array_join(F.sort_array(F.collect_set(label)), sep).alias(label)
    )


def snapshot_diff(new: DataFrame, old: DataFrame, empty_as_null: Sequence[str] = ()) -> DataFrame:
    """Rows present on exactly one side, with side 'added' or 'removed';
    NULLs match and listed columns treat '' as NULL."""
    def norm(df: DataFrame) -> DataFrame:
        return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in empty_as_null else F.col(c) for c in df.columns]).distinct()

    n, o = norm(new), norm(old)
    return n.subtract(o).withColumn("side", F.lit("added")).unionByName(o.subtract(n).withColumn("side", F.lit("removed")))


def gap_dates(prices: DataFrame) -> DataFrame:
    """(stock_id, date): calendar days strictly between a stock's consecutive
    rows (every day without a row inside its span)."""
    w = Window.partitionBy("stock_id").orderBy("date")
    nxt = prices.select("stock_id", "date").distinct().withColumn("_next", F.lead("date").over(w))
    gaps = nxt.where(F.datediff("_next", "date") > 1)
    return gaps.select("stock_id", F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("date"))


def complete_dates(listed: DataFrame, otc: DataFrame) -> DataFrame:
    """Dates on which both markets have data."""
    return listed.select("date").distinct().intersect(otc.select("date").distinct())
