"""Rules over panels, as ordinary Python expressions.

A panel is one measure of every stock on every date. Panels and numbers are
added, subtracted, multiplied, divided and compared, and looked up on earlier
dates::

    rule = lambda p: (p.close > p.close.mean(20)) & (p.volume > 1.5 * p.volume.mean(20))

Values are kept as fractions of exact decimals, so a comparison is decided by
the values, never by how a mean or a quotient rounds. Only measures that are
stored as floating-point numbers are compared as such.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Number = int | float | Decimal


class Panel:
    """A value ``top / bottom``; ``bottom`` is never negative, and a number
    unless it differs by row. ``depth`` counts the looks back inside each
    other, which are computed one after another."""

    __hash__ = None

    def __init__(self, panels: Panels, top: Column, bottom: int | Column = 1, depth: int = 0):
        self.panels, self.top, self.bottom, self.depth = panels, top, bottom, depth

    def _with(self, other: Panel | Number, make: Callable[[Panel], tuple[Column, int | Column]]) -> Panel:
        other = other if isinstance(other, Panel) else Panel(self.panels, F.lit(Decimal(str(other))))
        return Panel(self.panels, *make(other), max(self.depth, other.depth))

    def __add__(self, other: Panel | Number) -> Panel:
        return self._with(other, lambda o: (self.top * o.bottom + o.top * self.bottom, self.bottom * o.bottom))

    def __mul__(self, other: Panel | Number) -> Panel:
        return self._with(other, lambda o: (self.top * o.top, self.bottom * o.bottom))

    def __truediv__(self, other: Panel | Number) -> Panel:
        """A quotient by 0 is NULL."""

        def make(o: Panel) -> tuple[Column, Column]:
            top, bottom = self.top * o.bottom, self.bottom * o.top
            return F.when(bottom < 0, -top).otherwise(top), F.when(bottom != 0, F.abs(bottom))

        return self._with(other, make)

    def __neg__(self) -> Panel:
        return self * -1

    def __sub__(self, other: Panel | Number) -> Panel:
        return self + -other

    def __rsub__(self, other: Number) -> Panel:
        return -self + other

    def __rtruediv__(self, other: Number) -> Panel:
        return (self * 0 + other) / self

    __radd__, __rmul__ = __add__, __mul__

    def _compare(self, other: Panel | Number, test: Callable[[Column, Column], Column], missing: bool = False) -> Test:
        sides = self._with(other, lambda o: (self.top * o.bottom, o.top * self.bottom))
        return Test(F.coalesce(test(sides.top, sides.bottom), F.lit(missing)), sides.depth)

    def __lt__(self, other):
        return self._compare(other, lambda a, b: a < b)

    def __le__(self, other):
        return self._compare(other, lambda a, b: a <= b)

    def __gt__(self, other):
        return self._compare(other, lambda a, b: a > b)

    def __ge__(self, other):
        return self._compare(other, lambda a, b: a >= b)

    def __eq__(self, other):
        return self._compare(other, lambda a, b: a == b)

    def __ne__(self, other):
        return self._compare(other, lambda a, b: a != b, missing=True)

    def ago(self, n: int) -> Panel:
        """The value ``n`` dates earlier."""
        return self._back(f"ago {n}", lambda c: F.lag(c, n).over(self.panels.window))

    def mean(self, n: int) -> Panel:
        """The mean of the last ``n`` dates, this one included; NULL unless
        all have a value. Quotients are rounded before they are added."""
        frame = self.panels.window.rowsBetween(1 - n, 0)
        whole = self if isinstance(self.bottom, int) else Panel(self.panels, self.top / self.bottom, 1, self.depth)
        total = whole._back(f"sum {n}", lambda c: F.when(F.count(c).over(frame) == n, F.sum(c).over(frame)))
        return Panel(self.panels, total.top, whole.bottom * n, total.depth)

    def _back(self, label: str, look: Callable[[Column], Column]) -> Panel:
        keep = lambda c: c if isinstance(c, int) else self.panels.held(label, c, look, self.depth)
        return Panel(self.panels, keep(self.top), keep(self.bottom), self.depth + 1)


class Test:
    """Whether a rule, or a part of one, holds; joined by ``&`` and ``|``."""

    def __init__(self, holds: Column, depth: int):
        self.holds, self.depth = holds, depth

    def __and__(self, other: Test) -> Test:
        return Test(self.holds & other.holds, max(self.depth, other.depth))

    def __or__(self, other: Test) -> Test:
        return Test(self.holds | other.holds, max(self.depth, other.depth))


class Panels:
    """The measures of a dense table (one row for every stock and date), by
    name. Looks back are collected here, each once however many rules use it."""

    def __init__(self, table: DataFrame, key: str = "stock_id", order: str = "date"):
        self.table = table
        self.window = Window.partitionBy(key).orderBy(order)
        self.looks: list[dict[str, tuple[str, Column]]] = []

    def __getattr__(self, name: str) -> Panel:
        if name.startswith("_") or name not in self.table.columns:
            raise AttributeError(f"no panel {name!r}")
        kind = self.table.schema[name].dataType.typeName()
        return Panel(self, F.col(name).cast("decimal(20,0)") if kind in ("long", "integer", "short") else F.col(name))

    def held(self, label: str, value: Column, look: Callable[[Column], Column], depth: int) -> Column:
        while len(self.looks) <= depth:
            self.looks.append({})
        name, _ = self.looks[depth].setdefault(f"{label} {value}", (f"_look{depth}_{len(self.looks[depth])}", look(value)))
        return F.col(name)

    def select(self, rules: dict[str, Callable[[Panels], Test]]) -> DataFrame:
        """(strategy_name, *columns of the table) for every row and rule that
        holds there."""
        tests = {name: rule(self) for name, rule in rules.items()}
        table = self.table
        for looks in self.looks:
            table = table.withColumns(dict(looks.values()))
        names = F.array_compact(F.array(*[F.when(t.holds, F.lit(name)) for name, t in tests.items()]))
        return table.select(F.explode(names).alias("strategy_name"), *self.table.columns)
