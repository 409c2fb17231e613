"""Null-safe arithmetic and window helpers.

Market data carries gaps, so every helper returns NULL where a value is
missing, undefined or not finite (division by zero, log of a non-positive
number, infinities, NaN). Spark runs in ANSI mode, where plain ``/`` raises on
a zero divisor, hence ``try_divide`` throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_INF = float("inf")


def finite(c: Column) -> Column:
    """``c`` where it is a finite number, else NULL (NaN and +/-inf become NULL)."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(_INF)), c)


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or the result is not finite."""
    return finite(F.try_divide(a, b))


def ratio_change(cur: Column, prev: Column) -> Column:
    """Relative change cur / prev - 1, NULL when undefined."""
    return finite(F.try_divide(cur, prev) - F.lit(1.0))


def safe_ln(c: Column) -> Column:
    """Natural log, NULL for a non-positive or missing argument."""
    return finite(F.when(c > 0, F.ln(c)))


def series_window(key: str = "Ticker", order: str = "Date") -> WindowSpec:
    """Rows of one series in time order."""
    return Window.partitionBy(key).orderBy(order)


def cumulative(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the n - 1 rows before it."""
    return w.rowsBetween(1 - n, Window.currentRow)


def forward_ffill(c: Column, w: WindowSpec) -> Column:
    """Latest non-null value at or before the row (carried forward without limit)."""
    return F.last(c, ignorenulls=True).over(cumulative(w))
