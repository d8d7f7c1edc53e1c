"""Numeric column helpers.

All reported figures are rounded half to even, the rule the dashboard uses.
Spark's ``round`` rounds half up and ``bround`` works on the decimal form of
the double, so rounding is done on the scaled double with ``rint``.  Adding
``0.0`` turns a negative zero into ``0.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double column half to even to ``digits`` places; -0.0 becomes 0.0."""
    scale = F.lit(float(10**digits))
    return F.rint(col.cast("double") * scale) / scale + F.lit(0.0)


def pct_change(first: Column, last: Column) -> Column:
    """Simple percent change ``(last / first - 1) * 100`` to 2 places; null when first is 0."""
    ratio = F.try_divide(last.cast("double"), first.cast("double"))
    return round_half_even((ratio - F.lit(1.0)) * F.lit(100.0), 2)


def log_ratio(close: Column, previous: Column) -> Column:
    """``ln(close / previous)`` in double; null when either side is null or zero."""
    ok = (close != 0) & (previous != 0)
    return F.when(ok, F.ln(close.cast("double") / previous.cast("double")))


def real_rate(nominal: Column, inflation: Column) -> Column:
    """Fisher real rate in percent, ``((1 + i/100) / (1 + p/100) - 1) * 100``, to 2 places."""
    growth = F.try_divide(F.lit(1.0) + nominal / F.lit(100.0), F.lit(1.0) + inflation / F.lit(100.0))
    return round_half_even((growth - F.lit(1.0)) * F.lit(100.0), 2)
