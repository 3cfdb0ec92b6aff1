"""Aggregate and arithmetic expressions shared by the analyses.

Counts of establishments are sums of the weight column. A sum over a group
that holds a missing weight is itself missing, rather than silently
skipping the row: a total that hides an unknown is reported as unknown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(col: Column | str) -> Column:
    """Sum of ``col`` over a group; null if any value of the group is null.

    Both parts are plain ``count`` and ``sum`` aggregates, so Spark still
    combines partial results on the map side before the shuffle.
    """
    c = _col(col)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def strict_window_sum(col: Column | str, window: WindowSpec) -> Column:
    """``strict_sum`` over a window partition (no ordering, whole partition)."""
    c = _col(col)
    return F.when(F.count(c).over(window) == F.count(F.lit(1)).over(window), F.sum(c).over(window))


def ratio_half_even(numerator: Column | str, denominator: Column | str, scale: int, digits: int) -> Column:
    """``numerator * scale / denominator`` rounded to ``digits`` decimals, ties to even.

    Both operands are whole numbers. The rounding is decided on the exact
    ratio with integer arithmetic (quotient and remainder in decimal(38,0)),
    so a true tie such as 6.25 always gives 6.2 and a value just above a
    tie is never pulled down by floating-point error. The result is null
    when an operand is null or the denominator is 0.
    """
    num = _col(numerator).cast("decimal(38,0)")
    den = _col(denominator).cast("decimal(38,0)")
    factor = F.lit(scale * 10**digits).cast("decimal(38,0)")
    sign = F.signum(num) * F.signum(den)
    n = F.abs(num) * factor
    d = F.abs(den)
    rem = n % d
    quot = ((n - rem) / d).cast("long")
    twice = rem * 2
    rounded = (
        F.when(twice > d, quot + 1)
        .when(twice == d, quot + F.pmod(quot, F.lit(2)))
        .otherwise(quot)
    )
    value = sign * rounded.cast("double") / F.lit(float(10**digits))
    return F.when(den != 0, value)


def list_position(col: Column | str, values: Sequence[str]) -> Column:
    """1-based position of ``col`` in a literal list; null when absent or null."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.nullif(F.array_position(arr, _col(col)), F.lit(0))
