"""Exact decimal rounding in integer arithmetic.

Reports round half away from zero. Doing that on doubles misrounds values such as
1.005, so ratios are rounded in scaled integers and converted to double last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _half_up_div(n: Column, d: Column) -> Column:
    """round(n / d) half away from zero for integer n and positive integer d, as a long.

    floor((2|n| + d) / 2d) is exact here: quotients stay far below 2^52.
    """
    q = F.floor((F.abs(n) * 2 + d) / (d * 2)).cast("long")
    return F.signum(n).cast("long") * q


def round_ratio(num, den, digits: int = 1, scale: int = 1) -> Column:
    """scale × num / den rounded half away from zero to `digits` decimals, as a double.

    num and den are integer columns; NULL when den is 0 or NULL.
    """
    n = _col(num).cast("long") * F.lit(scale * 10**digits)
    d = _col(den).cast("long")
    return F.when(d > 0, (_half_up_div(n, d) / F.lit(10**digits)).cast("double"))


def round_tenths(tenths, digits: int) -> Column:
    """A value held as integer tenths, rounded half away from zero to `digits` (0 or 1) decimals."""
    t = _col(tenths).cast("long")
    if digits >= 1:
        return (t / F.lit(10)).cast("double")
    return _half_up_div(t, F.lit(10)).cast("double")


def tenths_to_double(tenths) -> Column:
    """A count of tenths as a double with one decimal."""
    return (_col(tenths) / F.lit(10)).cast("double")


def minutes_tenths(seconds) -> Column:
    """seconds / 60 rounded half away from zero to tenths of a minute, as a long count of tenths."""
    return _half_up_div(_col(seconds).cast("long"), F.lit(6))


def hours_from_tenths(minute_tenths) -> Column:
    """A sum of minutes held as tenths, divided by 60 and rounded to one decimal hour."""
    return round_ratio(minute_tenths, F.lit(600), digits=1)
