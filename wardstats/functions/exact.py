"""Exact rounding of means and ratios.

Wait measures are one-decimal numbers and reports round their means to a
fixed number of decimals, halves away from zero. Averaging doubles, or
Spark's ``avg`` over decimals (which rounds to a fixed scale first), gets
exact halves wrong. Every mean here is therefore carried as an integer sum of
tenths and a count, and rounded once with integer division. Thresholds on
unrounded means are compared by cross-multiplying, never by dividing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``); exact on longs and decimals."""
    return F.call_function("div", a, b)


def tenths(c: str | Column) -> Column:
    """A one-decimal value as an exact integer count of tenths (long)."""
    return (col(c) * 10).cast("long")


def round_ratio(num: str | Column, den: str | Column, digits: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, as a double.

    ``num`` and ``den`` are integer-valued. NULL when either is NULL or ``den`` is 0.
    """
    # Sums near a long's limit are still exact after scaling.
    n, d = col(num).cast("decimal(20,0)"), col(den).cast("decimal(20,0)")
    scaled = F.abs(n) * (10 ** digits)
    q = idiv(scaled * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed / F.lit(10 ** digits))


def rounded_tenths(sum_tenths: str | Column, count: str | Column) -> Column:
    """Mean of values given in tenths, rounded to one decimal, as a long count of tenths."""
    s, n = col(sum_tenths), col(count)
    q = idiv(F.abs(s) * 2 + n, n * 2)
    return F.when(n > 0, F.when(s < 0, -q).otherwise(q))


def mean_1dp(sum_tenths: str | Column, count: str | Column) -> Column:
    """Mean of one-decimal values rounded to one decimal (double); NULL without values."""
    return rounded_tenths(sum_tenths, count) / F.lit(10)


def tenths_to_double(t: str | Column) -> Column:
    return col(t) / F.lit(10)


def exact_mean(sum_tenths: str | Column, count: str | Column) -> Column:
    """Unrounded mean of one-decimal values (double); NULL without values."""
    s, n = col(sum_tenths), col(count)
    return F.when(n > 0, s.cast("double") / (n * 10).cast("double"))


def mean_at_least(sum_tenths: str | Column, count: str | Column, threshold: float) -> Column:
    """Whether the exact mean (in tenths) is >= ``threshold``; false without values."""
    s, n = col(sum_tenths), col(count)
    limit = int(round(threshold * 10))
    return F.coalesce((n > 0) & (s >= n * limit), F.lit(False))
