"""Labels derived from measures: compliance bands, letter grades and threshold classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter grades by exact mean compliance; cuts are in tenths of a percent.
GRADE_CUTS = [(900, "A"), (800, "B"), (700, "C"), (600, "D")]


def grade(sum_tenths: str, count: str, labels: dict[str, str] | None = None) -> Column:
    """Letter grade from the exact unrounded mean of tenths; a NULL mean is F.

    Compares ``sum >= count * cut`` so no mean is ever rounded before grading.
    ``labels`` maps a letter to the text shown (the letter itself by default).
    """
    labels = labels or {}
    s, n = F.col(sum_tenths), F.col(count)
    expr = None
    for cut, letter in GRADE_CUTS:
        cond = (n > 0) & (s >= n * cut)
        text = labels.get(letter, letter)
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr.otherwise(labels.get("F", "F"))


def benchmark_status(pct: Column) -> Column:
    """Met at 90% or more of patients within target, Near-Miss at 70%, else (NULL too) Missed."""
    return F.when(pct >= 90, "Met").when(pct >= 70, "Near-Miss").otherwise("Missed")


def band(value: Column, cuts: list[tuple[float, str]], otherwise: str) -> Column:
    """First label whose lower cut the value reaches; NULL falls to ``otherwise``."""
    expr = None
    for cut, label in cuts:
        cond = value >= cut
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def signed_days(days: Column) -> Column:
    """A change in whole days with its sign, such as ``+12d`` or ``-3d``; no change is ``+0d``."""
    return F.when(days.isNotNull(), F.format_string("%+dd", F.round(days).cast("long")))
