"""Whether more staff and money go with better benchmark compliance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstats.operators.hospitals import hospital_years
from wardstats.plans.load import Warehouse

FACTORS = ("nursing_fte", "physician_fte", "spend_millions")
# Variation below this share of a factor's own is taken for rounding noise.
NOISE = 1e-10


def staffing_effects(wh: Warehouse) -> DataFrame:
    """Effect of each factor on compliance (percentage points per unit), with its standard error.

    A least-squares model with a level for every hospital and every fiscal year, so neither lasting differences
    between hospitals nor national changes count as effects. Subtracting each hospital's means removes the hospital
    levels; what remains are sums per pair of years, which one aggregation yields however many hospitals there are.
    An effect that the rows don't determine is NULL.
    """
    used = hospital_years(wh).select(
        "hospital_id", "fiscal_year", "avg_pct", F.col("nursing_fte").cast("double").alias("nursing_fte"),
        F.col("physician_fte").cast("double").alias("physician_fte"), (F.col("actual_spend_cad") / 1e6).alias("spend_millions"),
    ).dropna()
    years = sorted({int(r["fiscal_year"]) for r in wh.periods.select("fiscal_year").distinct().collect()})
    columns = [*FACTORS, "avg_pct"]
    hospital = Window.partitionBy("hospital_id")
    centred = used.select(
        "hospital_id", "fiscal_year", *columns,
        *[(F.col(c) - F.avg(c).over(hospital)).alias(f"{c}_off") for c in columns],
        F.collect_set("fiscal_year").over(hospital).alias("years"),
    )
    share = 1 / F.size("years")
    sums = centred.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(share).alias("hospitals"),
        F.array(*[F.sum(F.when(F.array_contains("years", y), share).otherwise(0.0)) for y in years]).alias("shared"),
        F.array(*[F.sum(f"{c}_off") for c in columns]).alias("offsets"),
        F.array(*[F.sum(F.col(f"{a}_off") * F.col(f"{b}_off")) for a in columns for b in columns]).alias("products"),
        F.array(*[F.sum(F.col(c) * F.col(c)) for c in columns]).alias("squares"),
    ).collect()
    rows = sum(r["rows"] for r in sums)
    effects = _solve(sums, years, len(columns)) if rows else [(None, None)] * len(FACTORS)
    return wh.spark.createDataFrame(
        [(name, effect, error, rows) for name, (effect, error) in zip(FACTORS, effects)],
        "factor string, effect double, std_error double, hospital_years bigint")


def _solve(sums: list, years: list[int], n: int) -> list[tuple[float | None, float | None]]:
    """Effects and standard errors from the sums per year; the last of the ``n`` columns is the one explained."""
    place = [years.index(r["fiscal_year"]) for r in sums]
    present = np.diag([float(r["rows"]) for r in sums]) - np.array([r["shared"] for r in sums])[:, place]
    offsets = np.array([r["offsets"] for r in sums])
    products = np.sum([r["products"] for r in sums], axis=0).reshape(n, n)
    inverse = np.linalg.pinv(present, rcond=NOISE, hermitian=True)
    left = products - offsets.T @ inverse @ offsets  # what hospitals' and years' levels leave unexplained
    own = np.diag(products)[:-1]
    varied = (own > 1e-24 * np.sum([r["squares"] for r in sums], axis=0)[:-1]) & (np.diag(left)[:-1] > NOISE * own)
    scale = np.where(varied, np.sqrt(np.where(varied, own, 1.0)), np.inf)
    values, vectors = np.linalg.eigh(left[:-1, :-1] / np.outer(scale, scale))
    real = values > NOISE
    solved = (vectors[:, real] / values[real]) @ vectors[:, real].T / np.outer(scale, scale)
    known = varied & (np.abs(vectors[:, ~real]).max(axis=1, initial=0.0, where=varied[:, None]) < 1e-5)
    effect = solved @ left[:-1, -1]
    rest = max(0.0, left[-1, -1] - effect @ left[:-1, -1])
    rows, hospitals = sum(r["rows"] for r in sums), round(sum(r["hospitals"] for r in sums))
    free = rows - hospitals - np.linalg.matrix_rank(present, tol=NOISE * rows, hermitian=True) - int(real.sum())
    errors = np.sqrt(rest / free * np.diag(solved)) if free > 0 else [None] * (n - 1)
    return [(float(b), None if e is None else float(e)) if k else (None, None) for k, b, e in zip(known, effect, errors)]
