"""Partial sums of wait rows, and attaching dimension attributes to them.

Wait rows are aggregated to the grain an analysis needs *before* they meet the
wide hospital dimension: reports then join one row per hospital (or per
hospital and year) instead of one per wait row, and the aggregation's own
shuffle on ``hospital_id`` already co-locates the rows for a join on that key.
The procedure and period dimensions are fixed and tiny, so they are broadcast.

Every mean is carried as an exact sum of tenths and a count of non-NULL values
(see :mod:`wardstats.functions.exact`); partial sums merge by plain addition.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats import schema as S
from wardstats.functions.exact import tenths
from wardstats.plans.load import Warehouse

# Sums carried for each group of wait rows.
SUMS = ("rows", "patients", "p90_s", "p90_n", "pct_s", "pct_n")

# What reports on places tell apart.
PLACE = ("province_name", "province_code", "urban_rural")


def wait_sums() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rows"),
        F.sum("patient_count").alias("patients"),
        F.sum(tenths("p90_wait_days")).alias("p90_s"),
        F.count("p90_wait_days").alias("p90_n"),
        F.sum(tenths("pct_within_benchmark")).alias("pct_s"),
        F.count("pct_within_benchmark").alias("pct_n"),
    ]


def are_sums(waits: DataFrame) -> bool:
    """Whether a wait table holds sums of wait rows, as :func:`summed_warehouses` stores them, instead of the rows."""
    return set(SUMS) <= set(waits.columns)


def merged_sums(*extra: str) -> list[Column]:
    """Re-aggregates partial sums (and any ``extra`` additive columns)."""
    return [F.sum(c).alias(c) for c in (*SUMS, *extra)]


def partial(wh: Warehouse, *keys: str, where: Column | None = None, extra: list[Column] = ()) -> DataFrame:
    """Wait rows aggregated by ``keys`` (columns of the wait table)."""
    w = wh.wait_times if where is None else wh.wait_times.where(where)
    return w.groupBy(*keys).agg(*(merged_sums() if are_sums(w) else wait_sums()), *extra)


def _row_sums(extra: dict[str, Column]) -> list[Column]:
    """The additive sums of a single wait row, named as in :func:`wait_sums`."""
    p90, pct = F.col("p90_wait_days"), F.col("pct_within_benchmark")
    return [
        F.lit(1).cast("long").alias("rows"),
        F.col("patient_count").cast("long").alias("patients"),
        tenths(p90).alias("p90_s"),
        p90.isNotNull().cast("long").alias("p90_n"),
        tenths(pct).alias("pct_s"),
        pct.isNotNull().cast("long").alias("pct_n"),
        *[e.cast("long").alias(name) for name, e in extra.items()],
    ]


def contributions(wh: Warehouse, *keys: str, rows: DataFrame | None = None,
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """Additive sums of wait rows at ``keys``, to be joined to hospitals and then re-aggregated.

    When the hospital table is known to be small it is broadcast, so each wait
    row contributes its own sums: the join happens map-side and a single
    aggregation follows. Otherwise the rows are first summed by ``keys``, so
    only the reduced rows are shuffled to meet the hospital table. Either way
    :func:`merged_sums` over the result gives the same totals; ``extra`` adds
    per-row 0/1 or count columns that are summed alike.
    """
    w = wh.wait_times if rows is None else rows
    extra = extra or {}
    if are_sums(w):
        return w.select(*keys, *SUMS)
    if wh.is_small(S.HOSPITALS):
        return w.select(*keys, *_row_sums(extra))
    return w.groupBy(*keys).agg(*wait_sums(), *[F.sum(e.cast("long")).alias(n) for n, e in extra.items()])


def with_hospitals(df: DataFrame, wh: Warehouse, *columns: str) -> DataFrame:
    return df.join(wh.side(S.HOSPITALS, "hospital_id", *columns), "hospital_id")


def with_procedures(df: DataFrame, wh: Warehouse, *columns: str | Column) -> DataFrame:
    return df.join(wh.side(S.PROCEDURES, "procedure_id", *columns), "procedure_id")


def with_periods(df: DataFrame, wh: Warehouse, *columns: str | Column) -> DataFrame:
    return df.join(wh.side(S.PERIODS, "period_id", *columns), "period_id")


def procedure_ids(wh: Warehouse, codes: list[str] | tuple[str, ...]) -> DataFrame:
    return wh.side(S.PROCEDURES, "procedure_id", "code").where(F.col("code").isin(*codes))


def period_ids(wh: Warehouse, condition: Column) -> DataFrame:
    return wh.side(S.PERIODS, "period_id", "fiscal_year", "is_covid_period", "is_post_covid").where(condition)


def summed_warehouses(wh: Warehouse, path: str) -> tuple[Warehouse, Warehouse]:
    """Stores sums of the wait rows under ``path`` and returns two warehouses that read these instead of the rows.

    The first has one wait row per hospital, with all its procedures and years in one. The second has one per place,
    procedure and year; its hospitals are the places, with the columns ``PLACE`` only. Both come from one pass over the
    wait table, and reports that only need :data:`SUMS` give the same results on them. Earlier sums are replaced.
    """
    # A place's id is a hash of its texts; there are only some dozen places.
    place = F.xxhash64(F.to_json(F.struct(*PLACE))).alias("place_id")
    waits = wh.wait_times.join(wh.side(S.HOSPITALS, "hospital_id", place), "hospital_id", "left")
    levels = [[F.col("hospital_id")], [F.col("place_id"), F.col("procedure_id"), F.col("period_id")]]
    summed = waits.groupingSets(levels, "hospital_id", "place_id", "procedure_id", "period_id").agg(
        F.grouping("hospital_id").cast("int").alias("of_places"), *wait_sums())
    summed.write.mode("overwrite").partitionBy("of_places").parquet(f"{path}/sums")
    wh.hospitals.select(place.alias("hospital_id"), *PLACE).distinct().write.mode("overwrite").parquet(f"{path}/places")
    sums = wh.spark.read.schema(summed.schema).parquet(f"{path}/sums")
    hospitals = sums.where("of_places = 0").select("hospital_id", *SUMS)
    places = sums.where("of_places = 1").select(F.col("place_id").alias("hospital_id"), "procedure_id", "period_id", *SUMS)
    return replace(wh, wait_times=hospitals), replace(wh, wait_times=places, hospitals=wh.spark.read.parquet(f"{path}/places"))
