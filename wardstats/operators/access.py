"""Access to care by place, at every level from the country down to the health region."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats.functions.exact import tenths
from wardstats.operators.rollup import with_hospitals, with_periods, with_procedures
from wardstats.plans.load import Warehouse

PLACES = ([], ["province_code"], ["province_code", "health_region"])


def _first(*order: str, within: str | None = None) -> Column:
    """1 for a hospital's first row, or its first for each value of ``within``; else 0."""
    rows = Window.partitionBy("hospital_id", *([within] if within else [])).orderBy(*order)
    return (F.row_number().over(rows) == 1).cast("int")


def regional_access_report(wh: Warehouse) -> DataFrame:
    """Patients treated within and beyond target per place, year and procedure category, with all subtotals.

    NULL in a key means all. Rows are summed per hospital, year and category first, where each hospital is marked once
    for every subtotal that it counts in. Marks add up over places as patients do, so only sums per region, year and
    category are repeated for the subtotals.
    """
    rated = F.col("pct_within_benchmark").isNotNull()
    beyond = (F.col("patient_count") * (1000 - tenths("pct_within_benchmark"))).cast("decimal(20,0)")
    waits = wh.wait_times.select("hospital_id", "procedure_id", "period_id", "patient_count", "pct_within_benchmark")
    waits = waits.repartition("hospital_id")  # serves the sums, the marks and the join to hospitals
    waits = with_procedures(with_periods(waits, wh, F.col("fiscal_year").cast("int").alias("fiscal_year")), wh, "category")
    per_hospital = waits.groupBy("hospital_id", "fiscal_year", "category").agg(
        F.sum("patient_count").alias("patients"),
        F.sum(F.when(rated, F.col("patient_count"))).alias("rated"),
        F.sum(beyond).alias("beyond"),  # in thousandths of a patient
    )
    per_hospital = per_hospital.withColumns({
        "in_all": _first("fiscal_year", "category"),
        "in_year": _first("category", within="fiscal_year"),
        "in_category": _first("fiscal_year", within="category"),
        "in_both": F.lit(1),
    })
    keys = ["province_code", "health_region", "fiscal_year", "category"]
    sums = ("patients", "rated", "beyond", "in_all", "in_year", "in_category", "in_both")
    placed = with_hospitals(per_hospital, wh, "province_code", "health_region").groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    levels = [place + year + kind for place, year, kind in product(PLACES, ([], ["fiscal_year"]), ([], ["category"]))]
    all_years, all_categories = F.grouping("fiscal_year") == 1, F.grouping("category") == 1
    hospitals = F.when(all_years & all_categories, F.sum("in_all")).when(all_categories, F.sum("in_year")).when(
        all_years, F.sum("in_category")).otherwise(F.sum("in_both"))
    totals = placed.groupingSets([[F.col(c) for c in level] for level in levels], *keys).agg(
        hospitals.alias("hospitals"),
        F.coalesce(F.sum("patients"), F.lit(0)).alias("patients"),
        F.coalesce(F.sum("rated"), F.lit(0)).alias("patients_rated"),
        (F.coalesce(F.sum("beyond"), F.lit(0)).cast("double") / 1000).alias("patients_beyond_target"),
    )
    share = F.when(F.col("patients_rated") > 0, 100 * F.col("patients_beyond_target") / F.col("patients_rated"))
    return totals.where("hospitals > 0").withColumn("pct_beyond_target", share)
