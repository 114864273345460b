"""Exploration datasets: unrounded trends, gaps and per-hospital figures for charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.functions.exact import exact_mean
from wardstats.operators import rollup as R
from wardstats.plans.load import Warehouse


def national_trend(wh: Warehouse) -> DataFrame:
    """Unrounded national mean p90, compliance and patients per fiscal year."""
    per = R.with_periods(R.partial(wh, "period_id"), wh, "fiscal_year", "fiscal_year_label", "is_covid_period")
    g = per.groupBy("fiscal_year", "fiscal_year_label", "is_covid_period").agg(*R.merged_sums())
    return g.select(
        F.col("fiscal_year").cast("int").alias("fiscal_year"), "fiscal_year_label", "is_covid_period",
        exact_mean("p90_s", "p90_n").alias("avg_p90"),
        exact_mean("pct_s", "pct_n").alias("avg_bench"),
        F.col("patients").alias("total_patients"),
    ).orderBy("fiscal_year")


def national_equity_gap(wh: Warehouse) -> DataFrame:
    """Rural minus urban exact mean p90 per procedure with rows on both sides; negative gaps kept."""
    per = R.with_hospitals(R.contributions(wh, "hospital_id", "procedure_id"), wh, "urban_rural")
    per = R.with_procedures(per, wh, F.col("name").alias("procedure_name"))
    sums = []
    for loc in ("Urban", "Rural"):
        is_loc = F.col("urban_rural") == loc
        sums += [
            F.sum(F.when(is_loc, F.col("rows"))).alias(f"{loc}_rows"),
            F.sum(F.when(is_loc, F.col("p90_s"))).alias(f"{loc}_s"),
            F.sum(F.when(is_loc, F.col("p90_n"))).alias(f"{loc}_n"),
        ]
    g = per.groupBy("procedure_name").agg(*sums).where((F.col("Urban_rows") > 0) & (F.col("Rural_rows") > 0))
    # Products of two sums outgrow a long on large warehouses.
    us, un, rs, rn = (F.col(c).cast("decimal(19,0)") for c in ("Urban_s", "Urban_n", "Rural_s", "Rural_n"))
    # rs / (10 rn) - us / (10 un) as one fraction of integers, converted once.
    gap = F.when((un > 0) & (rn > 0), (rs * un - us * rn).cast("double") / ((rn * un).cast("double") * 10))
    return g.select("procedure_name", gap.alias("gap_days")).orderBy(F.col("gap_days").asc_nulls_last())


def volume_vs_performance(wh: Warehouse) -> DataFrame:
    """Each hospital's total patients against its unrounded mean compliance."""
    per = R.with_hospitals(
        R.partial(wh, "hospital_id"), wh, "hospital_type", "province_code", "urban_rural", "bed_count"
    )
    return per.select(
        "hospital_id", "hospital_type", "province_code", "urban_rural",
        F.col("bed_count").cast("int").alias("bed_count"),
        F.col("patients").alias("total_patients"),
        exact_mean("pct_s", "pct_n").alias("avg_benchmark"),
    )


def province_year_heatmap(wh: Warehouse) -> DataFrame:
    """Unrounded mean compliance with one row per province code and one column per fiscal year label.

    The pivot's columns are the labels of the period dimension (ten fixed
    rows), passed explicitly so Spark needs no extra pass to find them.
    Cells without values are NULL.
    """
    labels = sorted(r["fiscal_year_label"] for r in wh.periods.select("fiscal_year_label").distinct().collect())
    per = R.with_hospitals(R.contributions(wh, "hospital_id", "period_id"), wh, "province_code")
    per = R.with_periods(per, wh, "fiscal_year_label")
    g = per.groupBy("province_code").pivot("fiscal_year_label", labels).agg(
        F.sum("pct_s").alias("s"), F.sum("pct_n").alias("n")
    )
    return g.select(
        "province_code", *[exact_mean(f"{label}_s", f"{label}_n").alias(label) for label in labels]
    ).orderBy("province_code")
