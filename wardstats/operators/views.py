"""The four BI views, published as temporary views for SQL clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats import schema as S
from wardstats.functions.exact import mean_1dp, round_ratio, tenths
from wardstats.functions.labels import grade
from wardstats.operators import rollup as R
from wardstats.plans.load import Warehouse

VIEW_NAMES = (
    "vw_province_year_summary",
    "vw_hospital_performance_card",
    "vw_procedure_year_detail",
    "vw_urban_rural_equity",
)

CARD_GRADES = {
    "A": "A — Excellent",
    "B": "B — Good",
    "C": "C — Average",
    "D": "D — Below Average",
    "F": "F — Critical",
}


def vw_province_year_summary(wh: Warehouse, dedupe_financials: bool = False) -> DataFrame:
    """Per province and fiscal year: hospitals, patients, wait, compliance, budget and staffing.

    Each wait row carries its hospital-year's financial row, so by default a
    hospital-year's budget and staffing count once per wait row. With
    ``dedupe_financials`` they count once per hospital-year instead.
    """
    if dedupe_financials:
        per = R.partial(wh, "hospital_id", "period_id")
    else:
        per = R.contributions(wh, "hospital_id", "period_id")
    fin = wh.side(S.FINANCIALS, "hospital_id", "period_id", "total_budget_cad", "nursing_fte", "physician_fte")
    per = per.join(fin, ["hospital_id", "period_id"], "left")
    weight = F.lit(1) if dedupe_financials else F.col("rows")
    budget = F.col("total_budget_cad")
    per = R.with_hospitals(per, wh, "province_code", "province_name")
    per = R.with_periods(per, wh, "fiscal_year", "fiscal_year_label", "is_covid_period", "is_post_covid")
    keys = ["province_code", "province_name", "fiscal_year", "fiscal_year_label", "is_covid_period", "is_post_covid"]
    g = per.groupBy(*keys).agg(
        *R.merged_sums(),
        F.count_distinct("hospital_id").alias("reporting_hospitals"),
        F.sum(budget * weight).alias("budget_s"),
        F.sum(F.when(budget.isNotNull(), weight)).alias("budget_n"),
        F.sum(F.col("nursing_fte") * weight).alias("total_nursing_fte"),
        F.sum(F.col("physician_fte") * weight).alias("total_physician_fte"),
    )
    return g.select(
        "province_code", "province_name",
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        "fiscal_year_label", "is_covid_period", "is_post_covid", "reporting_hospitals",
        F.col("patients").alias("total_patients"),
        mean_1dp("p90_s", "p90_n").alias("avg_p90_wait_days"),
        mean_1dp("pct_s", "pct_n").alias("avg_benchmark_pct"),
        round_ratio("budget_s", F.col("budget_n") * 1_000_000, 2).alias("avg_budget_millions"),
        F.col("total_nursing_fte").cast("long").alias("total_nursing_fte"),
        F.col("total_physician_fte").cast("long").alias("total_physician_fte"),
    )


def vw_hospital_performance_card(wh: Warehouse) -> DataFrame:
    """One card per reporting hospital: volume, wait, compliance, variability and a labelled grade."""
    p90 = tenths("p90_wait_days")
    per = R.partial(
        wh, "hospital_id",
        extra=[
            F.count_distinct("procedure_id").alias("procedures_offered"),
            F.sum(p90 * p90).alias("p90_ss"),
        ],
    )
    cols = ("hospital_name", "province_code", "province_name", "health_region", "city",
            "hospital_type", "urban_rural", "bed_count")
    per = R.with_hospitals(per, wh, *cols)
    n = F.col("p90_n")
    # Sample variance from exact integer sums of tenths and their squares.
    var_num = F.col("p90_n") * F.col("p90_ss") - F.col("p90_s") * F.col("p90_s")
    std = F.sqrt(F.greatest(var_num.cast("double"), F.lit(0.0)) / (n * (n - 1)).cast("double")) / 10
    return per.select(
        "hospital_id", *cols[:-1],
        F.col("bed_count").cast("int").alias("bed_count"),
        "procedures_offered",
        F.col("patients").alias("total_patients_10yr"),
        mean_1dp("p90_s", "p90_n").alias("avg_p90_wait_days"),
        mean_1dp("pct_s", "pct_n").alias("avg_benchmark_pct"),
        F.when(n >= 2, F.round(std, 1)).alias("wait_time_variability"),
        grade("pct_s", "pct_n", CARD_GRADES).alias("performance_grade"),
    )


def vw_procedure_year_detail(wh: Warehouse) -> DataFrame:
    """Per procedure, province and year: patients, wait, compliance and wait as a share of target."""
    per = R.with_hospitals(R.contributions(wh, "hospital_id", "procedure_id", "period_id"), wh, "province_code")
    per = R.with_procedures(
        per, wh, F.col("name").alias("procedure_name"), F.col("category").alias("procedure_category"),
        "benchmark_90_days",
    )
    per = R.with_periods(per, wh, "fiscal_year_label", "is_covid_period")
    keys = ["procedure_id", "procedure_name", "procedure_category", "benchmark_90_days", "province_code",
            "fiscal_year_label", "is_covid_period"]
    g = per.groupBy(*keys).agg(*R.merged_sums())
    target = F.col("benchmark_90_days").cast("long")
    return g.select(
        "procedure_id", "procedure_name", "procedure_category",
        F.col("benchmark_90_days").cast("int").alias("benchmark_90_days"),
        "province_code", "fiscal_year_label", "is_covid_period",
        F.col("patients").alias("total_patients"),
        mean_1dp("p90_s", "p90_n").alias("avg_p90_wait_days"),
        mean_1dp("pct_s", "pct_n").alias("avg_benchmark_pct"),
        round_ratio(F.col("p90_s") * 10, F.col("p90_n") * target, 1).alias("pct_of_benchmark_target"),
    )


def vw_urban_rural_equity(wh: Warehouse) -> DataFrame:
    """Wait, compliance, patients and hospitals by province, location, procedure and year."""
    per = R.with_hospitals(R.contributions(wh, "hospital_id", "procedure_id", "period_id"), wh,
                           "province_code", "urban_rural")
    per = R.with_procedures(per, wh, F.col("name").alias("procedure_name"), "category")
    per = R.with_periods(per, wh, "fiscal_year_label")
    keys = ["province_code", "urban_rural", "procedure_name", "category", "fiscal_year_label"]
    g = per.groupBy(*keys).agg(*R.merged_sums(), F.count_distinct("hospital_id").alias("hospital_count"))
    return g.select(
        *keys,
        mean_1dp("p90_s", "p90_n").alias("avg_p90_wait_days"),
        mean_1dp("pct_s", "pct_n").alias("avg_benchmark_pct"),
        F.col("patients").alias("total_patients"),
        "hospital_count",
    )


VIEWS = {
    "vw_province_year_summary": vw_province_year_summary,
    "vw_hospital_performance_card": vw_hospital_performance_card,
    "vw_procedure_year_detail": vw_procedure_year_detail,
    "vw_urban_rural_equity": vw_urban_rural_equity,
}


def register_view(wh: Warehouse, name: str) -> DataFrame:
    """Creates or replaces one BI view under its name and returns it."""
    VIEWS[name](wh).createOrReplaceTempView(name)
    return wh.spark.table(name)


def register_bi_views(wh: Warehouse) -> DataFrame:
    """Creates or replaces the four views by name; returns each view's row count (lazily)."""
    spark = wh.spark
    for name in VIEW_NAMES:
        register_view(wh, name)
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows")
        for name in VIEW_NAMES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
