"""The warehouse's named analyses: capacity, scorecards, trends, rankings and tuning examples.

Each function takes a loaded :class:`~wardstats.plans.load.Warehouse` and its
parameters and returns a lazy DataFrame. Means are unweighted means of rows,
rounded exactly (halves away from zero) from integer sums of tenths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats import schema as S
from wardstats.functions.exact import (
    exact_mean,
    mean_1dp,
    round_ratio,
    rounded_tenths,
    tenths,
    tenths_to_double,
)
from wardstats.functions.labels import band, benchmark_status, grade
from wardstats.operators import rollup as R
from wardstats.operators.ranking import ranked_orders, tile_of
from wardstats.plans.load import Warehouse


def _pct_bands() -> list[Column]:
    pct = F.col("pct_within_benchmark")
    return [
        F.count_if(pct >= 90).alias("met"),
        F.count_if((pct >= 70) & (pct < 90)).alias("near"),
        F.count_if(pct < 70).alias("missed"),
    ]


# ---------------------------------------------------------------------------
# Capacity and summaries
# ---------------------------------------------------------------------------


def province_capacity(wh: Warehouse) -> DataFrame:
    """Hospital count and bed capacity per province, as stored."""
    return (
        wh.hospitals.groupBy("province_code", "province_name")
        .agg(
            F.count(F.lit(1)).alias("total_hospitals"),
            F.sum("bed_count").alias("total_beds"),
            F.count("bed_count").alias("_n"),
            F.min("bed_count").cast("int").alias("smallest_hospital_beds"),
            F.max("bed_count").cast("int").alias("largest_hospital_beds"),
        )
        .select(
            "province_code", "province_name", "total_hospitals", "total_beds",
            round_ratio("total_beds", "_n", 0).alias("avg_beds_per_hospital"),
            "smallest_hospital_beds", "largest_hospital_beds",
        )
        .orderBy(F.col("total_hospitals").desc(), "province_code", "province_name")
    )


def hospital_mix(wh: Warehouse) -> DataFrame:
    """Hospital count, mean beds and share of all hospitals per type and location."""
    by_mix = wh.hospitals.groupBy("hospital_type", "urban_rural").agg(
        F.count(F.lit(1)).alias("hospital_count"),
        F.sum("bed_count").alias("_beds"),
        F.count("bed_count").alias("_n"),
    )
    # At most one row per type and location: a whole-result window is cheap here.
    total = F.sum("hospital_count").over(Window.partitionBy())
    return by_mix.select(
        "hospital_type", "urban_rural", "hospital_count",
        round_ratio("_beds", "_n", 0).alias("avg_beds"),
        round_ratio(F.col("hospital_count") * 100, total, 1).alias("pct_of_total"),
    ).orderBy("hospital_type", "urban_rural")


def procedure_waits(wh: Warehouse) -> DataFrame:
    """Mean p90 wait, mean excess over target, compliance and volume per procedure."""
    per_proc = R.with_procedures(
        R.partial(wh, "procedure_id"), wh, F.col("name").alias("procedure_name"), "category", "benchmark_90_days"
    )
    g = per_proc.groupBy("procedure_name", "category", "benchmark_90_days").agg(*R.merged_sums())
    target_tenths = F.col("benchmark_90_days").cast("long") * 10
    return g.select(
        "procedure_name", "category",
        F.col("benchmark_90_days").cast("int").alias("benchmark_90_days"),
        mean_1dp("p90_s", "p90_n").alias("avg_p90_wait"),
        round_ratio(F.col("p90_s") - F.col("p90_n") * target_tenths, F.col("p90_n") * 10, 1).alias(
            "avg_days_over_benchmark"
        ),
        mean_1dp("pct_s", "pct_n").alias("avg_pct_within_benchmark"),
        F.col("patients").alias("total_patients"),
    ).orderBy(F.col("avg_p90_wait").desc_nulls_first(), "procedure_name")


def annual_summary(wh: Warehouse) -> DataFrame:
    """Reporting hospitals, patients, mean wait and compliance per fiscal year."""
    per_period = R.partial(
        wh, "period_id", extra=[F.count_distinct("hospital_id").alias("reporting_hospitals")]
    )
    return (
        R.with_periods(per_period, wh, "fiscal_year", "fiscal_year_label", "is_covid_period")
        .orderBy("fiscal_year")
        .select(
            "fiscal_year_label", "is_covid_period", "reporting_hospitals",
            F.col("patients").alias("total_patients"),
            mean_1dp("p90_s", "p90_n").alias("avg_p90_wait_days"),
            mean_1dp("pct_s", "pct_n").alias("avg_pct_within_benchmark"),
        )
    )


def provinces_missing_benchmark(wh: Warehouse, mean_below: float = 85, row_below: float = 70) -> DataFrame:
    """Provinces whose exact mean compliance is below ``mean_below``, with rows below ``row_below``."""
    below = {"below": F.coalesce(F.col("pct_within_benchmark") < row_below, F.lit(False))}
    per_hosp = R.with_hospitals(R.contributions(wh, "hospital_id", extra=below), wh, "province_code", "province_name")
    g = per_hosp.groupBy("province_code", "province_name").agg(*R.merged_sums("below"))
    limit_tenths = int(round(mean_below * 10))
    return (
        g.where((F.col("pct_n") > 0) & (F.col("pct_s") < F.col("pct_n") * limit_tenths))
        .select(
            "province_code", "province_name",
            F.col("rows").alias("total_records"),
            mean_1dp("pct_s", "pct_n").alias("avg_benchmark_pct"),
            F.col("below").alias("records_below_70pct"),
            round_ratio(F.col("below") * 100, "rows", 1).alias("pct_records_below_threshold"),
        )
        .orderBy(F.col("avg_benchmark_pct").asc_nulls_last(), "province_code")
    )


ERA_DURING = "During COVID (2020-21)"
ERA_POST = "Post-COVID (2022-23)"
ERA_PRE = "Pre-COVID (2014-19)"


def era_comparison(wh: Warehouse) -> DataFrame:
    """Wait, compliance, volume and reporting hospitals before, during and after COVID."""
    era = (
        F.when(F.col("is_covid_period"), ERA_DURING)
        .when(F.col("is_post_covid"), ERA_POST)
        .otherwise(ERA_PRE)
    )
    per_hosp_period = R.contributions(wh, "period_id", "hospital_id")
    with_era = R.with_periods(per_hosp_period, wh, era.alias("era"))
    return (
        with_era.groupBy("era")
        .agg(*R.merged_sums(), F.count_distinct("hospital_id").alias("hospitals_reporting"))
        .select(
            "era",
            mean_1dp("p90_s", "p90_n").alias("avg_p90_wait_days"),
            mean_1dp("pct_s", "pct_n").alias("avg_pct_within_benchmark"),
            F.col("patients").alias("total_patients"),
            "hospitals_reporting",
        )
        .orderBy("era")
    )


def wait_detail(wh: Warehouse, limit: int = 100) -> DataFrame:
    """The first ``limit`` wait records by id with hospital, procedure and year attributes.

    The top-k is taken on the wait table alone; only those rows meet the dimensions.
    """
    first = wh.wait_times.orderBy("record_id").limit(limit)
    joined = R.with_periods(
        R.with_procedures(
            R.with_hospitals(first, wh, "hospital_name", "province_code", "hospital_type", "urban_rural"),
            wh, F.col("name").alias("procedure_name"), F.col("category").alias("procedure_category"),
            "benchmark_90_days",
        ),
        wh, "fiscal_year_label", "is_covid_period",
    )
    return joined.select(
        "record_id", "hospital_name", "province_code", "hospital_type", "urban_rural",
        "procedure_name", "procedure_category",
        F.col("benchmark_90_days").cast("int").alias("benchmark_90_days"),
        "fiscal_year_label", "is_covid_period", "patient_count", "p90_wait_days", "pct_within_benchmark",
        benchmark_status(F.col("pct_within_benchmark")).alias("benchmark_status"),
    ).orderBy("record_id")


def hospital_scorecard(wh: Warehouse) -> DataFrame:
    """Per-hospital volume, breadth, mean wait, compliance bands and a letter grade."""
    per_hosp = R.partial(
        wh, "hospital_id",
        extra=[
            # Both sets are small; two distinct counts would copy every wait row.
            F.size(F.collect_set("procedure_id")).cast("long").alias("procedures_offered"),
            F.size(F.collect_set("period_id")).cast("long").alias("years_reporting"),
            *_pct_bands(),
        ],
    )
    joined = R.with_hospitals(
        per_hosp, wh, "hospital_name", "province_code", "hospital_type", "urban_rural", "bed_count"
    )
    return joined.select(
        "hospital_id", "hospital_name", "province_code", "hospital_type", "urban_rural",
        F.col("bed_count").cast("int").alias("bed_count"),
        F.col("patients").alias("total_patients_all_years"),
        "procedures_offered", "years_reporting",
        mean_1dp("p90_s", "p90_n").alias("overall_avg_p90"),
        mean_1dp("pct_s", "pct_n").alias("overall_benchmark_pct"),
        F.col("met").alias("records_met_benchmark"),
        F.col("near").alias("records_near_miss"),
        F.col("missed").alias("records_missed_benchmark"),
        grade("pct_s", "pct_n").alias("performance_grade"),
    ).orderBy(F.col("overall_benchmark_pct").desc_nulls_first(), "hospital_id")


def worst_province_procedures(wh: Warehouse, limit: int = 30) -> DataFrame:
    """Province and procedure pairs whose mean p90 wait most exceeds the target."""
    per = R.with_hospitals(R.contributions(wh, "hospital_id", "procedure_id"), wh, "province_code")
    per = R.with_procedures(per, wh, F.col("name").alias("procedure_name"), "benchmark_90_days")
    g = per.groupBy("province_code", "procedure_name").agg(
        *R.merged_sums(), F.max("benchmark_90_days").cast("long").alias("target")
    )
    over = round_ratio(
        F.col("p90_s") * 10 - F.col("p90_n") * F.col("target") * 100, F.col("p90_n") * F.col("target"), 1
    )
    return (
        g.select(
            "province_code", "procedure_name",
            F.col("rows").alias("record_count"),
            F.col("patients").alias("total_patients"),
            mean_1dp("p90_s", "p90_n").alias("avg_p90_days"),
            F.col("target").cast("int").alias("target_days"),
            over.alias("pct_over_benchmark"),
            mean_1dp("pct_s", "pct_n").alias("pct_patients_within_target"),
        )
        .orderBy(F.col("pct_over_benchmark").desc_nulls_first(), "province_code", "procedure_name")
        .limit(limit)
    )


# ---------------------------------------------------------------------------
# Finance
# ---------------------------------------------------------------------------


def financial_coverage(wh: Warehouse, min_years: int = 5) -> DataFrame:
    """Financial years per hospital, mean budget in millions and a coverage class."""
    per_hosp = wh.financials.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("financial_records"),
        F.sum("total_budget_cad").alias("_budget"),
        F.count("total_budget_cad").alias("_n"),
    )
    if wh.is_small(S.HOSPITALS):
        per_hosp = F.broadcast(per_hosp)
    joined = wh.hospitals.select("hospital_id", "hospital_name", "province_code", "hospital_type").join(
        per_hosp, "hospital_id", "left"
    )
    records = F.coalesce(F.col("financial_records"), F.lit(0))
    return joined.select(
        "hospital_id", "hospital_name", "province_code", "hospital_type",
        records.alias("financial_records"),
        F.coalesce(round_ratio("_budget", F.col("_n") * 1_000_000, 2), F.lit(0.0)).alias("avg_budget_millions"),
        F.when(records == 0, "No financial data")
        .when(records < min_years, "Partial data")
        .otherwise("Complete")
        .alias("data_status"),
    ).orderBy("financial_records", "hospital_id")


def spend_per_patient(wh: Warehouse, limit: int = 50) -> DataFrame:
    """Hospital-years with the highest actual spend per treated patient."""
    patients = wh.wait_times.groupBy("hospital_id", "period_id").agg(F.sum("patient_count").alias("_pts"))
    fin = wh.financials.select("hospital_id", "period_id", "total_budget_cad", "actual_spend_cad")
    fin = fin.join(patients, ["hospital_id", "period_id"], "left")
    fin = R.with_hospitals(fin, wh, "hospital_name", "province_code", "hospital_type")
    fin = R.with_periods(fin, wh, "fiscal_year_label")
    keys = ["hospital_name", "province_code", "hospital_type", "fiscal_year_label", "total_budget_cad", "actual_spend_cad"]
    g = fin.groupBy(*keys).agg(F.sum("_pts").alias("patients_treated"))
    spend, budget, pts = F.col("actual_spend_cad"), F.col("total_budget_cad"), F.col("patients_treated")
    return (
        g.select(
            *keys, "patients_treated",
            F.when(pts > 0, round_ratio(spend, pts, 0)).alias("spend_per_patient_cad"),
            round_ratio((spend - budget) * 100, budget, 2).alias("budget_variance_pct"),
            F.when(spend > budget, "Over Budget").otherwise("Within Budget").alias("budget_status"),
        )
        .orderBy(F.col("spend_per_patient_cad").desc_nulls_last(), *keys)
        .limit(limit)
    )


# ---------------------------------------------------------------------------
# Peer comparisons
# ---------------------------------------------------------------------------


def province_tiers(wh: Warehouse) -> DataFrame:
    """Province means against the national mean of province means, with a tier."""
    per_hosp = R.with_hospitals(R.contributions(wh, "hospital_id"), wh, "province_code", "province_name")
    g = per_hosp.groupBy("province_code", "province_name").agg(
        *R.merged_sums(), F.count_distinct("hospital_id").alias("hospital_count")
    )
    g = g.select(
        "province_code", "province_name", "patients", "hospital_count",
        rounded_tenths("p90_s", "p90_n").alias("a"),
        rounded_tenths("pct_s", "pct_n").alias("b"),
    )
    # One row per province: a whole-result window is cheap here.
    everywhere = Window.partitionBy()
    g = g.select(
        "*",
        F.sum("a").over(everywhere).alias("sa"), F.count("a").over(everywhere).alias("na"),
        F.sum("b").over(everywhere).alias("sb"), F.count("b").over(everywhere).alias("nb"),
    )
    b, sb, nb = F.col("b"), F.col("sb"), F.col("nb")
    tier = (
        F.when(b * nb >= sb + nb * 50, "Top Performer")
        .when(b * nb >= sb - nb * 20, "On Par")
        .when(b * nb >= sb - nb * 100, "Below Average")
        .otherwise("Needs Attention")
    )
    return g.select(
        "province_code", "province_name",
        tenths_to_double("a").alias("avg_p90_wait"),
        tenths_to_double("b").alias("avg_benchmark_pct"),
        F.col("patients").alias("total_patients"),
        "hospital_count",
        exact_mean("sa", "na").alias("national_avg_p90"),
        exact_mean("sb", "nb").alias("national_avg_benchmark_pct"),
        round_ratio(F.col("a") * F.col("na") - F.col("sa"), F.col("na") * 10, 1).alias("days_vs_national_avg"),
        tier.alias("performance_tier"),
    ).orderBy(F.col("avg_benchmark_pct").desc_nulls_first(), "province_code")


def _year_sums(prefix: str, cond: Column) -> list[Column]:
    p90, pct = F.col("p90_wait_days"), F.col("pct_within_benchmark")
    return [
        F.count_if(cond).alias(f"{prefix}_rows"),
        F.sum(F.when(cond, tenths(p90))).alias(f"{prefix}_p90_s"),
        F.count(F.when(cond, p90)).alias(f"{prefix}_p90_n"),
        F.sum(F.when(cond, tenths(pct))).alias(f"{prefix}_pct_s"),
        F.count(F.when(cond, pct)).alias(f"{prefix}_pct_n"),
    ]


def most_improved(wh: Warehouse, first: int = 2014, last: int = 2023, limit: int = 20) -> DataFrame:
    """Hospitals with the largest compliance gain between two fiscal years."""
    years = R.period_ids(wh, F.col("fiscal_year").isin(first, last)).select("period_id", "fiscal_year")
    rows = wh.wait_times.join(years, "period_id")
    is_first, is_last = F.col("fiscal_year") == first, F.col("fiscal_year") == last
    per_hosp = rows.groupBy("hospital_id").agg(*_year_sums("f", is_first), *_year_sums("l", is_last))
    per_hosp = per_hosp.where((F.col("f_rows") > 0) & (F.col("l_rows") > 0)).select(
        "hospital_id",
        rounded_tenths("f_p90_s", "f_p90_n").alias("p90_f"),
        rounded_tenths("l_p90_s", "l_p90_n").alias("p90_l"),
        rounded_tenths("f_pct_s", "f_pct_n").alias("b_f"),
        rounded_tenths("l_pct_s", "l_pct_n").alias("b_l"),
    )
    joined = R.with_hospitals(per_hosp, wh, "hospital_name", "province_code", "hospital_type")
    gained = F.col("b_l") - F.col("b_f")
    return (
        joined.select(
            "hospital_name", "province_code", "hospital_type",
            tenths_to_double("p90_f").alias(f"p90_{first}"),
            tenths_to_double("p90_l").alias(f"p90_{last}"),
            tenths_to_double(F.col("p90_f") - F.col("p90_l")).alias("p90_days_reduced"),
            tenths_to_double("b_f").alias(f"bench_{first}"),
            tenths_to_double("b_l").alias(f"bench_{last}"),
            tenths_to_double(gained).alias("benchmark_pct_gained"),
            band(gained, [(150, "Major Improvement"), (50, "Moderate Improvement"), (0, "Stable")], "Declined").alias(
                "improvement_category"
            ),
            "hospital_id",
        )
        .orderBy(F.col("benchmark_pct_gained").desc_nulls_first(), "hospital_id")
        .limit(limit)
        .drop("hospital_id")
    )


def above_province_average(wh: Warehouse, limit: int = 30) -> DataFrame:
    """Hospitals whose exact mean p90 exceeds their province's exact mean (all its rows)."""
    per_hosp = R.with_hospitals(
        R.partial(wh, "hospital_id"), wh, "hospital_name", "province_code", "hospital_type"
    ).select("hospital_id", "hospital_name", "province_code", "hospital_type", "p90_s", "p90_n")
    per_prov = per_hosp.groupBy("province_code").agg(
        F.sum("p90_s").alias("prov_s"), F.sum("p90_n").alias("prov_n")
    )
    if wh.is_small(S.HOSPITALS):
        # No more provinces than hospitals.
        per_prov = F.broadcast(per_prov)
    j = per_hosp.join(per_prov, "province_code")
    hs, hn, ps, pn = F.col("p90_s"), F.col("p90_n"), F.col("prov_s"), F.col("prov_n")
    excess_num = hs * pn - ps * hn  # (hospital mean - province mean) * 10 * hn * pn
    return (
        j.where((hn > 0) & (pn > 0) & (excess_num > 0))
        .select(
            "hospital_name", "province_code", "hospital_type",
            mean_1dp(hs, hn).alias("hospital_avg_p90"),
            mean_1dp(ps, pn).alias("provincial_avg_p90"),
            round_ratio(excess_num, hn * pn * 10, 1).alias("days_vs_province_avg"),
            "hospital_id",
        )
        .orderBy(F.col("days_vs_province_avg").desc(), "hospital_id")
        .limit(limit)
        .drop("hospital_id")
    )


def offers_all_procedures(wh: Warehouse, codes: tuple[str, ...] = ("ORT-101", "ORT-102")) -> DataFrame:
    """Hospitals with at least one wait row, in any year, for every listed procedure code."""
    wanted = sorted(set(codes))
    ids = R.procedure_ids(wh, wanted)
    pairs = wh.wait_times.select("hospital_id", "procedure_id").join(ids, "procedure_id")
    per_hosp = pairs.groupBy("hospital_id").agg(F.count_distinct("code").alias("_codes"))
    qualified = per_hosp.where(F.col("_codes") == len(wanted)).select("hospital_id")
    return (
        R.with_hospitals(qualified, wh, "hospital_name", "province_code", "hospital_type", "bed_count")
        .select("hospital_name", "province_code", "hospital_type", F.col("bed_count").cast("int").alias("bed_count"),
                "hospital_id")
        .orderBy("province_code", "hospital_name", "hospital_id")
        .drop("hospital_id")
    )


def cumulative_patients(wh: Warehouse) -> DataFrame:
    """Patients per fiscal year with a running total and share of all years."""
    per_year = R.with_periods(
        wh.wait_times.groupBy("period_id").agg(F.sum("patient_count").alias("annual_patients")),
        wh, "fiscal_year", "fiscal_year_label",
    )
    # At most one row per fiscal year: whole-result windows are cheap here.
    running = Window.orderBy("fiscal_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("annual_patients").over(Window.partitionBy())
    return per_year.select(
        F.col("fiscal_year").cast("int").alias("fiscal_year"), "fiscal_year_label", "annual_patients",
        F.sum("annual_patients").over(running).alias("cumulative_patients"),
        round_ratio(F.col("annual_patients") * 100, total, 2).alias("pct_of_decade_total"),
    ).orderBy("fiscal_year")


# ---------------------------------------------------------------------------
# Window analyses
# ---------------------------------------------------------------------------


def hospital_ranks(wh: Warehouse, code: str = "ORT-101") -> DataFrame:
    """Ranks of hospitals within their province and nationally by mean p90 wait for one procedure."""
    ids = R.procedure_ids(wh, [code]).select("procedure_id")
    per_hosp = wh.wait_times.join(ids, "procedure_id").groupBy("hospital_id").agg(
        F.sum(tenths("p90_wait_days")).alias("s"), F.count("p90_wait_days").alias("n")
    )
    per_hosp = R.with_hospitals(per_hosp, wh, "hospital_name", "province_code").select(
        "hospital_id", "hospital_name", "province_code", rounded_tenths("s", "n").alias("t")
    )
    orders = {"province": ("t", True, "province_code"), "nation": ("t", True, None)}
    places = ranked_orders(per_hosp, "hospital_id", orders, few=wh.is_small(S.HOSPITALS))
    return places.select(
        "hospital_name", "province_code",
        tenths_to_double("t").alias("avg_p90_wait"),
        F.col("province.rank").alias("rank_in_province"),
        F.col("province.dense_rank").alias("dense_rank_in_province"),
        F.col("province.row_number").alias("row_num_in_province"),
        F.col("nation.rank").alias("national_rank"),
    ).orderBy("province_code", "row_num_in_province")


def _province_year(wh: Warehouse) -> DataFrame:
    """Sums per stored province code and period, from hospital-year partial sums."""
    per = R.with_hospitals(R.contributions(wh, "hospital_id", "period_id"), wh, "province_code")
    g = per.groupBy("province_code", "period_id").agg(*R.merged_sums())
    return R.with_periods(g, wh, "fiscal_year", "fiscal_year_label")


def province_yoy(wh: Warehouse) -> DataFrame:
    """Per province and year: mean p90 with the previous and next reported year's value."""
    py = _province_year(wh).select(
        "province_code", "fiscal_year", "fiscal_year_label", "patients", rounded_tenths("p90_s", "p90_n").alias("t")
    )
    # Few rows per province (one per year), so partitioning by province is cheap.
    w = Window.partitionBy("province_code").orderBy("fiscal_year")
    prev, nxt = F.lag("t").over(w), F.lead("t").over(w)
    return py.select(
        "province_code", "fiscal_year_label",
        tenths_to_double("t").alias("avg_p90_wait"),
        tenths_to_double(prev).alias("prev_year_p90"),
        tenths_to_double(F.col("t") - prev).alias("yoy_change_days"),
        tenths_to_double(nxt).alias("next_year_p90"),
        F.col("patients").alias("total_patients"),
        "fiscal_year",
    ).orderBy("province_code", "fiscal_year").drop("fiscal_year")


def rolling_trend(wh: Warehouse, before: int = 1, after: int = 1) -> DataFrame:
    """National yearly mean p90 with a centred rolling mean, a cumulative mean and running patients."""
    per_year = R.with_periods(R.partial(wh, "period_id"), wh, "fiscal_year", "fiscal_year_label").select(
        "fiscal_year", "fiscal_year_label", "patients", rounded_tenths("p90_s", "p90_n").alias("t")
    )
    # One row per fiscal year: whole-result windows are cheap here.
    w = Window.orderBy("fiscal_year")
    around = w.rowsBetween(-before, after)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.select(
        "fiscal_year_label",
        tenths_to_double("t").alias("actual_p90_wait"),
        round_ratio(F.sum("t").over(around), F.count("t").over(around) * 10, 1).alias("rolling_3yr_avg"),
        round_ratio(F.sum("t").over(upto), F.count("t").over(upto) * 10, 1).alias("cumulative_avg"),
        F.sum("patients").over(upto).alias("running_total_patients"),
        "fiscal_year",
    ).orderBy("fiscal_year").drop("fiscal_year")


HIGH_PRIORITY = "High Priority — High Volume, Low Performance"
MODEL_HOSPITAL = "Model Hospital — High Volume, High Performance"


def quartile_segments(wh: Warehouse, min_rows: int = 20, fix_direction: bool = False) -> DataFrame:
    """Volume, wait and performance quartiles of well-reporting hospitals, with strategic segments.

    By default performance quartile 1 holds the best compliance, so the
    "High Priority" label (volume 4, performance 1) marks busy hospitals that
    perform best. With ``fix_direction`` quartile 1 holds the worst compliance
    instead, which is what the segment labels describe.
    """
    per_hosp = R.partial(wh, "hospital_id").where(F.col("rows") >= min_rows)
    per_hosp = R.with_hospitals(per_hosp, wh, "hospital_name", "province_code", "hospital_type").select(
        "hospital_id", "hospital_name", "province_code", "hospital_type",
        F.col("patients").alias("total_patients"),
        rounded_tenths("p90_s", "p90_n").alias("a"),
        rounded_tenths("pct_s", "pct_n").alias("b"),
    )
    orders = {
        "volume_quartile": ("total_patients", False, None),
        "wait_quartile": ("a", False, None),
        "performance_quartile": ("b", not fix_direction, None),
    }
    q = ranked_orders(per_hosp, "hospital_id", orders, few=wh.is_small(S.HOSPITALS)).withColumns({
        name: tile_of(F.col(f"{name}.row_number"), F.col(f"{name}.count"), 4) for name in orders})
    v, p = F.col("volume_quartile"), F.col("performance_quartile")
    label = (
        F.when((v == 4) & (p == 1), HIGH_PRIORITY).when((v == 4) & (p == 4), MODEL_HOSPITAL).otherwise("Standard")
    )
    return q.select(
        "hospital_name", "province_code", "hospital_type", "total_patients",
        tenths_to_double("a").alias("avg_p90_wait"),
        tenths_to_double("b").alias("avg_benchmark_pct"),
        "volume_quartile", "wait_quartile", "performance_quartile",
        label.alias("strategic_classification"),
        "hospital_id",
    ).orderBy(F.col("total_patients").desc(), "hospital_id").drop("hospital_id")


def gap_to_best_year(wh: Warehouse) -> DataFrame:
    """Each province-year's compliance against the province's best year (NULL years rank first)."""
    py = _province_year(wh).select(
        "province_code", "fiscal_year", "fiscal_year_label", rounded_tenths("pct_s", "pct_n").alias("b")
    )
    # One row per province and year: partitioning by province is cheap.
    w = Window.partitionBy("province_code").orderBy(F.col("b").desc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    best = F.first("b").over(w)
    return py.select(
        "province_code", "fiscal_year_label",
        tenths_to_double("b").alias("avg_benchmark_pct"),
        tenths_to_double(best).alias("province_best_ever"),
        tenths_to_double(F.col("b") - best).alias("gap_to_best_year"),
        "fiscal_year",
    ).orderBy("province_code", "fiscal_year").drop("fiscal_year")


# ---------------------------------------------------------------------------
# Cohorts, pivots and equity
# ---------------------------------------------------------------------------

STILL_LAGGING = "Still Lagging"


def recovery_cohorts(wh: Warehouse, pre: tuple[int, int] = (2017, 2019)) -> DataFrame:
    """Hospitals grouped by post-COVID compliance recovery relative to before."""
    periods = R.period_ids(
        wh, F.col("fiscal_year").between(*pre) | F.col("is_covid_period") | F.col("is_post_covid")
    )
    rows = wh.wait_times.join(periods, "period_id")
    in_pre = F.col("fiscal_year").between(*pre)
    during, after = F.col("is_covid_period"), F.col("is_post_covid")
    per_hosp = rows.groupBy("hospital_id").agg(
        *_year_sums("pre", in_pre), *_year_sums("dur", during), *_year_sums("post", after)
    )
    per_hosp = per_hosp.where((F.col("pre_rows") > 0) & (F.col("dur_rows") > 0) & (F.col("post_rows") > 0))
    per_hosp = per_hosp.select(
        "hospital_id",
        rounded_tenths("pre_pct_s", "pre_pct_n").alias("before"),
        rounded_tenths("dur_pct_s", "dur_pct_n").alias("during"),
        rounded_tenths("post_pct_s", "post_pct_n").alias("after"),
    )
    # The figures that the report shows decide the status, in tenths of a point.
    gained = F.col("after") - F.col("before")
    status = (
        F.when(gained >= 0, "Full Recovery")
        .when(gained >= -50, "Near Recovery")
        .otherwise(STILL_LAGGING)
    )
    per_hosp = R.with_hospitals(per_hosp.withColumn("recovery_status", status), wh, "province_code")
    drop = F.col("during") - F.col("before")
    net = F.col("after") - F.col("before")
    g = per_hosp.groupBy("recovery_status").agg(
        F.count(F.lit(1)).alias("hospital_count"),
        *[x for c in ("before", "during", "after") for x in (F.sum(c).alias(f"{c}_s"), F.count(c).alias(f"{c}_n"))],
        F.sum(drop).alias("drop_s"), F.count(drop).alias("drop_n"),
        F.sum(net).alias("net_s"), F.count(net).alias("net_n"),
        F.array_join(F.sort_array(F.collect_set("province_code")), ", ").alias("provinces_in_cohort"),
    )
    return g.select(
        "recovery_status", "hospital_count",
        mean_1dp("before_s", "before_n").alias("avg_pre_covid"),
        mean_1dp("during_s", "during_n").alias("avg_during_covid"),
        mean_1dp("after_s", "after_n").alias("avg_post_covid"),
        mean_1dp("drop_s", "drop_n").alias("avg_covid_drop_pts"),
        mean_1dp("net_s", "net_n").alias("avg_net_recovery_pts"),
        "provinces_in_cohort",
    ).orderBy(F.col("avg_post_covid").desc_nulls_first(), "recovery_status")


CATEGORIES = ("Orthopaedic", "Oncology", "Cardiac", "Ophthalmology", "Diagnostic")


def category_pivot(wh: Warehouse, categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """Compliance per province with one column per procedure category and an overall figure."""
    per = R.with_hospitals(R.contributions(wh, "hospital_id", "procedure_id"), wh, "province_code")
    per = R.with_procedures(per, wh, "category")
    sums = []
    for c in categories:
        is_c = F.col("category") == c
        sums += [F.sum(F.when(is_c, F.col("pct_s"))).alias(f"{c}_s"), F.sum(F.when(is_c, F.col("pct_n"))).alias(f"{c}_n")]
    g = per.groupBy("province_code").agg(*sums, F.sum("pct_s").alias("all_s"), F.sum("pct_n").alias("all_n"))
    return g.select(
        "province_code",
        *[mean_1dp(f"{c}_s", f"{c}_n").alias(f"{c.lower()}_benchmark_pct") for c in categories],
        mean_1dp("all_s", "all_n").alias("overall_benchmark_pct"),
    ).orderBy(F.col("overall_benchmark_pct").desc_nulls_first(), "province_code")


def _location_sums(df: DataFrame) -> list[Column]:
    out = []
    for loc in ("Urban", "Rural"):
        is_loc = F.col("urban_rural") == loc
        out += [
            F.sum(F.when(is_loc, F.col("p90_s"))).alias(f"{loc.lower()}_s"),
            F.sum(F.when(is_loc, F.col("p90_n"))).alias(f"{loc.lower()}_n"),
            F.sum(F.when(is_loc, F.col("rows"))).alias(f"{loc.lower()}_rows"),
        ]
    return out


def equity_gap(wh: Warehouse, limit: int = 25) -> DataFrame:
    """Province and procedure pairs where rural hospitals wait longest compared with urban ones."""
    per = R.with_hospitals(R.contributions(wh, "hospital_id", "procedure_id"), wh, "province_code", "urban_rural")
    per = R.with_procedures(per, wh, F.col("name").alias("procedure_name"))
    g = per.groupBy("province_code", "procedure_name").agg(*_location_sums(per))
    g = g.select(
        "province_code", "procedure_name",
        rounded_tenths("urban_s", "urban_n").alias("u"),
        rounded_tenths("rural_s", "rural_n").alias("r"),
    ).where(F.col("u").isNotNull() & F.col("r").isNotNull() & (F.col("r") > F.col("u")))
    return (
        g.select(
            "province_code", "procedure_name",
            tenths_to_double("u").alias("urban_avg_p90"),
            tenths_to_double("r").alias("rural_avg_p90"),
            tenths_to_double(F.col("r") - F.col("u")).alias("rural_urban_gap_days"),
        )
        .orderBy(F.col("rural_urban_gap_days").desc(), "province_code", "procedure_name")
        .limit(limit)
    )


# ---------------------------------------------------------------------------
# Filters and long waits
# ---------------------------------------------------------------------------


def province_average_wait(wh: Warehouse, code: str = "ON") -> DataFrame:
    """Mean p90 wait for one stored province code; no row when it has no wait rows."""
    hosp = wh.side(S.HOSPITALS, "hospital_id", "province_code").where(F.col("province_code") == code)
    per_hosp = R.contributions(wh, "hospital_id").join(hosp, "hospital_id")
    return per_hosp.groupBy("province_code").agg(F.sum("p90_s").alias("s"), F.sum("p90_n").alias("n")).select(
        "province_code", mean_1dp("s", "n").alias("avg_p90")
    )


def long_waits_rounded(wh: Warehouse, days: int = 200) -> DataFrame:
    """Wait rows whose p90 rounded to whole days exceeds ``days``, i.e. p90 >= days + 0.5.

    Written as a plain bound on the column so the filter reaches the Parquet scan.
    """
    return wh.wait_times.where(F.col("p90_wait_days") >= F.lit(days + 0.5).cast("decimal(8,1)"))


def long_waits(wh: Warehouse, days: float = 200) -> DataFrame:
    """Wait rows with p90 above ``days``."""
    return wh.wait_times.where(F.col("p90_wait_days") > F.lit(days))


def hospitals_with_long_waits(wh: Warehouse, days: float = 300) -> DataFrame:
    """Names of hospitals (one row per hospital) having any wait row with p90 above ``days``."""
    long_rows = wh.wait_times.where(F.col("p90_wait_days") > F.lit(days)).select("hospital_id")
    return wh.hospitals.join(long_rows, "hospital_id", "left_semi").select("hospital_name")


def _recent_long_rows(wh: Warehouse, since: int, provinces: tuple[str, ...], days: float) -> DataFrame:
    periods = R.period_ids(wh, F.col("fiscal_year") >= since).select("period_id")
    hosp = wh.side(S.HOSPITALS, "hospital_id", "hospital_name", "province_code").where(
        F.col("province_code").isin(*provinces)
    )
    rows = wh.wait_times.where(F.col("p90_wait_days") > F.lit(days)).join(periods, "period_id")
    per_hosp = rows.groupBy("hospital_id").agg(
        F.sum(tenths("p90_wait_days")).alias("s"), F.count("p90_wait_days").alias("n")
    )
    return per_hosp.join(hosp, "hospital_id").groupBy("hospital_name").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n")
    )


def recent_long_waits_raw(
    wh: Warehouse, since: int = 2020, provinces: tuple[str, ...] = ("ON", "QC", "BC"), days: float = 100
) -> DataFrame:
    """Unrounded mean long p90 per hospital name for recent years in chosen provinces."""
    return _recent_long_rows(wh, since, provinces, days).select("hospital_name", exact_mean("s", "n").alias("avg"))


def recent_long_waits(
    wh: Warehouse, since: int = 2020, provinces: tuple[str, ...] = ("ON", "QC", "BC"), days: float = 100
) -> DataFrame:
    """Rounded mean long p90 per hospital name for recent years in chosen provinces, longest first."""
    return (
        _recent_long_rows(wh, since, provinces, days)
        .select("hospital_name", mean_1dp("s", "n").alias("avg_p90"))
        .orderBy(F.col("avg_p90").desc(), "hospital_name")
    )


def financial_trend(wh: Warehouse) -> DataFrame:
    """Budget, spend, variance, over-budget hospitals and staffing per province and fiscal year.

    Read from the loaded financial rows (one per hospital-year), with the year
    taken from the period. The variance uses hospital-years reporting both
    budget and spend; sums skip NULLs.
    """
    fin = R.with_hospitals(wh.financials.drop("fiscal_year"), wh, "province_code")
    fin = R.with_periods(fin, wh, "fiscal_year")
    budget, spend = F.col("total_budget_cad"), F.col("actual_spend_cad")
    both = budget.isNotNull() & spend.isNotNull()
    g = fin.groupBy("province_code", "fiscal_year").agg(
        F.count_distinct("hospital_id").alias("hospitals"),
        F.sum(budget).alias("total_budget_cad"),
        F.sum(spend).alias("total_spend_cad"),
        F.sum(F.when(both, budget)).alias("_b"),
        F.sum(F.when(both, spend)).alias("_s"),
        F.count_if(spend > budget).alias("over_budget_hospitals"),
        F.sum("nursing_fte").alias("nursing_fte"),
        F.sum("physician_fte").alias("physician_fte"),
        F.sum("admin_fte").alias("admin_fte"),
    )
    return g.select(
        "province_code", F.col("fiscal_year").cast("int").alias("fiscal_year"), "hospitals",
        "total_budget_cad", "total_spend_cad",
        round_ratio((F.col("_s") - F.col("_b")) * 100, "_b", 2).alias("budget_variance_pct"),
        "over_budget_hospitals", "nursing_fte", "physician_fte", "admin_fte",
    ).orderBy("province_code", "fiscal_year")
