"""Datasets behind the dashboard pages.

Widget values (a year, a category, a search text) are parameters, so their
filters become part of the plan and reach the scan instead of filtering a
finished result.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstats import schema as S
from wardstats.functions.exact import mean_1dp, rounded_tenths, tenths_to_double
from wardstats.operators import rollup as R
from wardstats.operators.views import vw_hospital_performance_card
from wardstats.plans.load import Warehouse


def national_kpis(wh: Warehouse) -> DataFrame:
    """Headline figures: total volume, mean wait, mean compliance and reporting hospitals."""
    per_hosp = R.partial(wh, "hospital_id")
    return per_hosp.agg(*R.merged_sums(), F.count(F.lit(1)).alias("total_hospitals")).select(
        F.col("patients").alias("total_volume"),
        mean_1dp("p90_s", "p90_n").alias("avg_p90_wait"),
        mean_1dp("pct_s", "pct_n").alias("avg_benchmark_pct"),
        "total_hospitals",
    )


def compliance_trend(wh: Warehouse) -> DataFrame:
    """National compliance per fiscal year."""
    per_year = R.with_periods(R.partial(wh, "period_id"), wh, "fiscal_year")
    g = per_year.groupBy("fiscal_year").agg(*R.merged_sums())
    return g.select(
        F.col("fiscal_year").cast("int").alias("fiscal_year"), mean_1dp("pct_s", "pct_n").alias("benchmark_pct")
    ).orderBy("fiscal_year")


def _province_compliance(wh: Warehouse, rows: DataFrame) -> DataFrame:
    per_hosp = R.contributions(wh, "hospital_id", rows=rows)
    per_hosp = R.with_hospitals(per_hosp, wh, "province_name")
    g = per_hosp.groupBy("province_name").agg(*R.merged_sums())
    return g.select(F.col("province_name").alias("province"), mean_1dp("pct_s", "pct_n").alias("benchmark_pct"))


def province_ranking(wh: Warehouse) -> DataFrame:
    """Compliance per stored province name, best first."""
    return _province_compliance(wh, wh.wait_times).orderBy(F.col("benchmark_pct").desc_nulls_last(), "province")


def province_category(wh: Warehouse, category: str | None = None) -> DataFrame:
    """Wait, compliance and volume per province and procedure category, optionally one category."""
    procs = wh.side(S.PROCEDURES, "procedure_id", "category")
    if category is not None:
        procs = procs.where(F.col("category") == category)
    per = R.contributions(wh, "hospital_id", "procedure_id").join(procs, "procedure_id")
    per = R.with_hospitals(per, wh, "province_name")
    g = per.groupBy("province_name", "category").agg(*R.merged_sums())
    return g.select(
        F.col("province_name").alias("province"), "category",
        mean_1dp("p90_s", "p90_n").alias("avg_p90"),
        mean_1dp("pct_s", "pct_n").alias("benchmark_pct"),
        F.col("patients").alias("total_vol"),
    ).orderBy("province", "category")


def procedure_vs_target(wh: Warehouse) -> DataFrame:
    """Each procedure's mean p90 wait against its target, with compliance."""
    per = R.with_procedures(R.partial(wh, "procedure_id"), wh, F.col("name").alias("procedure_name"),
                            "benchmark_90_days")
    g = per.groupBy("procedure_name", "benchmark_90_days").agg(*R.merged_sums())
    return g.select(
        "procedure_name",
        F.col("benchmark_90_days").cast("int").alias("target_days"),
        mean_1dp("p90_s", "p90_n").alias("actual_p90"),
        mean_1dp("pct_s", "pct_n").alias("benchmark_pct"),
    ).orderBy(F.col("actual_p90").desc_nulls_last(), "procedure_name")


def urban_rural_waits(wh: Warehouse) -> DataFrame:
    """Mean p90 wait per stored location and procedure."""
    per = R.with_hospitals(R.contributions(wh, "hospital_id", "procedure_id"), wh, "urban_rural")
    per = R.with_procedures(per, wh, F.col("name").alias("procedure_name"))
    g = per.groupBy("urban_rural", "procedure_name").agg(*R.merged_sums())
    return g.select("urban_rural", "procedure_name", mean_1dp("p90_s", "p90_n").alias("avg_p90")).orderBy(
        "urban_rural", "procedure_name"
    )


def hospital_table(wh: Warehouse, limit: int = 100) -> DataFrame:
    """Hospitals with mean wait, compliance and patients, including hospitals without wait rows.

    The rows to show are chosen first, so that only their hospitals' waits are summed.
    """
    keys = ["hospital_name", "province_name", "urban_rural", "bed_count"]
    shown = wh.hospitals.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct().orderBy(*[f"_{k}" for k in keys]).limit(limit)
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    hospitals = wh.hospitals.select("hospital_id", *keys).join(F.broadcast(shown), same, "left_semi")
    waits = wh.wait_times.join(hospitals.select("hospital_id"), "hospital_id", "left_semi")
    per_hosp = R.partial(replace(wh, wait_times=waits), "hospital_id")
    joined = hospitals.join(per_hosp, "hospital_id", "left")
    g = joined.groupBy(*keys).agg(*R.merged_sums())
    return (
        g.select(
            "hospital_name",
            F.col("province_name").alias("province"),
            "urban_rural",
            F.col("bed_count").cast("int").alias("bed_count"),
            mean_1dp("p90_s", "p90_n").alias("avg_wait_days"),
            mean_1dp("pct_s", "pct_n").alias("benchmark_compliance_pct"),
            F.col("patients").alias("total_patients"),
        )
        .orderBy("hospital_name", "province", "urban_rural", "bed_count")
        .limit(limit)
    )


def top_bottom_provinces(wh: Warehouse, k: int = 5) -> DataFrame:
    """The k best and k worst provinces by compliance, numbered from each extreme."""
    ranked = province_ranking(wh).where(F.col("benchmark_pct").isNotNull())
    # One row per province: whole-result windows are cheap here.
    top = Window.orderBy(F.col("benchmark_pct").desc(), "province")
    bottom = Window.orderBy(F.col("benchmark_pct").asc(), "province")
    sides = ranked.select(
        "province", "benchmark_pct",
        F.row_number().over(top).alias("top_pos"),
        F.row_number().over(bottom).alias("bottom_pos"),
    )
    top_rows = sides.where(F.col("top_pos") <= k).select(
        F.lit("top").alias("side"), F.col("top_pos").cast("int").alias("position"), "province", "benchmark_pct"
    )
    bottom_rows = sides.where(F.col("bottom_pos") <= k).select(
        F.lit("bottom").alias("side"), F.col("bottom_pos").cast("int").alias("position"), "province",
        "benchmark_pct",
    )
    return top_rows.unionByName(bottom_rows).orderBy(F.col("side").desc(), "position")


def province_slice(wh: Warehouse, year: int | None = None, category: str | None = None) -> DataFrame:
    """Compliance per province for an optional fiscal year and procedure category."""
    rows = wh.wait_times
    if year is not None:
        rows = rows.join(R.period_ids(wh, F.col("fiscal_year") == year).select("period_id"), "period_id")
    if category is not None:
        procs = wh.side(S.PROCEDURES, "procedure_id", "category").where(F.col("category") == category)
        rows = rows.join(procs.select("procedure_id"), "procedure_id")
    return _province_compliance(wh, rows).orderBy(F.col("benchmark_pct").desc_nulls_last(), "province")


def province_rank_yoy(wh: Warehouse) -> DataFrame:
    """Each province's compliance rank per year, its change on the prior year and the direction."""
    per = R.with_hospitals(R.contributions(wh, "hospital_id", "period_id"), wh, "province_code")
    per = R.with_periods(per, wh, "fiscal_year")
    g = per.groupBy("fiscal_year", "province_code").agg(*R.merged_sums())
    g = g.select(
        F.col("fiscal_year").cast("int").alias("fiscal_year"), "province_code",
        rounded_tenths("pct_s", "pct_n").alias("b"),
    )
    # Few provinces per year: partitioning by year is cheap.
    w = Window.partitionBy("fiscal_year").orderBy(F.col("b").desc_nulls_last())
    ranked = g.withColumn("province_rank", F.rank().over(w).cast("int"))
    prior = ranked.select(
        (F.col("fiscal_year") + 1).alias("fiscal_year"), "province_code", F.col("province_rank").alias("prior_rank")
    )
    out = ranked.join(prior, ["fiscal_year", "province_code"], "left")
    change = (F.col("prior_rank") - F.col("province_rank")).cast("int")
    return out.select(
        "fiscal_year", "province_code",
        tenths_to_double("b").alias("benchmark_pct"),
        "province_rank",
        change.alias("rank_change"),
        F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "same").alias("direction"),
    ).orderBy("fiscal_year", "province_rank", "province_code")


def procedure_volume_vs_compliance(wh: Warehouse) -> DataFrame:
    """Patient volume against compliance per procedure name."""
    per = R.with_procedures(R.partial(wh, "procedure_id"), wh, F.col("name").alias("procedure_name"))
    g = per.groupBy("procedure_name").agg(*R.merged_sums())
    return g.select(
        "procedure_name", F.col("patients").alias("total_patients"), mean_1dp("pct_s", "pct_n").alias("benchmark_pct")
    ).orderBy("procedure_name")


def equity_heatmap(wh: Warehouse) -> DataFrame:
    """Urban and rural mean p90 per province and their gap (which may be negative)."""
    per = R.with_hospitals(R.contributions(wh, "hospital_id"), wh, "province_code", "urban_rural")
    sums = []
    for loc in ("Urban", "Rural"):
        is_loc = F.col("urban_rural") == loc
        sums += [F.sum(F.when(is_loc, F.col("p90_s"))).alias(f"{loc}_s"),
                 F.sum(F.when(is_loc, F.col("p90_n"))).alias(f"{loc}_n")]
    g = per.groupBy("province_code").agg(*sums)
    u, r = rounded_tenths("Urban_s", "Urban_n"), rounded_tenths("Rural_s", "Rural_n")
    return g.select(
        "province_code",
        tenths_to_double(u).alias("urban_avg_p90"),
        tenths_to_double(r).alias("rural_avg_p90"),
        tenths_to_double(r - u).alias("gap_days"),
    ).orderBy("province_code")


def hospital_search(wh: Warehouse, text: str = "general") -> DataFrame:
    """Performance cards of hospitals whose name contains ``text``, ignoring case.

    The hospitals are chosen first, so that only their waits are summed.
    """
    found = replace(wh, hospitals=wh.hospitals.where(F.lower("hospital_name").contains(text.lower())))
    waits = wh.wait_times.join(found.side(S.HOSPITALS, "hospital_id"), "hospital_id", "left_semi")
    return vw_hospital_performance_card(replace(found, wait_times=waits)).select(
        "hospital_id", "hospital_name", "province_code", "performance_grade", "total_patients_10yr",
        "avg_p90_wait_days",
    )


def beds_vs_wait(wh: Warehouse) -> DataFrame:
    """Hospital size against mean p90 wait, one row per performance card."""
    per_hosp = R.with_hospitals(R.partial(wh, "hospital_id"), wh, "bed_count", "urban_rural")
    return per_hosp.select(
        "hospital_id", F.col("bed_count").cast("int").alias("bed_count"),
        mean_1dp("p90_s", "p90_n").alias("avg_p90_wait_days"), "urban_rural",
    )


def filter_options(wh: Warehouse) -> DataFrame:
    """Values offered by the province, category and year filters, exactly as stored."""
    provinces = wh.hospitals.select(F.lit("province").alias("filter"), F.col("province_name").alias("value"))
    categories = wh.procedures.select(F.lit("category").alias("filter"), F.col("category").alias("value"))
    years = wh.periods.select(F.lit("fiscal_year").alias("filter"), F.col("fiscal_year").cast("string").alias("value"))
    return provinces.unionByName(categories).unionByName(years).distinct().orderBy("filter", "value")


# Datasets materialised for the BI pages, at their default parameters.
DASHBOARD_DATASETS = {
    "national_kpis": national_kpis,
    "compliance_trend": compliance_trend,
    "province_ranking": province_ranking,
    "province_category": province_category,
    "procedure_vs_target": procedure_vs_target,
    "urban_rural_waits": urban_rural_waits,
    "hospital_table": hospital_table,
    "top_bottom_provinces": top_bottom_provinces,
    "province_slice": province_slice,
    "province_rank_yoy": province_rank_yoy,
    "procedure_volume_vs_compliance": procedure_volume_vs_compliance,
    "equity_heatmap": equity_heatmap,
    "beds_vs_wait": beds_vs_wait,
}

# Those of them that need each hospital's sums; sums per place, procedure and year suffice for the others.
HOSPITAL_DATASETS = ("national_kpis", "hospital_table", "beds_vs_wait")
WRITTEN_AT_ONCE = 6


def refresh_dashboard_extracts(wh: Warehouse, out_dir: str) -> DataFrame:
    """Writes every dashboard dataset under ``out_dir/<dataset>``, replacing earlier copies.

    The wait table is read once, into sums that all datasets share. Returns one row per dataset with the rows written,
    counted from the written copies.
    """
    spark = wh.spark
    hospitals, places = R.summed_warehouses(wh, f"{out_dir.rstrip('/')}/wait_sums")

    def write(name: str) -> DataFrame:
        path = f"{out_dir.rstrip('/')}/{name}"
        DASHBOARD_DATASETS[name](hospitals if name in HOSPITAL_DATASETS else places).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).select(F.lit(name).alias("dataset"))

    # The sums are small, so the datasets are written side by side.
    with ThreadPoolExecutor(WRITTEN_AT_ONCE) as pool:
        written = reduce(DataFrame.unionByName, pool.map(write, DASHBOARD_DATASETS))
    names = spark.createDataFrame([(name,) for name in DASHBOARD_DATASETS], "dataset string")
    counts = written.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows_written"))
    return names.join(counts, "dataset", "left").select("dataset", F.coalesce("rows_written", F.lit(0)).alias("rows_written"))
