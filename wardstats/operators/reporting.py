"""How completely hospitals report, and what their revisions would change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats import schema as S
from wardstats.functions.exact import exact_mean, tenths
from wardstats.functions.labels import signed_days
from wardstats.operators.rollup import with_hospitals, with_periods
from wardstats.plans.load import Warehouse, passing, with_reason
from wardstats.sources.extracts import Extracts


def reporting_gaps(wh: Warehouse) -> DataFrame:
    """Unbroken runs of fiscal years for which a hospital stopped or skipped reporting a procedure."""
    years = sorted(r["fiscal_year"] for r in wh.periods.select("fiscal_year").distinct().collect())
    if not years:
        years = [0]  # without periods no wait row passes the load
    known = F.array(*[F.lit(int(y)) for y in years])
    place = F.array_position(known, F.col("fiscal_year").cast("int")).cast("int")  # from 1
    reported = (
        with_periods(wh.wait_times.select("hospital_id", "procedure_id", "period_id"), wh, "fiscal_year")
        .groupBy("hospital_id", "procedure_id")
        .agg(F.array_sort(F.collect_set(place)).alias("places"))
    )
    following = F.concat(F.slice("places", 2, len(years)), F.array(F.lit(len(years) + 1)))
    runs = F.transform(F.arrays_zip(F.col("places").alias("seen"), following.alias("next")), lambda r: F.struct(
        (r["seen"] + 1).alias("first"), (r["next"] - 1).alias("last")))
    gaps = reported.select("hospital_id", "procedure_id", F.inline(F.filter(runs, lambda r: r["first"] <= r["last"])))
    return gaps.select(
        "hospital_id", "procedure_id",
        F.element_at(known, F.col("first")).alias("gap_start"),
        F.element_at(known, F.col("last")).alias("gap_end"),
        (F.col("last") - F.col("first") + 1).alias("years_missing"),
        (F.col("last") == len(years)).alias("still_open"),
    )


def revision_impact(wh: Warehouse, extracts: Extracts) -> DataFrame:
    """Province figures from the first submissions, which the load keeps, beside those from the latest ones.

    Every valid submission of a record counts as a version, verbatim copies once. A record without revisions
    enters both sides alike.
    """
    valid = passing(with_reason(extracts.wait_times, S.WAIT_TIMES, wh))
    version = F.struct("hospital_id", "period_id", tenths("p90_wait_days").alias("p90"), tenths("pct_within_benchmark").alias("pct"))
    records = valid.groupBy("record_id").agg(
        F.min_by(version, "submitted_at").alias("first"),
        F.max_by(version, "submitted_at").alias("last"),
        (F.min("submitted_at") < F.max("submitted_at")).alias("revised"),
    )

    def side(name: str, loaded: bool, latest: bool) -> Column:
        return F.struct(f"{name}.*", F.lit(loaded).alias("loaded"), F.lit(latest).alias("latest"))

    sides = F.when(F.col("revised"), F.array(side("first", True, False), side("last", False, True))).otherwise(
        F.array(side("first", True, True)))
    sums = {
        f"{measure}_{kept}_{what}": F.sum(F.when(F.col(kept), value))
        for measure in ("p90", "pct")
        for kept in ("loaded", "latest")
        for what, value in (("s", F.col(measure)), ("n", F.col(measure).isNotNull().cast("long")))
    }
    per_hospital = records.select("revised", F.inline(sides)).groupBy("hospital_id", "period_id").agg(
        F.count_if(F.col("revised") & F.col("latest")).alias("records_revised"), *[c.alias(n) for n, c in sums.items()])
    placed = with_hospitals(with_periods(per_hospital, wh, F.col("fiscal_year").cast("int").alias("fiscal_year")), wh, "province_code")

    def mean(column: str) -> Column:
        return exact_mean(F.sum(f"{column}_s"), F.sum(f"{column}_n"))

    return placed.groupBy("province_code", "fiscal_year").agg(
        F.sum("records_revised").alias("records_revised"),
        mean("p90_loaded").alias("avg_p90_loaded"),
        mean("p90_latest").alias("avg_p90_revised"),
        mean("pct_loaded").alias("avg_pct_loaded"),
        mean("pct_latest").alias("avg_pct_revised"),
    )


def wait_change_causes(wh: Warehouse, first: int = 2019, last: int = 2023) -> DataFrame:
    """Each province's change in mean wait between two fiscal years, split into its two causes.

    Waits are weighted by patients. ``from_waits`` is what changed waits for the same procedures explain,
    ``from_mix`` what a changed mix of procedures explains; together they are the whole change. A procedure without
    patients in one of the years has no share there and keeps the other year's wait.
    """
    waits = wh.wait_times.where("p90_wait_days is not null and patient_count > 0")
    waits = with_periods(waits, wh, "fiscal_year").where(F.col("fiscal_year").isin(first, last))
    waits = waits.withColumn("days", tenths("p90_wait_days") * F.col("patient_count"))
    per_hospital = waits.groupBy("hospital_id", "procedure_id").agg(*[
        F.coalesce(F.sum(F.when(F.col("fiscal_year") == year, F.col(value))), F.lit(0)).alias(f"{value}_{side}")
        for side, year in (("first", first), ("last", last)) for value in ("patient_count", "days")
    ])
    sums = [f"{value}_{side}" for side in ("first", "last") for value in ("patient_count", "days")]
    procedures = with_hospitals(per_hospital, wh, "province_code").groupBy("province_code", "procedure_id").agg(
        *[F.sum(c).alias(c) for c in sums])
    province = Window.partitionBy("province_code")
    for side in ("first", "last"):
        patients = F.col(f"patient_count_{side}")
        procedures = procedures.withColumns({
            f"all_{side}": F.sum(patients).over(province),
            f"own_{side}": F.when(patients > 0, F.col(f"days_{side}") / (10 * patients)),
        })
    both = procedures.where("all_first > 0 and all_last > 0").select(
        "province_code", "days_first", "days_last", "all_first", "all_last",
        F.coalesce("own_first", "own_last").alias("wait_first"), F.coalesce("own_last", "own_first").alias("wait_last"),
        (F.col("patient_count_first") / F.col("all_first")).alias("share_first"),
        (F.col("patient_count_last") / F.col("all_last")).alias("share_last"),
    )

    def explained(changed: str, weight: str) -> Column:
        change = F.col(f"{changed}_last") - F.col(f"{changed}_first")
        return F.sum(change * (F.col(f"{weight}_first") + F.col(f"{weight}_last")) / 2)

    return both.groupBy("province_code").agg(
        (F.sum("days_first") / (10 * F.first("all_first"))).alias("wait_first"),
        (F.sum("days_last") / (10 * F.first("all_last"))).alias("wait_last"),
        explained("wait", "share").alias("from_waits"),
        explained("share", "wait").alias("from_mix"),
    ).withColumn("change_days", F.col("wait_last") - F.col("wait_first")).select(
        "province_code", "wait_first", "wait_last", "change_days", "from_waits", "from_mix",
        signed_days(F.col("change_days")).alias("change_label"),
    )
