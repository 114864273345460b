"""Hospitals compared with the nation and with their own past: case mix, forecasts and the efficiency mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats import schema as S
from wardstats.functions.exact import exact_mean, tenths
from wardstats.operators.rollup import partial, with_hospitals, with_periods
from wardstats.plans.load import Warehouse

# How many years a hospital's first forecast leans on the national wait for.
NATIONAL_WEIGHT = 0.5


def ratio(part: str | Column, whole: str | Column) -> Column:
    """``part / whole`` as a double; NULL when either is NULL or ``whole`` is 0."""
    part, whole = (F.col(c) if isinstance(c, str) else c for c in (part, whole))
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def per_procedure_and_year(df: DataFrame, wh: Warehouse) -> DataFrame:
    """A frame with one row per procedure and year, broadcast when the dimensions' row counts bound it."""
    cells = [wh.row_counts.get(name) for name in (S.PROCEDURES, S.PERIODS)]
    bounded = None not in cells and cells[0] * cells[1] <= wh.broadcast_rows
    return F.broadcast(df) if bounded else df


def case_mix_adjusted_waits(wh: Warehouse) -> DataFrame:
    """Each hospital's patient-weighted wait beside the national wait for the same procedures and years."""
    days = (tenths("p90_wait_days") * F.col("patient_count")).cast("decimal(20,0)")
    cells = (
        wh.wait_times.where(F.col("p90_wait_days").isNotNull() & (F.col("patient_count") > 0))
        .groupBy("hospital_id", "procedure_id", "period_id")
        .agg(F.sum(days).alias("days"), F.sum("patient_count").alias("patients"))
    )
    national = cells.groupBy("procedure_id", "period_id").agg(
        (F.sum("days").cast("double") / F.sum("patients") / 10).alias("national_wait")
    )
    waits = cells.join(per_procedure_and_year(national, wh), ["procedure_id", "period_id"]).groupBy("hospital_id").agg(
        F.sum("patients").alias("patients"),
        (F.sum("days").cast("double") / F.sum("patients") / 10).alias("observed_wait"),
        (F.sum(F.col("national_wait") * F.col("patients")) / F.sum("patients")).alias("expected_wait"),
    )
    return waits.withColumn("wait_ratio", ratio("observed_wait", "expected_wait"))


def forecast_waits(wh: Warehouse, year: int = 2023) -> DataFrame:
    """Forecast of each hospital's wait per procedure for ``year``, learnt from earlier fiscal years only.

    A hospital keeps its usual ratio to the national wait; the nation stays where it was last. Hospitals with few
    years are drawn towards the national wait.
    """
    earlier = with_periods(partial(wh, "hospital_id", "procedure_id", "period_id"), wh, "fiscal_year")
    waits = (
        earlier.where((F.col("fiscal_year") < year) & (F.col("p90_n") > 0))
        .groupBy("hospital_id", "procedure_id", "fiscal_year")
        .agg(exact_mean(F.sum("p90_s"), F.sum("p90_n")).alias("wait"))
    )
    national = waits.groupBy("procedure_id", "fiscal_year").agg(F.avg("wait").alias("national"))
    latest = national.groupBy("procedure_id").agg(F.max_by("national", "fiscal_year").alias("latest"))
    usual = (F.sum(F.coalesce(ratio("wait", "national"), F.lit(1.0))) + NATIONAL_WEIGHT) / (F.count("*") + NATIONAL_WEIGHT)
    history = (
        waits.join(per_procedure_and_year(national, wh), ["procedure_id", "fiscal_year"])
        .groupBy("hospital_id", "procedure_id")
        .agg(F.max_by("wait", "fiscal_year").alias("last_p90"), usual.alias("usual"))
    )
    return history.join(per_procedure_and_year(latest, wh), "procedure_id").select(
        "hospital_id", "procedure_id", "last_p90", F.greatest(F.lit(0.0), F.col("usual") * F.col("latest")).alias("forecast_p90")
    )


def _still_to_come(usual: float | None, seen: float | None) -> float:
    """Chance that a procedure not reported yet will be, if a share ``usual`` ends up reported and ``seen`` is by now."""
    usual, seen = 1.0 if usual is None else usual, seen or 0.0
    return max(0.0, (usual - seen) / (1 - seen)) if seen < 1 else 0.0


def flash_estimate(wh: Warehouse, year: int = 2022, cutoff: str = "2023-09-01 00:00:00") -> DataFrame:
    """Each hospital's patients of ``year``, estimated from what was submitted before ``cutoff``.

    A procedure not reported yet counts with the hospital's usual patients times the chance that its report still
    comes. That chance is learnt from the year before, apart for procedures that the hospital had reported in the
    preceding year and for those with a gap. Rows submitted later have no influence.
    """
    on_time = wh.wait_times.where(F.col("submitted_at") < F.to_timestamp_ntz(F.lit(cutoff)))
    known = with_periods(on_time.select("hospital_id", "procedure_id", "period_id", "patient_count"), wh, "fiscal_year")
    age = F.lit(year) - F.col("fiscal_year")
    cells = known.where(age >= 0).groupBy("hospital_id", "procedure_id").agg(
        F.sum(F.when(age == 0, F.col("patient_count"))).alias("known"),
        ratio(F.sum(F.when(age > 0, F.col("patient_count"))), F.size(F.collect_set(F.when(age > 0, age)))).alias("usual"),
        *[F.coalesce(F.bool_or(when), F.lit(False)).alias(name) for name, when in
          (("now", age == 0), ("last", age == 1), ("second_last", age == 2), ("earlier", age > 2))],
    )

    def share(reported: str, among: str) -> Column:
        return F.avg(F.when(F.expr(among), F.col(reported).cast("int")))

    rates = cells.agg(
        share("last", "second_last").alias("steady"), share("last", "earlier and not second_last").alias("back"),
        share("now", "last").alias("steady_seen"),
        share("now", "(second_last or earlier) and not last").alias("back_seen"),
    ).first()
    chance = F.when(F.col("last"), _still_to_come(rates["steady"], rates["steady_seen"])).otherwise(
        _still_to_come(rates["back"], rates["back_seen"]))
    expected = F.coalesce(F.col("known").cast("double"), F.col("usual") * chance, F.lit(0.0))
    return cells.groupBy("hospital_id").agg(
        F.coalesce(F.sum("known"), F.lit(0)).alias("known_patients"), F.sum(expected).alias("estimated_patients"))


def hospital_years(wh: Warehouse) -> DataFrame:
    """Care, waits, money and staff of every hospital and year that reports waits, finances or both."""
    care = wh.wait_times.groupBy("hospital_id", "period_id").agg(
        F.sum("patient_count").alias("patients"),
        F.size(F.collect_set("procedure_id")).cast("long").alias("procedures"),
        exact_mean(F.sum(tenths("p90_wait_days")), F.count("p90_wait_days")).alias("avg_p90"),
        exact_mean(F.sum(tenths("pct_within_benchmark")), F.count("pct_within_benchmark")).alias("avg_pct"),
    )
    money = wh.financials.drop("fiscal_year", "admin_fte", "or_rooms")
    both = care.join(money, ["hospital_id", "period_id"], "full")
    both = with_hospitals(with_periods(both, wh, "fiscal_year"), wh, "province_code", "hospital_type", "bed_count")
    clinicians = F.col("nursing_fte").cast("int") + F.col("physician_fte").cast("int")
    return both.select(
        "hospital_id", F.col("fiscal_year").cast("int"), "province_code", "hospital_type", F.col("bed_count").cast("int"),
        "patients", "procedures", "avg_p90", "avg_pct", "total_budget_cad", "actual_spend_cad",
        F.col("nursing_fte").cast("int"), F.col("physician_fte").cast("int"),
        ratio("actual_spend_cad", "patients").alias("spend_per_patient"),
        ratio("patients", "bed_count").alias("patients_per_bed"),
        ratio("patients", clinicians).alias("patients_per_clinician"),
    )


def write_hospital_year_mart(wh: Warehouse, path: str) -> DataFrame:
    """Writes :func:`hospital_years` as a table, replacing its earlier contents; returns it read back."""
    hospital_years(wh).write.mode("overwrite").parquet(path)
    return wh.spark.read.parquet(path)
