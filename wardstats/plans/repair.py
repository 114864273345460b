"""Repairing spelling damage in the hospital extract before a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats import schema as S
from wardstats.plans.load import Warehouse, keep_first, passing, with_reason
from wardstats.sources.extracts import Extracts, table_path

OUTER_BLANKS = r"(?U)^\s+|\s+\z"  # white space of any Unicode kind


def _trimmed(column: str) -> Column:
    return F.regexp_replace(column, OUTER_BLANKS, "")


def _respelled(column: str, permitted: tuple[str, ...]) -> Column:
    """The permitted value that differs only in case, else the trimmed text."""
    text = _trimmed(column)
    return F.coalesce(*[F.when(F.lower(text) == value.lower(), F.lit(value)) for value in permitted], text)


def repaired(hospitals: DataFrame) -> DataFrame:
    """``hospitals`` without outer blanks, with upper-case provinces and permitted spellings; repairing twice changes nothing."""
    return hospitals.withColumns({
        "hospital_name": _trimmed("hospital_name"),
        "province_code": F.upper(_trimmed("province_code")),
        "hospital_type": _respelled("hospital_type", S.HOSPITAL_TYPES),
        "urban_rural": _respelled("urban_rural", S.LOCATIONS),
    })


def repair_hospitals(wh: Warehouse, extracts: Extracts, out_dir: str) -> DataFrame:
    """Writes the repaired hospitals to ``out_dir`` as an extract that a load can read, and reports what they recover.

    ``wait_rows_recovered`` counts the raw wait rows that the load rejects only because it rejects their hospital.
    """
    spark = extracts.hospitals.sparkSession
    as_read = keep_first(extracts.hospitals, S.HOSPITALS)
    path = table_path(out_dir, S.HOSPITALS)
    repaired(as_read).write.mode("overwrite").parquet(path)
    now = spark.read.schema(S.SCHEMAS[S.HOSPITALS]).parquet(path)

    before = with_reason(as_read, S.HOSPITALS).select("hospital_id", F.col("reason").isNull().alias("passed_before"))
    checked = with_reason(now, S.HOSPITALS).withColumn("passes_now", F.col("reason").isNull()).join(before, "hospital_id")
    recovered = checked.where("passes_now AND NOT passed_before")
    # Only recovered hospitals are known here, so that only their wait rows pass.
    counts = {**wh.row_counts, S.HOSPITALS: recovered.count()}
    dims = Warehouse(wh.periods, wh.procedures, recovered, wh.wait_times, wh.financials, counts, wh.broadcast_rows)
    waits = passing(with_reason(extracts.wait_times.where("hospital_id IS NOT NULL"), S.WAIT_TIMES, dims))
    rows = waits.groupBy("hospital_id").agg(F.count("*").alias("rows"))
    return checked.join(rows, "hospital_id", "left").select(
        "hospital_id", "hospital_name", "province_code", "hospital_type", "urban_rural", F.col("bed_count").cast("int"),
        "passed_before", "passes_now", F.coalesce("rows", F.lit(0)).alias("wait_rows_recovered"),
    )
