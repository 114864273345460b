"""Wait percentiles of any province, fiscal year and procedure category, from stored counts.

Waits have one decimal, so few different values occur. How often each occurs per province, year and category takes a small
table at any size. Counts add up: coarser slices sum finer ones, and new wait rows only add their own counts.
"""

from __future__ import annotations

from itertools import chain, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstats.functions.exact import tenths
from wardstats.operators.rollup import with_hospitals, with_periods, with_procedures
from wardstats.plans.load import Warehouse

KEYS = ["province_code", "fiscal_year", "category"]


def add_wait_counts(wh: Warehouse, wait_times: DataFrame, path: str, mode: str = "append") -> None:
    """Adds the counts of ``wait_times`` to the summary at ``path``, or starts it anew (``overwrite``)."""
    rows = wait_times.where("p90_wait_days is not null")
    rows = with_hospitals(rows.select("hospital_id", "procedure_id", "period_id", tenths("p90_wait_days").alias("tenths")), wh, "province_code")
    placed = with_procedures(with_periods(rows, wh, F.col("fiscal_year").cast("int").alias("fiscal_year")), wh, "category")
    placed.groupBy(*KEYS, "tenths").agg(F.count(F.lit(1)).alias("n")).write.mode(mode).parquet(path)


def wait_slices(spark: SparkSession, path: str, **chosen: str | int | None) -> DataFrame:
    """Observations, median and 90th percentile of the slices in the summary at ``path``; NULL in a key means all.

    ``province_code``, ``fiscal_year`` and ``category`` pick slices: a value or None for all. Keys that aren't named
    come with each of their values and with all. A percentile is the smallest value that the share of rows reaches.
    """
    if unknown := set(chosen) - set(KEYS):
        raise ValueError(f"no such keys: {sorted(unknown)}")
    counts = spark.read.parquet(path)
    for key, value in chosen.items():
        if value is not None:
            counts = counts.where(F.col(key) == value)
    options = [[(), (key,)] if key not in chosen else [() if chosen[key] is None else (key,)] for key in KEYS]
    levels = [[*chain(*level), "tenths"] for level in product(*options)]
    by_value = counts.groupingSets([[F.col(c) for c in level] for level in levels], *KEYS, "tenths").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*KEYS)
    reached = F.sum("n").over(group.orderBy("tenths"))
    placed = by_value.withColumns({"reached": reached, "observations": F.sum("n").over(group)})

    def quantile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("reached") >= percent * F.col("observations"), F.col("tenths"))) / 10

    return placed.groupBy(*KEYS).agg(F.first("observations").alias("observations"), quantile(50).alias("q50"), quantile(90).alias("q90"))
