"""Approximate distinct counts for fast dashboards at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.operators import rollup as R
from wardstats.plans.load import Warehouse

SKETCH_LOG_SIZE = 14


def approx_reporting_hospitals(wh: Warehouse) -> DataFrame:
    """Estimated distinct reporting hospitals per province and fiscal year.

    One pass fills a theta sketch per group. A sketch keeps 2^14 hashes, so groups of up to that many
    hospitals are counted exactly and larger ones within about one percent.
    """
    rows = R.with_periods(R.with_hospitals(wh.wait_times.select("hospital_id", "period_id"), wh, "province_code"), wh, "fiscal_year")
    keys = ["province_code", "fiscal_year"]
    sketches = rows.groupBy(*keys).agg(F.theta_sketch_agg("hospital_id", SKETCH_LOG_SIZE).alias("sketch"))
    return sketches.select(
        "province_code",
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        F.theta_sketch_estimate("sketch").cast("long").alias("hospitals"),
    ).orderBy(*keys)
