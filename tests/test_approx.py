"""Approximate results stay within their stated error bounds against exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from wardstats.operators import rollup as R
from wardstats.operators.approx import approx_reporting_hospitals
from wardstats.operators.quantiles import approx_wait_quantiles
from wardstats.plans.load import open_warehouse


def test_approx_quantiles_rank_error(spark):
    wh = open_warehouse(spark, os.path.join(data_root(), "sf0.01"))
    approx = {r["procedure_name"]: r for r in approx_wait_quantiles(wh).collect()}
    values = R.with_procedures(
        wh.wait_times.where(F.col("p90_wait_days").isNotNull()), wh, F.col("name").alias("procedure_name")
    ).groupBy("procedure_name").agg(F.sort_array(F.collect_list(F.col("p90_wait_days").cast("double"))).alias("v"))
    for row in values.collect():
        v, n = row["v"], len(row["v"])
        got = approx[row["procedure_name"]]
        assert got["observations"] == n
        for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9)):
            x = got[name]
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks, f"{name} {x} is not a value of the group"
            assert min(abs(r - q * n) for r in range(ranks[0], ranks[-1] + 1)) <= 0.01 * n + 1


def test_approx_distinct_hospitals(spark):
    wh = open_warehouse(spark, os.path.join(data_root(), "sf0.01"))
    rows = R.with_periods(R.with_hospitals(wh.wait_times, wh, "province_code"), wh, "fiscal_year")
    exact = {(r["province_code"], r["fiscal_year"]): r["n"] for r in
             rows.groupBy("province_code", "fiscal_year").agg(F.count_distinct("hospital_id").alias("n")).collect()}
    got = {(r["province_code"], r["fiscal_year"]): r["hospitals"] for r in approx_reporting_hospitals(wh).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n
