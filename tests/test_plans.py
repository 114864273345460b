"""Plan properties: no Python in report plans, filters reach the scan, small dimensions broadcast."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wardstats import jobs
from wardstats.operators import analyses as A
from wardstats.operators import dashboard as D
from wardstats.operators import views as V
from wardstats.plans.layout import write_clustered
from wardstats.plans.load import open_warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark):
    return open_warehouse(spark, os.path.join(data_root(), "sf0.01"))


@pytest.mark.parametrize("report", [
    A.hospital_scorecard, A.province_tiers, A.hospital_ranks, A.quartile_segments, A.recovery_cohorts,
    V.vw_province_year_summary, D.hospital_table, D.province_rank_yoy,
])
def test_reports_stay_in_the_jvm(wh, report):
    plan = _plan(report(wh))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert node not in plan


def test_long_wait_filter_is_pushed_to_the_scan(wh):
    plan = _plan(A.long_waits(wh))
    assert "PushedFilters: [IsNotNull(p90_wait_days), GreaterThan(p90_wait_days" in plan


def test_period_filter_prunes_partitions(wh):
    plan = _plan(wh.wait_times.where("period_id = 3"))
    assert "PartitionFilters: [isnotnull(period_id" in plan


def test_small_dimensions_are_broadcast(wh):
    assert "BroadcastHashJoin" in _plan(A.hospital_scorecard(wh))


def test_clustered_files_hold_ranges_of_hospitals(spark, tmp_path):
    """A hospital's rows of a period lie in one or two files."""
    waits = open_warehouse(spark, os.path.join(data_root(), "sf0.01")).wait_times
    written = write_clustered(waits, str(tmp_path / "waits"))
    placed = written.select("period_id", "hospital_id", F.input_file_name().alias("file"))
    files = placed.groupBy("period_id", "hospital_id").agg(F.count_distinct("file").alias("files"))
    assert files.agg(F.max("files")).first()[0] <= 2


@pytest.mark.parametrize("job", [jobs.hospital_scorecard, jobs.record_revisions])
def test_distinct_counts_do_not_copy_rows(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
