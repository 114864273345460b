"""Queries without reference SQL, checked against brute-force equivalents."""

from __future__ import annotations

import os
import tempfile

from tests.conftest import assert_same_rows, data_root
from wardstats import schema as S
from wardstats.operators.dashboard import DASHBOARD_DATASETS, refresh_dashboard_extracts
from wardstats.plans.layout import table_sizes
from wardstats.plans.load import load_warehouse, read_warehouse
from wardstats.sources.extracts import read_extracts


def _loaded(spark):
    location = os.path.join(tempfile.mkdtemp(prefix="wardstats-house-"), "warehouse")
    report = load_warehouse(spark, read_extracts(spark, os.path.join(data_root(), "sf0.001")), location).collect()
    return location, read_warehouse(spark, location, {r["table_name"]: r["rows_loaded"] for r in report})


def test_table_sizes_match_a_file_walk(spark):
    location, _ = _loaded(spark)
    expected = {}
    for name in S.TABLE_NAMES:
        files = [os.path.join(root, f) for root, _, names in os.walk(os.path.join(location, name))
                 for f in names if f.endswith(".parquet")]
        expected[name] = (len(files), sum(os.path.getsize(f) for f in files))
    got = table_sizes(spark, location).collect()
    assert {r["table_name"]: (r["files"], r["total_bytes"]) for r in got} == expected
    assert [r["total_bytes"] for r in got] == sorted((r["total_bytes"] for r in got), reverse=True)


def test_dashboard_extracts_equal_their_datasets(spark):
    location, wh = _loaded(spark)
    out = os.path.join(location, "dashboard")
    written = {r["dataset"]: r["rows_written"] for r in refresh_dashboard_extracts(wh, out).collect()}
    assert set(written) == set(DASHBOARD_DATASETS)
    for name, build in DASHBOARD_DATASETS.items():
        expected = build(wh).toPandas()
        assert written[name] == len(expected)
        assert_same_rows(spark.read.parquet(os.path.join(out, name)).toPandas(), expected)


def test_published_tables_carry_statistics(spark):
    from wardstats.plans.catalog import publish_tables

    location, wh = _loaded(spark)
    counts = {r["table"]: r["rows"] for r in publish_tables(spark, location, database="wardstats_test").collect()}
    assert counts == {f"wardstats_test.{n}": wh.table(n).count() for n in S.TABLE_NAMES}
    described = {r["info_name"]: r["info_value"] for r in
                 spark.sql("DESCRIBE EXTENDED wardstats_test.fact_wait_times hospital_id").collect()}
    assert described["num_nulls"] == "0" and described["distinct_count"] not in (None, "NULL")
    pruned = spark.sql("SELECT count(*) AS n FROM wardstats_test.fact_wait_times WHERE period_id = 3").first()["n"]
    assert pruned == wh.wait_times.where("period_id = 3").count()
