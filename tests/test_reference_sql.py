"""Every analysis with reference SQL returns what DuckDB computes from the same raw extracts."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import assert_same_rows, data_root
from wardstats import jobs, schema
from wardstats.operators.reference_sql import reference_names, reference_sql

DATASETS = ("sf0.01", "odd")


def duck(extract_dir: str, sql: str):
    con = duckdb.connect()
    for name in schema.TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{extract_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference(spark, name, dataset):
    extract_dir = os.path.join(data_root(), dataset)
    actual = getattr(jobs, name)(spark, extract_dir).toPandas()
    expected = duck(extract_dir, reference_sql(name))
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def unbroadcast_warehouse(spark):
    """The odd extracts loaded with no table small enough to broadcast (the large-table plans)."""
    import dataclasses
    import tempfile

    from wardstats.plans.load import load_warehouse, read_warehouse
    from wardstats.sources.extracts import read_extracts

    extract_dir = os.path.join(data_root(), "odd")
    location = os.path.join(tempfile.mkdtemp(prefix="wardstats-unbroadcast-"), "warehouse")
    report = load_warehouse(spark, read_extracts(spark, extract_dir), location).collect()
    counts = {r["table_name"]: r["rows_loaded"] for r in report}
    return extract_dir, dataclasses.replace(read_warehouse(spark, location, counts), broadcast_rows=0)


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_without_broadcasts(spark, name, unbroadcast_warehouse, monkeypatch):
    extract_dir, wh = unbroadcast_warehouse
    monkeypatch.setattr(jobs, "open_warehouse", lambda *args, **kwargs: wh)
    actual = getattr(jobs, name)(spark, extract_dir).toPandas()
    expected = duck(extract_dir, reference_sql(name))
    assert_same_rows(actual, expected)
