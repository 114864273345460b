"""Stored tables that answer lookups, percentile slices and repeated SQL questions."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tests.conftest import assert_same_rows, data_root
from wardstats import jobs
from wardstats.operators.slices import add_wait_counts, wait_slices
from wardstats.plans.answers import ask
from wardstats.plans.load import load_warehouse, open_warehouse, read_warehouse
from wardstats.plans.lookup import GROUPS, lookup, write_lookup_table
from wardstats.sources.extracts import read_extracts


def test_lookups_find_all_rows_and_open_few(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.01")
    waits = open_warehouse(spark, folder).wait_times.toPandas()
    costs = jobs.wait_lookup_table(spark, folder).toPandas()
    for column, own in costs.groupby("column_name"):
        assert dict(zip(own["value"], own["rows_found"])) == waits[column].value_counts().to_dict()
        assert (own["rows_read"] >= own["rows_found"]).all() and own["rows_read"].mean() <= 0.35 * len(waits)
    path = str(tmp_path / "waits")
    write_lookup_table(open_warehouse(spark, folder).wait_times, path)
    for column, value in (("hospital_id", int(waits["hospital_id"].iloc[0])), ("procedure_id", 21), ("period_id", 3), ("hospital_id", -5)):
        found = lookup(spark, path, column, value)
        assert_same_rows(found.toPandas(), waits[waits[column] == value])
        pruned = found._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
        assert GROUPS.get(column, (column,))[0] in pruned
    with pytest.raises(ValueError):
        lookup(spark, path, "patient_count", 1)


def test_percentile_slices_grow_with_new_rows(spark, tmp_path):
    wh, path = open_warehouse(spark, os.path.join(data_root(), "sf0.01")), str(tmp_path / "counts")
    add_wait_counts(wh, wh.wait_times.where("record_id % 3 = 0"), path)
    add_wait_counts(wh, wh.wait_times.where("record_id % 3 <> 0"), path)
    waits = wh.wait_times.where("p90_wait_days is not null").join(wh.hospitals, "hospital_id").join(wh.procedures, "procedure_id")
    waits = waits.join(wh.periods, "period_id").select("province_code", "fiscal_year", "category", "p90_wait_days").toPandas()
    slices = wait_slices(spark, path).toPandas().astype(object)
    slices = slices.where(slices.notna(), None)
    keys = ["province_code", "fiscal_year", "category"]
    assert len(slices) == sum(
        len(waits[own].drop_duplicates()) if own else 1
        for own in ([k for i, k in enumerate(keys) if bits >> i & 1] for bits in range(8)))
    for row in slices.sample(60, random_state=1).itertuples():
        own = waits
        for key in keys:
            own = own if getattr(row, key) is None else own[own[key] == getattr(row, key)]
        values = np.sort(own["p90_wait_days"].astype(float).to_numpy())
        assert row.observations == len(values)
        assert (row.q50, row.q90) == tuple(values[-(-len(values) * q // 100) - 1] for q in (50, 90))
    one = wait_slices(spark, path, province_code="ON", fiscal_year=None, category="Oncology").collect()
    assert [(r.province_code, r.fiscal_year, r.category) for r in one] == [("ON", None, "Oncology")]


def test_answers_are_remembered_until_the_next_load(spark, tmp_path):
    extracts = read_extracts(spark, os.path.join(data_root(), "sf0.001"))
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    load_warehouse(spark, extracts, first)
    wh = read_warehouse(spark, first)
    text = "SELECT province_code AS a, count(*), max(bed_count) AS a FROM dim_hospitals GROUP BY 1 ORDER BY 2 DESC, 1"
    expected = spark.createDataFrame([(1,)], "x int")
    answer, remembered = ask(wh, text)
    rows = answer.collect()
    assert not remembered and answer.columns == ["a", "count(1)", "a"] and [r[1] for r in rows] == sorted((r[1] for r in rows), reverse=True)
    # The remembered answer reads no table, not even one that has gone.
    for name in ("dim_hospitals",):
        expected.createOrReplaceTempView(name)
    again, remembered = ask(wh, text)
    assert remembered and again.collect() == rows
    assert not ask(wh, text + " ")[1]
    load_warehouse(spark, extracts, second)
    assert not ask(read_warehouse(spark, second), text)[1]
