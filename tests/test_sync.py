"""A wait table that follows a folder of submission files, against full loads of the same files."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.builders import hospital, wait, warehouse
from tests.conftest import assert_same_rows, data_root
from wardstats import schema as S
from wardstats.plans.load import clean, open_warehouse
from wardstats.plans.sync import SubmissionFolder
from wardstats.sources.extracts import read_extracts


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_the_table_equals_a_full_load_after_every_change(spark, tmp_path, dataset):
    folder = os.path.join(data_root(), dataset)
    wh, extracts = open_warehouse(spark, folder), read_extracts(spark, folder)
    waits, name = extracts.wait_times, F.col("source_file")
    table, before = SubmissionFolder(wh, str(tmp_path)), set()
    for files in (waits.where(~name.endswith("0.csv")), waits, waits.where(~name.endswith("5.csv")), waits.limit(0)):
        report = {r.fiscal_year: r for r in table.sync(files).collect()}
        expected = clean(replace(extracts, wait_times=files))[0].wait_times
        assert_same_rows(table.rows().toPandas(), expected.toPandas())
        years = {r.period_id: r.fiscal_year for r in wh.periods.collect()}
        after = {(r.record_id, r.submitted_at, years[r.period_id]) for r in expected.collect()}
        for year in years.values():
            counts = [sum(row[2] == year for row in rows) for rows in (after - before, before - after, after)]
            assert [report[year].rows_added, report[year].rows_removed, report[year].rows_total] == counts
        before = after


def test_years_without_changes_stay_untouched(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    wh, waits = open_warehouse(spark, folder), read_extracts(spark, folder).wait_times
    table = SubmissionFolder(wh, str(tmp_path))
    table.sync(waits)
    first = table._state()
    for unchanged in (waits, None):
        assert all((r.rows_added, r.rows_removed) == (0, 0) and r.rows_total for r in table.sync(unchanged).collect())
        assert table._state() == first
    row = table.rows().where("period_id = 4").orderBy("record_id").limit(1)
    new = row.withColumns({"record_id": F.lit(-1).cast("long"), "source_file": F.lit("late.csv")})
    report = table.sync(waits.unionByName(new.select(*S.WAIT_COLUMNS))).collect()
    assert sum(r.rows_added for r in report) == 1 and sum(r.rows_removed for r in report) == 0
    last = table._state()
    assert {p for p in first.periods if first.periods[p] != last.periods[p]} == {4}


def test_only_records_with_a_choice_are_decided(spark, tmp_path):
    """Made-up submissions, one file each; record 2 comes twice."""
    wh = warehouse(spark, [hospital(1)], [wait(1, 1, 1, 2)])
    rows = [wait(1, 1, 1, 2), wait(2, 1, 1, 2), (*wait(2, 1, 1, 3)[:10], "submissions/test/again.csv"), wait(3, 1, 1, 4)]
    waits, table = spark.createDataFrame(rows, S.SCHEMAS[S.WAIT_TIMES]), SubmissionFolder(wh, str(tmp_path))
    table.sync(waits)
    assert sorted((r.record_id, r.period_id) for r in table.rows().collect()) == [(1, 2), (2, 2), (3, 4)]
    assert {r.record_id for r in spark.read.parquet(f"{table._state().folder}/decided").collect()} == {2}
    table.sync(waits.where("source_file <> 'submissions/test/2.csv'"))
    assert sorted((r.record_id, r.period_id) for r in table.rows().collect()) == [(1, 2), (2, 3), (3, 4)]
