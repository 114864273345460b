"""The load job: report consistency, idempotence and the CSV round trip."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from tests.builders import extracts, hospital, wait
from tests.conftest import assert_same_rows, data_root
from wardstats import schema as S
from wardstats.plans.layout import export_tables_csv, write_clustered
from wardstats.plans.load import keep_first, keep_first_of_repeated, load_warehouse, open_warehouse, read_warehouse
from wardstats.sources.extracts import read_extracts, read_table


def test_loading_twice_changes_nothing_and_csv_round_trips(spark):
    extract_dir = os.path.join(data_root(), "odd")
    scratch = tempfile.mkdtemp(prefix="wardstats-load-")
    location = os.path.join(scratch, "warehouse")
    first = {r["table_name"]: r for r in load_warehouse(spark, read_extracts(spark, extract_dir), location).collect()}
    before = read_warehouse(spark, location).wait_times.toPandas()
    second = {r["table_name"]: r for r in load_warehouse(spark, read_extracts(spark, extract_dir), location).collect()}
    assert first == second
    for r in first.values():
        assert r["rows_read"] == r["rows_quarantined"] + r["rows_skipped"] + r["rows_loaded"]
    wh = read_warehouse(spark, location)
    assert_same_rows(wh.wait_times.toPandas(), before)

    out = os.path.join(scratch, "csv")
    written = {r["table_name"]: r["rows_written"] for r in export_tables_csv(wh, out).collect()}
    assert written == {name: first[name]["rows_loaded"] for name in S.TABLE_NAMES}
    for name in S.TABLE_NAMES:
        back = read_table(spark, out, name, fmt="csv")
        assert_same_rows(back.toPandas(), wh.table(name).toPandas())

    clustered = write_clustered(wh.wait_times, os.path.join(scratch, "clustered"))
    assert_same_rows(clustered.toPandas(), wh.wait_times.toPandas())


def test_load_without_broadcasts_gives_the_same_tables(spark):
    extract_dir = os.path.join(data_root(), "odd")
    scratch = tempfile.mkdtemp(prefix="wardstats-load-")
    broadcast_loc, shuffle_loc = os.path.join(scratch, "b"), os.path.join(scratch, "s")
    load_warehouse(spark, read_extracts(spark, extract_dir), broadcast_loc)
    spark.conf.set("spark.wardstats.broadcastMaxRows", "0")
    try:
        load_warehouse(spark, read_extracts(spark, extract_dir), shuffle_loc)
    finally:
        spark.conf.unset("spark.wardstats.broadcastMaxRows")
    b, s = read_warehouse(spark, broadcast_loc), read_warehouse(spark, shuffle_loc)
    for name in S.TABLE_NAMES:
        assert_same_rows(s.table(name).toPandas(), b.table(name).toPandas())


def test_missing_extracts_are_skipped_and_reported(spark):
    full, folder = os.path.join(data_root(), "odd"), tempfile.mkdtemp(prefix="wardstats-partial-")
    with pytest.raises(FileNotFoundError):
        read_extracts(spark, folder)
    for name in (S.PERIODS, S.PROCEDURES, S.WAIT_TIMES):
        os.symlink(os.path.join(full, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    report = {r["table_name"]: r for r in load_warehouse(spark, read_extracts(spark, folder), f"{folder}/loaded").collect()}
    assert {name for name, r in report.items() if r["rows_read"] is None} == {S.HOSPITALS, S.FINANCIALS}
    assert report[S.HOSPITALS]["rows_loaded"] == report[S.FINANCIALS]["rows_loaded"] == 0
    # Waits of unknown hospitals pass while there are no hospitals to check them against.
    assert report[S.WAIT_TIMES]["rows_loaded"] >= open_warehouse(spark, full).wait_times.count() > 0
    os.symlink(os.path.join(full, f"{S.HOSPITALS}.parquet"), os.path.join(folder, f"{S.HOSPITALS}.parquet"))
    later = open_warehouse(spark, folder)
    assert later.hospitals.count() == open_warehouse(spark, full).hospitals.count() and later.financials.count() == 0


def test_only_repeated_records_are_compared(spark):
    """Rows of records that come once aren't shuffled; the result is that of comparing all rows."""
    late = datetime.datetime(2030, 1, 1)
    rows = [wait(1, 1, 1, 2), wait(2, 1, 1, 2, "7.0", submitted=late), wait(2, 1, 1, 2, "8.0"), wait(3, 1, 1, 2)]
    rows += [(None, *row[1:]) for row in rows[:2]]
    waits = spark.createDataFrame(rows, S.SCHEMAS[S.WAIT_TIMES])
    repeated = spark.createDataFrame([(2,)], "record_id long")
    found = keep_first_of_repeated(waits, repeated, S.WAIT_TIMES)
    assert_same_rows(found.toPandas(), keep_first(waits, S.WAIT_TIMES).toPandas())


def test_a_load_looks_for_repeated_records_by_id(spark, tmp_path):
    """Made-up rows: of record 2 the earlier submission stays, and no other record is compared."""
    late = datetime.datetime(2030, 1, 1)
    raw = extracts(spark, [hospital(1)], [wait(1, 1, 1, 2), wait(2, 1, 1, 3, submitted=late), wait(2, 1, 1, 2), wait(3, 9, 1, 2)])
    load_warehouse(spark, raw, str(tmp_path))
    loaded = read_warehouse(spark, str(tmp_path))
    assert sorted((r.record_id, r.period_id) for r in loaded.wait_times.collect()) == [(1, 2), (2, 2)]
    assert [r.record_id for r in spark.read.parquet(f"{tmp_path}/repeated/{S.WAIT_TIMES}").collect()] == [2]
