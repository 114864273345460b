"""Forecasts, CSV extracts, the data dictionary, repairs and repeated deliveries. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import os

from tests.builders import extracts, financial, hospital, wait, warehouse
from tests.conftest import assert_same_rows, data_root
from wardstats import schema as S
from wardstats.operators.access import regional_access_report
from wardstats.operators.hospitals import forecast_waits
from wardstats.operators.reporting import reporting_gaps
from wardstats.plans.catalog import data_dictionary, publish_tables
from wardstats.plans.deliveries import WaitTable
from wardstats.plans.load import insert_ignoring_conflicts
from wardstats.plans.layout import csv_text
from wardstats.plans.load import load_warehouse, open_warehouse
from wardstats.plans.repair import repaired
from wardstats.sources.extracts import read_table


def test_forecasts_learn_from_earlier_years_only(spark):
    hospitals = [hospital(1), hospital(2)]
    past = [wait(1, 1, 1, 8, "20.0"), wait(2, 1, 1, 9, "30.0"), wait(3, 2, 1, 9, "10.0")]
    target = [wait(4, 1, 1, 10, "900.0"), wait(5, 2, 3, 10, "5.0")]
    alone = forecast_waits(warehouse(spark, hospitals, past)).toPandas()
    assert_same_rows(forecast_waits(warehouse(spark, hospitals, past + target)).toPandas(), alone)
    assert {(r.hospital_id, r.last_p90) for r in alone.itertuples()} == {(1, 30.0), (2, 10.0)}
    assert alone.forecast_p90.between(10, 30).all()


def test_forecasts_beat_the_last_wait(spark):
    wh = open_warehouse(spark, os.path.join(data_root(), "sf0.1"))
    actual = wh.wait_times.join(wh.periods.where("fiscal_year = 2023"), "period_id").groupBy("hospital_id", "procedure_id")
    actual = actual.agg({"p90_wait_days": "avg"}).toDF("hospital_id", "procedure_id", "actual").where("actual IS NOT NULL")
    errors = forecast_waits(wh).join(actual, ["hospital_id", "procedure_id"]).selectExpr(
        "avg(abs(forecast_p90 - actual)) AS forecast", "avg(abs(last_p90 - actual)) AS carried", "count(*) AS pairs").first()
    assert errors["pairs"] >= 1000 and errors["forecast"] <= 0.95 * errors["carried"]


def test_gaps_are_split_by_reports_and_marked_open(spark):
    wh = warehouse(spark, [hospital(1), hospital(2)], [
        wait(1, 1, 1, 2), wait(2, 1, 1, 5, p90=None), wait(3, 1, 1, 5), wait(4, 1, 1, 9), *[wait(10 + p, 2, 1, p) for p in range(4, 11)]])
    assert sorted(map(tuple, reporting_gaps(wh).collect())) == [
        (1, 1, 2016, 2017, 2, False), (1, 1, 2019, 2021, 3, False), (1, 1, 2023, 2023, 1, True)]


def test_csv_text_survives(spark, tmp_path):
    names = ["  blank ends ", 'say "care", now', "two\nlines", "", None, "Hôpital, Nord", 'back\\slash"']
    rows = [hospital(i, n or "x") for i, n in enumerate(names)]
    rows = [(r[0], n, *r[2:]) for r, n in zip(rows, names)]
    frame = spark.createDataFrame(rows, S.SCHEMAS[S.HOSPITALS])
    writer = csv_text(frame).write.option("header", True).option("nullValue", "").option("emptyValue", '""').option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{tmp_path}/{S.HOSPITALS}")
    found = read_table(spark, str(tmp_path), S.HOSPITALS, "csv")
    assert sorted(map(tuple, found.collect())) == sorted(rows)


def test_large_csv_files_are_split_between_tasks(spark, tmp_path):
    rows = [hospital(i, 'Hospital "North", wing') for i in range(2000)]
    writer = csv_text(spark.createDataFrame(rows, S.SCHEMAS[S.HOSPITALS])).coalesce(1).write.option("header", True)
    writer.option("escape", '"').csv(f"{tmp_path}/{S.HOSPITALS}")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = read_table(spark, str(tmp_path), S.HOSPITALS, "csv")
        assert found.rdd.getNumPartitions() > 3
        assert sorted(map(tuple, found.collect())) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_access_report_counts_hospitals_once(spark):
    """A hospital with several years and categories counts once in each subtotal, without a distinct count."""
    waits = [wait(1, 1, 1, 2), wait(2, 1, 3, 2), wait(3, 1, 1, 3), wait(4, 2, 1, 3), wait(5, 3, 3, 3)]
    report = regional_access_report(warehouse(spark, [hospital(1), hospital(2), hospital(3, province="QC")], waits))
    found = {(r.province_code, r.fiscal_year, r.category): r.hospitals for r in report.where("health_region IS NULL").collect()}
    assert found[None, None, None] == 3 and found["ON", None, None] == 2 and found[None, 2015, None] == 1
    assert found[None, 2016, None] == 3 and found[None, None, "Orthopaedic"] == 2 and found["ON", None, "Diagnostic"] == 1
    assert "distinct" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_dictionary_holds_types_and_comments(spark, tmp_path):
    raw = extracts(spark, [hospital(1)], [wait(1, 1, 1, 2)], [financial(1, 2)])
    load_warehouse(spark, raw, str(tmp_path))
    publish_tables(spark, str(tmp_path), "dictionary_test", analyze=False)
    found = {(r["table_name"], r["column_name"]): r for r in data_dictionary(spark, "dictionary_test").collect()}
    assert {k: r["data_type"] for k, r in found.items()} == {
        (t, f.name): f.dataType.simpleString() for t in S.TABLE_NAMES for f in S.SCHEMAS[t].fields}
    assert found[S.WAIT_TIMES, "p90_wait_days"]["column_comment"].startswith("90th percentile")
    assert found[S.WAIT_TIMES, "record_id"]["table_comment"].startswith("Primary fact table")
    assert found[S.WAIT_TIMES, "record_id"]["column_comment"] is None
    assert found[S.HOSPITALS, "city"]["table_comment"] is None
    assert spark.table(f"dictionary_test.{S.WAIT_TIMES}").where("period_id = 2").count() == 1


def test_repairing_twice_changes_nothing(spark):
    raw = spark.createDataFrame([
        (1, "  St. Mary ", " on\t", "Ontario", "R", "T", "TEACHING ", "urban", 5, 1990),
        (2, None, None, None, None, None, "Clinic ", None, None, None)], S.SCHEMAS[S.HOSPITALS])
    once = repaired(raw)
    rows = once.select("hospital_name", "province_code", "hospital_type", "urban_rural").collect()
    assert list(map(tuple, rows)) == [("St. Mary", "ON", "Teaching", "Urban"), (None, None, "Clinic", None)]
    assert repaired(once).collect() == once.collect()


def test_a_delivery_offered_again_inserts_nothing(spark, tmp_path):
    dims = warehouse(spark, [hospital(1)], [])
    early, late = datetime.datetime(2020, 1, 1), datetime.datetime(2020, 2, 1)
    delivery = spark.createDataFrame([
        wait(1, 1, 1, 2, "7.0", submitted=late), wait(1, 1, 1, 2, "8.0", submitted=early), wait(2, 1, 1, 2),
        wait(3, 99, 1, 2)], S.SCHEMAS[S.WAIT_TIMES])
    table = WaitTable(dims, str(tmp_path))
    assert table.append(delivery, "2020") == (4, 1, 1, 2, 2)
    assert table.append(delivery, "2020") == (4, 1, 3, 0, 2)
    assert {r["record_id"]: float(r["p90_wait_days"]) for r in table.rows().collect()} == {1: 8.0, 2: 10.0}


def test_deliveries_meet_stored_rows_without_shuffling_them(spark, tmp_path):
    dims = warehouse(spark, [hospital(1)], [])
    table = WaitTable(dims, str(tmp_path), buckets=4)
    first = spark.createDataFrame([wait(i, 1, 1, 1) for i in range(40)], S.SCHEMAS[S.WAIT_TIMES])
    assert table.append(first, "first")[3] == 40
    again = WaitTable(dims, str(tmp_path), buckets=7)  # opened anew: keeps its four buckets
    more = spark.createDataFrame([wait(i, 1, 1, 1) for i in range(30, 50)], S.SCHEMAS[S.WAIT_TIMES])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = insert_ignoring_conflicts(again.rows(), more, S.WAIT_TIMES)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "SelectedBucketsCount: 4 out of 4" in plan, plan
        assert again.append(more, "more") == (20, 0, 10, 10, 50)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
