"""Loads replace each other only when complete, follow changed extracts, and accept folders of files."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wardstats import jobs
from wardstats.functions.exact import round_ratio
from wardstats.plans import load


@pytest.fixture
def extract(tmp_path):
    for name in load.S.TABLE_NAMES:
        shutil.copy(os.path.join(data_root(), "sf0.001", f"{name}.parquet"), tmp_path)
    return tmp_path


def test_a_reload_that_fails_leaves_the_earlier_load(spark, extract, monkeypatch):
    before = sorted(jobs.financial_coverage(spark, str(extract)).collect())
    write = load._write

    def failing_write(df, path, name):
        if name == load.S.FINANCIALS:
            raise OSError("the disk is full")
        write(df, path, name)

    monkeypatch.setattr(load, "_write", failing_write)
    with pytest.raises(OSError):
        load.run_load(spark, str(extract))
    load._OPEN.clear()
    assert sorted(jobs.financial_coverage(spark, str(extract)).collect()) == before


def test_a_changed_extract_is_loaded_anew_and_may_be_a_folder(spark, extract, tmp_path):
    path = tmp_path / "dim_hospitals.parquet"
    every = jobs.province_capacity(spark, str(extract)).agg(F.sum("total_hospitals")).first()[0]
    few = spark.read.parquet(str(path)).dropDuplicates(["hospital_id"]).orderBy("hospital_id").limit(10).collect()
    os.remove(path)
    spark.createDataFrame(few, load.S.SCHEMAS["dim_hospitals"]).repartition(3).write.parquet(str(path))
    assert jobs.province_capacity(spark, str(extract)).agg(F.sum("total_hospitals")).first()[0] <= 10 < every


def test_streams_read_a_folder_of_submission_files(spark, extract, tmp_path):
    single = sorted(jobs.submission_monitor_monthly(spark, os.path.join(data_root(), "sf0.001")).collect())
    path = tmp_path / "fact_wait_times.parquet"
    rows = spark.read.parquet(os.path.join(data_root(), "sf0.001", "fact_wait_times.parquet"))
    os.remove(path)
    rows.repartition(4).write.parquet(str(path))
    assert sorted(jobs.submission_monitor_monthly(spark, str(extract)).collect()) == single
    loaded = jobs.load_wait_submissions_incremental(spark, str(extract))
    assert loaded.count() == load.open_warehouse(spark, str(extract)).wait_times.count()


def test_streams_do_not_load_the_facts_in_a_batch_too(spark, extract, monkeypatch):
    written, write = [], load._write
    monkeypatch.setattr(load, "_write", lambda df, path, name: (written.append(path.rsplit("/", 1)[1]), write(df, path, name)))
    streamed = jobs.load_wait_submissions_incremental(spark, str(extract))
    figures = jobs.streaming_province_year_compliance(spark, str(extract))
    assert set(written) == set(load.S.DIMENSIONS)
    wh = load.open_warehouse(spark, str(extract))
    assert sorted(streamed.collect(), key=str) == sorted(wh.wait_times.collect(), key=str)
    assert figures.agg(F.sum("records")).first()[0] == wh.wait_times.count() > 0


def test_each_view_job_publishes_its_view(spark):
    for name in ("vw_province_year_summary", "vw_hospital_performance_card", "vw_procedure_year_detail", "vw_urban_rural_equity"):
        spark.catalog.dropTempView(name)
        rows = getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")).count()
        assert spark.table(name).count() == rows > 0


def test_ratios_of_very_large_sums(spark):
    big = 4 * 10**18  # a long holds no multiple of it
    row = spark.range(1).select(round_ratio(F.lit(big), F.lit(3 * 10**15), 2), round_ratio(F.lit(-5), F.lit(2)), round_ratio(F.lit(1), F.lit(0))).first()
    assert tuple(row) == (1333.33, -3.0, None)
