"""Dashboard datasets from stored sums equal those from the wait rows, which are then not read again."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows, data_root
from wardstats.operators.dashboard import DASHBOARD_DATASETS, HOSPITAL_DATASETS
from wardstats.operators.rollup import summed_warehouses
from wardstats.plans.load import open_warehouse


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def warehouses(spark, request, tmp_path_factory):
    wh = open_warehouse(spark, os.path.join(data_root(), request.param))
    return wh, *summed_warehouses(wh, str(tmp_path_factory.mktemp("sums")))


@pytest.mark.parametrize("name", DASHBOARD_DATASETS)
def test_datasets_from_sums(warehouses, name):
    wh, hospitals, places = warehouses
    build = DASHBOARD_DATASETS[name]
    summed = build(hospitals if name in HOSPITAL_DATASETS else places)
    assert_same_rows(summed.toPandas(), build(wh).toPandas())
    assert not set(summed.inputFiles()) & set(wh.wait_times.inputFiles())
