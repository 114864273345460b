"""Early estimates of a year's patients: what they may learn from, and how close they come."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from tests.builders import hospital, wait, warehouse
from tests.conftest import data_root
from wardstats.operators.hospitals import flash_estimate
from wardstats.plans.load import open_warehouse


def test_late_rows_have_no_influence(spark):
    early, late = datetime.datetime(2023, 8, 31, 23, 59), datetime.datetime(2023, 9, 1)
    hospitals = [hospital(i) for i in (1, 2, 3, 4)]
    # Made-up rows: hospital 1 has reported one of two procedures, hospital 2 none yet, hospital 4 only afterwards.
    known = [wait(1, 1, 1, 8, patients=30), wait(2, 1, 3, 8, patients=50), wait(3, 1, 1, 9, patients=40, submitted=early),
             wait(4, 2, 1, 7, patients=20), wait(5, 2, 1, 8, patients=22), wait(6, 3, 1, 9, patients=5, submitted=early)]
    later = [wait(7, 1, 3, 9, patients=900, submitted=late), wait(8, 4, 1, 9, patients=70, submitted=late)]
    alone = sorted(map(tuple, flash_estimate(warehouse(spark, hospitals, known)).collect()))
    assert alone == sorted(map(tuple, flash_estimate(warehouse(spark, hospitals, known + later)).collect()))
    assert [(h, k) for h, k, _ in alone] == [(1, 40), (2, 0), (3, 5)]
    assert all(estimate >= k for _, k, estimate in alone) and alone[0][2] > 40
    assert flash_estimate(warehouse(spark, hospitals, [])).collect() == []


def test_estimates_come_closer_than_the_known_patients(spark):
    wh = open_warehouse(spark, os.path.join(data_root(), "sf0.01"))
    period = wh.periods.where("fiscal_year = 2022").select("period_id")
    final = wh.wait_times.join(period, "period_id").groupBy("hospital_id").agg(F.sum("patient_count").alias("final"))
    rows = flash_estimate(wh).join(final, "hospital_id", "left").fillna(0, ["final"]).collect()
    error = sum(abs(r["estimated_patients"] - r["final"]) for r in rows)
    assert len(rows) > 400 and error <= 0.4 * sum(abs(r["known_patients"] - r["final"]) for r in rows)
