"""Insert-or-ignore on primary and unique keys, and defaults for omitted CSV columns.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

from tests.builders import PERIOD_ROWS, PROCEDURE_ROWS
from wardstats import schema as S
from wardstats.plans.load import insert_ignoring_conflicts
from wardstats.sources.extracts import read_table


def test_insert_ignores_existing_and_repeated_keys(spark):
    target = spark.createDataFrame(PROCEDURE_ROWS[:2], S.SCHEMAS[S.PROCEDURES])
    batch = spark.createDataFrame([
        (1, "NEW-001", "Clash on id", "Cardiac", 1, 2, "low", True),           # id exists
        (9, "ORT-101", "Clash on code", "Cardiac", 1, 2, "low", True),         # code exists
        (7, "ABC-700", "First of two ids", "Cardiac", 1, 2, "low", True),
        (7, "ABC-701", "Second of two ids", "Cardiac", 1, 2, "low", True),     # same id, loses
        (8, "ABC-700", "Same code, other id", "Cardiac", 1, 2, "low", True),   # code taken by id 7
        (6, "ABC-600", "Clean row", "Oncology", 1, 2, "high", False),
    ], S.SCHEMAS[S.PROCEDURES])
    added = {r["procedure_id"]: r["code"] for r in insert_ignoring_conflicts(target, batch, S.PROCEDURES).collect()}
    assert added == {7: "ABC-700", 6: "ABC-600"}


def test_csv_without_flag_columns_takes_defaults(spark):
    folder = tempfile.mkdtemp(prefix="wardstats-csv-")
    rows = "period_id,fiscal_year,fiscal_year_label\n" + "".join(
        f"{p[0]},{p[1]},{p[2]}\n" for p in PERIOD_ROWS[:3])
    os.makedirs(os.path.join(folder, S.PERIODS))
    with open(os.path.join(folder, S.PERIODS, "part-0.csv"), "w") as fh:
        fh.write(rows)
    df = read_table(spark, folder, S.PERIODS, fmt="csv")
    got = df.collect()
    assert df.columns == list(S.SCHEMAS[S.PERIODS].fieldNames())
    assert [(r["period_id"], r["is_covid_period"], r["is_post_covid"]) for r in got] == [
        (1, False, False), (2, False, False), (3, False, False)]
