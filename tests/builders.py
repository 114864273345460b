"""Small hand-made warehouses for edge-case tests.

All hospitals, procedures and measurements built here are made up for the tests.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from wardstats import schema as S
from wardstats.plans.load import Warehouse, clean
from wardstats.sources.extracts import Extracts

PERIOD_ROWS = [
    (i + 1, 2014 + i, f"{2014 + i}-{(15 + i) % 100:02d}", 2014 + i in (2020, 2021), 2014 + i in (2022, 2023))
    for i in range(10)
]

PROCEDURE_ROWS = [
    (1, "ORT-101", "Total hip arthroplasty", "Orthopaedic", 84, 180, "high", True),
    (2, "ORT-102", "Total knee arthroplasty", "Orthopaedic", 84, 180, "high", True),
    (3, "DIA-501", "MRI scan", "Diagnostic", 15, 30, "low", False),
    (4, "GEN-605", "Pre-surgical consult", "General Surgery", 7, 0, "low", False),
]


def hospital(hid: int, name: str | None = None, province: str = "ON", location: str = "Urban",
             htype: str = "Community", beds: int = 100) -> tuple:
    province_names = {"ON": "Ontario", "QC": "Quebec", "BC": "British Columbia", "AB": "Alberta"}
    return (hid, name or f"Test Hospital {hid}", province, province_names.get(province, province),
            "Region 1", "Town", htype, location, beds, 1990)


def wait(rid: int, hid: int, proc: int, period: int, p90: str | None = "10.0", pct: str | None = "90.0",
         patients: int = 10, submitted: datetime.datetime | None = None, p50: str | None = "5.0") -> tuple:
    def dec(v):
        return None if v is None else Decimal(v)

    year = 2013 + period
    return (rid, hid, proc, period, patients, dec(p50), dec(p90), dec(pct), "Complete",
            submitted or datetime.datetime(year + 1, 7, 1, 12, 0, 0), f"submissions/test/{rid}.csv")


def financial(hid: int, period: int, budget: int | None = 1_000_000, spend: int | None = 900_000,
              nurses: int | None = 100) -> tuple:
    return (hid, period, 2013 + period, budget, spend, nurses, 10, 5, 2)


def extracts(spark: SparkSession, hospitals: list[tuple], waits: list[tuple], financials: list[tuple] = (),
             procedures: list[tuple] = PROCEDURE_ROWS, periods: list[tuple] = PERIOD_ROWS) -> Extracts:
    def frame(rows, name):
        return spark.createDataFrame(list(rows), S.SCHEMAS[name])

    return Extracts(
        frame(periods, S.PERIODS), frame(procedures, S.PROCEDURES), frame(hospitals, S.HOSPITALS),
        frame(waits, S.WAIT_TIMES), frame(financials, S.FINANCIALS),
    )


# How hand-made warehouses are joined: "broadcast" gives them exact row counts, so small tables
# are broadcast; "shuffle" gives none, so reports take the path used for large hospital tables.
JOIN_MODE = {"mode": "shuffle"}


def warehouse(spark: SparkSession, hospitals: list[tuple], waits: list[tuple], financials: list[tuple] = (),
              **kwargs) -> Warehouse:
    wh, _ = clean(extracts(spark, hospitals, waits, financials, **kwargs))
    if JOIN_MODE["mode"] == "broadcast":
        counts = {name: wh.table(name).count() for name in S.TABLE_NAMES}
        wh = Warehouse(*(wh.table(n) for n in S.TABLE_NAMES), counts)
    return wh
