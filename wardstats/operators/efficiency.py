"""How efficiently hospitals use money and staff, against the best that others achieved in the same year."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.functions.exact import tenths
from wardstats.operators.rollup import with_periods
from wardstats.plans.load import Warehouse
from wardstats.session import shared_dir

RESOURCES = ("actual_spend_cad", "nursing_fte", "physician_fte")
MODELS_AT_ONCE = 20_000


def _compared(wh: Warehouse) -> DataFrame:
    """Hospital-years with rated patients and all resources; ``treated`` counts thousandths of patients in target."""
    rated = wh.wait_times.where(F.col("pct_within_benchmark").isNotNull())
    treated = F.sum(F.col("patient_count").cast("long") * tenths("pct_within_benchmark"))
    care = rated.groupBy("hospital_id", "period_id").agg(treated.alias("treated"))
    resources = [F.col(c).cast("long").alias(c) for c in RESOURCES]
    money = wh.financials.select("hospital_id", "period_id", *resources).where(" and ".join(f"{c} > 0" for c in RESOURCES))
    both = with_periods(care.join(money, ["hospital_id", "period_id"]), wh, F.col("fiscal_year").cast("int").alias("fiscal_year"))
    return both.select("fiscal_year", "hospital_id", "treated", *RESOURCES).where("treated is not null")


def _unbeaten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows that no other row of their year equals or beats in everything; one of equal rows is kept.

    Only the rows unbeaten so far are held in memory.
    """
    kept: dict[int, np.ndarray] = {}  # per year: hospital, minus treated, resources
    columns: list[str] = []
    for batch in batches:
        columns = list(batch.columns)
        for year, rows in batch.groupby("fiscal_year"):
            rest = rows.drop(columns="fiscal_year").to_numpy(np.int64)
            rest[:, 1] *= -1
            rest = np.concatenate([kept.get(year, rest[:0]), rest])
            rest, best = rest[np.lexsort(rest.T[::-1][:-1])], []
            while len(rest):
                best.append(rest[0])  # nothing after a row in this order can beat it
                rest = rest[(rest[:, 1:] < rest[0, 1:]).any(axis=1)]
            kept[year] = np.array(best)
    for year, rows in kept.items():
        rows[:, 1] *= -1
        out = pd.DataFrame(rows, columns=columns[1:])
        out.insert(0, "fiscal_year", year)
        yield out


def efficiency_scores(wh: Warehouse, models_at_once: int = MODELS_AT_ONCE) -> DataFrame:
    """Each hospital-year's efficiency: the share of its resources with which another hospital did at least as well.

    Models are the hospitals that treated at least as many patients within target in the same year, the hospital itself
    included; the one needing the smallest share of every resource gives the score. Only hospitals that no other beats
    in everything can be that model, so each row is compared with these few instead of with all. They are broadcast
    ``models_at_once`` at a time, however many there are.
    """
    shared_dir(wh.spark)  # makes sure that checkpoints have a folder
    compared = _compared(wh)
    schema = compared.schema
    best = compared.mapInPandas(_unbeaten, schema).repartition("fiscal_year").mapInPandas(_unbeaten, schema).checkpoint()
    turns = max(1, -(-best.count() // models_at_once))
    needed = F.array_min(F.transform(
        F.filter("models", lambda m: m["treated"] >= F.col("treated")),
        lambda m: F.struct(F.greatest(*[m[c] / F.col(c) for c in RESOURCES]).alias("share"), m["hospital_id"].alias("model")),
    ))
    scored = compared.withColumn("best", F.lit(None).cast("struct<share:double,model:bigint>"))
    for turn in range(turns):
        part = best.where(F.pmod(F.xxhash64("hospital_id"), F.lit(turns)) == turn)
        models = part.groupBy("fiscal_year").agg(F.collect_list(F.struct("treated", "hospital_id", *RESOURCES)).alias("models"))
        scored = scored.join(F.broadcast(models), "fiscal_year", "left").withColumn("best", F.least("best", needed)).drop("models")
    return scored.select(
        "hospital_id", "fiscal_year", (F.col("treated") / 1000).alias("patients_in_target"),
        F.col("best.share").alias("efficiency"), F.col("best.model").alias("model_hospital_id"),
    )
