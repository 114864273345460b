"""Hospitals that give similar care, for fair comparisons."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstats.functions.exact import exact_mean, tenths
from wardstats.plans.load import Warehouse
from wardstats.session import shared_dir

CELL_ROWS = 2_000
MOST_CELLS = 4_096
CELLS_SEARCHED = 12
FOUND = "hospital_id long, peer_id long, similarity double, pct_gap double"


def _profiles(wh: Warehouse) -> DataFrame:
    """Each hospital's share of patients per procedure, and its mean compliance."""
    procedures = sorted(r[0] for r in wh.procedures.select("procedure_id").collect())
    patients = [F.coalesce(F.sum(F.when(F.col("procedure_id") == p, F.col("patient_count"))), F.lit(0)) for p in procedures]
    sums = wh.wait_times.groupBy("hospital_id").agg(
        F.array(*patients).alias("patients"), F.sum("patient_count").alias("total"),
        exact_mean(F.sum(tenths("pct_within_benchmark")), F.count("pct_within_benchmark")).alias("pct"),
    )
    shares = F.transform("patients", lambda p: p.cast("double") / F.col("total"))
    return sums.where("total > 0").select("hospital_id", "pct", shares.alias("shares"))


def _directions(shares: pd.Series) -> np.ndarray:
    rows = np.array(shares.tolist())
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _closest(count: int):
    """A function that finds the ``count`` most similar members of a cell for each hospital searching it."""

    def closest(searching: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"hospital_id": [], "peer_id": [], "similarity": [], "pct_gap": []})]
        if len(searching) and len(members):
            ids, pcts, known = members["peer_id"].to_numpy(), members["peer_pct"].to_numpy(float), _directions(members["peer_shares"])
            for start in range(0, len(searching), 1_000):
                part = searching.iloc[start : start + 1_000]
                own = part["hospital_id"].to_numpy()[:, None]
                alike = np.minimum(_directions(part["shares"]) @ known.T, 1.0)
                alike[own == ids] = 0.0
                best = np.argsort(-alike, axis=1, kind="stable")[:, :count]
                alike = np.take_along_axis(alike, best, axis=1)
                gaps = part["pct"].to_numpy(float)[:, None] - pcts[best]
                columns = np.broadcast_to(own, best.shape), ids[best], alike, gaps
                found.append(pd.DataFrame({c: v[alike > 0] for c, v in zip(found[0].columns, columns)}))
        return pd.concat(found[1:] or found)

    return closest


def peer_hospitals(
    wh: Warehouse, peers: int = 5, cell_rows: int = CELL_ROWS, cells_searched: int = CELLS_SEARCHED
) -> DataFrame:
    """Each hospital's most similar hospitals by the cosine of their patients per procedure, and its gap in compliance.

    Profiles fall into cells around sampled profiles, about ``cell_rows`` to a cell and ``MOST_CELLS`` at most. A hospital
    searches the ``cells_searched`` cells closest to it, so a few peers may be missed once there are more cells than that.
    Whoever finds fewer than ``peers`` there searches all cells. Of hospitals with equal profiles only as many are
    searched as anyone can need.
    """
    shared_dir(wh.spark)  # makes sure that checkpoints have a folder
    profiles = _profiles(wh).checkpoint()
    cells = min(MOST_CELLS, max(1, -(-profiles.count() // cell_rows)))
    sample = profiles.orderBy(F.xxhash64("hospital_id"), "hospital_id").limit(cells).toPandas()
    if sample.empty:
        return wh.spark.createDataFrame([], FOUND)
    centres = _directions(sample["shares"])

    @F.pandas_udf("array<int>")
    def nearest(shares: pd.Series) -> pd.Series:
        order = np.argsort(-(_directions(shares) @ centres.T), axis=1, kind="stable")
        return pd.Series(list(order[:, :cells_searched].astype(np.int32)))

    placed = profiles.withColumn("near", nearest("shares"))
    equal = Window.partitionBy("shares").orderBy("hospital_id")
    members = placed.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= peers + 1)
    members = members.select(
        F.col("near")[0].alias("home"), F.col("hospital_id").alias("peer_id"), F.col("pct").alias("peer_pct"),
        F.col("shares").alias("peer_shares"),
    ).groupBy("home")
    best = Window.partitionBy("hospital_id").orderBy(F.desc("similarity"), "peer_id")

    def search(searching: DataFrame) -> DataFrame:
        found = searching.groupBy("cell").cogroup(members).applyInPandas(_closest(peers), FOUND)
        return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= peers).drop("place")

    found = search(placed.select(F.explode("near").alias("cell"), "hospital_id", "pct", "shares"))
    if cells > cells_searched:
        found = found.checkpoint()
        served = found.groupBy("hospital_id").count().where(F.col("count") == peers)
        rest = profiles.join(served, "hospital_id", "left_anti").withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))
        found = found.join(served, "hospital_id", "left_semi").unionByName(search(rest))
    return found.withColumn("pct_gap", F.nanvl("pct_gap", F.lit(None)))
