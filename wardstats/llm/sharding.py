"""Shards of nearly equal bytes by sampled splitters.

Rows are ordered by a key. A size-weighted sample of keys gives quantile boundaries that cut the order
into many ranges of about equal bytes; ranges that turn out overfull are cut again. Running sums within
ranges and the ranges' totals give every row its exact place in the whole order, so consecutive runs of
rows with equal bytes become the shards, whatever the distribution of keys and sizes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats.llm.common import cut_lineage

SAMPLES = 100  # sampled keys per range
OVERFULL = 2.0  # a range over this many times the mean is cut again

PAIR = np.dtype([("group", np.int64), ("id", np.int64)])


def shard_rows(docs: DataFrame, shards: int, size: Column, group: Column, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (int from 0) and ``slot`` (long, gapless from 0 in each shard).

    ``size`` is a row's bytes, one at least. Shards' bytes differ by about one row's. Rows with an equal
    ``group`` (a long expression) lie side by side, so a group is split only where a shard is full; within
    a group, rows follow ``key``. Nulls sort as the smallest value. Rows that are equal in both share a
    range and lie in any order. Existing columns ``shard`` and ``slot`` are replaced.
    """
    least = F.lit(-(1 << 63)).cast("long")
    keyed = docs.drop("shard", "slot").withColumns({
        "_group": F.coalesce(group, least), "_id": F.coalesce(F.col(key).cast("long"), least), "_size": size.cast("long")
    })
    slim = cut_lineage(keyed.select("_group", "_id", "_size"))
    total = slim.agg(F.sum("_size")).first()[0] or 0
    count = max(shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    splitters = _splitters(slim, total, count)

    # Where each range starts in the order of all rows, in bytes and in rows.
    measured = _measure(slim, splitters).sort_values("_range")
    starts = pd.DataFrame({
        "_range": measured["_range"],
        "_bytes_before": measured["bytes"].cumsum() - measured["bytes"],
        "_rows_before": measured["rows"].cumsum() - measured["rows"],
    }).astype("int64")
    placed = _placed(slim, splitters, starts, shards, total)
    firsts = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    firsts = {row["shard"]: row["_first"] for row in firsts.collect()}  # one row per shard
    first = F.element_at(F.lit([firsts.get(i, 0) for i in range(shards)]).cast("array<long>"), F.col("shard") + 1)
    placed = _placed(keyed, splitters, starts, shards, total)
    return placed.withColumn("slot", F.col("_place") - first).select(*keyed.columns[:-3], "shard", "slot")


def _placed(rows: DataFrame, splitters: np.ndarray, starts: pd.DataFrame, shards: int, total: int) -> DataFrame:
    """Rows with their ``_place`` among all rows, from 0, and the ``shard`` that their middle byte falls in."""
    spark = rows.sparkSession
    w = Window.partitionBy("_range").orderBy("_group", "_id", "_size")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begins = spark.createDataFrame(starts, "_range long, _bytes_before long, _rows_before long")
    ranged = rows.withColumn("_range", _range_of(splitters)("_group", "_id")).withColumns({
        "_upto": F.sum("_size").over(upto), "_row": F.row_number().over(w)
    })
    middle = F.col("_bytes_before") + F.col("_upto") - F.col("_size") / 2
    shard = F.least(F.lit(shards - 1), F.floor(middle * shards / max(1, total)).cast("int"))
    # One row per range: as many as the shuffle has partitions, or a few more.
    return ranged.join(F.broadcast(begins), "_range").withColumns({
        "shard": shard, "_place": F.col("_rows_before") + F.col("_row") - 1
    })


def _range_of(splitters: np.ndarray):
    @F.pandas_udf("long")
    def of(group: pd.Series, id: pd.Series) -> pd.Series:
        keys = np.empty(len(group), PAIR)
        keys["group"], keys["id"] = group, id
        return pd.Series(np.searchsorted(splitters, keys, side="right"))

    return of


def _measure(slim: DataFrame, splitters: np.ndarray) -> pd.DataFrame:
    ranged = slim.withColumn("_range", _range_of(splitters)("_group", "_id"))
    return ranged.groupBy("_range").agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows")).toPandas()


def _splitters(slim: DataFrame, total: int, count: int) -> np.ndarray:
    """Sorted keys that cut the order into ranges of at most ``OVERFULL`` times an even share.

    Only a range whose rows all have one key, or one very large row, can stay larger.
    """
    found = np.empty(0, PAIR)
    share = max(1.0, total / count)
    within = slim
    while True:
        # A row is drawn with a chance in proportion to its size; rows larger than a step count for several.
        step = share / SAMPLES
        chance = F.shiftrightunsigned(F.xxhash64(F.lit(len(found)), "_group", "_id"), 11) / F.lit(float(1 << 53))
        drawn = within.where(chance * step < F.col("_size")).toPandas()
        keys = np.empty(len(drawn), PAIR)
        keys["group"], keys["id"] = drawn["_group"], drawn["_id"]
        order = np.argsort(keys)
        mass = np.cumsum(np.maximum(drawn["_size"].to_numpy(float), step)[order])
        cuts = keys[order][np.flatnonzero(np.diff(mass // share, prepend=0.0))]
        more = np.setdiff1d(cuts, found)
        found = np.union1d(found, cuts)
        sizes = _measure(slim, found)
        over = sizes[sizes["bytes"] > OVERFULL * share]["_range"].tolist()
        if not over or not len(more):
            return found
        within = slim.where(_range_of(found)("_group", "_id").isin(over))
