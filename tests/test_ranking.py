"""Ranks and tiles agree with plain windows, including a hot partition, ties, NULLs and negative values."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wardstats.operators.ranking import order_by, ranked, ranked_orders, tile_of


def _data(spark, rows=3000):
    # A third of the rows in one group, many ties, and some NULL values.
    return spark.range(rows).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string"))).alias("grp"),
        F.when(F.col("id") % 11 == 0, None).otherwise((F.col("id") * 7919) % 150 - 40).alias("v"),
    ).repartition(5)


@pytest.mark.parametrize("partition", [["grp"], []])
@pytest.mark.parametrize("descending", [True, False])
def test_ranks_match_windows(spark, partition, descending):
    df = _data(spark)
    order = order_by("v", descending, descending)
    w, rows = Window.partitionBy(*partition).orderBy(order), Window.partitionBy(*partition).orderBy(order, "id")
    expected = df.select("id", F.rank().over(w), F.dense_rank().over(w), F.row_number().over(rows))
    got = ranked(df, "v", partition=partition, descending=descending, nulls_first=descending, tiebreak=["id"])
    assert sorted(got.select("id", "_rank", "_dense_rank", "_row_number").collect()) == sorted(expected.collect())


@pytest.mark.parametrize("few", [True, False])
@pytest.mark.parametrize("rows", [0, 3, 1001])
def test_several_orders_match_windows(spark, rows, few):
    df = _data(spark, rows)
    up, down = F.col("v").asc_nulls_last(), F.col("v").desc_nulls_first()
    in_group = Window.partitionBy("grp").orderBy(down)
    expected = df.select("id", "grp", "v", F.ntile(4).over(Window.orderBy(up, "id")), F.ntile(4).over(Window.orderBy(down, "id")),
                         F.rank().over(in_group), F.dense_rank().over(in_group))
    got = ranked_orders(df, "id", {"up": ("v", False, None), "down": ("v", True, None), "group": ("v", True, "grp")}, few)
    tiles = [tile_of(F.col(f"{c}.row_number"), F.col(f"{c}.count"), 4) for c in ("up", "down")]
    got = got.select("id", "grp", "v", *tiles, "group.rank", "group.dense_rank")
    assert sorted(got.collect(), key=lambda r: r[0]) == sorted(expected.collect(), key=lambda r: r[0])
