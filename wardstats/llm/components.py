"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.llm.common import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to directly or through others.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and self-links don't matter,
    and rows with a null are dropped. Only nodes with a link to another node are returned.

    Every pass relinks each node's larger neighbours, then its smaller ones, to the smallest node it
    knows. Long chains shrink to stars in a logarithmic number of passes. A node with very many links
    is only ever aggregated and joined, never collected.
    """
    edges = cut_lineage(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where("a is not null and b is not null and a <> b")
        .distinct()
    )
    while True:
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        relinked = _to_least(both).where("hi > via").select("hi", "lo")
        edges_next = cut_lineage(_small(relinked.distinct()))
        # Done when all links lead from a node straight to the one least node of its component.
        heads = edges_next.select(F.col("lo").alias("hi")).distinct()
        if edges_next.join(heads, "hi", "left_semi").isEmpty() and (
            edges_next.groupBy("hi").count().where("count > 1").isEmpty()
        ):
            return edges_next.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        edges = edges_next


def _to_least(both: DataFrame) -> DataFrame:
    """Each neighbour ``hi`` of each node ``via``, with ``lo``, the least of the node and its neighbours."""
    least = both.groupBy(F.col("hi").alias("via")).agg(F.least(F.min("lo"), F.first("hi")).alias("least"))
    pairs = both.select(F.col("hi").alias("via"), F.col("lo").alias("hi"))
    return pairs.join(least, "via").select("via", "hi", F.col("least").alias("lo"))


def _small(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(least, "hi").where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return least.select("hi", F.col("least").alias("lo")).unionByName(moved).distinct()
