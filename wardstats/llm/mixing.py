"""Mixing of sources to target weights by Poisson replication.

Every source gets a mean repetition rate that brings it to its share of the mix. A document's number
of copies is drawn from the Poisson distribution with that mean by inverting it at a number hashed from
the document itself, so the same documents and seed always give the same mix, on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats.llm.common import cut_lineage

BROADCAST_SOURCES = 20_000  # more sources than this are joined without a broadcast
LARGEST_MEAN = 50.0  # larger means are drawn as sums of several draws, whose tables stay short


def source_rates(
    docs: DataFrame, weights: dict[str | None, float] | None = None, smoothing: float = 0.5, epochs: float = 1.0
) -> DataFrame:
    """Per source: ``source``, ``bytes`` of text, ``share`` of the mix and mean repetitions ``rate``.

    ``weights`` gives sources their target weights (others get none); without it a source weighs its
    bytes to the power ``smoothing``: 1 keeps the present mix and 0 makes all sources equal. The
    mix has ``epochs`` times the bytes of ``docs``. A null source is a source of its own. A source
    without any text keeps its documents once.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("double")).alias("bytes"))
    if weights is None:
        weight = F.pow("bytes", F.lit(float(smoothing)))
    else:
        weight = F.lit(0.0)
        for source, given in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(given))).otherwise(weight)
    weighed = sizes.withColumn("_weight", F.when(F.col("bytes") > 0, weight).otherwise(0.0))
    every, weights_sum = weighed.agg(F.sum("bytes"), F.sum("_weight")).first()
    share = F.col("_weight") / F.lit(weights_sum) if weights_sum else F.lit(0.0)
    rate = F.when(F.col("bytes") > 0, share * F.lit(every or 0.0) * epochs / F.col("bytes")).otherwise(1.0)
    return weighed.select("source", "bytes", share.alias("share"), rate.alias("rate"))


def poisson_table(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... until the rest is below what a double resolves."""
    first = F.exp(-mean)
    steps = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 20).cast("int"))
    start = F.struct(first.alias("p"), F.array(first).alias("cdf"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["cdf"], F.array(F.element_at(state["cdf"], -1) + p)).alias("cdf"))

    return F.aggregate(steps, start, step)["cdf"]


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with every row repeated by its draw, in random order, and ``copy`` counting from 1.

    ``rates`` has one row per source with ``source`` and ``rate``. Equal rows draw alike; a row with a
    null text or key draws like any other. Where ``rates`` also has ``bytes``, the rows of sources with
    zero bytes come exactly once, without a draw. An existing column ``copy`` is replaced.
    """
    once = F.col("bytes") == 0 if "bytes" in rates.columns else F.lit(False)
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int")
    tables = cut_lineage(
        rates.withColumn("_draws", draws).select(
            F.col("source").alias("_source"),
            F.when(once, 1).otherwise(F.col("_draws")).alias("_draws"),
            # Every draw is at least zero, so this table always gives one copy.
            F.when(once, F.array(F.lit(0.0))).otherwise(poisson_table(F.col("rate") / F.col("_draws"))).alias("_cdf"),
        )
    )
    if tables.count() <= BROADCAST_SOURCES:
        tables = F.broadcast(tables)
    identity = F.xxhash64(F.lit(seed), "doc_id", "text")

    def drawn(total: Column, draw: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(F.col("_identity"), draw), 11) / F.lit(float(1 << 53))
        return total + F.size(F.filter("_cdf", lambda below: below <= uniform))

    copies = F.aggregate(F.sequence(F.lit(1), "_draws"), F.lit(0), drawn)
    rows = docs.drop("copy").withColumn("_identity", identity)
    counted = rows.join(tables, rows["source"].eqNullSafe(tables["_source"])).withColumn("_copies", copies)
    repeated = counted.where("_copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "_copies")))
    shuffled = repeated.withColumn("_order", F.xxhash64(F.lit("order"), "_identity", "copy"))
    return shuffled.repartition("_order").sortWithinPartitions("_order").select(*rows.columns[:-1], "copy")


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """``docs`` (with ``doc_id``, ``text`` and ``source``) replicated to the target weights and shuffled.

    See ``source_rates`` for the weights and ``replicate`` for the result. An empty table stays empty.
    """
    return replicate(docs, source_rates(docs, weights, smoothing, epochs), seed)
