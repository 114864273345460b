"""Document fingerprints: a 64-bit SimHash per text and a search for close fingerprints.

A text's terms are its pairs of neighbouring words. Each term hashes to 64 bits and votes on every
bit of the fingerprint with a weight that grows with the term's length, so that pairs of short
function words count less than pairs of content words. Texts that share most of their terms get
fingerprints that differ in few bits.

Everything here is DataFrame expressions. Texts are exploded to terms and summed back inside one
stage, so only one row of sums per text is shuffled.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
# Two 32-bit counters fit in one long: bits i and i + 32 of a hash are summed together.
LANES = 0x0000000100000001
LOW = 0xFFFFFFFF


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (long) for every distinct ``keys`` of ``texts``.

    ``keys`` name a text. Verbatim repeats of a row change nothing; rows with equal keys and
    different texts are fingerprinted as one text. A null, empty or blank text has fingerprint 0.
    Other columns are ignored.
    """
    spaced = F.translate(F.lower(F.coalesce(F.col(text), F.lit(""))), "\t\n\x0b\f\r", " " * 5)
    words = texts.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.split(spaced, " ").alias("_w"))
    following = F.slice("_w", F.lit(2), F.size("_w"))
    pairs = words.select(*words.columns[:-1], F.inline(F.arrays_zip(F.col("_w").alias("a"), following.alias("b"))))
    weight = F.length("a") + F.coalesce(F.length("b"), F.lit(0))
    terms = pairs.select(
        *words.columns[:-1],
        F.xxhash64("a", "b").alias("_h"),
        F.least(weight, F.lit(16)).cast("long").alias("_weight"),
    )
    votes = terms.groupBy(*words.columns[:-1]).agg(
        F.sum("_weight").alias("_all"),
        *[
            F.sum(F.shiftrightunsigned("_h", i).bitwiseAND(F.lit(LANES)) * F.col("_weight")).alias(f"_s{i}")
            for i in range(BITS // 2)
        ],
    )
    return votes.select(
        *[F.col(f"_k{i}").alias(k) for i, k in enumerate(keys)], _signs(F.col("_all")).alias("fingerprint")
    )


def _signs(total: Column) -> Column:
    """The bits whose set votes outweigh half of all votes."""
    bits = []
    for i in range(BITS // 2):
        low = F.col(f"_s{i}").bitwiseAND(F.lit(LOW))
        high = F.shiftrightunsigned(f"_s{i}", 32)
        for votes, bit in ((low, i), (high, i + 32)):
            mask = (1 << bit) - (1 << BITS if bit == BITS - 1 else 0)  # bit 63 is a long's sign
            bits.append(F.when(votes * 2 > total, F.lit(mask).cast("long")).otherwise(F.lit(0).cast("long")))
    return reduce(Column.bitwiseOR, bits)


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of the weighted terms of two texts, from 0 (unrelated) to 1 (equal)."""
    angle = F.bit_count(a.bitwiseXOR(b)) * F.lit(3.141592653589793 / BITS)
    return F.greatest(F.lit(0.0), F.cos(angle))


def close_fingerprints(fps: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most ``radius`` bits, each once.

    ``fps`` has a column ``fingerprint``; nulls and repeats are dropped first. Returns ``a < b`` and
    ``distance``. The 64 bits are cut into ``radius + 3`` blocks. Two fingerprints within the radius
    agree in at least three blocks, so there is one table for each choice of three blocks, keyed by
    those blocks' bits, and close pairs meet in at least one of them. A pair is reported by the
    first table in which it meets. With three blocks the keys have over 30 bits for a radius of 3,
    so unrelated fingerprints rarely meet even among billions.
    """
    count = radius + 3
    edges = [round(i * BITS / count) for i in range(count + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    tables = list(combinations(range(count), 3))

    distinct = fps.select("fingerprint").where("fingerprint is not null").distinct()
    keys = [
        F.struct(
            F.lit(n).alias("table"),
            F.col("fingerprint").bitwiseAND(F.lit(reduce(int.__or__, (signed[b] for b in blocks)))).alias("key"),
        )
        for n, blocks in enumerate(tables)
    ]
    rows = distinct.select("fingerprint", F.inline(F.array(*keys)))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    equal = [differing.bitwiseAND(F.lit(m)) == 0 for m in signed]
    first = F.lit(None).cast("int")
    for n, blocks in reversed(list(enumerate(tables))):
        first = F.when(equal[blocks[0]] & equal[blocks[1]] & equal[blocks[2]], F.lit(n)).otherwise(first)
    left = rows.withColumnRenamed("fingerprint", "a")
    right = rows.select(F.col("fingerprint").alias("b"), F.col("table").alias("table_b"), F.col("key").alias("key_b"))
    met = left.join(
        right,
        (F.col("table") == F.col("table_b"))
        & (F.col("key") == F.col("key_b"))
        & (F.col("a") < F.col("b"))
        & (F.bit_count(differing) <= radius)
        & (first == F.col("table")),
    )
    return met.select("a", "b", F.bit_count(differing).alias("distance"))


def count_close(fps: DataFrame, radius: int = 3) -> DataFrame:
    """Per fingerprint with any other within ``radius`` bits: ``fingerprint`` and ``links`` (long)."""
    pairs = close_fingerprints(fps, radius)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("fingerprint"))
    return ends.groupBy("fingerprint").agg(F.count("*").alias("links"))
