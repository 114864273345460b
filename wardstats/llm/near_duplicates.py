"""Near-duplicate documents: SimHash fingerprints linked through Golay-code keys.

A fingerprint sets a bit when over half of the text's word shingles have it set in their hash.
Fingerprints that differ in few bits are found without comparing all pairs: the binary Golay code
puts every 23-bit word within three bits of exactly one of 4,096 codewords. Decoding a word and all
its one-bit neighbours gives one to six codeword indices, and any two words that differ in at most two
bits share an index.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from xxhash import xxh64_intdigest

from wardstats.llm.common import cut_lineage
from wardstats.llm.components import connected_components

HASH_SEED = 42
GENERATOR = 0b101011100011  # the Golay code's polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = ((0, 23), (23, 23), (46, 18))  # lowest bit and width; together the 64 bits


def shingle_fingerprint(text: str | None, shingle: int = 3, chunk: int = 100_000) -> int:
    """The unsigned 64-bit fingerprint of a text's shingles of ``shingle`` words, repeats included.

    ASCII capitals are lowered and words are parted by ASCII white space. A shorter text is one
    shingle; a null or blank text has fingerprint zero. Votes are counted in chunks, so a very long
    text needs little memory beside its own.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1 :]
    votes = np.zeros(64, np.int64)
    for at in range(0, n, chunk):
        spans = zip(starts[at : min(n, at + chunk)].tolist(), last[at : at + chunk].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def shingle_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with a column ``fingerprint``, the 64 bits as a signed long."""

    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((shingle_fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.withColumn("fingerprint", of(F.col(text)))


@lru_cache(maxsize=1)
def golay_decoder() -> np.ndarray:
    """The codeword index of each 23-bit word: the message of the only codeword within three bits."""
    messages = np.arange(1 << 12, dtype=np.uint32)
    codewords = np.zeros_like(messages)
    for bit in range(12):
        codewords ^= np.where(messages >> bit & 1, np.uint32(GENERATOR << bit), np.uint32(0))
    one = np.uint32(1) << np.arange(23, dtype=np.uint32)
    a, b = np.triu_indices(23, 1)
    two = one[a] ^ one[b]
    three = np.unique((two[:, None] ^ one[None, :])[np.bitwise_count(two[:, None] ^ one[None, :]) == 3])
    decoder = np.zeros(1 << 23, np.uint16)
    for error in np.concatenate(([np.uint32(0)], one, two, three)):
        decoder[codewords ^ error] = messages
    return decoder


def golay_indices(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word the codeword indices of itself and its 23 neighbours (24 columns, with repeats)."""
    flips = np.concatenate(([0], 1 << np.arange(23))).astype(np.int64)
    return golay_decoder()[words[:, None] ^ flips]


def golay_keys(fingerprints: np.ndarray) -> list[np.ndarray]:
    """The keys under which each fingerprint is filed; any two within two bits share one.

    Two differing bits leave at least one of the three segments alike. Filed under each segment's exact
    bits with each codeword index of the next segment, a fingerprint gets three to eighteen keys.
    """
    bits = fingerprints.view(np.uint64)
    parts = [(bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    keys = [
        (segment << 36 | exact << 12)[:, None] | golay_indices(parts[(segment + 1) % 3])
        for segment, exact in enumerate(parts)
    ]
    return [np.unique(row) for row in np.concatenate(keys, axis=1)]


def link_fingerprints(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that differ in at most ``max_bits`` (0 to 2) bits.

    ``fps`` has a column ``fingerprint`` (long). Each pair comes in both orders, once or a few times.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("Golay keys guarantee links of at most two differing bits")

    @F.pandas_udf(ArrayType(LongType()))
    def keys(of: pd.Series) -> pd.Series:
        return pd.Series(golay_keys(of.to_numpy(np.int64)), dtype=object)

    filed = cut_lineage(fps.select("fingerprint").distinct().select("fingerprint", F.explode(keys("fingerprint")).alias("key")))
    a = filed.withColumnRenamed("fingerprint", "a")
    b = filed.withColumnRenamed("fingerprint", "b")
    close = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return a.join(b, "key").where(close).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs`` with a key.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest key that a document reaches over links, itself included. Texts without a word share
    fingerprint zero and so link to each other. Rows with a null key are left out; a repeated key is
    returned as often as it occurs.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).where("_key is not null")
    prints = cut_lineage(shingle_fingerprints(rows, shingle, "_text").select("_key", "fingerprint"))
    least = prints.groupBy("fingerprint").agg(F.min("_key").alias("first"))
    # Copies share a fingerprint, so links join fingerprints, not documents.
    links = link_fingerprints(least, max_bits)
    firsts = links.join(least.withColumnRenamed("fingerprint", "a").withColumnRenamed("first", "fa"), "a").join(
        least.withColumnRenamed("fingerprint", "b").withColumnRenamed("first", "fb"), "b"
    )
    components = connected_components(firsts.select(F.col("fa").alias("a"), F.col("fb").alias("b")))
    groups = least.join(components, least["first"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(F.col("_key").alias(key), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Exactly one row of ``docs`` for each group of near duplicates, one with the group's smallest ``doc_id``.

    Rows are grouped by their texts alone, so a repeated ``doc_id`` neither links different texts nor removes
    them together. Rows without a ``doc_id`` can't be grouped and are kept. All columns stay.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("_digest"))
    rows = docs.where("doc_id is not null").select("text", row.alias("_row"))
    prints = shingle_fingerprints(rows, shingle).groupBy("fingerprint").agg(F.min("_row").alias("_row"))
    firsts = cut_lineage(prints)
    components = connected_components(link_fingerprints(firsts, max_bits))
    grouped = firsts.join(components, firsts["fingerprint"] == components["node"], "left")
    chosen = grouped.groupBy(F.coalesce("component", "fingerprint")).agg(F.min("_row").alias("_row")).select("_row.*")
    # Verbatim repeats of a chosen row are still together here.
    kept = docs.withColumn("_digest", F.xxhash64("text")).join(chosen, ["doc_id", "_digest"])
    one = kept.dropDuplicates(["doc_id", "_digest"]).select(*docs.columns)
    return one.unionByName(docs.where("doc_id is null"))
