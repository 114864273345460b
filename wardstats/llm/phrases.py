"""Collocations: phrases whose words keep company far more often than apart, with exact counts over all texts.

Most phrases are rare, so those that may be frequent are found first. Rabin-Karp fingerprints stand for phrases there:
prefix sums of a polynomial give the fingerprint of any stretch of text at once. Each slice of texts sends four bytes a
phrase, and what occurs often enough over all slices is marked in a bitmap of fixed size. Only marked phrases are then
counted by their text. Phrases that share a fingerprint are marked together, which never changes a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardstats.llm.common import cut_lineage

BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
BYTES_AT_ONCE = 2_000_000
MARK_BITS = 27  # marks of frequent fingerprints take 16 MB, however many there are
BLOCK_BITS = 15  # marks are made in blocks of 4 KB, each from the fingerprints that begin alike
BASE = 0x9E3779B97F4A7C15
PLACES = "lang string, phrase string, size int, n long, row long, word long"


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)


@lru_cache(maxsize=1)
def _byte_kinds() -> tuple[np.ndarray, np.ndarray]:
    """All bytes with A-Z lowered, and 0 for those in words, 1 for blanks and 2 for breaks."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(BLANKS)], kinds[list(BREAKS)] = 1, 2
    return np.frombuffer(bytes(range(256)).lower(), np.uint8), kinds


ROW = 4096


@lru_cache
def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``, modulo 2^64."""
    factors = np.full(count, base & (1 << 64) - 1, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Words:
    """All words of some texts, with the fingerprints of the phrases that they form in each language.

    Every text ends in a line break. ``key_bits`` sets how many bits of a fingerprint are used.
    """

    def __init__(self, texts: pa.StringArray, langs: pa.StringArray, key_bits: int):
        self.unused = np.uint64(64 - key_bits)
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        lowered, kinds = _byte_kinds()
        data = lowered[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
        kind = kinds[data]
        inside = np.concatenate(([False], kind == 0, [False]))
        starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
        self.text = np.searchsorted(offsets[1:] - offsets[0], starts, side="right")
        self.number = np.arange(len(starts)) - np.searchsorted(self.text, self.text)  # of a word within its text
        coded = langs.dictionary_encode()
        self.langs, self.lang = coded.dictionary, coded.indices.to_numpy()[self.text]
        self.salts = np.array([xxh64_intdigest(lang) for lang in self.langs.to_pylist()], np.uint64)
        # Exactly one blank parts the words from here on, so that equal phrases have equal bytes.
        kept = inside[1:-1].copy()
        kept[ends] = True
        self.data = np.concatenate(([np.uint8(32)], np.where(inside[1:-1], data, np.uint8(32))[kept]))
        self.ends = np.cumsum(ends - starts + 1)
        self.starts = self.ends - (ends - starts)
        # Place i weighs BASE^i. Seen as rows of a table, this is a power for the row times one for the column.
        # Only the sums before and after each word are kept.
        self.rows = -(-len(self.data) // ROW)
        sums = np.zeros(self.rows * ROW, np.uint64)
        sums[: len(self.data)] = _byte_values()[self.data]
        table = sums.reshape(self.rows, ROW)
        table *= _powers(BASE, ROW)
        table *= _powers(pow(BASE, ROW, 1 << 64), self.rows)[:, None]
        np.cumsum(sums, out=sums)
        self.before, self.after = sums[self.starts - 1], sums[self.ends - 1]

    def fingerprints(self, at: np.ndarray, size: int) -> np.ndarray:
        """Of the phrases of ``size`` words that start at words ``at``."""
        a = self.starts[at]
        back = pow(BASE, -1, 1 << 64)  # moves a phrase to the beginning, so that its place doesn't matter
        shift = _powers(back, ROW)[a % ROW] * _powers(pow(back, ROW, 1 << 64), self.rows)[a // ROW]
        keys = (self.after[at + size - 1] - self.before[at]) * shift ^ self.salts[self.lang[at]]
        return keys >> self.unused << self.unused

    def phrases(self, longest: int, marks: np.ndarray | None, marked: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size up to ``longest`` the first words of all phrases within a piece, and the phrases' fingerprints.

        Phrases of up to ``marked`` words, and those inside longer ones, must be marked.
        """
        begins = np.append(np.ones(len(self.starts), bool), False)
        for size in range(1, longest + 1):
            if size > 1:
                begins[:-1] &= begins[1:]
            if size == 2:
                begins[:-2] &= self.piece[:-1] == self.piece[1:]
            at = np.flatnonzero(begins)
            keys = self.fingerprints(at, size)
            if size <= marked:
                place = keys >> np.uint64(64 - MARK_BITS)
                found = (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                begins[at[~found]] = False
                at, keys = at[found], keys[found]
            yield size, at, keys

    def differ(self, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
        """Whether the phrases that start at words ``a`` and ``b`` have different bytes or languages."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        x, y = self.starts[a], self.starts[b]
        length = self.ends[a + size - 1] - x
        found = (length != self.ends[b + size - 1] - y) | (self.lang[a] != self.lang[b])
        left = np.flatnonzero(~found & (a != b))
        done = 0
        while len(left):
            cut = (64 - 8 * np.minimum(length[left] - done, 8)).astype(np.uint64)
            unequal = (eight[x[left] + done] ^ eight[y[left] + done]) << cut != 0
            found[left[unequal]] = True
            done += 8
            left = left[~unequal & (length[left] > done)]
        return found

    def counts(self, at: np.ndarray, keys: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The first word of one occurrence of each distinct phrase among those at ``at``, and its count."""
        while len(at):
            order = np.argsort(keys)
            at, keys = at[order], keys[order]
            begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            sizes = np.diff(begins, append=len(keys))
            other = self.differ(at, np.repeat(at[begins], sizes), size)
            yield at[begins], sizes - np.add.reduceat(other, begins, dtype=np.int64)
            at, keys = at[other], keys[other]

    def read(self, at: np.ndarray, size: int) -> pa.StringArray:
        """The phrases of ``size`` words that start at words ``at``."""
        lengths = self.ends[at + size - 1] - self.starts[at]
        offsets = np.append(0, np.cumsum(lengths))
        data = self.data[np.arange(offsets[-1]) + np.repeat(self.starts[at] - offsets[:-1], lengths)]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _slices(batches: Iterator[pa.RecordBatch], key_bits: int) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Consecutive rows with about ``BYTES_AT_ONCE`` of text, and their words."""
    for batch in batches:
        part = np.cumsum(batch["size"].to_numpy()) // BYTES_AT_ONCE
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            some = batch.slice(start, end - start)
            yield some, Words(some["text"].cast(pa.string()), some["lang"].cast(pa.string()), key_bits)


def _ended(docs: DataFrame, *columns: str) -> DataFrame:
    text = F.concat("text", F.lit("\n"))
    return docs.select("lang", text.alias("text"), F.octet_length(text).alias("size"), *columns)


def _marks(docs: DataFrame, longest: int, least: int, marks: Broadcast | None, marked: int, key_bits: int) -> bytes:
    """Marks of all phrases of up to ``longest`` words that may occur ``least`` times; those of up to ``marked`` words have theirs.

    A mark is a bit at the first ``MARK_BITS`` bits of the fingerprint. Of each fingerprint 32 bits are sent, next to those
    that choose its block, as often as it occurs in a slice but at most ``least`` times.
    """
    block_at, hash_at = np.uint64(64 - MARK_BITS + BLOCK_BITS), np.uint64(32 - MARK_BITS + BLOCK_BITS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if marks is None else np.frombuffer(marks.value, np.uint8)
        for _, words in _slices(batches, key_bits):
            keys = np.sort(np.concatenate([keys for size, _, keys in words.phrases(longest, known, marked) if size > marked]))
            keys = keys[np.append(np.ones(min(least, len(keys)), bool), keys[least:] != keys[:-least])]
            blocks = (keys >> block_at).astype(np.int32)
            begins = np.flatnonzero(np.diff(blocks, prepend=-1))
            offsets, hashes = np.append(begins, len(keys)).astype(np.int32) * 4, (keys >> hash_at).astype(np.uint32)
            sent = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(hashes)])
            yield pa.RecordBatch.from_arrays([pa.array(blocks[begins]), sent], ["block", "hashes"])

    def mark(key: tuple[pa.Scalar, ...], sent: pa.Table) -> pa.Table:
        hashes = np.sort(np.frombuffer(b"".join(sent["hashes"].to_pylist()), np.uint32))
        often = hashes[least - 1 :][hashes[least - 1 :] == hashes[: max(0, len(hashes) - least + 1)]]
        bits = np.zeros(1 << BLOCK_BITS, bool)
        bits[often >> np.uint32(32 - BLOCK_BITS)] = True
        found = pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "bits": [np.packbits(bits, bitorder="little").tobytes()]})
        return found if len(often) else found[:0]

    sent = _ended(docs).mapInArrow(send, "block int, hashes binary")
    found = np.zeros((1 << MARK_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    if marks is not None:
        found |= np.frombuffer(marks.value, np.uint8).reshape(found.shape)
    for block, bits in sent.groupBy("block").applyInArrow(mark, "block int, bits binary").collect():
        found[block] |= np.frombuffer(bits, np.uint8)
    return found.tobytes()


def _places(docs: DataFrame, longest: int, marks: Broadcast | None, key_bits: int, shortest: int | None = None) -> DataFrame:
    """Counts of all phrases of ``shortest`` (or else ``longest``) to ``longest`` words, each with a place where it stands.

    With ``marks`` only marked phrases count. From one word on, a null phrase has the number of all words of a language.
    """
    shortest = shortest or longest

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if marks is None else np.frombuffer(marks.value, np.uint8)
        names = ["lang", "phrase", "size", "n", "row", "word"]
        for rows, words in _slices(batches, key_bits):
            if shortest == 1:
                none, n = pa.nulls(len(words.langs), pa.int64()), np.bincount(words.lang, minlength=len(words.langs))
                yield pa.RecordBatch.from_arrays([words.langs, none.cast(pa.string()), none.cast(pa.int32()), pa.array(n), none, none], names)
            for size, at, keys in words.phrases(longest, known, 0 if known is None else longest):
                for first, n in words.counts(at, keys, size) if size >= shortest else ():
                    lang, row = words.langs.take(pa.array(words.lang[first])), rows["row"].take(pa.array(words.text[first]))
                    sizes = pa.array(np.full(len(first), size, np.int32))
                    yield pa.RecordBatch.from_arrays([lang, words.read(first, size), sizes, pa.array(n), row, pa.array(words.number[first])], names)

    # Both parts of a place come from the same row: the one that a group meets first.
    sums = (F.sum("n").alias("n"), F.first("row").alias("row"), F.first("word").alias("word"))
    return _ended(docs, "row").mapInArrow(count, PLACES).groupBy("lang", "phrase", "size").agg(*sums)


def frequent_phrases(
    docs: DataFrame, longest: int = 4, least: int = 30, text: str = "text", lang: str = "lang", key_bits: int = 64
) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words that occur at least ``least`` times in a language, and all words' number.

    Returns ``lang``, ``phrase``, ``size``, ``n`` and ``lang``, ``n``. Words are parted by blanks and tabs after ASCII
    capitals are lowered; no phrase crosses punctuation (``.,;:!?``), a line break or the edge of a text. Occurrences may
    overlap. A null text is empty, a null language is ``und``. ``key_bits`` sets how many bits of the fingerprints are
    used; with fewer, more rare phrases are counted before they are left out. ``docs`` is computed three times for up to
    four words, so store it first if that is costly or may give other rows each time.
    """
    texts = docs.select(
        F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    marks, marked = None, 0
    while marked < longest:
        size = min(longest, max(2, 2 * marked))
        marks = docs.sparkSession.sparkContext.broadcast(_marks(texts, size, max(1, least), marks, marked, key_bits))
        marked = size
    found = _places(texts, longest, marks, key_bits, shortest=1).select("lang", "phrase", "size", "n")
    found = cut_lineage(found.where((F.col("n") >= least) | F.col("phrase").isNull()))
    return found.where("phrase IS NOT NULL"), found.where("phrase IS NULL").select("lang", "n")


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together, best first.

    A phrase of 2 to ``longest`` words with count ``a`` is cut in two where this speaks most against it. With the
    counts ``l`` and ``r`` of the two parts its ``score`` is 2,000,000 a / (l + r), rounded down: a million when neither
    part occurs without the other. A phrase is left out when a longer one around it has ``covered`` per cent of its
    count or more. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``; equal scores go by count, then by the phrase's bytes. Counting follows :func:`frequent_phrases`.
    """
    counts, words = frequent_phrases(docs, longest, least)
    candidates = counts.where("size > 1").withColumnRenamed("n", "a")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": _part(F.lit(1), F.col("cut")), "rest": _part(F.col("cut") + 1, F.col("size"))})
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    # The product may pass 64 bits.
    score = F.call_function("div", F.col("a").cast("decimal(28,0)") * 2_000_000, (F.col("l") + F.col("r")).cast("decimal(28,0)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))

    inner = candidates.where("size > 2").select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("words"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("words") + 1)).alias("first"))
    around = inner.groupBy("lang", _part(F.col("first"), F.col("words")).alias("phrase")).agg(F.max("a").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < covered * F.col("a")))

    kept = kept.select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # The best of each of many parts first, so that no task sorts all phrases of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    few = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(words), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
