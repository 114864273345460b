"""Benchmark passages inside documents: a lookup of telling shingles, then an exact check.

A passage that is similar enough to an item lacks less than a known share of the item's word shingles. So of
any choice of shingles that outweighs this share, the passage holds at least one. The rarest such shingles of each
item are looked up at every word of every document; around each place found, all passages of the item's
length are compared with the item. No passage that the comparison accepts is missed.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SHINGLE = 5
SIMILARITY = 0.8
ITEMS_PER_PASS = 20_000
WORDS_AT_ONCE = 50_000
SEPARATORS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
MATCHES = "array<struct<item_id:long,first_word:long,similarity:double>>"


def split_words(text: str | None) -> list[bytes]:
    """Lower-case words; any ASCII character that isn't a letter or digit separates."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(SEPARATORS).split()


class WordHashes(dict):
    """64-bit word hashes, remembered up to a fixed number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        self[word] = found = xxh64_intdigest(word)
        return found


def shingles(words: list[bytes], size: int) -> list[bytes]:
    return [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words, from the words' hashes."""
    count = max(0, len(hashes) - size + 1)
    found = np.zeros(count, np.uint64)
    for at in range(size):
        found *= np.uint64(0x9E3779B97F4A7C15)
        found += hashes[at : at + count]
    return found ^ found >> np.uint64(32)


class Telling:
    """The chosen shingles of all items, by their hashes."""

    def __init__(self, hashes: np.ndarray, items: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items = hashes[order], items[order]
        self.mask = np.uint64((1 << max(16, len(hashes).bit_length() + 4)) - 1)
        self.present = np.zeros(int(self.mask) + 1, bool)
        self.present[hashes & self.mask] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of chosen shingles among hashed words, in order, and the item rows they tell of."""
        here = shingle_hashes(words, SHINGLE)
        at = np.flatnonzero(self.present[here & self.mask])
        lo, hi = (np.searchsorted(self.hashes, here[at], side) for side in ("left", "right"))
        count = hi - lo
        entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(lo, count)
        return np.repeat(at, count), self.items[entry]


class Benchmark:
    """Items ready to be looked for in documents. Those of fewer words than a shingle are left out."""

    def __init__(self, items: list[tuple[int, str | None]]):
        worded = [(item, words) for item, text in items if len(words := split_words(text)) >= SHINGLE]
        self.ids = [item for item, _ in worded]
        self.lengths = [len(words) for _, words in worded]
        self.shingles = [Counter(shingles(words, SHINGLE)) for _, words in worded]
        spread = Counter(chain.from_iterable(self.shingles))
        hashes, found = WordHashes(), []
        for row, own in enumerate(self.shingles):
            total, weight = own.total(), 0
            for shingle in sorted(own, key=lambda s: (spread[s], s)):
                words = np.array([hashes[w] for w in shingle.split(b" ")], np.uint64)
                found.append((shingle_hashes(words, SHINGLE)[0], row))
                weight += own[shingle]
                # Without all of these, too few are left for the similarity, even if nothing else is in the passage.
                if (total - weight) / total < SIMILARITY:
                    break
        self.telling = Telling(np.array([h for h, _ in found], np.uint64), np.array([row for _, row in found], np.int64))

    def best_passage(self, row: int, words: list[bytes], begin: int, end: int) -> tuple[float, int]:
        """The highest similarity of passages that start from ``begin`` to ``end``, and minus the first such start.

        A start before the text stands for a passage that the text's start cuts, as its end may cut others.
        """
        own, length, size = self.shingles[row], self.lengths[row], SHINGLE
        total, entered = own.total(), max(0, begin)
        near = shingles(words[entered : end + length], size)
        held, shared, best, offset = Counter(), 0, (0.0, 0), entered
        for first in range(begin, end + 1):
            if first > offset:
                gone = near[first - 1 - offset]
                shared -= held[gone] <= own[gone]
                held[gone] -= 1
            last = min(len(words), first + length) - size
            while entered <= last:
                new = near[entered - offset]
                held[new] += 1
                shared += held[new] <= own[new]
                entered += 1
            start = max(0, first)
            best = max(best, (shared / (total + last - start + 1 - shared), -start))
        return best

    def matches(self, texts: list[list[bytes]], hashes: WordHashes) -> list[list[tuple[int, int, float]]]:
        """Per text, its best passage for every item found: item id, first word and similarity."""
        best: list[dict[int, tuple[float, int]]] = [{} for _ in texts]
        ends = np.cumsum([len(t) for t in texts])
        flat = np.fromiter(map(hashes.__getitem__, chain.from_iterable(texts)), np.uint64, ends[-1] if len(ends) else 0)
        at, rows = self.telling.find(flat)
        inside = np.searchsorted(ends, at, side="right")
        whole = at + SHINGLE <= ends[inside]
        starts: dict[tuple[int, int], list[list[int]]] = {}  # text and item: ranges of passages' starts
        for place, text, row in zip(at[whole].tolist(), inside[whole].tolist(), rows[whole].tolist()):
            place -= int(ends[text]) - len(texts[text])
            begin, ranges = place + SHINGLE - self.lengths[row], starts.setdefault((text, row), [])
            if ranges and begin <= ranges[-1][1] + 1:
                ranges[-1][1] = place
            else:
                ranges.append([begin, place])
        for (text, row), ranges in starts.items():
            found = max(self.best_passage(row, texts[text], *r) for r in ranges)
            if found[0] >= SIMILARITY:
                best[text][row] = found
        return [sorted((self.ids[row], -start, alike) for row, (alike, start) in found.items()) for found in best]


_prepared: dict[str, Benchmark] = {}


def _remembered(name: str, items: Broadcast) -> Benchmark:
    """One worker's prepared items, which outlive its tasks; those of an earlier pass are dropped."""
    if name not in _prepared:
        _prepared.clear()
        _prepared[name] = Benchmark(items.value)
    return _prepared[name]


def _finder(shared: Broadcast):
    """A column function that looks for the items of a broadcast in texts."""
    name = uuid.uuid4().hex

    @F.pandas_udf(MATCHES)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        looked_for, hashes = _remembered(name, shared), WordHashes()
        for batch in batches:
            out, texts, size = [], [], 0
            for text in batch:
                texts.append(split_words(text))
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE:
                    out += looked_for.matches(texts, hashes)
                    texts, size = [], 0
            out += looked_for.matches(texts, hashes)
            names = ("item_id", "first_word", "similarity")
            yield pd.Series([[dict(zip(names, m)) for m in row] for row in out], dtype=object)

    return found


def add_benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``matches``: ``item_id``, ``first_word`` (from 0) and ``similarity`` of each item found.

    ``benchmark`` has ``item_id`` and ``text``. An item is found wherever a passage of its length, or what the
    document's start or end leaves of one, has a weighted Jaccard similarity of at least 0.8 with it, on shingles
    of five words. Null and empty texts on either side match nothing, nor do items of fewer than five words: such words
    stand in many texts by chance. Items are sent to the executors in passes of ``ITEMS_PER_PASS``; documents are never shuffled.
    An existing column ``matches`` is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("matches").withColumn("matches", F.array().cast(MATCHES))
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    for turn in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast([tuple(row) for row in part])
        docs = docs.withColumn("matches", F.concat("matches", _finder(shared)(F.col(text))))
    return docs


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    return add_benchmark_matches(docs, benchmark).where(F.size("matches") == 0).select(*docs.columns)
