"""Byte-pair encoding of texts under the vocabulary file of a word-level tokenizer, and decoding.

White space parts a text into chunks, and equal chunks have equal tokens, so each task encodes a chunk once. The new
words of a slice of texts are merged together: an index holds, for all pairs that the vocabulary can merge, their places
in these words. The pairs present are merged in the order of their ranks, those that don't build on each other in one step,
and each merge updates the index for the pairs on its two sides.
"""

from __future__ import annotations

import json
import os
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
REMEMBERED = 400_000  # chunks whose tokens are kept between texts
CHARS_AT_ONCE = 1_000_000
RARE_CONTROLS = regex.compile(r"[\x1c-\x1f]")  # white space to str.split, but not to tokenizers
WHITE_SPACE = regex.compile(r"\s+")


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's content; ``path`` defaults to the 49k word-level file in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class PairMerger:
    """Merges symbols of many words at once through an index of the places of each pair.

    Successive merges of which none needs a symbol made by another are a group, and all their places are merged together.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        self.vocab, self.suffix = vocab, suffix
        self.size = max(vocab.values()) + 2  # so that no pair with -1 has the key of another
        pairs, made = [(vocab[a], vocab[b]) for a, b in merges], [vocab[a + b] for a, b in merges]
        first = {}
        for rank, symbol in enumerate(made):
            first.setdefault(symbol, rank)
        if any(first.get(side, -1) >= rank for rank, pair in enumerate(pairs) for side in pair):
            raise ValueError("a merge comes before one that makes its parts")
        groups, fresh, used, alone = [0], set(), set(), False
        for pair, symbol in zip(pairs, made):
            # A symbol made in a second way, after a merge that uses it, leads back to that merge.
            ends, alone = alone, symbol in used
            if parted := ends or alone or not fresh.isdisjoint(pair):
                fresh = set()
            fresh.add(symbol)
            used.update(pair)
            groups.append(groups[-1] + parted)
        self.made, self.none = np.array(made, np.int32), len(made)
        self.groups = np.array([*groups[1:], groups[-1] + 1], np.int32)
        ranks = {a * self.size + b: rank for rank, (a, b) in enumerate(pairs)} | {np.iinfo(np.int64).max: self.none}
        self.keys = np.array(sorted(ranks), np.int64)
        self.ranks = np.array([ranks[key] for key in self.keys.tolist()], np.int32)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or ``none``."""
        keys = left.astype(np.int64) * self.size + right
        found = np.searchsorted(self.keys, keys)
        return np.where(self.keys[found] == keys, self.ranks[found], self.none)

    def merge(self, words: list[str]) -> list[bytes]:
        """The token ids of each word, as consecutive 32-bit numbers."""
        vocab, groups, none = self.vocab, self.groups, self.none
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        symbols = np.zeros(ends[-1] + 1 if words else 1, np.int32)
        symbols[0] = symbols[ends] = symbols[ends - 1] = -1  # -1 parts words and stands for merged symbols
        symbols[symbols == 0] = list(map(vocab.__getitem__, "".join([word[:-1] for word in words])))
        symbols[ends - 1] = [vocab[word[-1] + self.suffix] for word in words]
        before, after = np.arange(-1, len(symbols) - 1, dtype=np.int32), np.arange(1, len(symbols) + 1, dtype=np.int32)
        after[-1] = 0
        ranks = self.ranks_of(symbols, symbols[after])
        places: defaultdict[int, list[np.ndarray]] = defaultdict(list)

        def add_places(found: np.ndarray) -> None:
            found = found[ranks[found] < none]
            group = groups[ranks[found]]
            order = np.argsort(group, kind="stable")
            found, group = found[order], group[order]
            cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(found)]
            for number, a, b in zip(group[cuts[:-1]].tolist() if len(found) else [], cuts, cuts[1:]):
                places[number].append(found[a:b])

        add_places(np.arange(len(symbols), dtype=np.int32))
        while places:
            group = min(places)
            at = np.sort(np.concatenate(places.pop(group)))
            at = at[np.diff(at, prepend=-1) > 0]
            # An earlier merge may have taken either side.
            while len(at := at[groups[ranks[at]] == group]):
                own, left, right = ranks[at], ranks[before[at]], ranks[after[at]]
                # Of places that overlap, the lowest rank goes first; in a row of one symbol, every second place from the left.
                order = np.arange(len(at))
                start = np.maximum.accumulate(np.where(left == own, 0, order))
                now = at[(own <= right) & (own <= left)[start] & ((order - start) % 2 == 0)]
                gone = after[now]
                symbols[now], symbols[gone] = self.made[ranks[now]], -1
                ranks[gone] = none
                after[now] = beyond = after[gone]
                before[beyond] = now
                changed = np.concatenate([before[now], now])
                ranks[changed] = self.ranks_of(symbols[changed], symbols[after[changed]])
                add_places(changed)
        kept = (4 * np.cumsum(symbols >= 0)[np.append(0, ends)]).tolist()
        ids = symbols[symbols >= 0].tobytes()
        return [ids[a:b] for a, b in zip(kept, kept[1:])]


class Encoder:
    """Encodes texts and remembers the token ids of every chunk and word met so far."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        # The library normalises and splits; its own model isn't needed.
        tokenizer = Tokenizer.from_str(json.dumps(model | {"model": model["model"] | {"vocab": {}, "merges": []}, "added_tokens": []}))
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.ascii_words = None
        match model["pre_tokenizer"]:
            case {"pretokenizers": [
                {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]}:
                # Printable ASCII characters stand for their own bytes, so that the pattern alone gives the words.
                self.ascii_words = regex.compile(f"(?:{pattern})| ")
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in model["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_texts = regex.compile(f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})")
        model = model["model"]
        self.merger = PairMerger(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"] or "")
        self.chunks: dict[str, bytes] = {}
        self.words = dict(self.special)

    def split_chunk(self, chunk: str) -> list[str]:
        """The words of a chunk; texts of special tokens inside it become words of their own."""
        if not self.special_texts.search(chunk):
            return [word for word, _ in self.split(self.normalize(chunk))]
        parts = filter(None, self.special_texts.split(chunk))
        return [word for part in parts for word in ([part] if part in self.special else self.split_chunk(part))]

    def split_chunks(self, chunks: list[str]) -> dict[str, list[str]]:
        """The words of every chunk; all chunks are split in one call unless one of them needs care."""
        joined = " ".join(chunks)
        normal = self.normalize(joined)
        if normal.count(" ") != len(chunks) - 1 or self.special_texts.search(joined):
            # Some characters become white space when normalised. Halving leaves such chunks by themselves.
            if len(chunks) < 2:
                return {chunk: self.split_chunk(chunk) for chunk in chunks}
            half = len(chunks) // 2
            return self.split_chunks(chunks[:half]) | self.split_chunks(chunks[half:])
        if self.ascii_words and normal.isascii() and normal.isprintable():
            words = self.ascii_words.findall(normal)
            blanks = [at for at, word in enumerate(words) if word == " "]
            return {chunk: words[a + 1 : b] for chunk, a, b in zip(chunks, [-1, *blanks], [*blanks, len(words)])}
        found = self.split(normal)
        words = [word for word, _ in found]
        ends = np.cumsum([len(part) + 1 for part in normal.split(" ")])
        cuts = np.searchsorted([start for _, (start, _) in found], [0, *ends]).tolist()
        return {chunk: words[a:b] for chunk, a, b in zip(chunks, cuts, cuts[1:])}

    def learn(self, chunks: list[str]) -> None:
        plain, other = [c for c in chunks if c.isascii()], [c for c in chunks if not c.isascii()]
        split = self.split_chunks(plain) | self.split_chunks(other)
        words = list(set(chain.from_iterable(split.values())).difference(self.words))
        self.words.update(zip(words, self.merger.merge(words)))
        ids = self.words.__getitem__
        self.chunks.update((chunk, ids(own[0]) if len(own) == 1 else b"".join(map(ids, own))) for chunk, own in split.items())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [WHITE_SPACE.split(text) if RARE_CONTROLS.search(text) else text.split() for text in texts]
        used: defaultdict[str, int] = defaultdict(count().__next__)  # numbers chunks as they come
        numbers = np.fromiter(map(used.__getitem__, chain.from_iterable(split)), np.int64)
        if len(self.chunks) + len(used) > REMEMBERED:
            # What occurs in these texts will mostly occur again.
            self.chunks = {chunk: self.chunks[chunk] for chunk in used if chunk in self.chunks}
        if len(self.words) > REMEMBERED:
            self.words = dict(self.special)
        self.learn([chunk for chunk in used if chunk not in self.chunks])
        found = [self.chunks[chunk] for chunk in used]
        # The ids of all texts in a row, taken from those of the different chunks.
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, sizes = (np.cumsum(sizes) - sizes)[numbers], sizes[numbers]
        ends = np.append(0, np.cumsum(sizes))
        ids = np.frombuffer(b"".join(found), np.int32)[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        cuts = ends[np.cumsum([0, *map(len, split)])].tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


_encoders: dict[str, Encoder] = {}


def _encoder(name: str, vocabulary: Broadcast) -> Encoder:
    """One worker's encoder, which outlives its tasks; that of an earlier vocabulary is dropped."""
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = Encoder(vocabulary.value)
    return _encoders[name]


def in_slices(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Consecutive texts, null as empty, in lists of about ``CHARS_AT_ONCE`` characters."""
    own, chars = [], 0
    for text in texts:
        own.append(text or "")
        chars += len(own[-1])
        if chars >= CHARS_AT_ONCE:
            yield own
            own, chars = [], 0
    if own:
        yield own


def add_token_ids(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array of int), empty for null and blank texts; an existing column is replaced.

    Ids equal those of the ``tokenizers`` library without added start and end tokens. The vocabulary must drop white
    space between words. Texts are encoded where they lie, without a shuffle.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(vocabulary), uuid.uuid4().hex

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(name, shared)
        for batch in batches:
            for texts in in_slices(batch):
                yield pd.Series(encoder.encode(texts), dtype=object)

    return docs.withColumn("token_ids", encoded(F.col(text)))


def decoded(token_ids: str | Column, vocabulary: str) -> Column:
    """The tokens behind ``token_ids``, parted by blanks, special tokens included; null stays null.

    This is what the ``tokenizers`` library decodes to where the file names no decoder. An id outside the vocabulary
    is an error.
    """
    model = json.loads(vocabulary)
    if model["decoder"] is not None:
        raise ValueError("the vocabulary file names a decoder")
    tokens = {number: token for token, number in model["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"] for t in model["added_tokens"]}

    @F.pandas_udf("string")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            for start in range(0, len(batch), 500):  # decoded texts are several times as long as their ids
                some = batch[start : start + 500]
                yield some.map(lambda own: None if own is None else " ".join(map(tokens.__getitem__, own.tolist())))

    return joined(token_ids)
