"""Stretches of a text that repeat the same words over and over, found exactly.

A grammar made by recompression tells how far two places of a text agree: blocks of equal symbols and then pairs of
neighbours become new symbols, again and again, until one symbol is left. Equal stretches are parsed alike but for their
edges, so a comparison climbs to large symbols and comes down again at the first difference. For each period a grid of
places is chosen so wide that every run touches it, and only there is asked how far the run reaches both ways.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHARS_AT_ONCE = 2_000_000
MIXER = 0x9E3779B97F4A7C15  # an odd number whose products with small numbers spread over all bits


@dataclass
class Side:
    """What a comparison needs to walk the grammar in one direction."""

    step: int
    at_edge: np.ndarray  # whether a symbol is the first of its parent in this direction
    equal: np.ndarray  # how many equal siblings follow, itself included
    child: np.ndarray  # the first child in this direction, -1 for a word


class Grammar:
    """All levels of the recompression of ``words``; node ``i`` of the lowest level is word ``i``.

    ``words`` are numbers from 0. The first and the last must occur once only, so that no comparison leaves the text.
    """

    def __init__(self, words: np.ndarray):
        levels, first, last = [], [np.full(len(words), -1)], [np.full(len(words), -1)]
        symbols, lengths, named, base, passes = words.astype(np.int64), np.ones(len(words), np.int64), int(words.max()) + 1, 0, 0
        while len(symbols) > 1:
            block = passes % 2 == 0
            starts, names, named = _blocks(symbols, named) if block else _pairs(symbols, named, passes)
            passes += 1
            if len(starts) == len(symbols):
                continue
            sizes = np.diff(starts, append=len(symbols))
            above = np.repeat(np.arange(len(starts)), sizes)
            place = np.arange(len(symbols)) - starts[above]
            levels.append((symbols, lengths, above + base + len(symbols), place, sizes[above], np.full(len(symbols), block)))
            first.append(starts + base)
            last.append(starts + sizes - 1 + base)
            base += len(symbols)
            symbols, lengths = names, np.add.reduceat(lengths, starts)
        levels.append((symbols, lengths, np.array([base]), np.array([0]), np.array([1]), np.array([False])))  # its own parent
        self.symbol, self.length, self.parent, place, siblings, equal = map(np.concatenate, zip(*levels))
        self.forward = Side(1, place == 0, np.where(equal, siblings - place, 1), np.concatenate(first))
        self.backward = Side(-1, place == siblings - 1, np.where(equal, place + 1, 1), np.concatenate(last))

    def agree(self, a: np.ndarray, b: np.ndarray, side: Side) -> np.ndarray:
        """For places ``a`` and ``b`` (never the same), how many words agree from there on, themselves included."""
        agreed, query = np.zeros(len(a), np.int64), np.arange(len(a))
        symbol, parent = self.symbol, self.parent
        while len(query):
            same = symbol[a] == symbol[b]
            up = same & side.at_edge[a] & side.at_edge[b] & (symbol[parent[a]] == symbol[parent[b]])
            along = np.where(same & ~up, np.minimum(side.equal[a], side.equal[b]), 0)
            agreed[query] += along * self.length[a]
            move = along * side.step
            below_a, below_b = side.child[a], side.child[b]
            a = np.where(up, parent[a], np.where(same, a + move, below_a))
            b = np.where(up, parent[b], np.where(same, b + move, below_b))
            left = same | (below_a >= 0)
            a, b, query = a[left], b[left], query[left]
        return agreed


def _blocks(symbols: np.ndarray, named: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Joins neighbours that are equal; returns where the new symbols start, their names and the number of names."""
    starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
    sizes, names = np.diff(starts, append=len(symbols)), symbols[starts]
    many = sizes > 1
    blocks, own = np.unique(names[many] * (len(symbols) + 1) + sizes[many], return_inverse=True)
    names[many] = named + own
    return starts, names, named + len(blocks)


def _pairs(symbols: np.ndarray, named: int, salt: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Joins neighbours of which the first falls in one half of all symbols and the second in the other half."""
    half = (symbols.view(np.uint64) + np.uint64(salt)) * np.uint64(MIXER) >> np.uint64(40) & np.uint64(1) == 1
    rising, falling = half[1:] & ~half[:-1], half[:-1] & ~half[1:]
    pairs = np.append(rising if rising.sum() >= falling.sum() else falling, False)
    starts = np.flatnonzero(~np.append(False, pairs[:-1]))
    names, joined = symbols[starts], pairs[starts]
    at = starts[joined]
    found, own = np.unique(symbols[at] * named + symbols[at + 1], return_inverse=True)
    names[joined] = named + own
    return starts, names, named + len(found)


def runs_of(words: np.ndarray, longest: int, least: int = 24, times: int = 3) -> np.ndarray:
    """Start, length and smallest period of every run in ``words``, in this order, sorted by start and period.

    A run has at least ``least`` (3 or more) words, holds its period at least ``times`` (2 or more) times and can't be
    extended.
    ``words`` are numbers as for :class:`Grammar`; no run is longer than ``longest``.
    """
    if least < 3 or times < 2:
        raise ValueError("a run needs three words and two periods")
    two = words[:-1] * (int(words.max()) + 1) + words[1:]
    places, periods = [], []
    for period in range(1, longest // times + 1):
        # So many places in a row hold a word, the next one and both words one period later inside the run.
        step = max(1, max(least - period, (times - 1) * period) - 1)
        same = np.flatnonzero(two[: len(two) - period : step] == two[period::step]) * step
        if len(same):
            places.append(same)
            periods.append(np.full(len(same), period))
    if not places:
        return np.empty((0, 3), np.int64)
    at, period = np.concatenate(places), np.concatenate(periods)
    grammar = Grammar(words)
    before = grammar.agree(at - 1, at + period - 1, grammar.backward)
    length = before + grammar.agree(at, at + period, grammar.forward) + period
    start = at - before
    whole = length >= np.maximum(least, times * period)
    runs = np.unique(np.stack([start, length, period], axis=1)[whole], axis=0)
    # A run of period 2 also repeats after 4 words; the smallest period comes first.
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(texts: list[str], least: int = 24, times: int = 3) -> list[tuple[list[tuple[int, int, int]], str]]:
    """For each text its runs and what is left when only the first period of each run stays."""
    split = [text.encode("utf-8", "surrogatepass").split() for text in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes
    everything = np.empty(ends[-1] + 1, object)
    for own, a in zip(split, starts):
        everything[a : a + len(own)] = own
    # The places before, between and after the texts hold numbers that occur once.
    gaps = np.append(0, ends)
    numbers, known = pd.factorize(everything)
    numbers[gaps] = len(known) + np.arange(len(gaps))
    runs = runs_of(numbers.astype(np.int64), int(sizes.max()), least, times)
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    dropped = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(dropped) == 0
    found = [([], None) for _ in texts]
    runs[:, 0] -= starts[owner]
    for text, run in zip(owner.tolist(), runs.tolist()):
        found[text][0].append(tuple(run))
    joined = []
    for (own, _), words, a in zip(found, split, starts.tolist()):
        left = [w for w, stays in zip(words, kept[a : a + len(words)]) if stays] if own else words
        joined.append((own, b" ".join(left).decode("utf-8", "surrogatepass")))
    return joined


def add_periodic_runs(docs: DataFrame, least: int = 24, times: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with its periodic ``runs`` (start, length and smallest period in words) and the ``collapsed`` text.

    Words are parted by ASCII white space and numbered from 0. A run has at least ``least`` words and holds its
    smallest period at least ``times`` times; neither neighbouring word continues it. In the collapsed text each word
    that belongs to a run after its first period is left out, and blanks part the others. Null and blank texts have no
    runs and an empty collapsed text. Existing columns of these names are replaced. Texts stay where they lie.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, chars = [], 0
            for at, text in enumerate(batch, 1):
                own.append(text or "")
                chars += len(own[-1])
                if chars >= CHARS_AT_ONCE or at == len(batch):
                    rows = [([dict(zip(("start", "length", "period"), run)) for run in runs], left) for runs, left in find_runs(own, least, times)]
                    yield pd.DataFrame(rows, columns=["runs", "collapsed"])
                    own, chars = [], 0

    marked = docs.drop("runs", "collapsed").withColumn("_found", found(F.col(text)))
    return marked.select("*", "_found.*").drop("_found")
