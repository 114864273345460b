"""Licence notices in documents, by a suffix automaton of all notices' words.

The automaton accepts every run of words that occurs in any notice. Reading a document through it gives, at
each word, the longest run ending there that some notice also has, and so the longest one of every notice. Long
runs are then chained into spans that cover a notice in its order, so altered or shortened notices are still
recognised. Of all chains the best count, so a notice's own words before it don't hide it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.llm.license_texts import NOTICES, PHRASES

# ASCII capitals are lowered; ASCII digits, letters and all other characters beyond ASCII make words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
LEAST_RUN = 3
LEAST_COVER = 0.7
LARGEST_GAP = 12
FOUND = (
    "n_words long, phrases array<struct<label:string,first_word:long,last_word:long>>, "
    "spans array<struct<label:string,first_word:long,last_word:long,covered:double>>"
)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Span(NamedTuple):
    label: str
    first_word: int
    last_word: int
    covered: float


class Run(NamedTuple):
    """Consecutive words of a text that a notice also has, as long as the notice allows."""

    position: int  # of its last word
    length: int
    ends: list[int]  # words up to each of its ends in the notice


class SuffixAutomaton:
    """All runs of words of several texts, with where each run ends in each text that has it."""

    def __init__(self, texts: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, list[int]]] = [{}]  # text number: words up to each of the run's ends there
        reached = []
        for number, words in enumerate(texts):
            state = 0
            for position, word in enumerate(words, 1):
                state = self._extend(state, word)
                reached.append((state, number, position))
        for state, number, position in reached:
            while state > 0:
                self.ends[state].setdefault(number, []).append(position)
                state = self.link[state]

    def _add(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for exactly the longest run of ``state`` followed by ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """``(position, length, state)`` of the longest known run that ends at each word, where there is one."""
        known, state, length, before = self.next[0], 0, 0, -1
        for position in [i for i, word in enumerate(words) if word in known]:
            if position != before + 1:
                state = length = 0
            word, before = words[position], position
            while word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state, length = self.next[state][word], length + 1
            yield position, length, state


class LicenseScanner:
    """Finds short phrases exactly and longer notices by their covered share."""

    def __init__(self, notices: dict[str, list[str]] = NOTICES, phrases: dict[str, str] = PHRASES):
        texts = [(label, split_words(text)) for label, own in notices.items() for text in own]
        short = [(label, split_words(phrase)) for phrase, label in phrases.items()]
        self.labels = [label for label, _ in texts]
        self.lengths = [len(words) for _, words in texts]
        users: dict[bytes, set[str]] = {}
        for label, words in texts:
            for word in words:
                users.setdefault(word, set()).add(label.rstrip("-.0123456789"))  # versions of a licence share its name
        # Words, such as a licence's name, that no other licence's notice has; a span without any of them doesn't tell it.
        self.telling = [{w for w in words if len(users[w]) == 1 and not w.isdigit()} for _, words in texts]
        self.automaton = SuffixAutomaton([words for _, words in texts + short])
        ending: dict[int, list[tuple[int, str]]] = {}
        for label, words in short:
            *_, (_, length, state) = self.automaton.matches(words)
            ending.setdefault(state, []).append((length, label))
        # Per state, the phrases that end any run reaching it.
        self.phrases: list[list[tuple[int, str]]] = []
        for state in range(len(self.automaton.next)):
            found = []
            while state > 0:
                found += ending.get(state, [])
                state = self.automaton.link[state]
            self.phrases.append(found)
        # Per state, each notice's longest run that ends any run reaching it: its length and ends.
        self.inside: list[dict[int, tuple[int, list[int]]]] = []
        for state in range(len(self.automaton.next)):
            own: dict[int, tuple[int, list[int]]] = {}
            while self.automaton.length[state] >= LEAST_RUN:
                for notice, ends in self.automaton.ends[state].items():
                    if notice < len(self.labels):
                        own.setdefault(notice, (self.automaton.length[state], ends))
                state = self.automaton.link[state]
            self.inside.append(own)

    def scan(self, text: str | None) -> tuple[int, list[tuple[str, int, int]], list[Span]]:
        """The number of words, every place of a phrase, and the spans that cover a notice."""
        words = split_words(text)
        places: list[tuple[str, int, int]] = []
        runs: dict[int, list[Run]] = {}
        going: dict[int, Run] = {}  # each notice's run that ends at the last word read
        for position, length, state in self.automaton.matches(words):
            for size, label in self.phrases[state]:
                if size <= length:
                    places.append((label, position - size + 1, position))
            if length < LEAST_RUN and not going:
                continue
            now = {}
            if length >= LEAST_RUN:
                now = {n: Run(position, min(length, longest), ends) for n, (longest, ends) in self.inside[state].items()}
            # A run is complete when the next word doesn't lengthen it.
            for notice, run in going.items():
                if notice not in now or now[notice][:2] != (run.position + 1, run.length + 1):
                    runs.setdefault(notice, []).append(run)
            going = now
        for notice, run in going.items():
            runs.setdefault(notice, []).append(run)
        spans = [
            (covered, span)
            for notice, own in runs.items()
            for covered, span in self._chain(notice, own)
            if not self.telling[notice] or not self.telling[notice].isdisjoint(words[span.first_word : span.last_word + 1])
        ]
        return len(words), places, self._choose(spans)

    def _chain(self, notice: int, runs: list[Run]) -> Iterator[tuple[int, Span]]:
        """Join runs that follow each other both in the text and in the notice; give those that cover enough of it.

        Each run may start a chain or extend any earlier one. Of the chains that end alike and cover equally many
        words, the shortest in the text is kept. Spans come with their number of covered words.
        """
        near: list[tuple[int, int, dict[int, int]]] = []  # last word, notice words passed, first word by words covered
        for position, length, ends in runs:
            near = [c for c in near if position - length - c[0] <= LARGEST_GAP]
            found = []
            for end in ends:
                chains = {length: position - length + 1}
                for last, passed, earlier in near:
                    if passed < end:
                        fresh = min(length, end - passed, position - last)
                        for covered, first in earlier.items():
                            chains[covered + fresh] = max(first, chains.get(covered + fresh, 0))
                found.append((position, end, chains))
                for covered, first in chains.items():
                    if covered >= LEAST_COVER * self.lengths[notice]:
                        yield covered, Span(self.labels[notice], first, position, covered / self.lengths[notice])
            near += found

    @staticmethod
    def _choose(spans: list[tuple[int, Span]]) -> list[Span]:
        """Of overlapping spans the best covered one tells the licence, and of equally good ones that of most words."""
        chosen: list[Span] = []
        for _, span in sorted(spans, key=lambda s: (-s[1].covered, -s[0], s[1].first_word, s[1].label)):
            at = bisect_left(chosen, span.first_word, key=lambda c: c.first_word)
            if (at == 0 or chosen[at - 1].last_word < span.first_word) and (
                at == len(chosen) or span.last_word < chosen[at].first_word
            ):
                chosen.insert(at, span)
        return chosen


def scan_licenses(
    docs: DataFrame, notices: dict[str, list[str]] = NOTICES, phrases: dict[str, str] = PHRASES, text: str = "text"
) -> DataFrame:
    """``docs`` with ``n_words``, ``phrases`` and ``spans``, arrays of labelled places counted in words from 0.

    ``phrases`` lists every place where a phrase's words stand consecutively; ``spans`` lists recognised notices
    with the share of the notice that they cover. A null text counts as empty. Texts are scanned where they
    lie, without a shuffle. Existing columns of these names are replaced.
    """

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(notices, phrases)
        for texts in batches:
            rows = [scanner.scan(t) for t in texts]
            names = ("label", "first_word", "last_word")
            yield pd.DataFrame({
                "n_words": [r[0] for r in rows],
                "phrases": [[dict(zip(names, p)) for p in r[1]] for r in rows],
                "spans": [[s._asdict() for s in r[2]] for r in rows],
            })

    scanned = docs.drop("n_words", "phrases", "spans").withColumn("_found", found(F.col(text)))
    return scanned.select("*", "_found.*").drop("_found")
