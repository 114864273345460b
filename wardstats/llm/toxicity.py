"""Toxic passages: maximum-scoring segments over word log-odds learnt from labelled documents.

Every word gets the log-odds of occurring in toxic rather than clean documents. Its Dirichlet prior is
the word's own stem: counts of the first three letters are the prior for the first four, and so on
to the whole word, so unseen forms of a toxic stem score like the stem. A fixed cost per word makes
ordinary text score below zero. The segments of a text with the highest sums are its suspicious passages;
how high a sum clean documents reach by chance, given their length, tells which are significant.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
STEMS = (3, 4, 5, 6)
PRIOR = 10.0  # documents that a stem's rate counts for in the next longer one's
COST = 2.0  # log-odds that a word must exceed to raise a segment's sum
MAX_LABELLED = 20_000
MEMO = 500_000
PASSAGES = "array<struct<first_word:int,last_word:int,sum:double,surprise:double>>"


def forms(word: str) -> list[str]:
    """The stems of a word, shortest first, then the word itself."""
    return [word[:n] + "*" for n in STEMS if n < len(word)] + [word]


def logit(p: float) -> float:
    return math.log(p / (1 - p))


@dataclass(frozen=True)
class ToxicityModel:
    """Document counts (toxic, clean) of telling forms, and the calibration of segment sums."""

    counts: dict[str, tuple[int, int]]
    share: float = 0.5  # of toxic documents' forms among all
    tail: float = 1.0  # rate at which clean segments' sums thin out
    per_word: float = 1.0  # clean segments per word
    slope: float = 0.0
    offset: float = -20.0

    def scorer(self, without: int | None = None) -> WordScores:
        """Scores by word. ``without`` leaves out the text's own document, labelled 1 (toxic) or 0."""
        return WordScores(self, without)

    def surprise(self, total: float, words: int) -> float:
        """Minus the log of the expected number of such sums in a clean text of this length; 0 if over one."""
        return max(0.0, self.tail * total - math.log(max(1e-9, self.per_word * words)))

    def passages(self, text: str | None, scores: WordScores) -> tuple[int, list[tuple[int, int, float]]]:
        words = WORD.findall((text or "").lower())
        return len(words), best_segments([scores[w] for w in words])

    def probability(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, self.slope * math.log1p(surprise) + self.offset))))


class WordScores(dict):
    """Log-odds less the cost for each word asked for, remembered up to a fixed number of words."""

    def __init__(self, model: ToxicityModel, without: int | None):
        super().__init__()
        self.model, self.own = model, (int(without == 1), int(without == 0))

    def __missing__(self, word: str) -> float:
        counts, share = self.model.counts, self.model.share
        for form in forms(word):
            if found := counts.get(form):
                toxic, clean = found[0] - self.own[0], found[1] - self.own[1]
                share = (toxic + PRIOR * share) / (toxic + clean + PRIOR)
        if len(self) >= MEMO:
            self.clear()
        self[word] = score = logit(share) - logit(self.model.share) - COST
        return score


def best_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal segments ``(first, last, sum)`` with a positive sum, in order, found in linear time.

    They don't overlap, and none can be lengthened, shortened or merged with the next to a higher sum.
    """
    hits = [i for i, s in enumerate(scores) if s > 0]
    if not hits:
        return []
    # Each open segment: first and last word, the running total before and after it, and the nearest
    # earlier segment that began lower.
    open_segments: list[tuple[int, int, float, float, int]] = []
    upto = np.concatenate(([0.0], np.cumsum(scores)))
    for i in hits:
        first, before, after = i, upto[i], upto[i + 1]
        at = len(open_segments) - 1
        while True:
            while at >= 0 and open_segments[at][2] >= before:
                at = open_segments[at][4]
            if at < 0 or open_segments[at][3] >= after:
                break
            # The segment from there to here has a higher sum than both: it takes in all between.
            first, _, before, _, lower = open_segments[at]
            del open_segments[at:]
            at = lower
        open_segments.append((first, i, before, after, at))
    return [(first, last, float(after - before)) for first, last, before, after, _ in open_segments]


def _form_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            seen[toxic].update({form for word in set(WORD.findall((text or "").lower())) for form in forms(word)})
        forms_of = {toxic: pd.Series(counts, dtype=float) for toxic, counts in seen.items() if counts}
        for toxic, counts in forms_of.items():
            yield pd.DataFrame({"form": counts.index, "toxic": counts.values * toxic, "clean": counts.values * (1 - toxic)})


def fit_toxicity(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """A model from ``labelled`` texts with ``text`` and ``toxic`` (0 or 1; other rows are ignored).

    At most about ``max_labelled`` texts, chosen by their hash, are used, which bounds the vocabulary that
    reaches the driver. Without both toxic and clean texts the model finds nothing toxic.
    """
    labelled = labelled.where("toxic IN (0, 1)").selectExpr("text", "CAST(toxic AS int) AS toxic")
    count = labelled.count()
    if count > max_labelled:
        part = F.pmod(F.xxhash64(F.lit("toxicity"), "text"), F.lit(1_000_000)) < int(1_000_000 * max_labelled / count)
        labelled = labelled.where(part)
    sums = labelled.mapInPandas(_form_counts, "form string, toxic long, clean long").groupBy("form").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    found = sums.where("toxic + clean >= 2").toPandas()
    toxic, clean = int(found["toxic"].sum()), int(found["clean"].sum())
    if not toxic or not clean:
        return ToxicityModel({})
    model = ToxicityModel(_telling(found, toxic / (toxic + clean)), toxic / (toxic + clean))

    # Score every labelled text by a model that hasn't seen it.
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = [model.scorer(without=0), model.scorer(without=1)]
        for batch in batches:
            rows = [(y, *model.passages(text, scores[y])) for text, y in zip(batch["text"], batch["toxic"])]
            yield pd.DataFrame({"toxic": [r[0] for r in rows], "words": [r[1] for r in rows], "sums": [[s[2] for s in r[2]] for r in rows]})

    return _calibrated(model, labelled.mapInPandas(score, "toxic int, words long, sums array<double>").toPandas())


def _telling(found: pd.DataFrame, share: float) -> dict[str, tuple[int, int]]:
    """The counts of forms that can score above zero, and of those that lower the score of such a stem."""
    raised, kept = {}, {}
    order = found["form"].str.rstrip("*").str.len() * 2 + ~found["form"].str.endswith("*")
    for form, toxic, clean in found.iloc[np.argsort(order, kind="stable")].itertuples(index=False, name=None):
        word = form.rstrip("*")
        above = next((raised[s] for n in reversed(STEMS) if n < len(word) and (s := word[:n] + "*") in raised), share)
        now = (toxic + PRIOR * above) / (toxic + clean + PRIOR)
        if max(now, above) > 2 * share:
            kept[form] = (int(toxic), int(clean))
            raised[form] = now
    return kept


def _calibrated(model: ToxicityModel, scored: pd.DataFrame) -> ToxicityModel:
    clean = scored[scored["toxic"] == 0]
    sums = np.concatenate([[0.1], *clean["sums"]])
    counts = {"counts": model.counts, "share": model.share}
    model = ToxicityModel(**counts, tail=1 / sums.mean(), per_word=len(sums) / (clean["words"].sum() + 1))
    surprise = [sum(model.surprise(s, n) for s in found) for n, found in zip(scored["words"], scored["sums"])]
    slope, offset = _logistic(np.log1p(surprise), scored["toxic"].to_numpy(float))
    return ToxicityModel(**counts, tail=model.tail, per_word=model.per_word, slope=slope, offset=offset)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression, by Newton steps with a light pull towards zero."""
    x, pull, weights = np.stack([x, np.ones(len(x))], axis=1), np.array([0.1, 0.01]), np.zeros(2)

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, x @ w).sum() - y @ x @ w + pull @ w**2 / 2)

    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (y - p) - pull * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights + step
    return max(0.0, float(weights[0])), float(weights[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic, and ``passages``, the significant ones.

    A passage gives its first and last word (from 0), its sum of log-odds and its surprise, minus the log of
    how many such passages a clean text of that length has. Null and empty texts score like any text
    without a toxic passage. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"score double, passages {PASSAGES}")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        scores = model.scorer()
        for texts in batches:
            rows = []
            for text in texts:
                words, found = model.passages(text, scores)
                told = [(a, b, s, e) for a, b, s in found if (e := model.surprise(s, words)) > 0]
                rows.append((model.probability(sum(t[3] for t in told)), told))
            names = ("first_word", "last_word", "sum", "surprise")
            yield pd.DataFrame({"score": [r[0] for r in rows], "passages": [[dict(zip(names, t)) for t in r[1]] for r in rows]})

    found = docs.drop("score", "passages").withColumn("_toxicity", scored(F.col(text)))
    return found.select("*", "_toxicity.*").drop("_toxicity")
