"""Byte-pair encoding, phrase collocations and periodic runs, against plain Python over odd and random texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardstats.llm.bpe import PairMerger, add_token_ids, decoded, read_vocabulary
from wardstats.llm.periodic_runs import add_periodic_runs, find_runs
from wardstats.llm.phrases import _marks, _places, collocations, frequent_phrases

ODD = [None, "", " \n\t", "É́ ﬁ ΑΣ İ", "a\x1cb", "a\x00b a b\x7f", "<|endoftext|>x<|startoftext|><|endoftext|>", "<|ENDOFTEXT|>", "aaaa" * 50, "it's 2024!!! \U0001f600\U0001f600"]


def random_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("etaoinsh'.é7", k=rng.randrange(1, 12))) for _ in range(words))


def test_tokens_equal_the_tokenizers_library(spark):
    rng, vocabulary = random.Random(1), read_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary)
    texts = ODD + [random_text(rng, rng.randrange(300)) for _ in range(60)] + [random_text(rng, 50_000)]
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(0, texts[0], "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = add_token_ids(docs, vocabulary)
    out = encoded.select("doc_id", "token_ids", decoded("token_ids", vocabulary).alias("decoded")).collect()
    assert len(out) == len(rows)
    for row in out:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert add_token_ids(docs.limit(0), vocabulary).count() == 0


def test_merges_out_of_order_are_refused():
    vocab = {"a": 0, "b": 1, "ab": 2, "abb": 3}
    ids = PairMerger(vocab, [("a", "b"), ("ab", "b")]).merge(["abba", "b"])
    assert [len(i) // 4 for i in ids] == [2, 1]
    with pytest.raises(ValueError):
        PairMerger(vocab, [("ab", "b"), ("a", "b")])


def merged_by_definition(word: str, vocab: dict[str, int], merges: list[tuple[str, str]]) -> list[int]:
    parts = list(word)
    while found := [pair for pair in merges if pair in zip(parts, parts[1:])]:
        at = 0
        while at < len(parts) - 1:
            if (parts[at], parts[at + 1]) == found[0]:
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            at += 1
    return [vocab[part] for part in parts]


def test_merges_equal_their_definition():
    rng = random.Random(4)
    for _ in range(300):
        vocab, merges = {"a": 0, "b": 1, "c": 2}, []
        for _ in range(rng.randrange(14)):
            pair = rng.choice(list(vocab)), rng.choice(list(vocab))
            if pair not in merges:
                merges.append(pair)
                vocab.setdefault("".join(pair), len(vocab))
        words = ["".join(rng.choices("abc", k=rng.randrange(1, 30))) for _ in range(20)] + ["a" * 17]
        expected = [np.array(merged_by_definition(word, vocab, merges), np.int32).tobytes() for word in words]
        assert PairMerger(vocab, merges).merge(words) == expected


def test_more_words_take_no_more_steps(monkeypatch):
    steps, ranks_of = [], PairMerger.ranks_of
    monkeypatch.setattr(PairMerger, "ranks_of", lambda *args: steps.append(1) or ranks_of(*args))
    letters = "abcdefgh"
    merges = [(a, b) for a in letters for b in letters]
    vocab = {symbol: i for i, symbol in enumerate([*letters, *map("".join, merges)])}
    words = ["".join(pair) for pair in merges]
    assert all(len(ids) == 4 for ids in PairMerger(vocab, merges).merge(words * 20))
    assert len(steps) == 2  # one for the places of all pairs, one for all merges


def runs_by_comparison(words: list[str], least: int, times: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // times + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(least, times * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("least", "times"), [(24, 3), (4, 2), (3, 2)])
def test_runs_equal_a_comparison_of_all_periods(least, times):
    rng = random.Random(2)
    for _ in range(120):
        texts = []
        for _ in range(rng.randrange(1, 8)):
            words = []
            while rng.random() < 0.8:
                words += rng.choices("abc", k=rng.randrange(1, 12)) * rng.randrange(1, 12) + rng.choices("abcd", k=rng.randrange(5))
            texts.append(" ".join(words))
        for text, (runs, collapsed) in zip(texts, find_runs(texts, least, times)):
            words, expected = text.split(), runs_by_comparison(text.split(), least, times)
            assert runs == expected
            dropped = {i for s, n, p in expected for i in range(s + p, s + n)}
            assert collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_of_odd_and_long_texts(spark):
    texts = [None, "", "one", "x\xa0y " * 40, "a b " * 100_000 + "c", "no repeats here"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    out = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in add_periodic_runs(docs).collect()}
    assert out == {
        0: ([], ""), 1: ([], ""), 2: ([], "one"), 3: ([(0, 40, 1)], "x\xa0y"),
        4: ([(0, 200_000, 2)], "a b c"), 5: ([], "no repeats here"),
    }
    assert add_periodic_runs(docs.limit(0)).count() == 0


def phrases_by_counting(rows, longest: int) -> tuple[dict, Counter]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    return counts, words


def made_up_rows() -> list[tuple[str | None, str | None]]:
    rng = random.Random(3)
    vocabulary = ["New", "york", "É", "the", "of", "a", "\xa0odd", "rather-long-word-one", "rather-long-word-two"]
    apart = [" "] * 12 + ["  ", "\t", ". ", "\n", "!"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(vocabulary) + rng.choice(apart) for _ in range(rng.randrange(120)))) for _ in range(80)]
    return rows + [("en", None), ("xx", ""), ("en", "new york " * 500)]


@pytest.mark.parametrize("key_bits", [64, 4])
def test_phrase_counts_are_exact_when_fingerprints_collide(spark, key_bits):
    rows = made_up_rows()
    counts, words = phrases_by_counting(rows, 4)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    found, total = frequent_phrases(docs, 4, 5, key_bits=key_bits)
    expected = {(lang, " ".join(p), len(p), n) for lang, own in counts.items() for p, n in own.items() if n >= 5}
    assert {tuple(r) for r in found.collect()} == expected
    assert {r.lang: r.n for r in total.collect()} == {lang: words[lang] for lang in words} | {"xx": 0}


def test_each_phrase_has_one_place_however_many_slices_hold_it(spark):
    docs = spark.range(40).selectExpr("'en' AS lang", "'New York is new' AS text", "id AS row").repartition(8)
    found = _places(docs, 2, None, 64).collect()
    assert [r.n for r in found] == [40, 40, 40] and {r.word for r in found} == {0, 1, 2}


def test_rare_phrases_of_frequent_words_are_not_exchanged(spark):
    rng = random.Random(5)
    rows = [("en", " ".join(f"w{rng.randrange(200)}" for _ in range(400)) + ". new york is") for _ in range(50)]
    frequent = {" ".join(p) for p, n in phrases_by_counting(rows, 2)[0]["en"].items() if n >= 30}
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "0L AS row").repartition(4)
    marks = spark.sparkContext.broadcast(_marks(docs, 2, 30, None, 0, 64))
    found = {r.phrase for r in _places(docs, 2, marks, 64, shortest=1).collect()}
    assert {"w7", "new york", "york is"} < frequent and found == frequent | {None}


def test_collocations_equal_their_definition(spark):
    rows = made_up_rows()
    counts, words = phrases_by_counting(rows, 4)
    expected = []
    for lang, own in counts.items():
        candidates, ranked = {p: a for p, a in own.items() if len(p) > 1 and a >= 10}, []
        for p, a in candidates.items():
            longer = [n for q, n in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if all(100 * n < 80 * a for n in longer):
                score, cut = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:50], 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in collocations(docs, 4, 10, 80, 50).collect()) == sorted(expected)
    assert collocations(docs.limit(0)).count() == 0
