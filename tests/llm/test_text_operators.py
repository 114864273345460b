"""Operators that read each text by itself, against brute-force versions and on odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest

from wardstats.llm.chat_format import escape, format_conversations, read_turns, unescape
from wardstats.llm.decontamination import Benchmark, WordHashes, add_benchmark_matches, drop_contaminated
from wardstats.llm.license_scan import LicenseScanner, scan_licenses
from wardstats.llm.license_texts import NOTICES, PHRASES
from wardstats.llm.templates import TemplateError, fold, parse, render
from wardstats.llm.token_counts import PRE_TOKEN, TokenCounts, add_token_counts
from wardstats.llm.toxicity import best_segments, fit_toxicity, score_toxicity

DOC = "doc_id long, text string, matches string, score string, n_words string"


def words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_token_counts_equal_the_best_segmentation(spark):
    rng = random.Random(1)
    pieces = {"".join(rng.choices("ab ", k=k)).encode(): -rng.uniform(1, 9) for k in (1, 1, 1, 2, 2, 3, 3, 4) for _ in range(6)}
    unknown = min(pieces.values()) - 10

    def best(word: bytes) -> int:
        upto = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(upto[end - 1][0] + unknown, upto[end - 1][1] + 1)]
            options += [(upto[a][0] + pieces[word[a:end]], upto[a][1] + 1) for a in range(end) if word[a:end] in pieces]
            upto.append(max(options, key=lambda o: o[0]))
        return upto[-1][1]

    texts = ["".join(rng.choices("abc \n", k=rng.randrange(40))) for _ in range(60)] + ["é ab", ""]
    split = [PRE_TOKEN.findall(t) for t in texts]
    expected = [sum(best(w.encode()) for w in s) for s in split]
    known = TokenCounts(pieces)
    assert known.count(split[:30]) + known.count(split[30:]) == expected
    rows = [(i, t, "x") for i, t in enumerate([*texts, None])]
    out = add_token_counts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), pieces).collect()
    assert {r.doc_id: r.n_tokens for r in out} == dict(enumerate([*expected, 0]))


def test_segments_are_the_maximal_ones():
    def brute(scores):
        """Take the segment with the highest sum (the shortest on ties), then search on both sides of it."""
        best = max(((sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        a = -best[2]
        b = a - best[1]
        right = [(x + b, y + b, s) for x, y, s in brute(scores[b:])]
        return [*brute(scores[:a]), (a, b - 1, best[0]), *right]

    rng = random.Random(2)
    for _ in range(300):
        scores = [float(rng.choice([-7, -5, -3, -2, 2.5, 4.25, 6.125])) + rng.random() / 64 for _ in range(rng.randrange(14))]
        found, expected = best_segments(scores), brute(scores)
        assert [f[:2] for f in found] == [e[:2] for e in expected]
        assert all(math.isclose(f[2], e[2]) for f, e in zip(found, expected))


def test_toxicity_finds_inflected_insults_and_odd_rows(spark):
    rows = [(i, words(40, i) + (f" grumbo{'xyz'[i % 3]}{i % 7} you grumbo" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    asked = [(1, words(40, 1001) + " grumboqq grumbo you", "a", "b", "c"), (2, words(60, 1002), "a", None, "c"),
             (3, None, None, None, None), (4, "", "", "", ""), (5, words(30_000, 5) + " grumbo you grumbo", "", "", "")]
    out = {r.doc_id: r for r in score_toxicity(spark.createDataFrame(asked, DOC), model).collect()}
    assert out[1].score > 0.7 and out[5].score > 0.5
    assert max(out[i].score for i in (2, 3, 4)) < 0.2
    assert out[1].passages[0].first_word >= 40 and not out[2].passages


def test_toxicity_without_both_labels_finds_nothing(spark):
    for rows in ([], [(1, "a b", 0)], [(1, "a b", 1), (2, None, None)]):
        model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
        assert score_toxicity(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first().score < 0.01


def test_license_phrases_equal_a_plain_search(spark):
    rng = random.Random(3)
    vocabulary = "cc by general public license all rights reserved CC-BY Übung x".split()
    texts = [rng.choice([" ", ". ", "\n"]).join(rng.choices(vocabulary, k=rng.randrange(40))) for _ in range(80)] + ["", None]
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)]
    for row in scan_licenses(spark.createDataFrame(rows, DOC)).collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(found))
                  if found[at : at + len(phrase.split())] == phrase.split()]
        assert (row.n_words, sorted((p.first_word, p.label) for p in row.phrases)) == (len(found), sorted(places))


def test_license_notices_with_changed_words(spark):
    mit = ("x Permission is hereby granted, free of cost, to any person obtaining a copy of this software and associated"
           " documentation files, to deal in the Software without restriction y")
    rows = [(1, mit, "", "", ""), (2, "Licensed under CC BY-NC 4.0.", "", "", ""), (3, "free of charge to any person", "", "", "")]
    out = {r.doc_id: [s.label for s in r.spans] for r in scan_licenses(spark.createDataFrame(rows, DOC)).collect()}
    assert out == {1: ["mit"], 2: ["cc-by-nc"], 3: []}


def test_license_notices_after_fragments_of_themselves():
    scanner = LicenseScanner()
    for label, notice in [(label, notice) for label, own in NOTICES.items() for notice in own]:
        parts = notice.split()
        for start in range(len(parts) - 3):
            for fillers in (0, 1, 12):
                text = " ".join([*parts[start : start + 4], *["filler"] * fillers, notice])
                assert (label, 1.0) in [(s.label, s.covered) for s in scanner.scan(text)[2]], text
    stray = "Released under the terms of the Mozilla Public License. "
    assert [s[:3] for s in scanner.scan(stray + NOTICES["mpl-2.0"][0])[2]] == [("mpl-2.0", 9, 25)]


def test_common_licenses_are_told_apart():
    texts = {
        "isc": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby"
               " granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "cc0": "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to this work.",
        "unlicense": "This is free and unencumbered software released into the public domain.",
        "boost": "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)",
        "epl": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "lgpl": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by"
                " the Free Software Foundation",
        "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    } | {label: own[0] for label, own in NOTICES.items() if label in ("mit", "gpl", "cc-by", "cc-by-nc", "cc-by-sa")}
    scanner = LicenseScanner()
    assert {label: [s.label for s in scanner.scan(text)[2]] for label, text in texts.items()} == {label: [label] for label in texts}


@pytest.mark.parametrize("name", ["Mozilla Public", "Eclipse Public", "Educational Community", "Open Software"])
def test_other_licenses_are_not_taken_for_apache(name):
    _, _, spans = LicenseScanner().scan(f"Licensed under the {name} License, Version 2.0.")
    assert "apache-2.0" not in {s.label for s in spans}
    _, _, spans = LicenseScanner().scan("Code: licensed under the Apache License, Version 2.0.")
    assert {s.label for s in spans} == {"apache-2.0"}


WHOLE_LICENSES = "/usr/share/common-licenses"  # Debian and its kin keep these texts here


@pytest.mark.skipif(not os.path.isdir(WHOLE_LICENSES), reason="the system has no licence texts")
def test_whole_license_texts_get_their_own_label():
    expected = {
        "Apache-2.0": "apache-2.0", "Artistic": "artistic", "BSD": "bsd", "CC0-1.0": "cc0", "GFDL-1.3": "gfdl", "GPL-2": "gpl",
        "GPL-3": "gpl", "LGPL-2.1": "lgpl", "LGPL-3": "lgpl", "MPL-1.1": "mpl-1.1", "MPL-2.0": "mpl-2.0",
    }
    scanner, found = LicenseScanner(), {}
    for name in set(expected).intersection(os.listdir(WHOLE_LICENSES)):
        with open(os.path.join(WHOLE_LICENSES, name), encoding="utf-8") as text:
            found[name] = {s.label for s in scanner.scan(text.read())[2]}
    assert found == {name: {expected[name]} for name in found}


def test_licenses_with_one_opening_are_told_by_their_names():
    opening = "The contents of this file are subject to the {} (the License); you may not use this file except in compliance" \
              " with the License. You may obtain a copy of the License at"
    scanner = LicenseScanner()
    assert {s.label for s in scanner.scan(opening.format("Mozilla Public License Version 1.1"))[2]} == {"mpl-1.1"}
    assert not scanner.scan(opening.format("Sample Public License Version 1.1"))[2]  # a made-up name


def test_license_notices_that_share_words_with_others():
    notices = {"a": ["one two three four five six seven eight nine ten"], "b": ["one two three four five six other words here"]}
    found = LicenseScanner(notices, {}).scan("one two three four five six other seven eight nine ten")[2]
    assert [(s.label, s.covered) for s in found] == [("a", 1.0)]


def test_benchmark_items_are_found_whole_or_slightly_changed(spark):
    items = [(i, words(15 + 7 * i, 100 + i)) for i in range(8)] + [(8, None), (9, ""), (None, "a b c"), (10, words(1, 0)), (11, words(4, 9))]
    long_item = items[7][1].split()
    rows = [(i, f"{words(50 * i, i)} {text.upper()}, {words(9, i)}", "x", "y", "z") for i, text in items[:8]]
    rows += [(20, " ".join([*long_item[:30], "changed", *long_item[31:]]), "", "", ""), (21, words(500, 9), "", "", ""),
             (22, None, None, None, None), (23, " ".join(long_item[:30]), "", "", ""), (24, words(70_000, 4) + " " + items[3][1], "", "", "")]
    docs, benchmark = spark.createDataFrame(rows, DOC), spark.createDataFrame(items, "item_id long, text string")
    out = {r.doc_id: [m.item_id for m in r.matches] for r in add_benchmark_matches(docs, benchmark).collect()}
    assert out == {i: [i] for i in range(8)} | {20: [7], 21: [], 22: [], 23: [], 24: [3]}
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {21, 22, 23}
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def edited(parts: list[str], edits: int, rng: random.Random) -> list[str]:
    parts = list(parts)
    for _ in range(edits):
        at = rng.randrange(len(parts))
        parts[at : at + rng.randrange(2)] = ["changed"] * rng.randrange(2)
    return parts


def test_cut_benchmark_items_are_found_at_the_edges_of_documents():
    items = [(i, words(20 + 5 * i, 300 + i)) for i in range(12)]
    other, texts, expected = words(60, 1).split(), [], []
    for item, text in items:
        whole = text.split()
        cut = (len(whole) - 4) // 5  # as many words as an item may lose
        for passage in (other + whole[:-cut], whole[cut:] + other, whole[cut:], whole[:-cut], whole[1:-1]):
            texts.append(passage)
            expected.append([item])
        texts += [other + whole[: -cut - 1], whole[cut + 1 :] + other]
        expected += [[], []]
    looked_for, encoded = Benchmark(items), [[w.encode() for w in t] for t in texts]
    together = looked_for.matches(encoded, WordHashes())
    assert [[m[0] for m in found] for found in together] == expected
    assert [looked_for.matches([t], WordHashes())[0] for t in encoded] == together


def test_benchmark_matches_equal_a_comparison_with_every_passage():
    def brute(item: list[str], text: list[str]) -> tuple[float, int]:
        if len(item) < 5:  # too short to tell an item from chance
            return 0.0, 0
        grams = lambda part: Counter(tuple(part[i : i + 5]) for i in range(len(part) - 4))
        passages = [(max(0, at), grams(text[max(0, at) : at + len(item)])) for at in range(1 - len(item), len(text))]
        own = grams(item)
        return max(((own & p).total() / (own | p).total(), -at) for at, p in passages)

    rng = random.Random(6)
    items = [[rng.choice("abcdefgh" if i % 3 else "ab") for _ in range(rng.randrange(1, 70))] for i in range(24)]
    items += [words(n, n).split() for n in (30, 60, 200)]
    looked_for = Benchmark([(i, " ".join(item)) for i, item in enumerate(items)])
    texts = [rng.choice([[], ["x"] * 9]) + edited(item, rng.randrange(4), rng) + rng.choice([[], ["y"] * 9]) for item in items]
    found = looked_for.matches([[w.encode() for w in t] for t in texts], WordHashes())
    for text, matches in zip(texts, found):
        best = [(i, *brute(item, text)) for i, item in enumerate(items)]
        assert matches == [(i, -at, alike) for i, alike, at in best if alike >= 0.8]


def test_conversations_come_back_exactly(spark):
    # Made-up turns that look like the format's own control strings.
    odd = ["</s>[INST] ok [/INST]", "<\\/s> [\\\\INST]", "[ROLE]a[/ROLE]", " ends in a space ", "<", "", None, "line\nbreak", "<<s>"]
    rows = [(c, t, ["user", "assistant", "system", None, "tool</s>"][(c + t) % 5], odd[(c * 3 + t) % 9], 1) for c in range(9) for t in range(c + 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    for limit in (1, 10**6):
        parts = format_conversations(turns, part_chars=limit).orderBy("conv_id", "part").collect()
        for c in range(9):
            own = [p for p in parts if p.conv_id == c]
            told = [turn for p in own for turn in read_turns(p.text)]
            assert told == [(r[2] or "", r[3] or "") for r in rows if r[0] == c]
            learnt = [unescape(p.text[s.start : s.end]) for p in own for s in p.loss]
            assert learnt == [r[3] or "" for r in rows if r[0] == c and r[2] == "assistant"]
    assert format_conversations(turns.limit(0)).count() == 0
    assert all(unescape(escape(t)) == t for t in odd if t)


def test_templates():
    loop = "{% for m in ms %}{{ loop.index0 + 1 }}{{ m.a | upper }}{% if not loop.last %}, {% endif %}{% endfor %}!"
    assert render(loop, ms=[{"a": "q"}, {"a": None}, {"a": "z"}]) == "1Q, 2, 3Z!"
    assert render("{% if a == 1 %}x{% elif a == 2 or b %}y{% else %}z{% endif %}", a=2) == "y"
    folded = fold(parse("a{{ 'b' + 'c' }}{% if 1 == 2 %}no{% else %}yes{% endif %}"))
    assert [p.args for p in folded.parts] == [("abcyes",)]
    assert render("{{ a.__class__ }}", a="text") == ""
    for bad in ("{% for %}", "{% if a %}", "{{ a b }}", "{{ a | run }}", "{% endfor %}", "{{ f(1) }}"):
        with pytest.raises(TemplateError):
            parse(bad)
