"""Operators over whole tables, against brute-force versions and on odd rows."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from wardstats.llm import jobs
from wardstats.llm.components import connected_components
from wardstats.llm.fingerprints import close_fingerprints, fingerprints
from wardstats.llm.mixing import mix_sources, poisson_table, replicate, source_rates
from wardstats.llm.near_duplicates import keep_one_per_group, near_duplicate_groups, shingle_fingerprint
from wardstats.llm.sharding import shard_rows
from wardstats.llm.warc import add_revisits, read_archives, read_frames, train_dictionary, write_archives

DOC = "doc_id long, text string, source string, fingerprint string, copy string, shard string"


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near(rng: random.Random, bits: int, flips: int) -> int:
    for at in rng.sample(range(64), flips):
        bits ^= 1 << at
    return bits


def text(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_close_fingerprints_are_all_found(spark):
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints += [near(rng, p, k) for p in prints[:20] for k in (1, 2, 3, 4)] + [0, (1 << 64) - 1]
    rows = spark.createDataFrame([(signed(p),) for p in prints + prints[:5]] + [(None,)], "fingerprint long")
    expected = {tuple(sorted(map(signed, p))) for p in combinations(set(prints), 2) if (p[0] ^ p[1]).bit_count() <= 3}
    found = [(r.a, r.b) for r in close_fingerprints(rows, 3).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_fingerprints_follow_the_text(spark):
    base = text(300, 2)
    rows = [(1, base), (2, base), (3, base.replace(base[:5], "other", 1)), (4, text(300, 3)), (5, None), (6, " \n"), (7, "one"), (1, base)]
    out = {r.k: r.fingerprint for r in fingerprints(spark.createDataFrame(rows, "k long, text string"), ["k"]).collect()}
    differing = {k: ((out[1] ^ v) & (1 << 64) - 1).bit_count() for k, v in out.items()}
    assert len(out) == 7 and differing[2] == 0 and differing[3] <= 4 < 15 < differing[4]
    assert out[5] == out[6] == 0 != out[7]


def test_components_of_chains_stars_and_nulls(spark):
    links = [(i, i + 1) for i in range(100, 170)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 4), (60, 59), (59, 60)]
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {i: 100 for i in range(101, 171)} | {i: 7 for i in range(8, 61)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    texts = [text(n, n) for n in (1, 2, 3, 400, 900)] + [None, "", " \t"]
    for _ in range(60):
        words = text(900, 900).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(900)] = "changed"
        texts.append(" ".join(words).upper() if rng.random() < 0.5 else " ".join(words))
    prints = [shingle_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                component[a] = component[b] = min(component[a], component[b])
    docs = spark.createDataFrame([(i, t, None, "x", "y", "z") for i, t in enumerate(texts)], DOC)
    out = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert out == {i: (signed(p), c) for i, (p, c) in enumerate(zip(prints, component))}
    kept = keep_one_per_group(docs)
    assert {r.doc_id for r in kept.collect()} == set(component) and set(kept.columns) == set(docs.columns)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    a, b, c = text(300, 1), text(300, 2), text(300, 3)
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (3, c), (4, b), (5, c), (None, a), (None, a)]
    docs = spark.createDataFrame([(i, t, "s", "x", "y", "z") for i, t in rows], DOC)
    kept = sorted((r.doc_id or 0, r.text) for r in keep_one_per_group(docs).collect())
    assert kept == sorted([(0, a), (0, a), (1, a), (2, b), (3, c)])


def test_a_long_text_is_counted_in_chunks():
    assert shingle_fingerprint(text(500, 1), chunk=7) == shingle_fingerprint(text(500, 1))


def test_copies_follow_the_poisson_distribution(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "'t' AS text", "if(id % 2 = 0, 'a', null) AS source", "1 AS copy")
    rates = spark.createDataFrame([("a", 0.7), (None, 120.0)], "source string, rate double")
    counts = replicate(rows, rates).groupBy("doc_id", "source").agg(F.count("*").alias("n"), F.max("copy").alias("last")).toPandas()
    assert (counts["n"] == counts["last"]).all()
    few, many = counts[counts["source"] == "a"]["n"], counts[counts["source"].isna()]["n"]
    assert abs(few.sum() / 10_000 - 0.7) < 0.03 and abs((10_000 - len(few)) / 10_000 - np.exp(-0.7)) < 0.02
    assert abs(many.mean() - 120) < 0.5 and abs(many.var() / 120 - 1) < 0.06
    table = spark.range(1).select(poisson_table(F.lit(2.0))).first()[0]
    assert abs(table[0] - np.exp(-2)) < 1e-12 and abs(table[-1] - 1) < 1e-12


def test_sources_reach_their_weights(spark):
    rows = [(i, text(5, i), "big" if i % 10 else "small", "", "", "") for i in range(4_000)]
    docs = spark.createDataFrame(rows, DOC)
    mixed = mix_sources(docs, {"big": 1.0, "small": 1.0})
    shares = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert abs(shares["small"] / shares["big"] - 1) < 0.12 and abs(sum(shares.values()) / 4_000 - 1) < 0.1
    assert mix_sources(docs.limit(0)).count() == 0
    blank = spark.createDataFrame([(1, None, None, "", "", ""), (2, "", "x", "", "", "")], DOC)
    assert {r.rate for r in source_rates(blank).collect()} == {1.0}


def test_documents_of_sources_without_text_stay_once(spark):
    rows = [(i, ["t", None, ""][i % 3], ["full", None, "blank"][i % 3], "", "", "") for i in range(300)]
    mixed = mix_sources(spark.createDataFrame(rows, DOC)).where("source is null or source = 'blank'")
    assert sorted((r.doc_id, r.copy) for r in mixed.collect()) == [(i, 1) for i in range(300) if i % 3]


def test_shards_are_even_and_gapless_with_a_hot_group(spark):
    rng = random.Random(5)
    rows = [(i, "copy" if i % 3 == 0 else text(rng.randrange(30), i), None, "", "", "old") for i in range(3_000)] + [(None, None, None, "", "", "")]
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    docs = spark.createDataFrame(rows, DOC)
    out = shard_rows(docs, 7, size, F.xxhash64("text")).withColumn("size", size).toPandas()
    assert len(out) == len(rows) and out["doc_id"].nunique() == 3_000
    by_shard = out.groupby("shard")
    assert len(by_shard) == 7 and np.ptp(by_shard["size"].sum()) <= 2 * out["size"].max()
    assert all(sorted(own) == list(range(len(own))) for _, own in by_shard["slot"])
    assert shard_rows(docs.limit(0), 7, size, F.xxhash64("text")).count() == 0


def test_blank_texts_lie_together_in_shards(spark, tmp_path):
    rows = [(i, [None, ""][i % 2] if i < 40 else text(400, i), None, "", "", "") for i in range(2_000)]
    spark.createDataFrame(rows, DOC).write.parquet(f"{tmp_path}/documents.parquet")
    out = jobs.document_shards(spark, str(tmp_path)).toPandas()
    blank = out[out["doc_id"] < 40]
    assert len(out) == 2_000 and (blank["text_crc32"] == 0).all() and (blank["size"] == 8).all()
    assert blank["shard"].nunique() == 1 and np.ptp(blank["slot"]) == 39


def test_archives_round_trip_with_revisits(spark, tmp_path):
    pages = [(i, f"http://x/{i}\r\nA: b", (b"" if i % 9 == 0 else b"<p>%d</p>" % (i % 40)) * 50) for i in range(300)] + [(300, None, b"\x28\xb5\x2f\xfd\r\n\r\n")]
    table = spark.createDataFrame(pages, "page long, uri string, payload binary")
    records = add_revisits(table, "page", "payload").selectExpr("string(page) AS record_id", "uri", "payload", "string(refers_to) AS refers_to")
    first = {}
    for page, _, payload in pages:
        first.setdefault(payload, page)
    for name, dictionary in (("plain", b""), ("shared", train_dictionary(table.select("payload")) or b"raw words <p></p>" * 20)):
        out = read_archives(write_archives(records, f"{tmp_path}/{name}", dictionary)).collect()
        assert len(out) == len(pages) and not any(r.problem for r in out)
        for r in out:
            page, _, payload = pages[int(r.record_id)]
            revisit = first[payload] != page
            assert (r.record_type, r.payload_bytes) == ("revisit" if revisit else "response", len(payload))
            assert (r.refers_to, r.payload) == ((str(first[payload]), None) if revisit else (None, bytearray(payload)))


def test_damaged_archives_are_reported(spark, tmp_path):
    import zstandard

    from wardstats.llm.warc import encode_record

    good = encode_record("a", "u", b"payload", None, "2024-01-01T00:00:00Z")
    # Deliberately corrupted records.
    bad = [good.replace(b"payload", b"pay"), good.replace(b"payload", b"PAYLOAD"), good.replace(b"WARC/1.1", b"HTTP/1.1"), good.replace(b"WARC-Date", b"Date"), b""]
    frames = [zstandard.ZstdCompressor().compress(r) for r in [good, *bad, good]]
    (tmp_path / "x.warc.zst").write_bytes(b"".join(frames)[:-3])
    out = read_archives(spark.createDataFrame([(f"{tmp_path}/x.warc.zst",)], "path string")).collect()
    assert [r.problem is None for r in out] == [True] + [False] * 6
    with open(tmp_path / "x.warc.zst", "rb") as source:
        assert next(read_frames(source)) == good
