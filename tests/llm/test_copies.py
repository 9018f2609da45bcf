"""Exact and near deduplication, mixing, and the components they rest on."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlens.llm.components import component_roots
from marketlens.llm.exact_dedup import PerfectHash, drop_exact_copies, exact_duplicates
from marketlens.llm.simhash_dedup import POSITION_SETS, drop_near_copies, fingerprint_links, near_duplicates
from marketlens.llm.source_mixing import mix_sources, poisson_steps

ROWS = [(1, "Same Text"), (2, "same text"), (2, "same text"), (3, None), (4, ""), (None, "SAME TEXT"), (5, "É"), (6, "é"),
        (7, "long " * 20_000), (None, "alone")]


def test_perfect_hash_is_minimal_and_tells_strangers():
    digests = np.frombuffer(b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(5000)), np.uint64).reshape(-1, 4)
    perfect = PerfectHash(digests[:3000])
    assert sorted(perfect.slots(digests[:3000])) == list(range(3000))
    assert perfect.slots(digests[3000:]).max() < 3000


def test_exact_copies(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("digest", F.lit("clash"))
    found = sorted(exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept").collect(), key=str)
    assert found == sorted([(1, 2, 4, False), (2, 2, 4, True), (2, 2, 4, False), (None, 2, 4, False), (3, 4, 2, False),
                            (4, 4, 2, True), (5, 5, 1, True), (6, 6, 1, True), (7, 7, 1, True), (None, None, 1, True)], key=str)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 4, 5, 6, 7]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_a_very_common_text_is_dealt_out(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    found = exact_duplicates(docs).filter("group_size > 1")
    assert found.agg(F.count("*"), F.max("keep_id"), F.sum(F.col("kept").cast("int"))).first() == (10_000, 29_997, 1)


def fingerprint(text: str | None) -> int:
    words = (text or "").lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_brute_force(spark):
    draw = random.Random(3)
    texts = []
    for _ in range(60):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.choice([1, 2, 3, 80, 200]))]
        texts += [" ".join(words), " ".join([*words[:-1], "changed"])]
    texts += [None, "", "same", "same"]
    rows = list(enumerate(texts))
    prints = [fingerprint(t) for t in texts]
    roots = list(range(len(rows)))
    for _ in rows:
        roots = [min(roots[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(rows))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert [found[i]["fingerprint"] % 2**64 for i, _ in rows] == prints
    assert [found[i]["component_id"] for i, _ in rows] == roots
    assert sorted(r["doc_id"] for r in drop_near_copies(docs).collect()) == sorted(set(roots))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_every_three_bytes_are_missed_by_a_key():
    assert all(any(not {a, b, c} & set(s) for s in POSITION_SETS) for a in range(8) for b in range(8) for c in range(8))


def test_dense_groups_give_few_links(spark):
    near = [sum(1 << b for b in (i, j, k)) for i in range(20) for j in range(i) for k in range(j)]
    links = fingerprint_links(spark.createDataFrame([(x,) for x in near], "fingerprint long")).collect()
    assert len({x for link in links for x in link}) == len(near)
    assert len(links) < len(POSITION_SETS) * len(near)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    roots = dict(component_roots(spark.createDataFrame(links, "a long, b long")).collect())
    assert roots == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}


def test_mixture_reaches_its_weights_and_repeats(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"),
                                      F.when(F.col("id") % 4 > 0, "hot").when(F.col("id") % 8 > 0, "small").alias("source"))
    mixed = mix_sources(docs, {"hot": 0.25, "small": 0.5}, rest=0.25)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert {s: round(n / 40_000, 2) for s, n in counts.items()} == pytest.approx({"hot": 0.25, "small": 0.5, None: 0.25}, abs=0.02)
    again = mix_sources(docs.repartition(3), {"hot": 0.25, "small": 0.5}, rest=0.25)
    assert mixed.exceptAll(again).count() == 0 == again.exceptAll(mixed).count()
    assert mix_sources(docs.limit(0), {"hot": 1.0}).count() == 0
    assert mix_sources(docs, {"hot": 1.0}).filter("source IS NULL OR source != 'hot'").count() == 0


def test_poisson_steps():
    assert poisson_steps(0) == []
    assert poisson_steps(1.0)[:2] == pytest.approx([0.36787944, 0.73575888])
    steps = poisson_steps(2000.0)
    assert sum(1 for p in steps if p <= 0.5) == 2000
