"""Large and missing ids, columns with clashing names, and texts with very many or very long matches."""

from __future__ import annotations

import math
import random
import time

from pyspark.sql import functions as F

from marketlens.llm.exact_dedup import drop_exact_copies, exact_duplicates
from marketlens.llm.secret_scan import run_entropy, scan_secrets
from marketlens.llm.source_mixing import mix_sources

TAKEN = ("_key", "_order", "_steps", "_draw", "_copies", "_copy", "_again", "document", "place", "steps", "identity", "copy")


def test_missing_ids_beside_large_ones_lose_no_document(spark):
    rows = [(2**53 + 2 * i + 1, f"text {i}", "a") for i in range(50)] + [(None, f"other {i}", "b") for i in range(60)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, source string").withColumns({c: F.lit(c) for c in TAKEN})
    kept = drop_exact_copies(docs.repartition(5))
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted((i or 0, t) for i, t, _ in rows)
    assert {r["doc_id"] for r in exact_duplicates(docs).collect()} == {i for i, _, _ in rows}
    assert kept.select(*TAKEN).distinct().collect() == [TAKEN]


def test_mixing_keeps_all_columns(spark):
    rows = [(None if i % 9 == 0 else i, None if i % 7 == 0 else f"t{i}", "a" if i % 2 else "b") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({c: F.lit(c) for c in TAKEN})
    mixed = mix_sources(docs, {"a": 0.8}, rest=0.2)
    assert mixed.columns == docs.columns and mixed.select(*TAKEN).distinct().collect() == [TAKEN]
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["a"] - 2400) < 250 and abs(counts["b"] - 600) < 130
    assert {tuple(r)[:3] for r in mixed.collect()} <= set(rows)


def test_entropy_of_runs_equals_all_windows(spark):
    draw = random.Random(3)  # keys made up for the test
    runs = ["".join(draw.choices("abcdefABC0123+/"[:draw.randrange(1, 15)], k=draw.randrange(20, 900))) for _ in range(60)]
    found = spark.createDataFrame([(r,) for r in runs], "run string").select("run", run_entropy(F.col("run"), 20).alias("e")).collect()
    for run, entropy in found:
        windows = (run[i:i + 20] for i in range(len(run) - 19))
        assert math.isclose(entropy, max(-sum(w.count(c) / 20 * math.log2(w.count(c) / 20) for c in set(w)) for w in windows), abs_tol=1e-9)


def test_long_keys_and_many_matches_take_seconds(spark):
    draw = random.Random(4)  # an embedded image and a list of digests, both made up for the test
    image = "".join(draw.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=1_000_000))
    digests = " ".join(f"{draw.getrandbits(128):032x}" for _ in range(30_000))
    docs = spark.createDataFrame([(1, image), (2, digests)], "doc_id long, text string").repartition(2, "doc_id")
    began = time.monotonic()
    found = {r[0]: r[1:] for r in scan_secrets(docs).select("doc_id", F.size("secrets"), F.element_at("secrets", -1)["end"]).collect()}
    assert found == {1: (1, len(image)), 2: (30_000, len(digests))}
    assert time.monotonic() - began < 120
