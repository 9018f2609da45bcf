"""Repeated passages against a count of all strings of the given length."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.llm import repeated_passages as r


def removed_by_counting(texts: list[bytes], length: int) -> list[list[bool]]:
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    flags = []
    for t in texts:
        flags.append([False] * len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                flags[-1][i:i + length] = [True] * length
    return flags


@pytest.mark.parametrize("crowded", [2000, 2])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(r, "CROWDED", crowded)
    monkeypatch.setattr(r, "PART", 1 << 10)
    draw, length = random.Random(crowded), 80
    passages = ["".join(draw.choices("abcdé \n\x00漢", k=draw.randrange(60, 400))) for _ in range(12)]
    texts = [None, "", "short", "short", "ab" * 2000, "x" * 79, "x" * 79, "y" * 80, "y" * 81]
    for _ in range(250):
        parts = draw.choices(passages, k=draw.randrange(4)) + ["".join(draw.choices("abcdefgh ", k=draw.randrange(150))) for _ in range(2)]
        draw.shuffle(parts)
        texts.append("".join(parts)[draw.randrange(40):])
    texts += texts[-3:] + [texts[-1]] * 5
    rows = [(None if i % 50 == 3 else i // 2, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"spans": F.lit(0), "digest": F.lit("")})
    expected = []
    plain = [(t or "").encode() for t in texts]
    for (doc_id, _), t, flags in zip(rows, plain, removed_by_counting(plain, length), strict=True):
        runs = sum(f and not before for f, before in zip(flags, [False, *flags], strict=False))
        expected.append((str(doc_id), len(t), sum(flags), runs, bytes(b for b, f in zip(t, flags, strict=True) if not f)))
    found = r.repeated_passages(docs.repartition(6), length).collect()
    assert sorted((str(x["doc_id"]), x["n_bytes"], sum(s["end"] - s["start"] for s in x["spans"]), len(x["spans"]), bytes(x["kept"]))
                  for x in found) == sorted(expected)
    assert r.repeated_passages(docs.limit(0), length).count() == 0
