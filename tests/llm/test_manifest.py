"""The Merkle manifest against a tree built row by row in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marketlens.llm import merkle_manifest as m


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def framed(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each node its siblings from the lowest level up."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
    root, above = tree([digest("".join(run)) for run in runs])
    return root, [run[:k] + run[k + 1:] + above[r] for r, run in enumerate(runs) for k in range(len(run))]


@pytest.mark.parametrize("levels", [2, 7])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(m, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(m, "BLOCK", 3 ** levels)
    draw = random.Random(levels)
    rows = [(i, draw.choice(["a", "a", "a", "é", "b"]), f"text {i}") for i in range(83)]
    rows += [(None, "b", "no id"), (5, None, "no source"), (6, None, None), (7, "", ""), (9, "a", "text 9"), (9, "a", "text 9")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({"tree": F.lit(1), "proof": F.lit(2)})
    columns = [F.col(c) for c in ("doc_id", "source", "text")]
    found = m.merkle_manifest(docs.repartition(7), m.leaf_digest(*columns), {c: F.col(c) for c in ("doc_id", "source", "text")})
    found = found.withColumns({"folded": m.folded_root(F.col("leaf"), F.col("proof")),
                               "forged": m.folded_root(m.leaf_digest(*columns[:2], F.lit("forged")), F.col("proof"))})

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest("".join(map(framed, row)))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    lower = {s: tree([leaf for *_, leaf in sorted(groups[s])]) for s in names}
    root, above = tree([lower[s][0] for s in names])
    expected = sorted((leaf, lower[s][0], root, "".join(lower[s][1][k] + above[n]))
                      for n, s in enumerate(names) for k, (*_, leaf) in enumerate(sorted(groups[s])))
    got = found.collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], "".join(p["before"] + p["after"] for p in r["proof"])) for r in got) == expected
    assert all(r["folded"] == root != r["forged"] for r in got)


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, source string")
    leaf = m.leaf_digest(F.col("doc_id"), F.col("source"))
    row = m.merkle_manifest(docs, leaf, {"doc_id": F.col("doc_id")}).first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("1:11:a") and row["proof"] == []
    assert m.merkle_manifest(docs.limit(0), leaf, {"doc_id": F.col("doc_id")}).count() == 0
