"""Token stores, piece encoding and language-model scores against the libraries and brute force."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.lm_scoring import PRIOR, score_texts
from marketlens.llm.packed_tokens import pack, read_range, read_tokens, unpack, write_tokens
from marketlens.llm.sentencepiece_codec import round_trip

PIECES = ["  ", " ", "a", "The", "ing", "▁", "\n", "\t", "é", "É", "漢", "😀", "12", ".", ",", "}", "\r", "'s", "_", " ", "\x85", "\x1c", "****", "́"]


def odd_texts(n: int) -> list[str | None]:
    draw = random.Random(5)
    return [None, "", " ", *("".join(draw.choices(PIECES, k=draw.randrange(15))) for _ in range(n)), "many words " * 20_000]


def test_pieces_equal_the_library(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = odd_texts(3000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(0))
    found = {r["doc_id"]: r for r in round_trip(docs, model).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert found[i]["ids"] == ids, repr(text)
        assert found[i]["decoded"] == library.decode(ids)
    assert round_trip(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("width", [1, 7, 8, 15, 16, 17, 24, 32])
def test_packing_round_trip(width):
    ids = np.random.default_rng(1).integers(0, 2**width, 1001, dtype=np.uint64).astype(np.uint32)
    packed = pack(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    assert (unpack(packed, width, 0, 1001) == ids).all()
    assert (unpack(packed, width, 333, 777) == ids[333:777]).all()


def test_token_store_equals_the_library(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), odd_texts(1500)
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    write_tokens(docs.repartition(5), f"{tmp_path}/tokens", path, end_id=1)
    found, start, every = sorted(read_tokens(spark, f"{tmp_path}/tokens").collect()), 0, []
    assert [r["doc_id"] for r in found] == [3 * i for i in range(len(texts))]
    for row, text in zip(found, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids, repr(text)
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)
        every += ids
    for first, last in ((0, 5), (777, 12_345), (start - 3, start + 9), (5, 5), (start, start + 1)):
        parts = sorted(read_range(spark, f"{tmp_path}/tokens", first, last).collect())
        assert [i for r in parts for i in r["ids"]] == every[first:last]
    write_tokens(docs.limit(0), f"{tmp_path}/none", path, end_id=1)
    assert read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_tokenizers_that_look_over_white_space_encode_whole_texts(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, texts = Tokenizer.from_file(path), ["Two  words", " It's A b", None]
    write_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), f"{tmp_path}/tokens", path, end_id=1)
    for row in read_tokens(spark, f"{tmp_path}/tokens").collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == [*ids, 1]


def test_language_model(spark):
    draw = random.Random(2)
    # Pairs of words that always come together: the n-gram model should expect the second word.
    pairs = [f"A{i} b{i}" for i in range(30)]
    rows = [(i, " ".join(draw.choices(pairs, k=20)) + f" rare{i}") for i in range(200)] + [(200, None), (201, ""), (202, "new words"), (202, "new words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    training = F.col("doc_id") % 5 != 1
    tokens = [(i, [*(t or "").lower().split(), "END"]) for i, t in rows]
    counts = Counter(w for i, t in tokens if i % 5 != 1 for w in t)
    total, types = sum(counts.values()), len(counts)
    expected = sorted((i, len(t), sum(counts[w] > 0 for w in t), total,
                       round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in t), 6)) for i, t in tokens)
    found = score_texts(docs, training).collect()
    assert sorted((*r[:4], round(r["base_score"], 6)) for r in found) == expected
    known = [r for r in found if r["doc_id"] < 200]
    assert all(r["base_score"] < r["score"] < 0 for r in known)
    assert score_texts(docs, F.lit(False)).agg(F.max("n_known"), F.max("train_tokens")).first() == (0, 0)
    assert score_texts(docs.limit(0), training).count() == 0


def test_language_model_keeps_every_ngram_of_a_large_corpus(spark):
    draw = random.Random(3)
    texts = ["hum " * 50_000] * 60 + [" ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", [1 / k for k in range(1, 27)], k=12)) for _ in range(150)]
    texts += ["blue whale", "a blue whale", "one blue whale"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    tokens = [(*t.split(), "") for t in texts]
    counts = Counter(t[i:i + k] for n, t in enumerate(tokens) if n % 7 for k in (1, 2, 3) for i in range(len(t) - k + 1))
    total, types = sum(n for g, n in counts.items() if len(g) == 1), sum(len(g) == 1 for g in counts)

    @cache
    def probability(context: tuple[str, ...], word: str, left_out: int) -> float:
        n = max(counts[*context, word] - left_out, 0)
        if not context:
            return (n + 0.5) / (total - left_out + 0.5 * (types + 1))
        return (n + PRIOR * probability(context[1:], word, left_out)) / (max(counts[context] - left_out, 0) + PRIOR)

    found = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 7 != 0).collect()}
    for n, t in enumerate(tokens):
        expected = sum(math.log10(probability(t[max(i - 2, 0):i], w, int(n % 7 != 0))) for i, w in enumerate(t))
        assert found[n]["score"] == pytest.approx(expected, rel=1e-7), texts[n][:50]
    assert total > 2_000_000 and counts["blue", "whale"] == 2
    assert found[len(texts) - 1]["score"] > found[len(texts) - 1]["base_score"] + 1
