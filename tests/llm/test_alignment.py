"""Token alignment against both libraries on whole texts and plain loops over all pairs of tokens."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from marketlens.llm import token_alignment
from marketlens.llm.token_alignment import align_tokens, shared_ends

PIECES = ["  ", " ", " ", " a", " the", "ing", "▁", "\n", " \n", "\t ", "é", " É", "漢字", " 😀", "12", " 3", ".", " ,", "'s", " ", "\x85 ", " \x1c",
          " <|endoftext|>", "<0x41>", " </s>", "́ ", "\x00", "word word", " https://x.org/a_b"]


def test_shared_ends_are_found_by_dividing():
    draw = random.Random(1)
    for _ in range(2000):
        end = draw.randrange(1, 60)
        a, b = (np.array(sorted({*draw.sample(range(1, end + 1), draw.randrange(end)), end})) for _ in range(2))
        assert shared_ends(a, b, np.array([end])).tolist() == np.intersect1d(a, b).tolist()


def test_alignment_equals_brute_force(spark, monkeypatch):
    a_path, b_path = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    draw = random.Random(4)
    texts = [None, "", " ", "a", *("".join(draw.choices(PIECES, k=draw.randrange(1, 14))) for _ in range(1500)), "same text", "same text",
             "long " * 30_000, "x" * 20_000]
    a_side, b_side = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_side.encode_special_tokens = True
    plain = {}  # the byte of each character of the alphabet, found by encoding all bytes that UTF-8 has
    for n in [*range(128), *range(128, 0x800), 0x800, 0x1000, 0x2000, 0xFFFD, *range(0x3000, 0xD000, 0x1000), 0xD000, 0xE000,
              *range(0x10000, 0x10FFFF, 0x10000), 0x100000]:
        [(piece, _)] = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(n))
        plain |= dict(zip(piece, chr(n).encode(), strict=True))

    def spans(parts: list[bytes]) -> list[tuple[int, int]]:
        ends = [sum(map(len, parts[:k + 1])) for k in range(len(parts))] if len(parts) < 2000 else None
        if ends is None:
            ends, at = [], 0
            for part in parts:
                at += len(part)
                ends.append(at)
        return [*zip([0, *ends], ends, strict=False)]

    expected, links, counts = {}, {}, Counter()
    for n, text in enumerate(texts):
        expected[n], links[n] = (0, 0, 0, 0, ""), []
        if not text:
            continue
        a, b = a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)
        a_parts = [bytes(plain[c] for c in a_side.id_to_token(i)) for i in a]
        b_parts = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            continue
        a_spans, b_spans = spans(a_parts), spans(b_parts)
        shared = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        if len(a) < 200:
            links[n] = [(i, j) for i, (s, e) in zip(a, a_spans, strict=True) for j, (t, f) in zip(b, b_spans, strict=True) if s < f and t < e]
        else:  # the same by the offsets at which the overlapping token changes
            cuts = sorted({e for _, e in a_spans} | {e for _, e in b_spans})
            at_a, at_b = ({c: i for i, (s, e) in zip(x, y, strict=True) for c in range(s + 1, e + 1)} for x, y in ((a, a_spans), (b, b_spans)))
            links[n] = [(at_a[c], at_b[c]) for c in cuts]
        counts.update(links[n])
        written = []
        for start, end in zip([0, *shared], shared, strict=False):
            if len(a) < 200:
                written.append("|".join(",".join(str(i) for i, (s, e) in zip(x, y, strict=True) if start <= s and e <= end)
                                        for x, y in ((a, a_spans), (b, b_spans))))
        expected[n] = (len(a), len(b), len(shared), len(links[n]), ";".join(written))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)

    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 3000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"block": F.lit(0), "pair": F.lit("")})
    found = {r["doc_id"]: r for r in align_tokens(docs.repartition(5), a_path, b_path).collect()}
    assert len(found) == len(texts) and sum(not e[0] for e in expected.values()) > 20
    for n, text in enumerate(texts):
        r = found[n]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == expected[n][:4], repr(text)[:200]
        assert r["groups"] == expected[n][4] or r["n_a"] >= 200, repr(text)[:200]
        assert (r["n_best"], r["count_sum"]) == (sum(counts[x] == most[x[1]] for x in links[n]), sum(counts[x] for x in links[n]))
    assert align_tokens(docs.limit(0), a_path, b_path).count() == 0
