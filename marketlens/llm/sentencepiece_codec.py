"""SentencePiece encoding by a table of last pieces, and decoding.

Byte-pair encoding has a property that makes merging unnecessary: the encoding of every
prefix of a text ends in exactly one piece, and two pieces can follow each other exactly
if merging their joined text would keep them apart. So one pass over the text finds, for
each position, the pieces that end there (by an Aho-Corasick automaton) and stores the one
that is compatible with the last piece of the prefix before it. The ids are then read
backwards from the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from marketlens.llm.memo import Memo

SPACE = "▁"
#: Space marks with what follows them: no piece reaches over the start of a word.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
#: Runs of letters and digits, and runs of other characters, with the space marks before them.
PARTS = re.compile(rf"{SPACE}*[^\W_]+|{SPACE}*(?:_|[^\w{SPACE}])+|{SPACE}+").findall


class PieceTable:
    """What encoding needs to know about a BPE model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        self.bytes = {sp.id_to_piece(i): i for i in range(n) if sp.is_byte(i)}
        special = [sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) for i in range(n)]
        self.pieces = {sp.id_to_piece(i): i for i in range(n) if not special[i]}
        self.text = {i: p for p, i in self.pieces.items()}
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("this model has pieces that reach over the start of a word")
        #: When a piece is merged: smaller is earlier. Pieces with equal scores merge at the same time, from the left.
        self.time = {i: -sp.get_score(i) for i in self.text}
        self.halves: dict[int, tuple[int, int]] = {}
        for piece, i in self.pieces.items():
            if len(piece) > 1 and (halves := self._last_merge(piece)):
                self.halves[i] = halves

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        """The two pieces that are merged last when ``piece`` is encoded; None if it never comes about."""
        parts, halves = list(piece), None
        while len(parts) > 1:
            joins = [(self.time[self.pieces[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                     if a + b in self.pieces]
            if not joins:
                return None
            k = min(joins)[1]
            if len(parts) == 2:
                halves = (self.pieces.get(parts[0]), self.pieces.get(parts[1]))
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return halves


class Encoder:
    """Encodes texts to the ids that the library gives, remembering words it has met."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.automaton = ahocorasick.Automaton()
        for piece, i in table.pieces.items():
            if len(piece) == 1 or i in table.halves:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.known = {p for p in table.pieces if len(p) == 1}
        self.touching = {p[k:k + 2] for p in table.pieces for k in range(len(p) - 1)}
        # The few characters at which some piece reaches from a part into the next.
        bridges = {"_" if "_" in pair else max(pair) for pair in self.touching if len(PARTS(pair)) == 2}
        self.has_bridge = re.compile(f"[{re.escape(''.join(bridges))}]" if bridges else "(?!)").search
        self.follows = Memo(self._compatible, 2_000_000)
        self.words, self.parts = Memo(self._encode_word, 100_000), Memo(self._encode_part)

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether encoding the joined text of two pieces gives these two pieces.

        Undoes their merges, the latest first. If at any time the pieces on both sides of the
        boundary could merge before the merge just undone, they would not have stayed apart.
        """
        left, right = pair
        text, time, halves, until = self.table.text, self.table.time, self.table.halves, float("inf")
        from_left = True
        while True:
            joined = self.table.pieces.get(text[left] + text[right])
            # At equal times merges go from the left: one over the boundary comes after those of the left piece.
            if joined is not None and (time[joined] < until or time[joined] == until and not from_left):
                return False
            if right in halves and (left not in halves or time[right] >= time[left]):
                until, from_left, right = time[right], False, halves[right][0]
            elif left in halves:
                until, from_left, left = time[left], True, halves[left][1]
            else:
                return True

    def _encode_word(self, word: str) -> tuple[int, ...]:
        """A space mark and what follows it. Letters and marks are encoded apart where no piece has both."""
        parts = PARTS(word)
        if any(a[-1] + b[0] in self.touching for a, b in zip(parts, parts[1:], strict=False)):
            return self._encode_part(word)
        return tuple(chain.from_iterable(map(self.parts.__getitem__, parts)))

    def _encode_part(self, word: str) -> tuple[int, ...]:
        if not self.known.issuperset(word):
            return self._with_unknown(word)
        follows, last = self.follows, [None] * (len(word) + 1)
        for end, (piece, length) in self.automaton.iter(word):
            if last[end + 1] is None:
                start = end + 1 - length
                if not start or follows[last[start][0], piece]:
                    last[end + 1] = (piece, length)
        ids, at = [], len(word)
        while at:
            piece, length = last[at]
            ids.append(piece)
            at -= length
        return tuple(reversed(ids))

    def _with_unknown(self, word: str) -> tuple[int, ...]:
        """Characters without a piece stand for themselves, as one piece for each UTF-8 byte."""
        ids, start = [], 0
        for at, char in enumerate(word):
            if char not in self.known:
                if at > start:
                    ids.extend(self._encode_part(word[start:at]))
                ids.extend(self.table.bytes[f"<0x{b:02X}>"] for b in char.encode())
                start = at + 1
        if start < len(word):
            ids.extend(self._encode_part(word[start:]))
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``; none for an empty text."""
        if not text:
            return []
        marked = SPACE + text.replace(" ", SPACE)
        if self.has_bridge(marked):
            return list(chain.from_iterable(map(self.words.__getitem__, WORDS(marked))))
        return list(chain.from_iterable(map(self.parts.__getitem__, PARTS(marked))))


def round_trip(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, decoded): the piece ids of every whole text, and the text that the ids decode to.

    The model is read once here and travels with the job. Ids equal those of the
    sentencepiece library without begin and end marks. A NULL or empty text has no ids and
    decodes to the empty text; repeated rows are encoded each; an empty table gives an
    empty result. Other columns are not read.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    table = PieceTable(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, library = Encoder(table), sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                ids = [encoder.encode(t or "") for t in part.column(1).to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, flat), pa.array(map(library.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")
