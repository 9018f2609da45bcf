"""Aligns the tokens that two tokenizers make of the same texts.

Both tokenizers cover the same bytes, so a byte offset at which tokens of both end cuts them
into groups that stand for the same text. Shared cuts are found by dividing: a cut near the
middle of an interval, looked up by bisection, splits it in two, and an interval without one
is a group.

No token of either tokenizer reaches over the start of a word that follows a single space. So
texts are taken apart there, and words that come again are encoded and aligned once for each
block of texts. How often two tokens are linked in the whole corpus is added up from one sum
for each block and pair, and goes back to the blocks in the same way.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.lm_scoring import packed, unpacked
from marketlens.llm.packed_tokens import byte_characters
from marketlens.llm.storage import stored

#: A block of texts is full when it has so many characters.
BLOCK_CHARS = 1 << 22
#: What byte-level tokenizers keep together before they merge bytes.
BYTE_LEVEL_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space at which no word may be cut off: for that, both neighbours must be letters, digits or ASCII signs.
JOINING_SPACE = re.compile(r" (?:(?<![\w!-~] )|(?![\w!-~]))").search
SINGLE_SPACES = re.compile(r" (?<=[\w!-~] )(?=[\w!-~])").split


def shared_ends(a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Offsets at which tokens of both sides end. ``a`` and ``b`` are all ends, ascending; ``ends`` are some shared ones.

    Divides the intervals between ``ends`` all at once. An interval is known by its start, its
    end and how far it may still hold a shared end.
    """
    start, end = np.concatenate([[0], ends[:-1]]), ends
    open_until, found = end, [ends]
    while len(start):
        middle = (start + open_until + 1) // 2
        cut = a[np.searchsorted(a, middle)]
        while True:  # the next end of one side, then of the other, until both have the same
            other = b[np.searchsorted(b, cut)]
            behind = other > cut
            if not behind.any():
                break
            cut[behind] = a[np.searchsorted(a, other[behind])]
        new = cut < open_until
        found.append(cut[new])
        # Nothing is shared from the middle to the cut. Without a cut, the same holds up to the end.
        start, end, open_until = (np.concatenate(x) for x in (
            (start, cut[new]), (np.where(new, cut, end), end[new]), (middle, open_until[new])))
        more = open_until > start + 1
        start, end, open_until = start[more], end[more], open_until[more]
    return np.sort(np.concatenate(found))


class Aligner:
    """Encodes words on both sides and aligns their tokens."""

    def __init__(self, tokenizer: str, model: bytes):
        byte = {chr(c): b for b, c in byte_characters().items()}
        vocabulary = json.loads(tokenizer)["model"]["vocab"]
        ranks = {bytes(byte[c] for c in piece): i for piece, i in vocabulary.items() if byte.keys() >= set(piece)}
        self.a = tiktoken.Encoding("a", pat_str=BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        a_bytes = dict(sorted((i, piece) for piece, i in ranks.items()))
        self.a_bytes = [a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([*map(len, x)]) for x in (self.a_bytes, self.b_bytes))
        # Ids as they are written within a group and at the end of its side.
        self.written = [f"{i}{sign}" for sign, x in ((",", self.a_bytes), ("|", self.a_bytes), (",", self.b_bytes), (";", self.b_bytes))
                        for i in range(len(x))]

    def give_back(self, words: list[str], a: list[list[int]], b: list[list[int]]) -> np.ndarray:
        """Whether the tokens of both sides spell each word and the space before it."""
        def spelled(ids: list[list[int]], pieces: list[bytes]) -> bytes:
            return b"".join(map(pieces.__getitem__, chain.from_iterable(ids)))

        good = spelled(a, self.a_bytes) == spelled(b, self.b_bytes) == "".join(f" {w}" for w in words).encode()
        if good or len(words) <= 1:
            return np.full(len(words), good)
        half = len(words) // 2  # only parts with such a word are looked at more closely
        return np.concatenate([self.give_back(words[:half], a[:half], b[:half]), self.give_back(words[half:], a[half:], b[half:])])

    def encode(self, words: list[str]) -> dict[str, np.ndarray]:
        """The tokens of words with a space before each, one word after the other.

        ``a`` and ``b`` are the ids, ``n_a`` and ``n_b`` how many a word has, and ``good`` says
        whether they spell it; words that they don't spell have none.
        """
        a, b = [self.a.encode_ordinary(f" {w}") for w in words], self.b.encode(words, num_threads=1)
        good = self.give_back(words, a, b)
        if not good.all():
            a, b = ([ids if ok else [] for ids, ok in zip(side, good, strict=True)] for side in (a, b))
        return {"a": np.fromiter(chain.from_iterable(a), np.uint32), "b": np.fromiter(chain.from_iterable(b), np.uint32),
                "n_a": np.fromiter(map(len, a), np.uint32, len(a)), "n_b": np.fromiter(map(len, b), np.uint32, len(b)), "good": good}

    def ends(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where tokens of both sides and words end, in bytes of all words joined."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        return a_ends, b_ends, np.concatenate([[0], a_ends])[np.cumsum(n_a, dtype=np.int64)]

    def group_ends(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray) -> np.ndarray:
        """Whether each token of side A is the last of its group."""
        a_ends, b_ends, ends = self.ends(a, b, n_a)
        shared = shared_ends(a_ends, b_ends, np.unique(ends[ends > 0]))
        return np.bincount(np.searchsorted(a_ends, shared), minlength=len(a)).astype(bool)

    def links(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The links of all words in turn, each as ``a << 32 | b``, and how many a word has."""
        a_ends, b_ends, ends = self.ends(a, b, n_a)
        # Between an end on either side and the next, one token of each side overlap.
        size = int(a_ends[-1]) + 1 if len(a) else 1
        a_ended, b_ended = (np.bincount(x, minlength=size) for x in (a_ends, b_ends))
        cuts = np.flatnonzero(a_ended + b_ended)
        links = a.astype(np.int64)[(np.cumsum(a_ended) - a_ended)[cuts]] << 32 | b[(np.cumsum(b_ended) - b_ended)[cuts]]
        return links, np.diff(np.searchsorted(cuts, ends, "right"), prepend=0)

    def write(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, last: np.ndarray) -> list[str]:
        """The groups of each word, as ``a1,a2|b1;``."""
        a_ends, b_ends, _ = self.ends(a, b, n_a)
        shared = a_ends[last]
        a_group, b_group = np.cumsum(last) - last, np.searchsorted(shared, b_ends)
        a_signs = a + len(self.a_bytes) * last
        b_signs = b + 2 * len(self.a_bytes) + len(self.b_bytes) * (shared[b_group] == b_ends)
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        signs = [*map(self.written.__getitem__, np.concatenate([a_signs, b_signs])[order].tolist())]
        stops = np.cumsum(n_a + n_b).tolist()
        return ["".join(signs[i:j]) for i, j in zip([0, *stops], stops, strict=False)]


@lru_cache(maxsize=1)
def shared_aligner(tokenizer: str, model: bytes) -> Aligner:
    """One aligner for all tasks of a worker."""
    return Aligner(tokenizer, model)


def split_words(text: str) -> list[str]:
    """What lies between the spaces at which both tokenizers begin a token."""
    return SINGLE_SPACES(text) if JOINING_SPACE(text) else text.split(" ")


class Numbers(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: str) -> int:
        n = self[word] = len(self)
        return n


#: Numbers kept for a block: the texts' words and how many they have, then the tokens of the different words.
KEPT = {"words": np.uint32, "sizes": np.int64, "a": np.uint32, "b": np.uint32, "n_a": np.uint32, "n_b": np.uint32, "last": bool}


def text_blocks(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) gathered into blocks of whole texts."""
    def block() -> pa.RecordBatch:
        new = [*numbers]
        parts = [aligner.encode(new[i:i + 20_000]) for i in range(0, max(len(new), 1), 20_000)]
        found = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
        words = np.fromiter(chain.from_iterable(texts), np.uint32)
        text = np.repeat(np.arange(len(texts)), [*map(len, texts)])
        whole = np.bincount(text, ~found["good"][words], len(texts)) == 0
        words, text = words[whole[text]], text[whole[text]]
        found |= {"words": words, "sizes": np.bincount(text, minlength=len(texts)),
                  "last": aligner.group_ends(found["a"], found["b"], found["n_a"])}
        name = TaskContext.get().partitionId() << 32 | made
        return pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([ids], pa.list_(kind)),
             *(pa.array([packed(found[c].astype(t))], pa.binary()) for c, t in KEPT.items())], ["block", "ids", *KEPT])

    made, numbers, texts, ids, size = 0, Numbers(), [], [], 0
    for batch in batches:
        kind = batch.schema.field(0).type
        for doc_id, text in zip(*batch.columns, strict=True):
            text = text.as_py()
            words = split_words(text) if text else []
            texts.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            ids.append(doc_id.as_py())
            size += len(text or "")
            if size >= BLOCK_CHARS:
                yield block()
                made, numbers, texts, ids, size = made + 1, Numbers(), [], [], 0
    if texts:
        yield block()


def kept(block: pa.Table | pa.RecordBatch, n: int, *names: str) -> list[np.ndarray]:
    return [unpacked(block[name][n].as_py(), KEPT[name]) for name in names]


def block_pairs(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[pa.RecordBatch]:
    """(block, pair, n): how many links of each block hold each pair of ids."""
    for batch in batches:
        for n in range(batch.num_rows):
            words, a, b, n_a = kept(batch, n, "words", "a", "b", "n_a")
            links, n_links = aligner.links(a, b, n_a)
            times = np.repeat(np.bincount(words, minlength=len(n_links)), n_links)
            pairs, at = np.unique(links, return_inverse=True)
            counts = np.bincount(at, times, len(pairs)).astype(np.int64)
            pairs, counts = pairs[counts > 0], counts[counts > 0]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), batch["block"][n].as_py())), pa.array(pairs), pa.array(counts)],
                                             ["block", "pair", "n"])


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over so many values in turn."""
    until = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[np.cumsum(counts, dtype=np.int64)]
    return np.diff(until, prepend=0)


def finish(block: pa.Table, known: pa.Table, aligner: Aligner) -> pa.Table:
    """The texts of a block, with what the corpus says of their links."""
    words, sizes, a, b, n_a, n_b, last = kept(block, 0, *KEPT)
    links, n_links = aligner.links(a, b, n_a)
    pairs = known["pair"].to_numpy()
    order = np.argsort(pairs)
    at = np.searchsorted(pairs[order], links)
    at[at == len(order)] = -1  # only texts without tokens hold such pairs, and their words are not counted

    def of_links(column: str) -> np.ndarray:
        values = known[column].to_numpy()[order]
        return sums(values[at] if len(values) else np.zeros(len(links)), n_links)

    by_word = [n_a, n_b, sums(last, n_a), n_links, of_links("best"), of_links("count")]
    written, ends = aligner.write(a, b, n_a, n_b, last), np.cumsum(sizes)
    texts = ["".join(map(written.__getitem__, words[end - size:end].tolist()))[:-1] for size, end in zip(sizes, ends, strict=True)]
    return pa.table([block["ids"].combine_chunks().flatten(), *(pa.array(sums(x[words], sizes)) for x in by_word), pa.array(texts, pa.string())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def align_tokens(docs: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for every row of ``docs``.

    Side A is a byte-level tokenizer of the tokenizers library and reads each text with a
    space before it; side B is a sentencepiece model that adds this space itself. ``groups``
    has the ids of both sides as ``a1,a2|b1;a3|b2,b3``. A link is a pair of tokens whose bytes
    overlap. ``count_sum`` adds up how often the whole corpus links the two ids of each link,
    and ``n_best`` counts the links that are the most frequent ones of their B id.

    NULL and empty texts, and those that a side's tokens don't give back, have no tokens: all
    counts are zero and ``groups`` is empty. Repeated rows each count. An empty table gives an
    empty result. Other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    with open(model_path, "rb") as f:
        model = f.read()
    form = json.loads(tokenizer)
    split, vocabulary = form["pre_tokenizer"] or {}, form["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in form["model"]["merges"]]
    if (form["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True)
            or merged != sorted(merged)):
        raise ValueError("side A must be a byte-level tokenizer that leaves texts as they are and numbers tokens in the order of merging")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any(" " in library.id_to_piece(i).lstrip("▁").replace("▁", " ") for i in range(library.get_piece_size())):
        raise ValueError("side B must be a model without pieces that reach over the start of a word")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return text_blocks(batches, shared_aligner(tokenizer, model))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return block_pairs(batches, shared_aligner(tokenizer, model))

    columns = ", ".join(f"{name} binary" for name in KEPT)
    blocks = stored(docs.select("doc_id", "text").mapInArrow(read, f"block long, ids array<{kind}>, {columns}"), "aligned-blocks")
    pairs = stored(blocks.select("block", "words", "a", "b", "n_a").mapInArrow(count, "block long, pair long, n long"), "pairs")
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    known = counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    told = pairs.select("block", "pair").join(known, "pair")
    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        lambda block, known: finish(block, known, shared_aligner(tokenizer, model)),
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
