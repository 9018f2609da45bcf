"""Scores texts by an n-gram language model that runs as a weighted backoff automaton.

The model has every n-gram of up to three words in the training texts, however large the
corpus is, so no process holds all of it. Texts are kept in blocks of bounded size. A block
asks how often its n-grams occur in the whole corpus, builds its own part of the automaton
from the answers, and reads its texts with it. The n-grams are dealt by their hashes, so that
each task that answers gets an even share of them.

Probabilities are smoothed by their shorter contexts: an n-gram's count is joined by ``PRIOR``
more words, spread as the shorter context expects them. All words together then have a
probability of one after any context, and an n-gram's counts are all that its arc needs.

A model knows the texts that it learned from by heart. Each of their tokens is therefore scored
as if it had been left out of the counts, so that their scores compare with those of new texts.

Words and n-grams are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator
from contextlib import contextmanager
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

#: Words that a shorter context adds to the counts of a longer one.
PRIOR = 16.0
#: A block is full when it has so many tokens.
BLOCK_TOKENS = 1 << 20
#: Tokens of the corpus for each task that answers questions.
SHARE_TOKENS = 1 << 21
#: Texts are read side by side in pieces of so many tokens.
PIECE_TOKENS = 256
#: Stands for the end of a text; no word is empty.
END = b""


def packed(values: np.ndarray) -> bytes:
    """The array compressed with bytes of the same place together, where sorted or small numbers are alike."""
    places = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(places.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    places = np.frombuffer(pa.decompress(data[8:], n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(places.reshape(width, n).T).view(kind).ravel()


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; ``bytes`` methods lower and split by ASCII characters only."""
    return text.lower().split() if text else []


class Numbers(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        n = self[word] = len(self)
        return n


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, learned) gathered into blocks of whole texts."""
    made = 0

    def block() -> pa.RecordBatch:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
        arrays = [np.fromiter(chain.from_iterable(texts), np.uint32, tokens), np.array(sizes, np.int64), np.array(learned, bool)]
        name = TaskContext.get().partitionId() << 32 | made
        return pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([ids], pa.list_(kind)), pa.array([tokens]), pa.array([sum(n for n, known in zip(sizes, learned, strict=True) if known)]),
             *(pa.array([packed(a)], pa.binary()) for a in (hashes, *arrays))],
            ["block", "ids", "n_tokens", "n_learned", "hashes", "tokens", "sizes", "learned"])

    numbers, texts, ids, sizes, learned, tokens = Numbers({END: 0}), [], [], [], [], 0
    for batch in batches:
        kind = batch.schema.field(0).type
        for doc_id, text, known in zip(*batch.columns, strict=True):
            texts.append(np.array([*map(numbers.__getitem__, split_words(text.as_py())), 0], np.uint32))
            ids.append(doc_id.as_py())
            sizes.append(len(texts[-1]))
            learned.append(known.as_py())
            tokens += sizes[-1]
            if tokens >= BLOCK_TOKENS:
                yield block()
                made += 1
                numbers, texts, ids, sizes, learned, tokens = Numbers({END: 0}), [], [], [], [], 0
    if texts:
        yield block()


def longer(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of the contexts with one more word."""
    h = context * np.uint64(0x9E3779B97F4A7C15) + word
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


class Automaton:
    """The part of the model that a block of texts can reach.

    States are contexts: none (state 0), one word, or two. An arc reads a word after a context
    and carries its log10 probability. Where a state has no arc for a word, its failure arc
    leads to the context without the first word, at a weight. The state without context has an
    arc for every word. Arcs are numbered, and ``arcs[n][i]`` is the one that reads token ``i``
    after ``n`` words.
    """

    def __init__(self, arcs: np.ndarray, weights: np.ndarray, targets: np.ndarray, fail_weights: np.ndarray,
                 fail_targets: np.ndarray, words: int):
        self.arcs, self.weights, self.targets, self.words = arcs, weights, targets, words
        self.fail_weights, self.fail_targets = fail_weights, fail_targets

    def step(self, state: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Reads one token from each state; gives the next states and the log10 probabilities."""
        passed = np.zeros(len(state))
        while True:
            arc = self.arcs[(state > 0).astype(np.int8) + (state > self.words), token]
            weight = self.weights[arc]
            failed = np.flatnonzero(np.isnan(weight))
            if not len(failed):
                return self.targets[arc], passed + weight
            passed[failed] += self.fail_weights[state[failed]]
            state = state.copy()
            state[failed] = self.fail_targets[state[failed]]

    def read(self, sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """The log10 probability of each chosen text, read from left to right; zero for others.

        Long texts are cut into pieces. As a state knows two words at most, a piece that starts
        to read two tokens early is in the right state when its own tokens come.
        """
        pieces = np.where(chosen, -(-sizes // PIECE_TOKENS), 0)
        text = np.repeat(np.arange(len(sizes)), pieces)
        cut = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE_TOKENS
        early = np.minimum(cut, 2)
        length = np.minimum(sizes[text] - cut, PIECE_TOKENS) + early
        order = np.argsort(-length, kind="stable")
        start, early = ((np.cumsum(sizes) - sizes)[text] + cut - early)[order], early[order]
        active = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")
        state, score = np.zeros(len(text), np.int64), np.zeros(len(text))
        for n, left in enumerate(active):
            state, gained = self.step(state[:left], start[:left] + n)
            score[:left] += np.where(n >= early[:left], gained, 0)
        return np.bincount(text[order], score, len(sizes))


def read_block(hashes: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, learned: np.ndarray, total: int, types: int,
               ) -> Generator[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]:
    """Asks for the counts of a block's n-grams; returns the known tokens, base score and score of each text.

    A question has hashes and the block's own training counts. Its answer has the counts of
    the whole corpus, and whether other blocks ask for the same n-gram.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    counted = learned[text].astype(float)
    words = len(hashes)

    second = np.flatnonzero(place >= 1)
    pairs, found = np.unique(longer(hashes[tokens[second - 1]], hashes[tokens[second]]), return_inverse=True)
    pair = np.zeros(len(tokens), np.int32)
    pair[second] = found
    own = np.concatenate([np.bincount(tokens, counted, words), np.bincount(found, counted[second], len(pairs))]).astype(np.int64)
    n, shared = yield np.concatenate([hashes, pairs]), own
    n_word, n_pair, shared = n[:words], n[words:], shared[words:]

    # A triple occurs only where both of its pairs do.
    third = np.flatnonzero(place >= 2)
    third = third[(n_pair[pair[third - 1]] > 0) & (n_pair[pair[third]] > 0)]
    triples, triple = np.unique(longer(pairs[pair[third - 1]], hashes[tokens[third]]), return_inverse=True)
    at = np.zeros(len(triples), np.int64)
    at[triple] = third
    context, end = pair[at - 1], pair[at]
    n_triple = np.bincount(triple, counted[third], len(triples)).astype(np.int64)
    asked = shared[context] & shared[end]
    n_triple[asked], _ = yield triples[asked], n_triple[asked]

    at = np.zeros(len(pairs), np.int64)
    at[found] = second
    first, last = tokens[at - 1], tokens[at]
    # Arcs after no word, one word and two words, then one that is in no state.
    arcs = np.full((3, len(tokens)), words + len(pairs) + len(triples), np.int32)
    arcs[0], arcs[1, second], arcs[2, third] = tokens, words + found, words + len(pairs) + triple
    targets = np.concatenate([np.where(n_word > 0, np.arange(words) + 1, 0), np.arange(len(pairs)) + words + 1, end + words + 1, [0]])
    fail_targets = np.concatenate([np.zeros(words + 1, np.int64), last + 1])

    def automaton(left_out: int) -> Automaton:
        word, pair, triple = (np.maximum(n - left_out, 0) for n in (n_word, n_pair, n_triple))
        p_word = (word + 0.5) / (max(total - left_out, 0) + 0.5 * (types + 1))
        p_pair = (pair + PRIOR * p_word[last]) / (word[first] + PRIOR)
        p_triple = (triple + PRIOR * p_pair[end]) / (pair[context] + PRIOR)
        weights = np.concatenate([p_word, np.where(pair > 0, p_pair, np.nan), np.where(triple > 0, p_triple, np.nan), [np.nan]])
        return Automaton(arcs, np.log10(weights), targets, np.log10(PRIOR / (np.concatenate([[0], word, pair]) + PRIOR)),
                         fail_targets, words)

    base = np.log10((n_word + 0.5) / (total + 0.5 * (types + 1)))
    return (np.bincount(text, n_word[tokens] > 0, len(sizes)), np.bincount(text, base[tokens], len(sizes)),
            automaton(0).read(sizes, ~learned) + automaton(1).read(sizes, learned))


def answer(questions: pa.Table) -> pa.Table:
    """For each hash, the sum of its counts over the blocks that ask for it, and whether those are several.

    Each block is told in its own order.
    """
    hashes = [unpacked(x.as_py(), np.uint64) for x in questions["hashes"]]
    _, same, blocks = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    own = np.concatenate([unpacked(x.as_py(), np.int64) for x in questions["counts"]])
    ends = np.cumsum([*map(len, hashes)])[:-1]
    told = np.bincount(same, own)[same].astype(np.int64), (blocks > 1)[same]
    return pa.table([questions["block"], questions["share"], *(pa.array(map(packed, np.split(x, ends)), pa.binary()) for x in told)],
                    ["block", "share", "counts", "shared"])


def replay(block: dict, answers: list[list[dict]], total: int, types: int) -> tuple[np.ndarray, ...]:
    """Reads the block with the answers so far; gives its next question, sorted by hash, or the result."""
    reading = read_block(*(unpacked(block[c], kind) for c, kind in (
        ("hashes", np.uint64), ("tokens", np.uint32), ("sizes", np.int64), ("learned", bool))), total, types)
    hashes, own = next(reading)
    for parts in answers:
        order, parts, told = np.argsort(hashes, kind="stable"), sorted(parts, key=lambda x: x["share"]), []
        for name, kind in (("counts", np.int64), ("shared", bool)):
            told.append(np.empty(len(hashes), kind))
            told[-1][order] = np.concatenate([np.empty(0, kind), *(unpacked(x[name], kind) for x in parts)])
        try:
            hashes, own = reading.send(tuple(told))
        except StopIteration as end:
            return end.value
    order = np.argsort(hashes, kind="stable")
    return hashes[order], own[order]


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Has Spark delete each step's shuffle files when the step ends, which else stay until plans are collected as garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every document.

    Tokens are words, with A to Z lowered, and one end for each text. ``training`` says which
    rows are learned from. ``base_score`` is the log10 probability under smoothed word counts
    alone, ``score`` that of the automaton, in training texts with each token left out in turn. A NULL or empty text is an end alone. Repeated rows
    are scored each. Without training rows all counts are zero. An empty table gives an empty
    result. Other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary"), F.coalesce(training, F.lit(False)))
    blocks = stored(rows.mapInArrow(text_blocks, f"block long, ids array<{kind}>, n_tokens long, n_learned long, hashes binary, tokens binary, "
                                    "sizes binary, learned binary"), "text-blocks")
    total, tokens = blocks.agg(F.coalesce(F.sum("n_learned"), F.lit(0)), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    types = blocks.select("hashes", "tokens", "sizes", "learned").mapInArrow(learned_words, "word long").distinct().count()
    shares = 1 + tokens // SHARE_TOKENS

    def questions(block: dict, answers: list[list[dict]]) -> pa.Table:
        hashes, own = replay(block, answers, total, types)
        share = (hashes >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)
        asked, starts = np.unique(share, return_index=True)
        cut = [[*map(packed, np.split(x, starts[1:]))] if len(asked) else [] for x in (hashes, own)]
        return pa.table([pa.array(repeat(block["block"], len(asked)), pa.int64()), pa.array(asked.astype(np.int64)),
                         *(pa.array(x, pa.binary()) for x in cut)], ["block", "share", "hashes", "counts"])

    def result(block: dict, answers: list[list[dict]]) -> pa.Table:
        known, base, score = replay(block, answers, total, types)
        n = len(known)
        return pa.table([block["ids"], pa.array(unpacked(block["sizes"], np.int64)), pa.array(known.astype(np.int64)),
                         pa.array(np.full(n, total, np.int64)), pa.array(base), pa.array(score)],
                        ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def with_answers(step: Callable, answers: list[DataFrame], schema: str) -> DataFrame:
        turns = len(answers)

        def run(block: pa.Table, told: pa.Table) -> pa.Table:
            parts = told.to_pylist()
            row = {c: block[c][0].as_py() for c in block.column_names if c != "ids"} | {"ids": block["ids"].chunk(0).flatten()}
            return step(row, [[x for x in parts if x["turn"] == k] for k in range(turns)])

        told = answers[0].withColumn("turn", F.lit(0))
        for k, more in enumerate(answers[1:], 1):
            told = told.unionByName(more.withColumn("turn", F.lit(k)))
        return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(run, schema)

    def first_questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield from questions(block, []).to_batches()

    answers, asked = [], "block long, share long, hashes binary, counts binary"
    with shuffles_released(docs.sparkSession):
        for turn in range(2):
            now = with_answers(questions, answers, asked) if turn else blocks.drop("ids").mapInArrow(first_questions, asked)
            told = now.groupBy("share").applyInArrow(answer, "block long, share long, counts binary, shared binary")
            answers.append(stored(told, "n-gram-counts"))
    return with_answers(result, answers, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def learned_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of the words in each block's training texts."""
    for batch in batches:
        for hashes, tokens, sizes, learned in zip(*batch.columns, strict=True):
            known = np.repeat(unpacked(learned.as_py(), bool), unpacked(sizes.as_py(), np.int64))
            seen = np.bincount(unpacked(tokens.as_py(), np.uint32)[known], minlength=1) > 0
            yield pa.RecordBatch.from_arrays([pa.array(unpacked(hashes.as_py(), np.uint64)[:len(seen)][seen].view(np.int64))], ["word"])
