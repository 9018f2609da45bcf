"""Token ids on disk, packed into the fewest bits that hold the vocabulary.

A token store is a folder of Parquet files whose rows are blocks: whole documents in
ascending order of id, their ids packed end to end at a fixed width. Any id can be found
from its number alone, and a block unpacks in a few numpy calls. Blocks carry the offsets
of their documents, and files are numbered in the order of their documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.memo import Memo
from marketlens.session import shuffle_partitions

#: A block is closed after the document that brings it to this many ids.
BLOCK_IDS = 1 << 18


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` at ``width`` bits each, lowest bit first."""
    raw = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return raw[:, :width // 8].tobytes()
    bits = np.unpackbits(raw, axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, end: int) -> np.ndarray:
    """Ids number ``start`` to ``end`` of a block, reading only the bytes that hold them."""
    first = start * width // 8
    raw = np.frombuffer(packed, np.uint8, -(-end * width // 8) - first, first)
    if width % 8 == 0:
        whole = np.zeros((end - start, 4), np.uint8)
        whole[:, :width // 8] = raw.reshape(-1, width // 8)
        return whole.view("<u4").ravel()
    skip = start * width - first * 8
    bits = np.unpackbits(raw, count=skip + (end - start) * width, bitorder="little")[skip:].reshape(-1, width)
    padded = np.zeros((end - start, 32), np.uint8)
    padded[:, :width] = bits
    return np.packbits(padded, axis=1, bitorder="little").view("<u4").ravel()


#: A word of plain letters and the ASCII marks after it, which the tokenizer always encodes apart.
ASCII_WORD = re.compile(rb"([A-Za-z]+)([!-~]*)").fullmatch
LATIN_WORD = re.compile("([a-zß-öø-ÿ]+)([!-~]*)").fullmatch


def byte_characters() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: b if b in printable else next(others) for b in range(256)}


class WordTokenizer:
    """Encodes texts word by word, remembering words it has met.

    For tokenizers that lower their input, never look over white space and encode letters
    apart from other characters, by byte-level pieces.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model, self.characters = self.tokenizer.model, byte_characters()
        self.packed = [n.to_bytes(4, "little") for n in range(self.tokenizer.get_vocab_size())]
        self.words, self.letters, self.others = Memo(self._word, 1_300_000), Memo(self._letters), Memo(self.encode_whole, 50_000)

    def encode_whole(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text by the plain library call, which any tokenizer allows."""
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, letters: bytes) -> bytes:
        """Ids of letters in lower case."""
        text = letters.decode("latin-1")
        pieces = self.model.tokenize(text if text.isascii() else text.translate(self.characters))
        return b"".join([self.packed[p.id] for p in pieces])

    def _word(self, word: bytes) -> bytes:
        if plain := ASCII_WORD(word):
            letters, rest = plain.groups()
            letters = letters.lower()
        elif plain := LATIN_WORD(word.decode().lower()):
            letters, rest = (part.encode() for part in plain.groups())
        else:
            return self.others[word]
        return self.letters[letters] + self.others[rest] if rest else self.letters[letters]

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian 32-bit numbers."""
        # bytes.split knows ASCII only: other white space stays in the words, for the tokenizer.
        return b"".join(map(self.words.__getitem__, text.split()))


#: Shows whether a tokenizer looks over white space, at upper case, or from letters to other characters.
PROBE = "Two  words, TWO Words\n\tit's ÉTÉ été: straße 12,5% x2 (a)b <end> naïve-Café don't".encode()


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str) -> Callable[[bytes], bytes]:
    """One encoder for all tasks of a worker, so that each gains from the words of those before it.

    Tokenizers that can't be split into words encode whole texts.
    """
    words = WordTokenizer(tokenizer)
    return words.encode if words.encode(PROBE) == words.encode_whole(PROBE) else words.encode_whole


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id",
                 text: str = "text") -> None:
    """Encode every whole text, add ``end_id`` to each, and store the ids at ``path`` in ascending order of ``key``.

    A NULL or empty text has the end id alone. NULL ids come first; rows with equal ids are
    ordered by a hash of their text. An empty table gives an empty store. Other columns are
    not read.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    width = max(Tokenizer.from_str(tokenizer).get_vocab_size() - 1, end_id, 1).bit_length()
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = shared_encoder(tokenizer), TaskContext.get().partitionId()
        keys, parts, size, before = [], [], 0, 0

        def block() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(parts), "<u4"), width)
            lengths = [len(p) // 4 for p in parts]
            row = {"part": part, "first": before, "width": width, "keys": keys, "lengths": lengths, "packed": packed}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("part", pa.int32()), ("first", pa.int64()), ("width", pa.int32()),
                ("keys", pa.list_(batch.schema.field(0).type)), ("lengths", pa.list_(pa.int32())), ("packed", pa.binary())])
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(k)
                parts.append(encode(t.as_py() or b"") + end)
                size += len(parts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    keys, parts, size, before = [], [], 0, before + size
        if keys:
            yield block()

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key), F.col(text).cast("binary").alias(text), F.xxhash64(text).alias("_tie"))
    ordered = rows.repartitionByRange(shuffle_partitions(docs.sparkSession), key, "_tie").sortWithinPartitions(key, "_tie")
    ordered.select(key, text).mapInArrow(
        blocks, f"part int, first long, width int, keys array<{kind}>, lengths array<int>, packed binary").write.parquet(path)


def placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a store with ``start``, the number of ids in all blocks before, and ``n_ids``.

    It adds what a block counted in its file to the ids of earlier files, one number for each file.
    """
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    stored = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("part").agg(F.sum(size).alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return stored.join(F.broadcast(offsets), "part").withColumn("start", F.col("offset") + F.col("first")).withColumn("n_ids", size)


def read_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """(start, ids) of the store's ids number ``start`` to ``end``, one row for each block that has some of them.

    Only the bytes that hold these ids are unpacked. Numbers beyond the store give no rows.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first, last = max(start - row["start"], 0), min(end - row["start"], row["n_ids"])
                yield pa.RecordBatch.from_pylist([{"start": row["start"] + first, "ids": unpack(row["packed"], row["width"], first, last).tolist()}],
                                                 pa.schema([("start", pa.int64()), ("ids", pa.list_(pa.int64()))]))

    wanted = placed_blocks(spark, path).filter((F.col("start") < end) & (F.col("start") + F.col("n_ids") > start) & F.lit(start < end))
    return wanted.select("start", "n_ids", "width", "packed").mapInArrow(cut, "start long, ids array<long>")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for every document of a store; ids are little-endian 32-bit numbers.

    ``start`` counts the ids of all documents before.
    """
    stored = placed_blocks(spark, path).select("keys", "lengths", "width", "packed", "start")
    kind = stored.schema["keys"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                row = {name: batch.column(name)[n] for name in batch.schema.names}
                lengths = row["lengths"].values.to_numpy().astype(np.int64)
                ends = np.cumsum(lengths)
                ids = unpack(row["packed"].as_py(), row["width"].as_py(), 0, int(ends[-1]))
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays([
                    row["keys"].values, pa.array(starts + row["start"].as_py()), pa.array(lengths),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return stored.mapInArrow(
        documents, f"doc_id {kind}, start long, n_tokens long, ids binary")
