"""Removes passages that occur more than once, found by sorting suffixes by induction.

Every window of ``LENGTH`` bytes has an anchor: the place in it where the hash of a few bytes
is least. Equal windows have their anchor at the same place, so suffixes need to be compared
only with those that start equally far before the same anchor. The bytes around an anchor
are a piece, and pieces with the same anchor meet in a shard.

A shard is sorted by induction, from the last byte that its windows reach back to the first.
The order of the suffixes that start at one place follows from the order at the next: tuples
of a byte and the rank of what follows it are taken in order, and each carries the length of
the prefix that it shares with the one before. A window is repeated if its suffix shares
``LENGTH`` bytes with a neighbour.

Spark's shuffle is the queue on disk that brings the pieces of a shard together; shards are
dealt out small enough to be sorted in memory, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.session import shuffle_partitions

#: Bytes that are hashed to choose an anchor.
GRAM = 32
#: Places in a text that are numbered at once; longer texts are read in parts.
PART = 1 << 23
#: Pieces in a shard, on average.
SHARD_PIECES = 4_000
#: An anchor with more different pieces is spread over all shards, by the windows themselves.
CROWDED = 2_000

SPANS = "array<struct<start:int,end:int>>"
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def gram_hashes(text: bytes) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    n, hashes = len(text) - GRAM + 1, np.uint64(0)
    for k, factor in enumerate((0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)):
        hashes = (hashes ^ words[8 * k:8 * k + n]) * np.uint64(factor)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def anchors(text: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(hash, anchor, first window, last window) for each run of windows with the same anchor."""
    for start in range(0, len(text) - length + 1, PART):
        part = text[start:start + PART + length - 1]
        hashes, width = gram_hashes(part), length - GRAM + 1
        # Hash and place in one number: of equal hashes in a window, the first is its anchor.
        ranked = hashes & ~np.uint64(2 * PART - 1) | np.arange(len(hashes), dtype=np.uint64)
        padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max)
        padded[:len(ranked)] = ranked
        blocks = padded.reshape(-1, width)
        until, since = np.minimum.accumulate(blocks, 1).ravel(), np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        windows = len(part) - length + 1
        at = (np.minimum(since[:windows], until[width - 1:width - 1 + windows]) & np.uint64(2 * PART - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        for h, a, i, j in zip(hashes[at[first]].view(np.int64).tolist(), at[first].tolist(), first.tolist(),
                              [*(first[1:] - 1).tolist(), windows - 1], strict=True):
            yield h, start + a, start + i, start + j


def shared_windows(groups: np.ndarray, before: np.ndarray, pieces: list[bytes], length: int) -> np.ndarray:
    """Which windows of each piece another piece of its group has too, as a row of flags by where they start.

    ``groups`` are ascending numbers, and ``before`` counts the bytes that a piece has before its anchor.
    """
    reach, sizes = int(before.max()), np.array([*map(len, pieces)])
    shift = reach - before
    table = np.zeros((len(pieces), int((shift + sizes).max())), np.int16)  # bytes from 1 on; 0 where a piece has none
    for row, piece, at in zip(table, pieces, shift.tolist(), strict=True):
        row[at:at + len(piece)] = np.frombuffer(piece, np.uint8)
        row[at:at + len(piece)] += 1
    columns = np.ascontiguousarray(table.T)
    found = np.zeros((reach + 1, len(pieces)), bool)
    order, common = np.arange(len(pieces)), np.zeros(len(pieces), np.int32)
    for place in range(len(columns) - 1, -1, -1):
        tuples = groups[order] * 512 + columns[place][order]
        ranks = np.argsort(tuples, kind="stable")
        tuples, order = tuples[ranks], order[ranks]
        same = np.flatnonzero((tuples[1:] == tuples[:-1]) & (tuples[1:] % 512 > 0)) + 1
        shared = np.zeros_like(common)
        if len(same):
            # Two that become neighbours share what all between them shared, and one byte more.
            bounds = np.stack([ranks[same - 1] + 1, ranks[same] + 1], 1).ravel()
            shared[same] = np.minimum.reduceat(np.append(common, 0), bounds)[::2] + 1
        common = shared
        if place <= reach:
            long = np.flatnonzero(common >= length)
            found[place, order[long]] = found[place, order[long - 1]] = True
    return np.stack([np.pad(found[at:, n], (0, at)) for n, at in enumerate(shift.tolist())])


def covered(windows: np.ndarray, length: int) -> list[dict]:
    """The runs of bytes that the flagged windows of a piece cover."""
    edges = np.flatnonzero(np.diff(windows.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    return merged([(i, j - 1 + length) for i, j in edges.tolist()])


def merged(spans: list[tuple[int, int]]) -> list[dict]:
    """Spans in order, those that overlap or touch made one."""
    found = []
    for start, end in sorted(spans):
        if found and start <= found[-1]["end"]:
            found[-1]["end"] = max(found[-1]["end"], end)
        else:
            found.append({"start": start, "end": end})
    return found


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every row of ``docs``: what is removed of its text, and the bytes that stay.

    A byte is removed if a string of ``length`` bytes that covers it starts anywhere else too,
    in the same text or another; such strings may overlap. Texts are taken as UTF-8. A NULL
    text is empty, and texts shorter than ``length`` stay whole. Of repeated rows nothing
    that is long enough stays. An empty table gives an empty result. Other columns are not read.
    """
    if length < 2 * GRAM:
        raise ValueError(f"passages must be {2 * GRAM} bytes or longer")
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))

    def find_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(*batch.columns, strict=True):
                text = text.as_py()
                if rows := [(h, xxhash.xxh3_128_digest(text[i:j + length]), i, a - i, j + length - i) for h, a, i, j in anchors(text, length)]:
                    anchor, piece, start, before, size = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor), pa.array(piece), pa.array([digest.as_py()] * len(rows)), pa.array(start, pa.int32()),
                         pa.array(before, pa.int32()), pa.array(size, pa.int32())], ["anchor", "piece", "digest", "start", "before", "size"])

    found = texts.select("digest", "text").filter(F.length("text") >= length).mapInArrow(
        find_pieces, "anchor long, piece binary, digest binary, start int, before int, size int")
    # Copies of a text are counted, not kept.
    places = stored(found.groupBy("anchor", "piece", "digest", "start", "before", "size").agg(F.count(F.lit(1)).alias("n")), "places")
    pieces = places.groupBy("anchor", "piece", "before", "size").agg(
        F.sum("n").alias("n"), F.min(F.struct("digest", "start")).alias("first"))
    kinds = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("total")).filter("total > 1")
    pieces = stored(pieces.join(kinds, "anchor"), "pieces")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("end"))).cast(SPANS)
    repeated = pieces.filter("n > 1").select("anchor", "piece", "before", whole.alias("spans"))

    # Pieces that share their anchor with different ones are compared. One text that has a piece gives its bytes.
    wanted = pieces.filter("kinds > 1").select(
        "first.digest", F.struct("anchor", "piece", "before", "size", "kinds", F.col("first.start").alias("start")).alias("of"))
    wanted = wanted.groupBy("digest").agg(F.collect_list("of").alias("wanted"))
    cut = texts.select("digest", "text").join(wanted, "digest").select("text", F.explode("wanted").alias("of")).select(
        "of.*", F.substring("text", F.col("of.start") + 1, F.col("of.size")).alias("bytes"))
    cut = stored(cut.groupBy("anchor", "piece", "before").agg(*[F.first(c).alias(c) for c in ("kinds", "bytes")]), "piece-bytes")
    shards = max(shuffle_partitions(spark), cut.count() // SHARD_PIECES)

    def sort_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("anchor")
        names = shard["anchor"].to_numpy()
        flags = shared_windows(np.cumsum(np.diff(names, prepend=names[0]) != 0), shard["before"].to_numpy(), shard["bytes"].to_pylist(), length)
        return shard.select(["anchor", "piece", "before"]).append_column("spans", pa.array([covered(f, length) for f in flags], SPANS_TYPE))

    result = f"anchor long, piece binary, before int, spans {SPANS}"
    shared = cut.filter(F.col("kinds") <= CROWDED).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(
        sort_shard, result)

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, piece, before, text in zip(*(batch[c].to_pylist() for c in ("anchor", "piece", "before", "bytes")), strict=True):
                n = len(text) - length + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * n), pa.array([piece] * n), pa.array([before] * n, pa.int32()), pa.array(range(n), pa.int32()),
                     pa.array([xxhash.xxh3_128_digest(text[i:i + length]) for i in range(n)])], ["anchor", "piece", "before", "at", "window"])

    windows = cut.filter(F.col("kinds") > CROWDED).mapInArrow(
        find_windows, "anchor long, piece binary, before int, at int, window binary")
    again = windows.groupBy("anchor", "window").count().filter("count > 1")
    one = F.struct(F.col("at").alias("start"), (F.col("at") + length).alias("end"))
    crowded = windows.join(again, ["anchor", "window"]).groupBy("anchor", "piece", "before").agg(F.collect_list(one).cast(SPANS).alias("spans"))

    repeated = stored(repeated.unionByName(shared.filter("size(spans) > 0")).unionByName(crowded), "repeated-pieces")
    moved = F.transform("spans", lambda s: F.struct((s["start"] + F.col("at")).alias("start"), (s["end"] + F.col("at")).alias("end")))
    spans = places.select("anchor", "piece", "before", "digest", F.col("start").alias("at")).join(repeated, ["anchor", "piece", "before"])
    spans = spans.groupBy("digest").agg(F.flatten(F.collect_list(moved)).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch["text"].to_pylist(), [merged([(s["start"], s["end"]) for s in x or ()]) for x in batch["spans"].to_pylist()]
            kept = [b"".join(text[i:j] for i, j in zip([0, *(s["end"] for s in x)], [*(s["start"] for s in x), len(text)], strict=True))
                    for text, x in zip(texts, removed, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([*map(len, texts)], pa.int64()), pa.array(removed, SPANS_TYPE),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return texts.join(spans, "digest", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, spans {SPANS}, kept binary")
