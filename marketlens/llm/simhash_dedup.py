"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are 64 bits, seen as eight bytes at fixed positions. Three differing bits
touch three bytes at most, so two linked fingerprints share at least five bytes at their
positions. The index keys each fingerprint by sets of four positions, chosen so that any
three positions are missed by some set: 14 sets do. Fingerprints that share a key are
compared by counting shared bytes first and differing bits last.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import component_roots
from marketlens.llm.storage import one_row_per_key, row_key, stored
from marketlens.llm.text import let, lower_ascii, words

MAX_BITS = 3
#: Four of eight positions whose numbers cancel out by XOR. Any three positions lie in exactly
#: one such set, and the other four positions form a set as well.
POSITION_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]

#: The bits of every byte value, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One 64-bit fingerprint for each consecutive group of ``hashes``: the bits set in over half of the group.

    Counts byte values per group and position, then adds up the bits of each value: eight
    passes over the hashes instead of sixty-four.
    """
    groups = np.repeat(np.arange(len(lengths)), lengths) * 256
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.empty((len(lengths), 64), np.int64)
    for place in range(8):
        seen = np.bincount(groups + by_byte[:, place], minlength=256 * len(lengths)).reshape(-1, 256)
        counts[:, 8 * place:8 * place + 8] = seen @ BYTE_BITS
    return np.packbits(2 * counts > lengths[:, None], axis=1, bitorder="little").view(np.int64).ravel()


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            lists = part.column("hashes")
            lengths = np.diff(lists.offsets.to_numpy()).astype(np.int64)
            prints = majority_bits(lists.flatten().to_numpy(), lengths)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(prints)], ["doc_id", "text_hash", "fingerprint"])


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, fingerprint): the SimHash of every document over its word shingles.

    Letters A to Z are lowered; shingles are ``shingle`` words joined by spaces, repeats
    included, hashed by XXH64 with seed 42. A shorter text is one shingle, and a text
    without words has fingerprint zero.
    """
    def hashed(w):
        starts = F.slice(w, 1, F.greatest(F.size(w) - (shingle - 1), F.least(F.size(w), F.lit(1))))
        return F.transform(starts, lambda first, i: F.xxhash64(
            F.concat_ws(" ", first, *[F.get(w, i + k) for k in range(1, shingle)])))

    rows = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       let(words(lower_ascii(F.col(text))), hashed).alias("hashes"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(_fingerprint_batches, f"doc_id {kind}, text_hash long, fingerprint long")


def links_within(prints: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of ``prints`` that are linked, directly or through others: fewer than there are prints.

    Each fingerprint found near another leaves the search, so a dense group gives a tree
    and not all of its pairs.
    """
    found, rest = [], prints
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            one = waiting.pop()
            differing = rest ^ one
            shared_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared_bytes >= 8 - bits
            near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= bits
            if near.any():
                found.append((np.full(near.sum(), one), rest[near]))
                waiting.extend(rest[near])
                rest = rest[~near]
    return found


def fingerprint_links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links between distinct fingerprints that differ in at most ``bits`` bits, enough to connect all groups.

    A key's fingerprints meet in one task. They are distinct and equal in half their bits, so
    even a text with millions of near copies puts few into one key.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"the index finds fingerprints that differ in at most {MAX_BITS} bits")

    def mask(positions: tuple[int, ...]) -> int:
        return int(np.array([255 if p in positions else 0 for p in range(8)], np.uint8).view(np.int64)[0])

    keys = F.array(*[F.struct(F.lit(n).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(mask(s))).alias("shared"))
                     for n, s in enumerate(POSITION_SETS)])
    postings = (prints.select("fingerprint", F.inline(keys)).groupBy("positions", "shared")
                .agg(F.collect_list("fingerprint").alias("prints")).filter(F.size("prints") > 1).select("prints"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for group in batch.column("prints") for link in
                     links_within(group.values.to_numpy(), bits)]
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(side)) for side in zip(*links, strict=True)], ["a", "b"])

    return postings.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = MAX_BITS, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id, kept) for every document.

    Documents are linked when their fingerprints differ in at most ``bits`` bits, and
    ``component_id`` is the smallest doc_id that links lead to, the document's own included.
    ``kept`` marks the document with that id; where several rows have it, those with the
    smallest hash of their text. Texts without words share fingerprint zero and are linked like
    others; repeated rows give repeated results; NULL ids count as larger than any other; an
    empty table gives an empty result. Other columns of ``docs`` are not read.
    """
    rows = stored(fingerprints(docs, shingle, key, text), "fingerprints")
    identity = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    distinct = rows.groupBy("fingerprint").agg(F.min(identity).alias("least"))
    roots = component_roots(fingerprint_links(distinct, bits))
    members = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
               .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    winners = members.groupBy("root").agg(F.min("least").alias("winner"))
    component = members.join(winners, "root").select("fingerprint", "winner")
    return rows.join(component, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("winner.doc_id").alias("component_id"),
        (F.col("winner") == identity).alias("kept"))


def drop_near_copies(docs: DataFrame, shingle: int = 3, bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near copies, with all columns of ``docs``."""
    kept = near_duplicates(docs, shingle, bits).filter("kept")
    return one_row_per_key(docs, row_key(F.xxhash64("text")), kept.select(row_key(F.col("text_hash")).alias("_key")))
