"""Exact deduplication through a minimal perfect hash over the texts known to repeat.

A text is known by its SHA-256 digest. Digests that occur more than once are the history:
they are split into shards, and each shard gets a minimal perfect hash, which sends its n
digests to n slots without gaps. A slot holds the full digest, the document that stays and
the number of copies. A hash of this kind also sends unknown digests to some slot, so every
lookup compares all bytes of the digest; texts that fail the comparison are not in the
history and are grouped among themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marketlens.llm.storage import one_row_per_key, row_key, stored
from marketlens.llm.text import lower_ascii
from marketlens.session import shuffle_partitions

#: Slots of each level for each digest that is still without a place.
LOAD = 2
SHARD_ROWS = 50_000


def _level_places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below ``size`` for each digest, different for each level. Digests are rows of four 64-bit numbers."""
    mixed = (digests[:, level % 4] ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Sends each of n distinct digests to its own number below n.

    On each level, digests that get a place alone keep it and the others go on to the next
    level. A digest's number is how many places were kept before its own.
    """

    def __init__(self, digests: np.ndarray):
        self.starts, kept, left = [0], [], digests
        while len(left):
            size = LOAD * len(left)
            places = _level_places(left, len(kept), size)
            alone = np.bincount(places, minlength=size) == 1
            kept.append(alone)
            self.starts.append(self.starts[-1] + size)
            left = left[~alone[places]]
        self.kept = np.concatenate(kept) if kept else np.zeros(0, bool)
        self.before = np.cumsum(self.kept) - self.kept

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Each digest's number. Digests that the hash was not built from get any number, or -1."""
        out, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, (start, end) in enumerate(zip(self.starts, self.starts[1:], strict=False)):
            places = start + _level_places(digests[left], level, end - start)
            hit = self.kept[places]
            out[left[hit]] = self.before[places[hit]]
            left = left[~hit]
        return out


def _as_numbers(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def look_up(_: tuple, rows: pd.DataFrame, history: pd.DataFrame) -> pd.DataFrame:
    """The slot's keep_id and copies for each row whose digest the history holds; NULL for the others.

    Ids are text here: pandas has no whole numbers beside missing ones, and would round large ids.
    """
    found = pd.DataFrame({"doc_id": rows["doc_id"], "digest": rows["digest"],
                          "keep_id": np.full(len(rows), None),
                          "group_size": pd.array([pd.NA] * len(rows), "Int64"),
                          "again": rows.duplicated(["doc_id", "digest"])})
    if len(history) and len(rows):
        known, asked = _as_numbers(history["digest"]), _as_numbers(rows["digest"])
        perfect = PerfectHash(known)
        at = perfect.slots(known)
        slots, winner, copies = np.empty_like(known), np.empty(len(known), object), np.empty(len(known), np.int64)
        slots[at], winner[at], copies[at] = known, history["keep_id"], history["group_size"]
        place = perfect.slots(asked)
        same = (place >= 0) & (slots[place] == asked).all(axis=1)
        found.loc[same, "keep_id"] = winner[place[same]]
        found.loc[same, "group_size"] = pd.array(copies[place[same]], "Int64")
    return found


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A to Z in lower case; NULL counts as empty."""
    return F.unhex(F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256))


def group_by_digest(rows: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size): the largest doc_id and the number of rows of each text."""
    return rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def exact_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, digest, keep_id, group_size, kept) for every row of ``docs``.

    Texts are equal when they are identical after lowering A to Z; NULL equals the empty
    text. The row with the largest ``doc_id`` stays. Of rows that repeat both id and text one
    stays. A NULL id loses to any other. An empty table gives an empty result, and other
    columns are not read.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(F.col("doc_id").cast(LongType()), text_digest(F.col(text)).alias("digest")), "digests")
    history = stored(group_by_digest(rows).filter("group_size > 1"), "repeated-digests")
    tasks, total = shuffle_partitions(spark), rows.count()
    shards = max(4 * tasks, total // SHARD_ROWS + 1)
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")
    # A text with very many copies would crowd its shard. Such a shard is dealt out in parts, each
    # with a copy of the shard's history. Their number is below the number of shards.
    parts = (history.groupBy(shard).agg(F.sum("group_size").alias("n"))
             .select("shard", F.ceil(F.col("n") * shards / F.lit(max(2 * total, 1))).cast("int").alias("parts"))
             .filter("parts > 1"))
    parts = {r["shard"]: r["parts"] for r in parts.collect()}
    n_parts = F.lit(1)
    if parts:
        n_parts = F.coalesce(F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])[F.col("shard")], F.lit(1))
    asked = rows.select(F.col("doc_id").cast("string"), "digest", shard).withColumn("part", F.pmod(F.xxhash64("doc_id"), n_parts).cast("int"))
    known = history.select("digest", F.col("keep_id").cast("string"), "group_size", shard).withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
    found = asked.groupBy("shard", "part").cogroup(known.groupBy("shard", "part")).applyInPandas(
        look_up, "doc_id string, digest binary, keep_id string, group_size long, again boolean")
    found = stored(found.withColumns({c: F.col(c).cast("long") for c in ("doc_id", "keep_id")}), "lookups")
    repeats, others = found.filter("group_size IS NOT NULL"), found.filter("group_size IS NULL")
    others = others.drop("keep_id", "group_size").join(group_by_digest(others), "digest")
    return repeats.unionByName(others).select(
        "doc_id", "digest", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & ~F.col("again")).alias("kept"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The document that stays of each group of equal texts, with all columns of ``docs``."""
    kept = exact_duplicates(docs).filter("kept")
    return one_row_per_key(docs, row_key(F.hex(text_digest(F.col("text")))), kept.select(row_key(F.hex("digest")).alias("_key")))
