"""The corpus operators applied to a folder of tables: each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.exact_dedup import exact_duplicates
from marketlens.llm.lm_scoring import score_texts
from marketlens.llm.merkle_manifest import folded_root, leaf_digest, merkle_manifest
from marketlens.llm.packed_tokens import read_tokens, write_tokens
from marketlens.llm.pairwise_quality import score_quality
from marketlens.llm.quality_rules import fails, quality_ledger
from marketlens.llm.repeated_passages import repeated_passages
from marketlens.llm.secret_scan import KINDS, scan_secrets, span_text
from marketlens.llm.sentencepiece_codec import round_trip
from marketlens.llm.simhash_dedup import near_duplicates
from marketlens.llm.source_mixing import mix_sources
from marketlens.llm.storage import shared_folder
from marketlens.llm.token_alignment import align_tokens
from marketlens.llm.toxicity_grammar import score_toxicity


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality measurements, whether it fails the base policy, and whether policy v1 keeps it."""
    ledger = quality_ledger(documents(spark, folder).select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails("base").alias("base_failed"), (~fails("v1")).alias("kept"), "n_stutters", "failed_rules")


#: Shares of the training mixture: the largest crawl source is held to a fifth, two curated ones are raised.
MIXTURE = {"src0": 0.20, "src1": 0.10, "src2": 0.10}
MIXTURE_REST = 0.60


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated or thinned to the training mixture, in a random order."""
    return mix_sources(documents(spark, folder), MIXTURE, MIXTURE_REST)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each known kind it has, and where all secrets lie."""
    found = scan_secrets(documents(spark, folder).select("doc_id", "text"))
    names = [kind for kind, _, _ in KINDS]

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*names))
    return found.select("doc_id", *map(count, names), F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("secrets")).alias("spans"))


def exact_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the document that stays of its equal texts, how many there are, and whether it is the one."""
    found = exact_duplicates(documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint, and the smallest doc_id among its near copies."""
    found = near_duplicates(documents(spark, folder), shingle=3, bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as packed token ids, reads it back, and says where each document lies and what it holds."""
    path = shared_folder(spark, "tokens")
    write_tokens(documents(spark, folder), path, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=1)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def piece_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many pieces its text has, and digests of their ids and of the text they decode to."""
    pieces = round_trip(documents(spark, folder), f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out(parts: int, part: int) -> Column:
    """True for the share of documents that no model may learn from. Rows without an id are learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely it is toxic, learned from three quarters of the labels."""
    scored = score_toxicity(documents(spark, folder), labels(spark, folder), ~held_out(4, 2))
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its rank in quality as a number from 0 to 1, learned from two thirds of the labels."""
    scored = score_quality(documents(spark, folder), labels(spark, folder), ~held_out(3, 1))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log probability under word counts and under the n-gram model of four fifths of the corpus."""
    scored = score_texts(documents(spark, folder), ~held_out(5, 1))
    return scored.select("doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def manifest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its leaf and proof in the dataset's Merkle tree, and whether its text still proves to be in it.

    To show that the proofs notice changes, documents with an even crc32 of their id are
    verified as if their text had lost its line breaks.
    """
    docs = documents(spark, folder)
    joined = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    found = merkle_manifest(docs, leaf_digest(*columns, F.col("text")),
                            {"doc_id": F.col("doc_id"), "changed_leaf": leaf_digest(*columns, joined)})
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    found = found.withColumn("folded_root", folded_root(F.col("changed_leaf"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how the tokens of a byte-level and of a piece vocabulary line up, and how usual their links are."""
    models = os.environ["TOKENIZER_DIR"]
    found = align_tokens(documents(spark, folder), f"{models}/byte_bpe_50k.json", f"{models}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it repeats passages of 400 bytes, and a digest of what stays without them."""
    found = repeated_passages(documents(spark, folder), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
