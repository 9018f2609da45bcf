"""Turns raw documents into training data: filter, deduplicate, mix and encode.

Each stage takes what the stage before kept, and all but the last return the columns of
the documents. ``run`` stores the result of every stage, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.exact_dedup import drop_exact_copies
from marketlens.llm.quality_rules import fails, quality_ledger
from marketlens.llm.queries import MIXTURE, MIXTURE_REST, documents
from marketlens.llm.sentencepiece_codec import round_trip
from marketlens.llm.simhash_dedup import drop_near_copies
from marketlens.llm.source_mixing import mix_sources
from marketlens.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every rule of the current policy."""
    ledger = quality_ledger(docs.select("text", F.struct("*").alias("document")))
    return ledger.filter(~fails("v1")).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs, shingle=3, bits=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned to the training mixture, in a random order."""
    return mix_sources(docs, MIXTURE, MIXTURE_REST)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    return round_trip(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_copies),
    ("near-duplicate dedup", drop_similar),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
