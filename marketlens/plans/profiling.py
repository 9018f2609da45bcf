"""Profiles of the nine raw tables: shapes, NULLs, numeric summaries, key checks.

Each table is profiled by its own one-pass aggregate and the per-table results
are unioned, so the whole profile is one Spark job reading every table once
(twice for the exact column profile).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import profile as prof
from marketlens.operators.checks import repeated_key_counts
from marketlens.sources.schemas import RAW_KEYS, RAW_TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_info(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Row count, column count, and each column's position, name and type, per raw table.

    The column list is the declared schema; only the row count reads data.
    """
    frames = []
    for t in RAW_TABLES:
        df = raw[t]
        cols = [F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                         F.lit(f.dataType.simpleString()).alias("data_type"))
                for i, f in enumerate(df.schema.fields)]
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count", F.lit(len(cols)).alias("column_count"),
            F.inline(F.array(*cols)),
        ))
    return _union(frames).select("table_name", "row_count", "column_count", "ordinal", "column_name", "data_type")


def describe_raw_tables(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Summary statistics of every numeric column of the raw tables."""
    return prof.describe_tables({t: raw[t] for t in RAW_TABLES})


def null_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs and rows of every column of every raw table."""
    return _union([prof.null_summary(raw[t], t) for t in RAW_TABLES])


def null_fractions(raw: Mapping[str, DataFrame], threshold: float = 0.5) -> DataFrame:
    """Share of NULLs per column, flagging columns more than ``threshold`` empty."""
    frac = F.try_divide(F.col("nulls").cast("double"), F.col("row_count").cast("double"))
    return null_counts(raw).select(
        "table_name", "column_name", frac.alias("null_fraction"),
        (frac > threshold).alias("mostly_empty"),
    )


def key_uniqueness(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Whether each declared key of the raw tables never repeats (NULLs compare equal).

    One aggregate checks all ten keys; an empty table is unique.
    """
    spark = raw[RAW_TABLES[0]].sparkSession
    declared = F.broadcast(spark.createDataFrame(
        [(i, t, ", ".join(cols)) for i, (t, cols) in enumerate(RAW_KEYS)],
        "key_id int, table_name string, key_columns string"))
    counts = repeated_key_counts({t: raw[t] for t, _ in RAW_KEYS}, RAW_KEYS)
    repeated = F.coalesce(F.col("repeated_keys"), F.lit(0)).cast("bigint")
    return declared.join(counts, "key_id", "left").select(
        "table_name", "key_columns", repeated.alias("repeated_keys"), (repeated == 0).alias("is_unique"))


def profile_columns(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Minimal exact column profile of every raw table."""
    return prof.profile_tables({t: raw[t] for t in RAW_TABLES})


def approx_column_profile(raw: Mapping[str, DataFrame], rsd: float = 0.01, accuracy: int = 10_000) -> DataFrame:
    """Cheap approximate profile: distinct estimate and approximate median per column."""
    return prof.approx_profile_tables({t: raw[t] for t in RAW_TABLES}, rsd, accuracy)
