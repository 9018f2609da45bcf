"""Data-quality primitives: each returns the offending rows or their count.

A check passes when it returns nothing. All of them are aggregates or anti
joins, so they run where the data lives and return only violations or counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_values(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once, with their counts.

    Repeated NULLs pass. The count is pre-aggregated on the map side, so a value
    repeated across a large share of rows is reduced before the shuffle.
    """
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.col(col).cast("string").alias("key_value"), "occurrences")
    )


def repeated_key_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: how many distinct key values occur more than once (NULLs equal)."""
    return (
        df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("repeated_keys"))
    )


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name``, ``null_rows``; a single pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols]
    return counts.select(F.inline(F.array(*pairs)))


def orphans(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row; repeated child rows each count.

    The parent side is reduced to its distinct keys before the anti join, so a
    parent with repeated keys sends one row per key through the shuffle.
    """
    keys = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    return child.filter(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti"
    )


def duplicate_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every row whose key (``cols``) occurs more than once, first occurrence included.

    NULL key parts compare equal. Repeated keys come from a pre-aggregated count;
    rows are matched back with a NULL-safe semi join, which adaptive execution
    turns into a broadcast when the repeated-key set is measured small and
    splits when one key is hot.
    """
    names = [f"_k{i}" for i in range(len(cols))]
    repeated = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(
        *[F.col(c).alias(n) for c, n in zip(cols, names)])
    cond = None
    for c, n in zip(cols, names):
        term = df[c].eqNullSafe(repeated[n])
        cond = term if cond is None else cond & term
    return df.join(repeated, cond, "left_semi")


def repeated_key_counts(frames: dict[str, DataFrame], keys: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Per declared key: how many key values occur more than once (NULLs equal).

    All keys are checked by one aggregate: each table emits one (key id, key
    value as an array of texts) row per declared key, so a table with two keys
    is scanned once, and key counts pre-combine on the map side.
    """
    by_table: dict[str, list[tuple[int, Sequence[str]]]] = {}
    for i, (t, cols) in enumerate(keys):
        by_table.setdefault(t, []).append((i, cols))
    emitted = None
    for t, ks in by_table.items():
        structs = [F.struct(F.lit(i).alias("key_id"),
                            F.array(*[F.col(c).cast("string") for c in cols]).alias("key_value"))
                   for i, cols in ks]
        rows = frames[t].select(F.inline(F.array(*structs)))
        emitted = rows if emitted is None else emitted.unionByName(rows)
    counts = emitted.groupBy("key_id", "key_value").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("key_id").agg(F.count_if(F.col("_n") > 1).alias("repeated_keys"))
