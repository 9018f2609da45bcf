"""Choosing one row or one value per group.

These are aggregates rather than windows wherever the result is one row per
key: an aggregate combines partial results on the map side, so a key that holds
a large share of all rows is reduced before the shuffle instead of landing
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sort_key_nulls_last(*cols: Column | str, descending: bool = False) -> Column:
    """A struct that orders rows by ``cols`` with NULLs ranked last.

    Use with ``F.min`` / ``F.min_by`` for ascending order, or with ``F.max`` /
    ``F.max_by`` and ``descending=True`` for descending order. Each column is
    preceded by an explicit presence flag, so NULL placement never depends on
    the engine's default for struct comparison.
    """
    fields = []
    for i, c in enumerate(cols):
        c = _c(c)
        flag = c.isNotNull() if descending else c.isNull()
        fields += [flag.alias(f"f{i}"), c.alias(f"v{i}")]
    return F.struct(*fields)


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
             values: Sequence[str], descending: bool = False) -> DataFrame:
    """Per key, the ``values`` of the first row under ``order`` (NULLs last).

    With ``descending=True`` the row ranked highest is taken. All values come
    from the same row. Include enough columns in ``order`` to make it total when
    the choice must be deterministic.
    """
    key = sort_key_nulls_last(*order, descending=descending)
    picked = F.struct(*[F.col(v) for v in values])
    pick = F.max_by(picked, key) if descending else F.min_by(picked, key)
    return df.groupBy(*keys).agg(pick.alias("_picked")).select(*keys, "_picked.*")


def top_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Every column of the first row per key under ``order``.

    A window with ``row_number() == 1``; Spark plans it with a group limit
    before the shuffle. Prefer :func:`first_by` when only a few columns are
    needed.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def modal_value(c: Column | str) -> Column:
    """Most frequent non-NULL value of a group; ties go to the smallest value.

    Spark's deterministic ``mode`` keeps one count per distinct value and merges
    partial counts across partitions, so a hot group is pre-aggregated on the
    map side.
    """
    return F.mode(_c(c), deterministic=True)
