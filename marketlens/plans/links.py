"""Which columns refer to which others, found from the values alone."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns are compared within these kinds; floating-point numbers are no keys.
KINDS = {"string": "text", "bigint": "number", "int": "number", "smallint": "number", "tinyint": "number"}


def discover_column_links(tables: Mapping[str, DataFrame], least_share: float = 0.8) -> DataFrame:
    """Ordered pairs of columns of different tables where the parent holds most distinct values of the child.

    All tables are read once, and each value is counted per column. Bringing together the
    columns that hold the same value then gives the matches of every pair at once, without
    joining any two tables. A value's columns are few, however often it occurs. NULLs are
    ignored, and a column without values has no links.
    """
    columns = [(name, c, KINDS[kind]) for name, df in tables.items() for c, kind in df.dtypes if kind in KINDS]
    number = {(name, c): n for n, (name, c, _) in enumerate(columns)}
    parts = [df.select(F.explode(F.array(*[
        F.struct(F.lit(number[name, c]).alias("column"), F.lit(KINDS[kind]).alias("kind"), F.col(f"`{c}`").cast("string").alias("value"))
        for c, kind in df.dtypes if kind in KINDS])).alias("v")).select("v.*")
        for name, df in tables.items() if any(kind in KINDS for _, kind in df.dtypes)]
    counts = reduce(DataFrame.unionByName, parts).filter("value IS NOT NULL").groupBy("kind", "value", "column").agg(F.count(F.lit(1)).alias("rows"))
    found = counts.groupBy("kind", "value").agg(F.collect_list(F.struct("column", "rows")).alias("holders"))

    table_of = F.array(*[F.lit(name) for name, _, _ in columns])
    name_of = F.array(*[F.lit(c) for _, c, _ in columns])
    pairs = found.select(F.explode("holders").alias("child"), "holders").select("child", F.explode("holders").alias("parent"))
    # A column meets itself in each of its values: those rows hold its totals.
    sums = pairs.groupBy(F.col("child.column").alias("child"), F.col("parent.column").alias("parent")).agg(
        F.count(F.lit(1)).alias("values"), F.sum("child.rows").alias("rows"), F.max("parent.rows").alias("most"))
    own = sums.filter(F.col("child") == F.col("parent"))
    totals = own.select("child", F.col("values").alias("child_values"), F.col("rows").alias("child_rows"))
    unique = own.select("parent", (F.col("most") == 1).alias("parent_unique"))
    links = sums.filter(table_of[F.col("child")] != table_of[F.col("parent")]).join(totals, "child").join(unique, "parent")
    return links.filter(F.col("values") >= least_share * F.col("child_values")).select(
        table_of[F.col("child")].alias("child_table"), name_of[F.col("child")].alias("child_column"),
        table_of[F.col("parent")].alias("parent_table"), name_of[F.col("parent")].alias("parent_column"),
        "child_values", F.col("values").alias("matched_values"), (F.col("child_rows") - F.col("rows")).alias("orphan_rows"), "parent_unique")
