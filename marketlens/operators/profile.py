"""Column profiles of one table, computed in as few passes as possible.

Simple statistics are one wide aggregate over each table (a single scan with
map-side partial aggregation) whose one result row is then unpivoted into one
row per column. Exact distinct counts, most frequent values and exact
quantiles work on the tables unpivoted to (column, value) pairs, so no
column's distinct values are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType

from marketlens.operators.quantiles import exact_quantiles


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Rows per distinct value of ``col`` (NULL is one value), counted with a map-side partial step."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def null_counts_by(df: DataFrame, keys: list[str], cols: dict[str, str], rows: str = "rows") -> DataFrame:
    """Per group of ``keys``: all rows, and for each ``{output: column}`` the rows where it is NULL."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(rows),
        *[F.count_if(F.col(c).isNull()).alias(out) for out, c in cols.items()],
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _unpivot_one_row(agg_row: DataFrame, per_column: list[Column]) -> DataFrame:
    """Turn the single row of a wide aggregate into one row per column struct."""
    return agg_row.select(F.inline(F.array(*per_column)))


def describe_tables(frames: dict[str, DataFrame]) -> DataFrame:
    """Count, NULLs, mean, sample deviation, min, exact quartiles and max of every
    numeric column of several tables.

    Moments and extremes come from one wide aggregate per table. Quartiles are
    exact with linear interpolation, computed by :func:`exact_quantiles` over
    the numeric columns of all tables unpivoted together, so no column's
    distinct values are ever gathered in one task.
    """
    columns = [(t, c) for t, df in frames.items() for c in numeric_columns(df)]
    if not columns:
        return next(iter(frames.values())).sparkSession.createDataFrame([], DESCRIBE_DDL)
    ids = {tc: i for i, tc in enumerate(columns)}
    stats, values = None, None
    for t, df in frames.items():
        cols = numeric_columns(df)
        if not cols:
            continue
        aggs = []
        for c in cols:
            i = ids[(t, c)]
            x = F.col(c).cast("double")
            aggs += [F.count(x).alias(f"n{i}"), F.count_if(x.isNull()).alias(f"z{i}"), F.avg(x).alias(f"a{i}"),
                     F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        rows = [F.struct(F.lit(ids[(t, c)]).alias("_id"), F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                         F.col(f"n{ids[(t, c)]}").alias("count"), F.col(f"z{ids[(t, c)]}").alias("nulls"),
                         F.col(f"a{ids[(t, c)]}").alias("mean"), F.col(f"s{ids[(t, c)]}").alias("stddev"),
                         F.col(f"lo{ids[(t, c)]}").alias("min"), F.col(f"hi{ids[(t, c)]}").alias("max"))
                for c in cols]
        st = _unpivot_one_row(df.agg(*aggs), rows)
        stats = st if stats is None else stats.unionByName(st)
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(ids[(t, c)]).alias("_id"), F.col(c).cast("double").alias("_v")) for c in cols])))
        values = long if values is None else values.unionByName(long)
    quartiles = exact_quantiles(values, "_id", "_v", [0.25, 0.5, 0.75])
    return stats.join(quartiles, "_id", "left").select(
        "table_name", "column_name", "count", "nulls", "mean", "stddev", "min",
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max")


def describe(df: DataFrame, table: str) -> DataFrame:
    """Summary statistics of the numeric columns of one table (see :func:`describe_tables`)."""
    return describe_tables({table: df})


def null_summary(df: DataFrame, table: str) -> DataFrame:
    """Per column: NULL rows and all rows, one pass."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"z{i}") for i, c in enumerate(cols)])
    rows = [
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(f"z{i}").alias("nulls"), F.col("_rows").alias("row_count"))
        for i, c in enumerate(cols)
    ]
    return _unpivot_one_row(wide, rows)


def plain_number_text(c: Column) -> Column:
    """A number as text in plain decimal form: the shortest round-trip digits, no exponent.

    Spark writes doubles from 1e7 up, and below 1e-3, in exponent form
    (1.23456789E7). There the decimal point is moved within the text, so every
    digit stays as it is, whatever the size of the number. A whole number keeps
    one decimal (10000000.0).
    """
    s = c.cast("string")
    sign, first, rest, power = (F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in range(1, 5))
    shift = power.try_cast("int")
    rest = F.when(rest == "0", "").otherwise(rest)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -shift - 1), first, rest)
    decimals = F.substring(rest, shift + 1, F.length(rest))
    large = F.concat(sign, first, F.rpad(rest, shift, F.lit("0")), F.lit("."),
                     F.when(decimals == "", "0").otherwise(decimals))
    return F.when(shift < 0, small).when(shift >= 0, large).otherwise(s)


def _value_rows(df: DataFrame, first_id: int) -> DataFrame:
    """One row per (row, column) of ``df``: the column's number from ``first_id`` on, text and number."""
    cells = []
    for i, f in enumerate(df.schema.fields, first_id):
        number = F.col(f.name) if isinstance(f.dataType, NumericType) else F.lit(None)
        cells.append(F.struct(F.lit(i).alias("_id"), number.cast("double").alias("num"),
                              F.col(f.name).cast("string").alias("text")))
    return df.select(F.inline(F.array(*cells)))


def profile_tables(frames: dict[str, DataFrame]) -> DataFrame:
    """Minimal per-column profile of several tables: rows, NULLs, distinct values,
    zeros, negatives, range (as text), text lengths and the most frequent value.

    All tables are unpivoted into one stream of (column number, value) rows and
    reduced to one row per distinct value and column, with map-side partial
    counting; every statistic comes from that reduced table in a second
    aggregate. Two shuffles in total, whatever the number of tables and
    columns. Numbers are ranged in numeric order and texts in code-point order;
    the most frequent value breaks ties toward the smallest value in that
    order. Columns of empty tables still get a row, from the declared schema.
    """
    values = None
    columns = []
    for table, df in frames.items():
        v = _value_rows(df, len(columns))
        values = v if values is None else values.unionByName(v)
        columns += [(len(columns) + i, table, f.name, isinstance(f.dataType, NumericType),
                     isinstance(f.dataType, StringType)) for i, f in enumerate(df.schema.fields)]
    counted = values.groupBy("_id", "num", "text").agg(F.count(F.lit(1)).alias("cnt"))
    present = F.col("text").isNotNull()
    order = F.struct(F.col("num").alias("n"), F.when(F.col("num").isNull(), F.col("text")).alias("t"))
    # Most frequent first, then the smallest value; absent values rank last.
    top_order = F.struct((~present).alias("absent"), (-F.col("cnt")).alias("neg"), order.alias("o"))
    stats = counted.groupBy("_id").agg(
        F.sum("cnt").alias("rows"),
        F.sum(F.when(~present, F.col("cnt")).otherwise(0)).alias("nulls"),
        F.count("text").alias("distinct_values"),
        F.sum(F.when(F.col("num") == 0, F.col("cnt")).otherwise(0)).alias("zeros"),
        F.sum(F.when(F.col("num") < 0, F.col("cnt")).otherwise(0)).alias("negatives"),
        F.min_by("text", F.when(present, order)).alias("min_value"),
        F.max_by("text", F.when(present, order)).alias("max_value"),
        F.min(F.length("text")).alias("min_length"),
        F.max(F.length("text")).alias("max_length"),
        F.min_by(F.struct("text", "cnt"), top_order).alias("top"),
    )
    spark = next(iter(frames.values())).sparkSession
    declared = F.broadcast(spark.createDataFrame(
        columns, "_id int, table_name string, column_name string, is_numeric boolean, is_text boolean"))
    is_num, is_txt = F.col("is_numeric"), F.col("is_text")

    def shown(value: str) -> Column:
        return F.when(is_num, plain_number_text(F.col(value))).otherwise(F.col(value))

    return declared.join(stats, "_id", "left").select(
        "table_name", "column_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        F.when(is_num, F.coalesce("zeros", F.lit(0))).cast("bigint").alias("zeros"),
        F.when(is_num, F.coalesce("negatives", F.lit(0))).cast("bigint").alias("negatives"),
        shown("min_value").alias("min_value"), shown("max_value").alias("max_value"),
        F.when(is_txt, F.col("min_length")).cast("int").alias("min_length"),
        F.when(is_txt, F.col("max_length")).cast("int").alias("max_length"),
        shown("top.text").alias("top_value"),
        F.when(F.col("top.text").isNotNull(), F.col("top.cnt")).cast("bigint").alias("top_count"),
    )


def profile(df: DataFrame, table: str) -> DataFrame:
    """Minimal per-column profile of one table (see :func:`profile_tables`)."""
    return profile_tables({table: df})


def approx_profile_tables(frames: dict[str, DataFrame], rsd: float = 0.01, accuracy: int = 10_000) -> DataFrame:
    """Exact rows and NULLs; estimated distinct count (HyperLogLog++) and approximate
    median of numeric columns (rank error at most 1/``accuracy`` of the count).

    All tables are unpivoted to (column, text, number) and aggregated once per
    column, so each column gets one fixed-size sketch whatever the table size,
    and the generated aggregation code does not grow with the column count.
    With ``rsd=0.01`` a 5% error is five standard errors. Columns of empty
    tables still get a row, from the declared schema.
    """
    columns, values = [], None
    for table, df in frames.items():
        triples = []
        for f in df.schema.fields:
            i = len(columns)
            columns.append((i, table, f.name))
            triples.append(F.struct(
                F.lit(i).alias("_id"),
                F.col(f.name).cast("string").alias("text"),
                (F.col(f.name).cast("double") if isinstance(f.dataType, NumericType)
                 else F.lit(None).cast(DoubleType())).alias("num"),
            ))
        v = df.select(F.inline(F.array(*triples)))
        values = v if values is None else values.unionByName(v)
    stats = values.groupBy("_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("text").isNull()).alias("nulls"),
        F.approx_count_distinct("text", rsd).alias("distinct_estimate"),
        F.percentile_approx("num", 0.5, accuracy).alias("approx_median"),
    )
    spark = next(iter(frames.values())).sparkSession
    declared = F.broadcast(spark.createDataFrame(columns, "_id int, table_name string, column_name string"))
    return declared.join(stats, "_id", "left").select(
        "table_name", "column_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("distinct_estimate", F.lit(0)).cast("bigint").alias("distinct_estimate"),
        "approx_median",
    )


def approx_profile(df: DataFrame, table: str, rsd: float = 0.01, accuracy: int = 10_000) -> DataFrame:
    """Approximate profile of one table (see :func:`approx_profile_tables`)."""
    return approx_profile_tables({table: df}, rsd, accuracy)
