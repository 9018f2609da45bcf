"""Keeping stored marts current as orders, items, payments and reviews are delivered.

``start_marts`` builds the marts from a first delivery; ``update_marts`` brings
them up to date with a later one without reading the earlier deliveries again.
Beside the marts it keeps two tables that the marts do not hold: the staged
orders, and the newest review of each order with the fields it was chosen by.

What a delivery brings replaces what was stored for the same order: its order
row, all its items, all its payments. So a delivery repeats an order's items or
payments in full or leaves them out, and delivering it twice changes nothing.
An order's reviews may be spread over deliveries.

Each delivery gives a new version of the marts (see :mod:`marketlens.plans.versions`). Readers
get the earlier one until the new one is complete, also if the run is interrupted; then it is
run again.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.selection import sort_key_nulls_last
from marketlens.plans import marts, versions
from marketlens.plans.intermediate import order_date_bounds
from marketlens.plans.model import MarketModel
from marketlens.sources.storage import row_digest

ORDERS = "current_orders"
REVIEWS = "current_reviews"
REVIEW_ORDER = ["review_creation_date", "review_answer_timestamp", "review_id", "review_score"]


def newest_reviews(reviews: DataFrame) -> DataFrame:
    """Per order its newest review, with the fields that decide which one that is."""
    newest = reviews.groupBy("order_id").agg(F.max(sort_key_nulls_last(*REVIEW_ORDER, descending=True)).alias("newest"))
    return newest.select("order_id", *[F.col(f"newest.v{i}").alias(c) for i, c in enumerate(REVIEW_ORDER)])


def start_marts(spark: SparkSession, raw: Mapping[str, DataFrame], location: str) -> int:
    """Build the marts from a first delivery, and keep what later updates need; returns the version's number."""
    model, folder = MarketModel(raw), versions.new_folder(location)
    tables = versions.write_tables({ORDERS: model.stg_orders, REVIEWS: newest_reviews(model.stg_order_reviews)}, folder)
    stored = {"order_review_latest": spark.read.parquet(tables[REVIEWS][0]).select("order_id", "review_score")}
    tables |= versions.write_marts(spark, MarketModel(raw, stored=stored), folder)
    return versions.store_version(spark, location, tables)


def replace_orders(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """``stored`` with the rows of every delivered order replaced by the delivered ones."""
    orders = delivered.select(F.col("order_id").alias("delivered_id")).distinct()
    kept = stored.join(orders, F.col("order_id").eqNullSafe(F.col("delivered_id")), "left_anti")
    return kept.unionByName(delivered)


def update_marts(spark: SparkSession, delivery: Mapping[str, DataFrame], location: str) -> DataFrame:
    """Update the current version at ``location`` with a delivery of raw orders, items, payments and reviews.

    Returns per mart its rows before and after, and how many were removed and
    added; a changed row counts as both. A delivery that changes nothing gives no
    new version.
    """
    tables, folder, new = versions.version_tables(spark, location), versions.new_folder(location), MarketModel(delivery)
    before = {name: spark.read.parquet(path) for name, (path, _) in tables.items()}
    after = dict(before)

    def write(**frames: DataFrame) -> None:
        written = versions.write_tables(frames, folder)
        tables.update(written)
        after.update({name: spark.read.parquet(path) for name, (path, _) in written.items()})

    write(**{ORDERS: replace_orders(before[ORDERS], new.stg_orders),
             REVIEWS: newest_reviews(before[REVIEWS].unionByName(new.stg_order_reviews)),
             "dim_payments": replace_orders(before["dim_payments"], new.dim_payments)})
    lines = replace_orders(before["fact_sales"].select(*marts.SALES_LINE_COLUMNS), new.sales_lines)
    bounds = order_date_bounds(after[ORDERS])
    write(fact_sales=marts.fact_sales(lines, after[ORDERS]), dim_date=marts.dim_date(bounds),
          dim_order=marts.dim_order(after[ORDERS], after[REVIEWS].select("order_id", "review_score")))
    write(fact_seller_month=marts.fact_seller_month(after["fact_sales"], bounds))
    sellers = before["dim_seller"].drop("months_active", "revenue_risk_score")
    write(dim_seller=marts.dim_seller(sellers, marts.seller_stats(after["fact_seller_month"])))

    changes = reduce(DataFrame.unionByName, (changed_rows(name, before[name], after[name]) for name in before))
    report = changes.collect()  # one row per table
    if any(r["rows_removed"] or r["rows_added"] for r in report):
        versions.store_version(spark, location, tables)
    by_name = {r["mart"]: r for r in report}
    return spark.createDataFrame([by_name[name] for name in marts.MART_NAMES], changes.schema)


def changed_rows(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many rows ``before`` and ``after`` hold, and how many only one of them has.

    Rows are compared on all columns, repeated rows counted singly, doubles to six decimals.
    Of each row, only a digest of 128 bits is sent to where it is compared.
    """
    if after is before:
        return before.agg(F.count(F.lit(1)).alias("rows_before")).select(
            F.lit(name).alias("mart"), "rows_before", F.col("rows_before").alias("rows_after"),
            F.lit(0).cast("bigint").alias("rows_removed"), F.lit(0).cast("bigint").alias("rows_added"))
    columns = [F.round(c, 6).alias(c) if kind == "double" else F.col(c) for c, kind in before.dtypes]

    def digests(table: DataFrame, was: int) -> DataFrame:
        return table.select(*columns).select(*row_digest(before.columns), F.lit(was).alias("was"), F.lit(1 - was).alias("is"))

    both = digests(before, 1).unionByName(digests(after, 0))
    counts = both.groupBy("digest_1", "digest_2").agg(F.sum("was").alias("was"), F.sum("is").alias("is"))

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0))

    return counts.agg(total(F.col("was")).alias("rows_before"), total(F.col("is")).alias("rows_after"),
                      total(F.greatest(F.col("was") - F.col("is"), F.lit(0))).alias("rows_removed"),
                      total(F.greatest(F.col("is") - F.col("was"), F.lit(0))).alias("rows_added")).select(
        F.lit(name).alias("mart"), "rows_before", "rows_after", "rows_removed", "rows_added")
