"""The declared quality suite over the staged views, intermediate blocks and marts.

57 checks: 16 uniqueness, 28 not-null and 10 relationship checks, plus three
custom rules. Three relationships only warn: orders without payments (twice)
and seller zip prefixes without coordinates, which are known gaps of the
source data rather than build errors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.plans.model import MarketModel
from marketlens.sources.storage import row_digest

# (model, column) pairs whose non-NULL values must not repeat.
UNIQUE_CHECKS: tuple[tuple[str, str], ...] = (
    ("stg_customers", "customer_id"),
    ("stg_geolocation", "zip_code_prefix"),
    ("stg_orders", "order_id"),
    ("stg_orders", "customer_id"),
    ("stg_products", "product_id"),
    ("stg_sellers", "seller_id"),
    ("stg_category_translation", "product_category_name"),
    ("stg_category_translation", "product_category_name_english"),
    ("order_review_latest", "order_id"),
    ("dim_order", "order_id"),
    ("dim_payments", "order_id"),
    ("dim_product", "product_id"),
    ("dim_customer", "customer_id"),
    ("dim_seller", "seller_id"),
    ("dim_date", "date_key"),
    ("dim_geolocation", "zip_code_prefix"),
)

# (model, column) pairs that must never be NULL.
NOT_NULL_CHECKS: tuple[tuple[str, str], ...] = (
    ("stg_customers", "customer_id"),
    ("stg_geolocation", "zip_code_prefix"),
    ("stg_order_items", "order_id"),
    ("stg_order_payments", "order_id"),
    ("stg_order_reviews", "review_id"),
    ("stg_order_reviews", "order_id"),
    ("stg_orders", "order_id"),
    ("stg_orders", "customer_id"),
    ("stg_products", "product_id"),
    ("stg_sellers", "seller_id"),
    ("stg_category_translation", "product_category_name"),
    ("stg_category_translation", "product_category_name_english"),
    ("order_review_latest", "order_id"),
    ("order_date_bounds", "start_date"),
    ("order_date_bounds", "end_date"),
    ("fact_sales", "order_id"),
    ("fact_sales", "seller_id"),
    ("fact_sales", "product_id"),
    ("fact_sales", "customer_id"),
    ("fact_sales", "order_purchase_date_key"),
    ("dim_order", "order_id"),
    ("dim_payments", "order_id"),
    ("dim_product", "product_id"),
    ("dim_customer", "customer_id"),
    ("dim_seller", "seller_id"),
    ("dim_date", "date_key"),
    ("dim_geolocation", "zip_code_prefix"),
    ("fact_seller_month", "seller_id"),
)

# (child, column, parent, parent column, severity)
RELATIONSHIP_CHECKS: tuple[tuple[str, str, str, str, str], ...] = (
    ("fact_sales", "order_id", "dim_order", "order_id", "error"),
    ("fact_sales", "order_id", "dim_payments", "order_id", "warn"),
    ("fact_sales", "seller_id", "dim_seller", "seller_id", "error"),
    ("fact_sales", "product_id", "dim_product", "product_id", "error"),
    ("fact_sales", "customer_id", "dim_customer", "customer_id", "error"),
    ("fact_sales", "order_purchase_date_key", "dim_date", "date_key", "error"),
    ("dim_order", "order_id", "dim_payments", "order_id", "warn"),
    ("dim_payments", "order_id", "dim_order", "order_id", "error"),
    ("dim_seller", "seller_zip_code_prefix", "dim_geolocation", "zip_code_prefix", "warn"),
    ("fact_seller_month", "seller_id", "dim_seller", "seller_id", "error"),
)

CUSTOM_CHECKS = ("check_delivery_after_purchase", "check_months_active_positive", "check_non_negative_amounts")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _declared_checks(model: MarketModel, rows: list[tuple], ddl: str) -> DataFrame:
    """The (fixed, small) list of declared checks as a DataFrame."""
    any_model = model.get("stg_orders")
    return any_model.sparkSession.createDataFrame(rows, ddl)


def _model_keys(model: MarketModel, pairs, tag_of) -> DataFrame:
    """One row per (check, key value) over all models, each model scanned once.

    Checks on several columns of one model are emitted from a single pass with
    ``inline``; keys are compared as text, which preserves equality of integers.
    """
    by_model: dict[str, list[tuple]] = {}
    for i, pair in enumerate(pairs):
        by_model.setdefault(pair[0], []).append((tag_of(i, pair), pair[1]))
    frames = []
    for m, cols in by_model.items():
        structs = [F.struct(F.lit(tag).alias("check_id"), F.col(c).cast("string").alias("key_value"))
                   for tag, c in cols]
        frames.append(model.get(m).select(F.inline(F.array(*structs))))
    return _union(frames)


def _repeated(model: MarketModel) -> DataFrame:
    keys = _model_keys(model, UNIQUE_CHECKS, lambda i, _: i).filter(F.col("key_value").isNotNull())
    return keys.groupBy("check_id", "key_value").agg(F.count(F.lit(1)).alias("occurrences")).filter(
        F.col("occurrences") > 1)


def check_unique_keys(model: MarketModel) -> DataFrame:
    """Every repeated non-NULL key value: model, column_name, key_value, occurrences.

    All sixteen checks are one aggregate over the union of the checked key
    columns, with a map-side partial count, so a value repeated across many
    rows is reduced before the shuffle.
    """
    names = F.broadcast(_declared_checks(model, [(i, m, c) for i, (m, c) in enumerate(UNIQUE_CHECKS)],
                                      "check_id int, model string, column_name string"))
    return _repeated(model).join(names, "check_id").select("model", "column_name", "key_value", "occurrences")


def check_not_null(model: MarketModel) -> DataFrame:
    """NULL counts of the declared not-null columns: model, column_name, null_rows.

    Each model is scanned once for all of its checked columns, emitting one
    (check, is NULL) pair per column; a single aggregate then counts NULLs for
    all 28 checks, pre-summing on the map side.
    """
    by_model: dict[str, list[tuple[int, str]]] = {}
    for i, (m, c) in enumerate(NOT_NULL_CHECKS):
        by_model.setdefault(m, []).append((i, c))
    flags = _union([
        model.get(m).select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("check_id"), F.col(c).isNull().cast("int").alias("is_null")) for i, c in cols
        ])))
        for m, cols in by_model.items()
    ])
    counts = flags.groupBy("check_id").agg(F.sum("is_null").alias("null_rows"))
    checks = F.broadcast(_declared_checks(model, [(i, m, c) for i, (m, c) in enumerate(NOT_NULL_CHECKS)],
                                       "check_id int, model string, column_name string"))
    return checks.join(counts, "check_id", "left").select(
        "model", "column_name", F.coalesce(F.col("null_rows"), F.lit(0)).cast("bigint").alias("null_rows"))


def _key_checks(model: MarketModel, unique: Sequence[tuple], links: Sequence[tuple]) -> DataFrame:
    """Failures of uniqueness checks and links: one row per check, from one aggregate over the keys.

    Linked columns are of one family, named by the parent's column. Each column sends its
    keys once, as a digest of 128 bits, however many checks read it, and pre-combined on the
    map side. A key then has one count for every column of its family, which answers all checks.
    """
    family = {}
    for child, column, parent, parent_column, _ in links:
        family[child, column] = family[parent, parent_column] = parent_column
    for source in unique:
        family.setdefault(source, source[1])
    members = {name: [source for source in family if family[source] == name] for name in family.values()}
    numbers = {name: i for i, name in enumerate(members)}

    def place(_: int, source: tuple) -> Column:
        name = family[source]
        return F.struct(F.lit(numbers[name]).alias("family"), F.lit(members[name].index(source)).alias("member"))

    keys = _model_keys(model, list(family), place).filter(F.col("key_value").isNotNull()).select("check_id.*", *row_digest(["key_value"]))
    counts = keys.groupBy("family", "digest_1", "digest_2").agg(
        *[F.count_if(F.col("member") == i).alias(f"rows_{i}") for i in range(max(map(len, members.values())))])

    def rows(source: tuple) -> Column:
        name = family[source]
        return F.when(F.col("family") == numbers[name], F.col(f"rows_{members[name].index(source)}"))

    checks = [(m, "unique", c, None, None, "error", F.count_if(rows((m, c)) > 1)) for m, c in unique]
    checks += [(child, "relationship", c, parent, pc, severity, F.coalesce(F.sum(F.when(rows((parent, pc)) == 0, rows((child, c)))), F.lit(0)))
               for child, c, parent, pc, severity in links]
    names = ("model", "check_name", "column_name", "target", "target_column", "severity")
    totals = counts.agg(*[failures.alias(f"check_{i}") for i, (*_, failures) in enumerate(checks)])
    return totals.select(F.inline(F.array(*[
        F.struct(*[F.lit(x).cast("string").alias(n) for n, x in zip(names, labels, strict=True)], F.col(f"check_{i}").alias("failures"))
        for i, (*labels, _) in enumerate(checks)])))


def check_relationships(model: MarketModel) -> DataFrame:
    """Orphan counts of the declared links between marts: child rows whose key no parent row has."""
    return _key_checks(model, (), RELATIONSHIP_CHECKS).select(
        F.col("model").alias("child"), "column_name", F.col("target").alias("parent"), F.col("target_column").alias("parent_column"),
        "severity", F.col("failures").alias("orphan_rows"))


def check_delivery_after_purchase(stg_orders: DataFrame) -> DataFrame:
    """Orders delivered strictly before they were purchased; equal times and NULLs pass."""
    return stg_orders.filter(
        F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")
    ).select("order_id", "order_purchase_timestamp", "order_delivered_customer_date")


def check_months_active_positive(dim_seller: DataFrame) -> DataFrame:
    """Sellers whose months_active is present but below one."""
    return dim_seller.filter(F.col("months_active") < 1).select("seller_id", "months_active")


def check_non_negative_amounts(fact_sales: DataFrame, dim_payments: DataFrame,
                               fact_seller_month: DataFrame) -> DataFrame:
    """Negative amounts in sales, payments and seller months, tagged with their source.

    ``fact_sales`` may be the fact or its item-grain ``sales_lines``: only the
    order ID and the two amounts of each row are read.
    """
    sales = fact_sales.filter((F.col("price") < 0) | (F.col("freight_value") < 0)).select(
        F.lit("fact_sales").alias("source_table"), F.col("order_id").alias("id"),
        "price", "freight_value",
    )
    payments = dim_payments.filter(F.col("payment_value") < 0).select(
        F.lit("dim_payments").alias("source_table"), F.col("order_id").alias("id"),
        F.col("payment_value").alias("price"), F.lit(None).cast("double").alias("freight_value"),
    )
    months = fact_seller_month.filter(F.col("revenue") < 0).select(
        F.lit("fact_seller_month").alias("source_table"), F.col("seller_id").alias("id"),
        F.col("revenue").alias("price"), F.lit(None).cast("double").alias("freight_value"),
    )
    return sales.unionByName(payments).unionByName(months)


def custom_check(model: MarketModel, name: str) -> DataFrame:
    """Rows returned by one of the custom checks."""
    if name == "check_delivery_after_purchase":
        return check_delivery_after_purchase(model.stg_orders)
    if name == "check_months_active_positive":
        return check_months_active_positive(model.dim_seller)
    if name == "check_non_negative_amounts":
        return check_non_negative_amounts(model.sales_lines, model.dim_payments, model.fact_seller_month)
    raise KeyError(name)


def _status(failures: F.Column, severity: F.Column) -> F.Column:
    return F.when(failures == 0, "pass").when(severity == "warn", "warn").otherwise("fail")


def quality_report(model: MarketModel) -> DataFrame:
    """All 57 checks with failures and status ('pass', 'warn' or 'fail')."""
    cols = ["model", "check_name", "column_name", "target", "severity", "failures"]
    keys = _key_checks(model, UNIQUE_CHECKS, RELATIONSHIP_CHECKS)
    not_null = check_not_null(model).select(
        "model", F.lit("not_null").alias("check_name"), "column_name",
        F.lit(None).cast("string").alias("target"), F.lit("error").alias("severity"),
        F.col("null_rows").alias("failures"),
    )
    custom = _union([
        custom_check(model, name).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit("custom").alias("model"), F.lit(name).alias("check_name"),
            F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("target"),
            F.lit("error").alias("severity"), "failures")
        for name in CUSTOM_CHECKS
    ])
    report = _union([df.select(*cols) for df in (keys, not_null, custom)])
    return report.withColumn("status", _status(F.col("failures"), F.col("severity")))
