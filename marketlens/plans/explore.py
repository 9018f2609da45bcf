"""Exploration of the raw and staged tables: the gaps and oddities behind the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import days_between
from marketlens.operators.checks import duplicate_rows
from marketlens.operators.profile import null_counts_by, value_counts


def undelivered_orders(stg_orders: DataFrame) -> DataFrame:
    """Orders without a customer delivery date, with status and carrier date."""
    return stg_orders.filter(F.col("order_delivered_customer_date").isNull()).select(
        "order_id", "order_status", "order_delivered_carrier_date")


def carrier_bypassed_orders(stg_orders: DataFrame) -> DataFrame:
    """Orders delivered to the customer without any carrier hand-off date."""
    return stg_orders.filter(
        F.col("order_delivered_carrier_date").isNull() & F.col("order_delivered_customer_date").isNotNull()
    ).select("order_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date")


def missing_dates_by_status(stg_orders: DataFrame) -> DataFrame:
    """Per order status: orders, and how many lack a carrier or a delivery date."""
    return null_counts_by(stg_orders, ["order_status"], {
        "missing_carrier": "order_delivered_carrier_date",
        "missing_delivery": "order_delivered_customer_date",
    }, rows="orders")


def heavily_split_payments(payments: DataFrame, above: int = 5) -> DataFrame:
    """Payment rows with a sequence number above ``above``; repeated rows kept."""
    return payments.filter(F.col("payment_sequential") > above).select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")


def uncategorised_products(products: DataFrame) -> DataFrame:
    """Products whose category is NULL (empty text is a category)."""
    return products.filter(F.col("product_category_name").isNull())


def untranslated_categories(products: DataFrame, names: DataFrame) -> DataFrame:
    """Local categories in use that have no English name, with how many products carry them."""
    used = products.filter(F.col("product_category_name").isNotNull()).groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("products"))
    return used.join(names.select("product_category_name"), "product_category_name", "left_anti")


def sellers_without_geolocation(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Sellers whose zip prefix has no geolocation point.

    Points are reduced to distinct prefixes (map-side) before the anti join, so a
    prefix holding a large share of all points is one row in the shuffle.
    """
    prefixes = geolocation.select(F.col("geolocation_zip_code_prefix").alias("_zip")).distinct()
    return sellers.filter(F.col("seller_zip_code_prefix").isNotNull()).join(
        prefixes, F.col("seller_zip_code_prefix") == F.col("_zip"), "left_anti"
    ).select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def orders_without_payment(orders: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with no payment row, with their status, item count and item total."""
    paid = payments.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    unpaid = orders.join(paid, "order_id", "left_anti").select("order_id", "order_status")
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    # Few orders are unpaid: the other orders' items leave before they are summed.
    per_order = items.join(unpaid.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.when(both, F.col("price") + F.col("freight_value"))).alias("items_total"),
    )
    return unpaid.join(per_order, "order_id", "left").select(
        "order_id", "order_status", F.coalesce("items", F.lit(0)).alias("items"), "items_total")


def duplicate_review_rows(reviews: DataFrame) -> DataFrame:
    """Every review row whose review_id occurs more than once (NULL ids equal), all columns.

    Repeated IDs are found by a pre-aggregated count, then rows are matched back
    with a NULL-safe semi join. Adaptive execution measures the repeated-ID set
    after its shuffle and broadcasts it when small; otherwise the join stays a
    shuffle join and a hot ID is split by skew handling.
    """
    return duplicate_rows(reviews, ["review_id"])


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Frequency of each order status (NULL one value)."""
    return value_counts(orders, "order_status", "orders")


def review_score_counts(reviews: DataFrame) -> DataFrame:
    """Frequency of each review score over all review rows."""
    return value_counts(reviews, "review_score", "reviews")


def payment_type_counts(payments: DataFrame) -> DataFrame:
    """Rows, distinct orders and value of each payment type."""
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("payment_value"),
    )


def delivered_orders_by_state(stg_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders (purchase and delivery both known) with customer state and delivery days."""
    delivered = stg_orders.filter(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull())
    states = customers.select("customer_id", "customer_state")
    return delivered.join(states, "customer_id", "left").select(
        "order_id", "customer_state",
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        (F.col("order_estimated_delivery_date").isNotNull()
         & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))).alias("late"),
    )


def delivery_performance_by_state(stg_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, mean delivery days and lateness per customer state."""
    d = delivered_orders_by_state(stg_orders, customers)
    return d.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.count_if("late").alias("late_orders"),
    ).withColumn("late_rate", F.try_divide(F.col("late_orders").cast("double"), F.col("delivered_orders")))


def approx_delivery_days_quantiles(stg_orders: DataFrame, customers: DataFrame,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state.

    Fixed-size quantile sketches merge across tasks, so a state holding many
    orders is summarised without gathering its rows.
    """
    d = delivered_orders_by_state(stg_orders, customers)
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return d.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), q.alias("_q")
    ).select("customer_state", "delivered_orders", F.col("_q")[0].alias("p50_days"),
             F.col("_q")[1].alias("p90_days"))
