"""Staging: light, row-preserving cleaning of each raw table.

Each function maps one raw DataFrame to its staged form. Rows are never
dropped or deduplicated here and text is passed through unchanged; the only
change of value is parsing timestamp text to zone-less timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import parse_timestamp
from marketlens.operators.selection import modal_value


def stg_customers(customers: DataFrame) -> DataFrame:
    """Customers without the person identifier."""
    return customers.select("customer_id", "customer_zip_code_prefix", "customer_city", "customer_state")


def stg_geolocation(geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix: mean coordinates, modal city and modal state.

    The two modes are chosen independently, so the pair need not occur in any
    input row. A NULL prefix is an ordinary group. One aggregate does all four
    results in a single scan and a single shuffle, with map-side partial
    aggregation absorbing prefixes that hold many points.
    """
    return geolocation.groupBy("geolocation_zip_code_prefix").agg(
        F.avg("geolocation_lat").alias("geolocation_lat"),
        F.avg("geolocation_lng").alias("geolocation_lng"),
        modal_value("geolocation_city").alias("geolocation_city"),
        modal_value("geolocation_state").alias("geolocation_state"),
    ).select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state",
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    """Order items with the shipping limit parsed."""
    return items.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        "price", "freight_value",
    )


def stg_order_payments(payments: DataFrame) -> DataFrame:
    """Payments, the five raw columns passed through."""
    return payments.select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"
    )


def stg_order_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews without comment text, both timestamps parsed; no deduplication."""
    return reviews.select(
        "review_id", "order_id", "review_score",
        parse_timestamp("review_creation_date").alias("review_creation_date"),
        parse_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
    )


ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with the five lifecycle timestamps parsed; NULL means the step never happened."""
    return orders.select(
        "order_id", "customer_id", "order_status",
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS],
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Products: identifier, category, weight and sizes."""
    return products.select(
        "product_id", "product_category_name", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers, four raw columns passed through."""
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def stg_category_translation(names: DataFrame) -> DataFrame:
    """Local category name to English name."""
    return names.select("product_category_name", "product_category_name_english")
