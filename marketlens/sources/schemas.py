"""Declared schemas of the nine raw marketplace tables.

Every column is nullable: keys are tested after the build, never enforced on
read. Timestamps arrive as text and are parsed during staging, so that bad text
can be quarantined or nulled instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Source table names, in load order, and their declared columns (Spark DDL).
RAW_TABLE_DDL: dict[str, str] = {
    "shop_orders": (
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp STRING, order_approved_at STRING, "
        "order_delivered_carrier_date STRING, order_delivered_customer_date STRING, "
        "order_estimated_delivery_date STRING"
    ),
    "shop_order_items": (
        "order_id STRING, order_item_id BIGINT, product_id STRING, seller_id STRING, "
        "shipping_limit_date STRING, price DOUBLE, freight_value DOUBLE"
    ),
    "shop_order_payments": (
        "order_id STRING, payment_sequential BIGINT, payment_type STRING, "
        "payment_installments BIGINT, payment_value DOUBLE"
    ),
    "shop_order_reviews": (
        "review_id STRING, order_id STRING, review_score BIGINT, review_comment_title STRING, "
        "review_comment_message STRING, review_creation_date STRING, review_answer_timestamp STRING"
    ),
    "shop_customers": (
        "customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix BIGINT, "
        "customer_city STRING, customer_state STRING"
    ),
    "shop_sellers": (
        "seller_id STRING, seller_zip_code_prefix BIGINT, seller_city STRING, seller_state STRING"
    ),
    "shop_products": (
        "product_id STRING, product_category_name STRING, product_name_lenght DOUBLE, "
        "product_description_lenght DOUBLE, product_photos_qty DOUBLE, product_weight_g DOUBLE, "
        "product_length_cm DOUBLE, product_height_cm DOUBLE, product_width_cm DOUBLE"
    ),
    "shop_geolocation": (
        "geolocation_zip_code_prefix BIGINT, geolocation_lat DOUBLE, geolocation_lng DOUBLE, "
        "geolocation_city STRING, geolocation_state STRING"
    ),
    "shop_category_names": "product_category_name STRING, product_category_name_english STRING",
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_TABLE_DDL)

# Columns that carry timestamp text; rows with invalid non-NULL text are quarantined on load.
TIMESTAMP_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "shop_order_items": ("shipping_limit_date",),
    "shop_order_reviews": ("review_creation_date", "review_answer_timestamp"),
}

# Declared keys of the raw tables (single or composite), checked by key_uniqueness.
RAW_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("shop_orders", ("order_id",)),
    ("shop_customers", ("customer_id",)),
    ("shop_products", ("product_id",)),
    ("shop_sellers", ("seller_id",)),
    ("shop_category_names", ("product_category_name",)),
    ("shop_order_items", ("order_id", "order_item_id")),
    ("shop_order_payments", ("order_id", "payment_sequential")),
    ("shop_order_reviews", ("review_id",)),
    ("shop_order_reviews", ("review_id", "order_id")),
    ("shop_geolocation", ("geolocation_zip_code_prefix",)),
)


def raw_schema(table: str) -> StructType:
    """The declared StructType of one raw table."""
    return StructType.fromDDL(RAW_TABLE_DDL[table])
