"""The star schema: two facts and seven dimensions.

Every function is a pure map from DataFrames to a DataFrame, so the marts can be
built lazily together (Catalyst prunes columns and pushes filters through the
whole chain) or from stored upstream tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import (
    date_key,
    month_name,
    month_of_key,
    months_since,
    year_of_key,
)
from marketlens.operators.trend import DEFAULT_BAND, DEFAULT_MIN_PERIODS, series_trend

MART_NAMES = (
    "fact_sales",
    "fact_seller_month",
    "dim_seller",
    "dim_product",
    "dim_customer",
    "dim_order",
    "dim_payments",
    "dim_date",
    "dim_geolocation",
)


def fact_sales(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """One row per order item with its order's customer, purchase date key and total cost.

    Items are never deduplicated: two units of one product in one basket are two
    rows. An item whose order is missing keeps its own ``order_id`` and gets a
    NULL customer and date key. Orders are one row per ``order_id``, so the left
    join cannot fan out; it shuffles both sides on ``order_id`` (a uniformly
    spread key), and sellers that hold many items do not skew it.
    """
    orders = stg_orders.select("order_id", "customer_id", "order_purchase_timestamp")
    return stg_items.join(orders, "order_id", "left").select(
        "order_id", "seller_id", "product_id", "customer_id", "price", "freight_value",
        date_key("order_purchase_timestamp").alias("order_purchase_date_key"),
        (F.col("price") + F.col("freight_value")).alias("total_cost"),
    )


SALES_LINE_COLUMNS = ("order_id", "seller_id", "product_id", "price", "freight_value", "total_cost")


def sales_lines(stg_items: DataFrame) -> DataFrame:
    """The item-grain columns of the sales fact, which need no order attribute.

    ``fact_sales`` has exactly one row per item, so sums and counts of these
    columns equal those over the fact; reading them from the items alone
    skips the order lookup, a full shuffle of the largest table.
    """
    return stg_items.select(
        "order_id", "seller_id", "product_id", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_cost"),
    )


def calendar_origin_key(bounds: DataFrame):
    """Scalar-subquery column: the ``yyyyMMdd`` key of the first purchase day."""
    return bounds.select(date_key("start_date")).scalar()


def fact_seller_month(sales: DataFrame, bounds: DataFrame) -> DataFrame:
    """Revenue (price plus freight, any order status) per seller and month index.

    Month 0 is the month of the earliest purchase over all orders. Months without
    sales have no row; items without a dated order form a NULL month. The origin
    is a one-row scalar subquery, and the aggregate pre-sums on the map side, so
    a seller holding a large share of items sends one partial row per month and
    partition through the shuffle.
    """
    origin = calendar_origin_key(bounds)
    key = F.col("order_purchase_date_key")
    month_index = months_since(year_of_key(key), month_of_key(key), year_of_key(origin), month_of_key(origin))
    return (
        sales.groupBy("seller_id", month_index.alias("month_index"))
        .agg(F.sum("total_cost").alias("revenue"))
    )


def seller_stats(seller_month: DataFrame, band: tuple[int, int] = DEFAULT_BAND,
                 min_periods: int = DEFAULT_MIN_PERIODS) -> DataFrame:
    """Per seller of the monthly series: months active and the revenue trend fit."""
    return series_trend(seller_month, "seller_id", "month_index", "revenue", band, min_periods)


def seller_months_active(stats: DataFrame) -> DataFrame:
    """Distinct dated months with a row, over the whole history, per seller."""
    return stats.select("seller_id", F.col("periods_active").alias("months_active"))


def seller_revenue_trend(stats: DataFrame) -> DataFrame:
    """Slope of monthly revenue over its mean, for sellers with in-band months."""
    return stats.filter(F.col("n") > 0).select(
        "seller_id", "n",
        F.col("mean_value").alias("mean_revenue"),
        "slope",
        F.col("score").alias("revenue_risk_score"),
    )


def dim_seller(stg_sellers: DataFrame, stats: DataFrame) -> DataFrame:
    """Every seller with months active and revenue risk score (NULL without sales)."""
    enrich = stats.select(
        "seller_id",
        F.col("periods_active").alias("months_active"),
        F.col("score").alias("revenue_risk_score"),
    )
    return stg_sellers.join(enrich, "seller_id", "left").select(
        "seller_id", "seller_city", "seller_state", "seller_zip_code_prefix",
        "months_active", "revenue_risk_score",
    )


def dim_product(stg_products: DataFrame, stg_translation: DataFrame) -> DataFrame:
    """Products with the category replaced by its English name; no fallback."""
    return stg_products.join(stg_translation, "product_category_name", "left").select(
        "product_id", "product_category_name_english", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    )


def dim_customer(stg_customers: DataFrame) -> DataFrame:
    """Customer identifier with city, state and zip prefix, unchanged."""
    return stg_customers.select("customer_id", "customer_city", "customer_state", "customer_zip_code_prefix")


def dim_order(stg_orders: DataFrame, review_latest: DataFrame) -> DataFrame:
    """Status, four lifecycle timestamps and the latest review score of each order."""
    return stg_orders.join(review_latest, "order_id", "left").select(
        "order_id", "order_status", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date", "review_score",
    )


def dim_payments(stg_payments: DataFrame) -> DataFrame:
    """Per order: primary payment type and instalments, total paid, payment rows.

    The primary payment is the lowest sequence number, ties broken by type and
    then instalments, NULLs last; both fields come from that one row. One
    aggregate computes all four results with a map-side partial step.
    """
    key = F.struct(
        F.col("payment_sequential").isNull(), F.col("payment_sequential"),
        F.col("payment_type").isNull(), F.col("payment_type"),
        F.col("payment_installments").isNull(), F.col("payment_installments"),
    )
    primary = F.min_by(F.struct("payment_type", "payment_installments"), key)
    return stg_payments.groupBy("order_id").agg(
        primary.alias("_primary"),
        F.sum("payment_value").alias("payment_value"),
        F.count(F.lit(1)).alias("payment_methods_count"),
    ).select(
        "order_id", "_primary.payment_type", "_primary.payment_installments",
        "payment_value", "payment_methods_count",
    )


def dim_date(bounds: DataFrame) -> DataFrame:
    """Daily calendar from the first to the last purchase day, both included.

    Its size is the number of days in the range, not the data volume. NULL
    bounds give no rows.
    """
    start = F.to_date("start_date")
    days = bounds.select(
        start.alias("_start"),
        F.explode(F.sequence(start, F.to_date("end_date"))).alias("full_date"),
    )
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        month_name(F.month(d)).alias("month_name"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        months_since(F.year(d), F.month(d), F.year("_start"), F.month("_start")).alias("month_index"),
    )


def dim_geolocation(stg_geolocation: DataFrame) -> DataFrame:
    """Geography shared by sellers and customers, one row per zip prefix."""
    return stg_geolocation.select(
        "zip_code_prefix", "geolocation_city", "geolocation_state", "geolocation_lat", "geolocation_lng"
    )

