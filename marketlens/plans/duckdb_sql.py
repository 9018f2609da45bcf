"""Independent SQL statements of what each model and report returns, for DuckDB.

They run over the raw tables registered as views under their source names
(``shop_orders`` and so on) and serve as test oracles: the tests run a Spark
job and its statement here over the same Parquet files and compare results.
Statements are written plainly, with window functions and joins where that is
the clearest statement of the rule, since they only ever run on test-sized data.
"""

from __future__ import annotations


def _ts(col: str) -> str:
    """Timestamp text rule: 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd', anything else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
        f"THEN try_cast({col} AS TIMESTAMP) END"
    )


STG_ORDERS = f"""
SELECT order_id, customer_id, order_status,
       {_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
       {_ts('order_approved_at')} AS order_approved_at,
       {_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
       {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM shop_orders
"""

STG_ORDER_ITEMS = f"""
SELECT order_id, order_item_id, product_id, seller_id,
       {_ts('shipping_limit_date')} AS shipping_limit_date, price, freight_value
FROM shop_order_items
"""

STG_ORDER_REVIEWS = f"""
SELECT review_id, order_id, review_score,
       {_ts('review_creation_date')} AS review_creation_date,
       {_ts('review_answer_timestamp')} AS review_answer_timestamp
FROM shop_order_reviews
"""

STG_ORDER_PAYMENTS = """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM shop_order_payments
"""

STG_CUSTOMERS = """
SELECT customer_id, customer_zip_code_prefix, customer_city, customer_state FROM shop_customers
"""

STG_PRODUCTS = """
SELECT product_id, product_category_name, product_weight_g, product_length_cm,
       product_height_cm, product_width_cm
FROM shop_products
"""

STG_SELLERS = """
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM shop_sellers
"""

STG_CATEGORY_TRANSLATION = """
SELECT product_category_name, product_category_name_english FROM shop_category_names
"""

# Modal city and state are ranked separately: most rows first, then smallest text.
STG_GEOLOCATION = """
WITH means AS (
  SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM shop_geolocation GROUP BY 1
), city AS (
  SELECT z, c FROM (
    SELECT geolocation_zip_code_prefix AS z, geolocation_city AS c,
           row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                              ORDER BY count(*) DESC, geolocation_city) AS rn
    FROM shop_geolocation WHERE geolocation_city IS NOT NULL GROUP BY 1, 2) WHERE rn = 1
), state AS (
  SELECT z, s FROM (
    SELECT geolocation_zip_code_prefix AS z, geolocation_state AS s,
           row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                              ORDER BY count(*) DESC, geolocation_state) AS rn
    FROM shop_geolocation WHERE geolocation_state IS NOT NULL GROUP BY 1, 2) WHERE rn = 1
)
SELECT m.z AS zip_code_prefix, m.lat AS geolocation_lat, m.lng AS geolocation_lng,
       city.c AS geolocation_city, state.s AS geolocation_state
FROM means m
LEFT JOIN city ON m.z IS NOT DISTINCT FROM city.z
LEFT JOIN state ON m.z IS NOT DISTINCT FROM state.z
"""

ORDER_DATE_BOUNDS = f"""
SELECT min(order_purchase_timestamp) AS start_date, max(order_purchase_timestamp) AS end_date
FROM ({STG_ORDERS})
"""

ORDER_REVIEW_LATEST = f"""
SELECT order_id, review_score FROM (
  SELECT order_id, review_score,
         row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC NULLS LAST,
                            review_answer_timestamp DESC NULLS LAST, review_id DESC NULLS LAST,
                            review_score DESC NULLS LAST) AS rn
  FROM ({STG_ORDER_REVIEWS})
) WHERE rn = 1
"""

FACT_SALES = f"""
SELECT i.order_id, i.seller_id, i.product_id, o.customer_id, i.price, i.freight_value,
       CAST(year(o.order_purchase_timestamp) * 10000 + month(o.order_purchase_timestamp) * 100
            + day(o.order_purchase_timestamp) AS INTEGER) AS order_purchase_date_key,
       i.price + i.freight_value AS total_cost
FROM shop_order_items i LEFT JOIN ({STG_ORDERS}) o ON i.order_id = o.order_id
"""

FACT_SELLER_MONTH = f"""
WITH o AS ({STG_ORDERS}),
b AS (SELECT min(order_purchase_timestamp) AS s FROM o)
SELECT i.seller_id,
       CAST(12 * (year(o.order_purchase_timestamp) - year(b.s))
            + month(o.order_purchase_timestamp) - month(b.s) AS INTEGER) AS month_index,
       sum(i.price + i.freight_value) AS revenue
FROM shop_order_items i LEFT JOIN o ON i.order_id = o.order_id CROSS JOIN b
GROUP BY 1, 2
"""

SELLER_MONTHS_ACTIVE = f"""
SELECT seller_id, count(DISTINCT month_index) AS months_active
FROM ({FACT_SELLER_MONTH}) GROUP BY 1
"""

SELLER_REVENUE_TREND = f"""
SELECT seller_id, n, mean_revenue, slope,
       CASE WHEN n >= 12 AND mean_revenue > 0 THEN slope / mean_revenue END AS revenue_risk_score
FROM (
  SELECT seller_id, count(*) AS n, avg(revenue) AS mean_revenue,
         CASE WHEN count(*) >= 2 THEN regr_slope(revenue, month_index) END AS slope
  FROM ({FACT_SELLER_MONTH})
  WHERE month_index BETWEEN 4 AND 23 AND revenue IS NOT NULL
  GROUP BY 1
)
"""

DIM_SELLER = f"""
SELECT s.seller_id, s.seller_city, s.seller_state, s.seller_zip_code_prefix,
       a.months_active, t.revenue_risk_score
FROM shop_sellers s
LEFT JOIN ({SELLER_MONTHS_ACTIVE}) a ON s.seller_id = a.seller_id
LEFT JOIN ({SELLER_REVENUE_TREND}) t ON s.seller_id = t.seller_id
"""

AT_RISK_SELLERS = f"""
WITH d AS ({DIM_SELLER}), scored AS (SELECT * FROM d WHERE revenue_risk_score IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY revenue_risk_score, seller_id) AS INTEGER) AS rank,
       seller_id, seller_city, seller_state, months_active, revenue_risk_score,
       (SELECT count(*) FROM scored) AS scored_sellers
FROM scored
ORDER BY revenue_risk_score, seller_id
LIMIT 10
"""

DIM_PRODUCT = f"""
SELECT p.product_id, t.product_category_name_english, p.product_weight_g, p.product_length_cm,
       p.product_height_cm, p.product_width_cm
FROM ({STG_PRODUCTS}) p LEFT JOIN shop_category_names t
  ON p.product_category_name = t.product_category_name
"""

DIM_CUSTOMER = """
SELECT customer_id, customer_city, customer_state, customer_zip_code_prefix FROM shop_customers
"""

DIM_ORDER = f"""
SELECT o.order_id, o.order_status, o.order_approved_at, o.order_delivered_carrier_date,
       o.order_delivered_customer_date, o.order_estimated_delivery_date, r.review_score
FROM ({STG_ORDERS}) o LEFT JOIN ({ORDER_REVIEW_LATEST}) r ON o.order_id = r.order_id
"""

DIM_PAYMENTS = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_sequential NULLS LAST,
                               payment_type NULLS LAST,
                               payment_installments NULLS LAST) AS rn
  FROM shop_order_payments
), totals AS (
  SELECT order_id, sum(payment_value) AS payment_value, count(*) AS payment_methods_count
  FROM shop_order_payments GROUP BY 1
)
SELECT t.order_id, r.payment_type, r.payment_installments, t.payment_value, t.payment_methods_count
FROM totals t JOIN ranked r ON t.order_id IS NOT DISTINCT FROM r.order_id AND r.rn = 1
"""

DIM_DATE = f"""
WITH b AS ({ORDER_DATE_BOUNDS}),
days AS (
  SELECT CAST(d AS DATE) AS full_date, CAST(b.start_date AS DATE) AS s
  FROM b, generate_series(CAST(b.start_date AS DATE), CAST(b.end_date AS DATE), INTERVAL 1 DAY) AS g(d)
  WHERE b.start_date IS NOT NULL
)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
       strftime(full_date, '%B') AS month_name, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month,
       CAST(12 * (year(full_date) - year(s)) + month(full_date) - month(s) AS INTEGER) AS month_index
FROM days
"""

DIM_GEOLOCATION = f"""
SELECT zip_code_prefix, geolocation_city, geolocation_state, geolocation_lat, geolocation_lng
FROM ({STG_GEOLOCATION})
"""

# Statement per job name.
QUERY_SQL: dict[str, str] = {
    "stg_orders": STG_ORDERS,
    "stg_order_items": STG_ORDER_ITEMS,
    "stg_order_reviews": STG_ORDER_REVIEWS,
    "stg_order_payments": STG_ORDER_PAYMENTS,
    "stg_customers": STG_CUSTOMERS,
    "stg_products": STG_PRODUCTS,
    "stg_sellers": STG_SELLERS,
    "stg_category_translation": STG_CATEGORY_TRANSLATION,
    "stg_geolocation": STG_GEOLOCATION,
    "order_date_bounds": ORDER_DATE_BOUNDS,
    "order_review_latest": ORDER_REVIEW_LATEST,
    "fact_sales": FACT_SALES,
    "fact_seller_month": FACT_SELLER_MONTH,
    "seller_months_active": SELLER_MONTHS_ACTIVE,
    "seller_revenue_trend": SELLER_REVENUE_TREND,
    "dim_seller": DIM_SELLER,
    "at_risk_sellers": AT_RISK_SELLERS,
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "dim_order": DIM_ORDER,
    "dim_payments": DIM_PAYMENTS,
    "dim_date": DIM_DATE,
    "dim_geolocation": DIM_GEOLOCATION,
}


# Reports -----------------------------------------------------------------------

def _with_marts(body: str) -> str:
    """Prefix ``body`` with the marts it reads as common table expressions."""
    return f"""
WITH fact_sales AS ({FACT_SALES}),
fact_seller_month AS ({FACT_SELLER_MONTH}),
dim_seller AS ({DIM_SELLER}),
dim_order AS ({DIM_ORDER}),
dim_payments AS ({DIM_PAYMENTS}),
dim_product AS ({DIM_PRODUCT}),
dim_customer AS ({DIM_CUSTOMER}),
dim_date AS ({DIM_DATE}),
dim_geolocation AS ({DIM_GEOLOCATION}),
stg_orders AS ({STG_ORDERS})
{body}
"""


MONTHLY_ACTIVITY = _with_marts("""
SELECT month_index, count(DISTINCT seller_id) AS active_sellers, sum(revenue) AS revenue
FROM fact_seller_month WHERE month_index IS NOT NULL GROUP BY 1
""")

DECLINE_DRIVERS = _with_marts("""
, so AS (
  SELECT DISTINCT f.seller_id, f.order_id FROM fact_sales f JOIN dim_order o ON f.order_id = o.order_id
), per AS (
  SELECT so.seller_id, count(*) AS orders,
         count(*) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL) AS delivered,
         count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late,
         count(*) FILTER (WHERE o.order_delivered_carrier_date IS NULL) AS unshipped,
         count(*) FILTER (WHERE o.order_delivered_customer_date IS NULL) AS undelivered,
         avg(o.review_score) AS avg_review_score
  FROM so JOIN dim_order o ON so.order_id = o.order_id GROUP BY 1
)
SELECT s.seller_id, s.revenue_risk_score, coalesce(p.orders, 0) AS orders,
       coalesce(p.delivered, 0) AS delivered_orders,
       CASE WHEN coalesce(p.delivered, 0) > 0 THEN p.late / p.delivered END AS late_rate,
       CASE WHEN coalesce(p.orders, 0) > 0 THEN p.unshipped / p.orders END AS never_shipped_rate,
       CASE WHEN coalesce(p.orders, 0) > 0 THEN p.undelivered / p.orders END AS never_delivered_rate,
       p.avg_review_score
FROM dim_seller s LEFT JOIN per p ON s.seller_id = p.seller_id
""")

SELLER_SCORECARD = _with_marts(f"""
, drivers AS ({DECLINE_DRIVERS}),
ranks AS (SELECT seller_id, CAST(row_number() OVER (ORDER BY revenue_risk_score, seller_id) AS INTEGER) AS risk_rank
          FROM dim_seller WHERE revenue_risk_score IS NOT NULL)
SELECT s.seller_id, s.seller_state, s.months_active, s.revenue_risk_score, d.late_rate, d.avg_review_score,
       g.geolocation_lat, g.geolocation_lng, r.risk_rank
FROM dim_seller s
LEFT JOIN drivers d ON s.seller_id = d.seller_id
LEFT JOIN dim_geolocation g ON g.zip_code_prefix = s.seller_zip_code_prefix
LEFT JOIN ranks r ON s.seller_id = r.seller_id
""")

RECONCILE_PAYMENTS = _with_marts("""
, i AS (SELECT order_id, round(sum(total_cost), 2) AS items_total FROM fact_sales
        WHERE order_id IS NOT NULL GROUP BY 1),
p AS (SELECT order_id, round(sum(payment_value), 2) AS paid_total FROM shop_order_payments
      WHERE order_id IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(i.order_id, p.order_id) AS order_id, i.items_total, p.paid_total,
             i.order_id IS NOT NULL AS has_i, p.order_id IS NOT NULL AS has_p,
             CAST(round(p.paid_total * 100) AS BIGINT) - CAST(round(i.items_total * 100) AS BIGINT) AS cents
      FROM i FULL JOIN p ON i.order_id = p.order_id)
SELECT order_id, items_total, paid_total, cents / 100.0 AS difference,
       CASE WHEN NOT has_i THEN 'no_items' WHEN NOT has_p THEN 'no_payments'
            WHEN abs(cents) <= 1 THEN 'matched' WHEN cents > 1 THEN 'over' ELSE 'under' END AS status
FROM j
""")

SALES_BY_CATEGORY_MONTH = _with_marts("""
SELECT d.product_category_name_english AS category,
       CAST(f.order_purchase_date_key // 10000 AS INTEGER) AS year,
       CAST(f.order_purchase_date_key // 100 % 100 AS INTEGER) AS month,
       count(*) AS items, count(DISTINCT f.order_id) AS orders, sum(f.total_cost) AS revenue,
       sum(f.freight_value) AS freight, avg(f.price) AS avg_price
FROM fact_sales f LEFT JOIN dim_product d ON f.product_id = d.product_id
GROUP BY 1, 2, 3
""")

TOP_CATEGORIES_BY_REVENUE = _with_marts("""
, t AS (SELECT d.product_category_name_english AS category, sum(f.total_cost) AS revenue, count(*) AS items
        FROM fact_sales f LEFT JOIN dim_product d ON f.product_id = d.product_id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank,
       category, revenue, items
FROM t ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST LIMIT 10
""")

SALES_BY_CUSTOMER_STATE = _with_marts("""
SELECT c.customer_state, count(*) AS items, count(DISTINCT f.order_id) AS orders,
       count(DISTINCT f.customer_id) AS customers, sum(f.total_cost) AS revenue,
       sum(f.total_cost) / nullif(count(DISTINCT f.order_id), 0) AS avg_order_value
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY 1
""")

SALES_CALENDAR_ROLLUP = _with_marts("""
, f AS (SELECT CAST(order_purchase_date_key // 10000 AS INTEGER) AS year,
               CAST((order_purchase_date_key // 100 % 100 - 1) // 3 + 1 AS INTEGER) AS quarter,
               CAST(order_purchase_date_key // 100 % 100 AS INTEGER) AS month, order_id, total_cost
        FROM fact_sales)
SELECT 'month' AS level, year, quarter, month, count(*) AS items, count(DISTINCT order_id) AS orders,
       sum(total_cost) AS revenue FROM f GROUP BY year, quarter, month
UNION ALL
SELECT 'quarter', year, quarter, NULL, count(*), count(DISTINCT order_id), sum(total_cost) FROM f GROUP BY year, quarter
UNION ALL
SELECT 'year', year, NULL, NULL, count(*), count(DISTINCT order_id), sum(total_cost) FROM f GROUP BY year
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), count(DISTINCT order_id), sum(total_cost) FROM f
""")

PAYMENT_MIX_BY_MONTH = _with_marts("""
SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month, p.payment_type,
       count(*) AS orders, sum(p.payment_value) AS payment_value, avg(p.payment_installments) AS avg_installments
FROM dim_payments p LEFT JOIN stg_orders o ON p.order_id = o.order_id
GROUP BY 1, 2, 3
""")

REVIEW_SCORE_BY_CATEGORY = _with_marts("""
, co AS (SELECT DISTINCT d.product_category_name_english AS category, f.order_id
         FROM fact_sales f LEFT JOIN dim_product d ON f.product_id = d.product_id WHERE f.order_id IS NOT NULL)
SELECT co.category, count(*) AS orders, count(o.review_score) AS reviewed_orders,
       avg(o.review_score) AS avg_review_score
FROM co LEFT JOIN dim_order o ON co.order_id = o.order_id GROUP BY 1
""")

DELIVERY_PERFORMANCE_BY_STATE = _with_marts("""
, d AS (SELECT c.customer_state,
               epoch_us(o.order_delivered_customer_date - o.order_purchase_timestamp) / 86400000000.0 AS days,
               o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
        FROM stg_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
        WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL)
SELECT customer_state, count(*) AS delivered_orders, avg(days) AS avg_delivery_days,
       count(*) FILTER (WHERE late) AS late_orders,
       (count(*) FILTER (WHERE late)) / count(*) AS late_rate
FROM d GROUP BY 1
""")

# Exploration --------------------------------------------------------------------

UNDELIVERED_ORDERS = f"""
SELECT order_id, order_status, order_delivered_carrier_date FROM ({STG_ORDERS})
WHERE order_delivered_customer_date IS NULL
"""

CARRIER_BYPASSED_ORDERS = f"""
SELECT order_id, order_status, order_purchase_timestamp, order_delivered_customer_date FROM ({STG_ORDERS})
WHERE order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NOT NULL
"""

MISSING_DATES_BY_STATUS = f"""
SELECT order_status, count(*) AS orders,
       count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS missing_carrier,
       count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS missing_delivery
FROM ({STG_ORDERS}) GROUP BY 1
"""

HEAVILY_SPLIT_PAYMENTS = """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM shop_order_payments WHERE payment_sequential > 5
"""

UNCATEGORISED_PRODUCTS = "SELECT * FROM shop_products WHERE product_category_name IS NULL"

UNTRANSLATED_CATEGORIES = """
SELECT product_category_name, count(*) AS products FROM shop_products p
WHERE product_category_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM shop_category_names n WHERE n.product_category_name = p.product_category_name)
GROUP BY 1
"""

SELLERS_WITHOUT_GEOLOCATION = """
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM shop_sellers s
WHERE seller_zip_code_prefix IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM shop_geolocation g WHERE g.geolocation_zip_code_prefix = s.seller_zip_code_prefix)
"""

ORDERS_WITHOUT_PAYMENT = """
SELECT o.order_id, o.order_status, count(i.order_id) AS items,
       sum(i.price + i.freight_value) AS items_total
FROM shop_orders o LEFT JOIN shop_order_items i ON o.order_id = i.order_id
WHERE NOT EXISTS (SELECT 1 FROM shop_order_payments p WHERE p.order_id = o.order_id)
GROUP BY 1, 2
"""

DUPLICATE_REVIEW_ROWS = """
SELECT r.* FROM shop_order_reviews r
WHERE (SELECT count(*) FROM shop_order_reviews x WHERE x.review_id IS NOT DISTINCT FROM r.review_id) > 1
"""

ORDER_STATUS_COUNTS = "SELECT order_status, count(*) AS orders FROM shop_orders GROUP BY 1"

REVIEW_SCORE_COUNTS = "SELECT review_score, count(*) AS reviews FROM shop_order_reviews GROUP BY 1"

PAYMENT_TYPE_COUNTS = """
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders, sum(payment_value) AS payment_value
FROM shop_order_payments GROUP BY 1
"""


# Quality suite ------------------------------------------------------------------

MODEL_SQL = {
    "stg_customers": STG_CUSTOMERS, "stg_geolocation": STG_GEOLOCATION, "stg_order_items": STG_ORDER_ITEMS,
    "stg_order_payments": STG_ORDER_PAYMENTS, "stg_order_reviews": STG_ORDER_REVIEWS, "stg_orders": STG_ORDERS,
    "stg_products": STG_PRODUCTS, "stg_sellers": STG_SELLERS, "stg_category_translation": STG_CATEGORY_TRANSLATION,
    "order_review_latest": ORDER_REVIEW_LATEST, "order_date_bounds": ORDER_DATE_BOUNDS,
    "fact_sales": FACT_SALES, "fact_seller_month": FACT_SELLER_MONTH, "dim_seller": DIM_SELLER,
    "dim_product": DIM_PRODUCT, "dim_customer": DIM_CUSTOMER, "dim_order": DIM_ORDER,
    "dim_payments": DIM_PAYMENTS, "dim_date": DIM_DATE, "dim_geolocation": DIM_GEOLOCATION,
}

_UNIQUE = [
    ("stg_customers", "customer_id"), ("stg_geolocation", "zip_code_prefix"), ("stg_orders", "order_id"),
    ("stg_orders", "customer_id"), ("stg_products", "product_id"), ("stg_sellers", "seller_id"),
    ("stg_category_translation", "product_category_name"),
    ("stg_category_translation", "product_category_name_english"), ("order_review_latest", "order_id"),
    ("dim_order", "order_id"), ("dim_payments", "order_id"), ("dim_product", "product_id"),
    ("dim_customer", "customer_id"), ("dim_seller", "seller_id"), ("dim_date", "date_key"),
    ("dim_geolocation", "zip_code_prefix"),
]
_NOT_NULL = [
    ("stg_customers", "customer_id"), ("stg_geolocation", "zip_code_prefix"), ("stg_order_items", "order_id"),
    ("stg_order_payments", "order_id"), ("stg_order_reviews", "review_id"), ("stg_order_reviews", "order_id"),
    ("stg_orders", "order_id"), ("stg_orders", "customer_id"), ("stg_products", "product_id"),
    ("stg_sellers", "seller_id"), ("stg_category_translation", "product_category_name"),
    ("stg_category_translation", "product_category_name_english"), ("order_review_latest", "order_id"),
    ("order_date_bounds", "start_date"), ("order_date_bounds", "end_date"), ("fact_sales", "order_id"),
    ("fact_sales", "seller_id"), ("fact_sales", "product_id"), ("fact_sales", "customer_id"),
    ("fact_sales", "order_purchase_date_key"), ("dim_order", "order_id"), ("dim_payments", "order_id"),
    ("dim_product", "product_id"), ("dim_customer", "customer_id"), ("dim_seller", "seller_id"),
    ("dim_date", "date_key"), ("dim_geolocation", "zip_code_prefix"), ("fact_seller_month", "seller_id"),
]
_RELATIONSHIPS = [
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
]


def _unique_rows(m: str, c: str) -> str:
    return (f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, count(*) AS occurrences "
            f"FROM ({MODEL_SQL[m]}) WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1")


def _not_null_row(m: str, c: str) -> str:
    return (f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
            f"FROM ({MODEL_SQL[m]})")


def _relationship_row(child: str, c: str, parent: str, pc: str, sev: str) -> str:
    return (f"SELECT '{child}' AS child, '{c}' AS column_name, '{parent}' AS parent, '{pc}' AS parent_column, "
            f"'{sev}' AS severity, count(*) AS orphan_rows FROM ({MODEL_SQL[child]}) ch "
            f"WHERE ch.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({MODEL_SQL[parent]}) pa WHERE pa.{pc} = ch.{c})")


CHECK_UNIQUE_KEYS = "\nUNION ALL\n".join(_unique_rows(m, c) for m, c in _UNIQUE)
CHECK_NOT_NULL = "\nUNION ALL\n".join(_not_null_row(m, c) for m, c in _NOT_NULL)
CHECK_RELATIONSHIPS = "\nUNION ALL\n".join(_relationship_row(*r) for r in _RELATIONSHIPS)

CHECK_DELIVERY_AFTER_PURCHASE = f"""
SELECT order_id, order_purchase_timestamp, order_delivered_customer_date FROM ({STG_ORDERS})
WHERE order_delivered_customer_date < order_purchase_timestamp
"""

CHECK_MONTHS_ACTIVE_POSITIVE = f"SELECT seller_id, months_active FROM ({DIM_SELLER}) WHERE months_active < 1"

CHECK_NON_NEGATIVE_AMOUNTS = f"""
SELECT 'fact_sales' AS source_table, order_id AS id, price, freight_value FROM ({FACT_SALES})
WHERE price < 0 OR freight_value < 0
UNION ALL
SELECT 'dim_payments', order_id, payment_value, NULL FROM ({DIM_PAYMENTS}) WHERE payment_value < 0
UNION ALL
SELECT 'fact_seller_month', seller_id, revenue, NULL FROM ({FACT_SELLER_MONTH}) WHERE revenue < 0
"""

_STATUS = "CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END"

QUALITY_REPORT = "SELECT *, " + _STATUS + " AS status FROM (\n" + "\nUNION ALL\n".join(
    [f"SELECT '{m}' AS model, 'unique' AS check_name, '{c}' AS column_name, CAST(NULL AS VARCHAR) AS target, "
     f"'error' AS severity, (SELECT count(*) FROM ({_unique_rows(m, c)})) AS failures" for m, c in _UNIQUE]
    + [f"SELECT model, 'not_null', column_name, NULL, 'error', null_rows FROM ({_not_null_row(m, c)})"
       for m, c in _NOT_NULL]
    + [f"SELECT child, 'relationship', column_name, parent, severity, orphan_rows FROM ({_relationship_row(*r)})"
       for r in _RELATIONSHIPS]
    + [f"SELECT 'custom', '{n}', NULL, NULL, 'error', (SELECT count(*) FROM ({q}))"
       for n, q in (("check_delivery_after_purchase", CHECK_DELIVERY_AFTER_PURCHASE),
                    ("check_months_active_positive", CHECK_MONTHS_ACTIVE_POSITIVE),
                    ("check_non_negative_amounts", CHECK_NON_NEGATIVE_AMOUNTS))]
) + "\n)"

# Profiles of the raw tables ----------------------------------------------------------

_RAW_COLUMNS = {
    "shop_orders": [("order_id", "string"), ("customer_id", "string"), ("order_status", "string"),
                    ("order_purchase_timestamp", "string"), ("order_approved_at", "string"),
                    ("order_delivered_carrier_date", "string"), ("order_delivered_customer_date", "string"),
                    ("order_estimated_delivery_date", "string")],
    "shop_order_items": [("order_id", "string"), ("order_item_id", "bigint"), ("product_id", "string"),
                         ("seller_id", "string"), ("shipping_limit_date", "string"), ("price", "double"),
                         ("freight_value", "double")],
    "shop_order_payments": [("order_id", "string"), ("payment_sequential", "bigint"), ("payment_type", "string"),
                            ("payment_installments", "bigint"), ("payment_value", "double")],
    "shop_order_reviews": [("review_id", "string"), ("order_id", "string"), ("review_score", "bigint"),
                           ("review_comment_title", "string"), ("review_comment_message", "string"),
                           ("review_creation_date", "string"), ("review_answer_timestamp", "string")],
    "shop_customers": [("customer_id", "string"), ("customer_unique_id", "string"),
                       ("customer_zip_code_prefix", "bigint"), ("customer_city", "string"),
                       ("customer_state", "string")],
    "shop_sellers": [("seller_id", "string"), ("seller_zip_code_prefix", "bigint"), ("seller_city", "string"),
                     ("seller_state", "string")],
    "shop_products": [("product_id", "string"), ("product_category_name", "string"),
                      ("product_name_lenght", "double"), ("product_description_lenght", "double"),
                      ("product_photos_qty", "double"), ("product_weight_g", "double"),
                      ("product_length_cm", "double"), ("product_height_cm", "double"),
                      ("product_width_cm", "double")],
    "shop_geolocation": [("geolocation_zip_code_prefix", "bigint"), ("geolocation_lat", "double"),
                         ("geolocation_lng", "double"), ("geolocation_city", "string"),
                         ("geolocation_state", "string")],
    "shop_category_names": [("product_category_name", "string"), ("product_category_name_english", "string")],
}

TABLE_INFO = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, {len(cols)} AS column_count, "
    f"{i + 1} AS ordinal, '{c}' AS column_name, '{ty}' AS data_type"
    for t, cols in _RAW_COLUMNS.items() for i, (c, ty) in enumerate(cols)
)

NULL_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) AS row_count FROM {t}"
    for t, cols in _RAW_COLUMNS.items() for c, _ in cols
)

NULL_FRACTIONS = f"""
SELECT table_name, column_name, CASE WHEN row_count > 0 THEN nulls / row_count END AS null_fraction,
       CASE WHEN row_count > 0 THEN nulls / row_count > 0.5 END AS mostly_empty
FROM ({NULL_COUNTS})
"""

DESCRIBE_RAW_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM {t}"
    for t, cols in _RAW_COLUMNS.items() for c, ty in cols if ty != "string"
)

_KEYS = [
    ("shop_orders", ["order_id"]), ("shop_customers", ["customer_id"]), ("shop_products", ["product_id"]),
    ("shop_sellers", ["seller_id"]), ("shop_category_names", ["product_category_name"]),
    ("shop_order_items", ["order_id", "order_item_id"]), ("shop_order_payments", ["order_id", "payment_sequential"]),
    ("shop_order_reviews", ["review_id"]), ("shop_order_reviews", ["review_id", "order_id"]),
    ("shop_geolocation", ["geolocation_zip_code_prefix"]),
]

KEY_UNIQUENESS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{', '.join(k)}' AS key_columns, count(*) FILTER (WHERE n > 1) AS repeated_keys, "
    f"count(*) FILTER (WHERE n > 1) = 0 AS is_unique FROM (SELECT count(*) AS n FROM {t} GROUP BY {', '.join(k)})"
    for t, k in _KEYS
)

QUERY_SQL.update({
    "monthly_activity": MONTHLY_ACTIVITY,
    "decline_drivers": DECLINE_DRIVERS,
    "seller_scorecard": SELLER_SCORECARD,
    "reconcile_payments": RECONCILE_PAYMENTS,
    "sales_by_category_month": SALES_BY_CATEGORY_MONTH,
    "top_categories_by_revenue": TOP_CATEGORIES_BY_REVENUE,
    "sales_by_customer_state": SALES_BY_CUSTOMER_STATE,
    "sales_calendar_rollup": SALES_CALENDAR_ROLLUP,
    "payment_mix_by_month": PAYMENT_MIX_BY_MONTH,
    "review_score_by_category": REVIEW_SCORE_BY_CATEGORY,
    "delivery_performance_by_state": DELIVERY_PERFORMANCE_BY_STATE,
    "undelivered_orders": UNDELIVERED_ORDERS,
    "carrier_bypassed_orders": CARRIER_BYPASSED_ORDERS,
    "missing_dates_by_status": MISSING_DATES_BY_STATUS,
    "heavily_split_payments": HEAVILY_SPLIT_PAYMENTS,
    "uncategorised_products": UNCATEGORISED_PRODUCTS,
    "untranslated_categories": UNTRANSLATED_CATEGORIES,
    "sellers_without_geolocation": SELLERS_WITHOUT_GEOLOCATION,
    "orders_without_payment": ORDERS_WITHOUT_PAYMENT,
    "duplicate_review_rows": DUPLICATE_REVIEW_ROWS,
    "order_status_counts": ORDER_STATUS_COUNTS,
    "review_score_counts": REVIEW_SCORE_COUNTS,
    "payment_type_counts": PAYMENT_TYPE_COUNTS,
    "check_unique_keys": CHECK_UNIQUE_KEYS,
    "check_not_null": CHECK_NOT_NULL,
    "check_relationships": CHECK_RELATIONSHIPS,
    "check_delivery_after_purchase": CHECK_DELIVERY_AFTER_PURCHASE,
    "check_months_active_positive": CHECK_MONTHS_ACTIVE_POSITIVE,
    "check_non_negative_amounts": CHECK_NON_NEGATIVE_AMOUNTS,
    "quality_report": QUALITY_REPORT,
    "table_info": TABLE_INFO,
    "null_counts": NULL_COUNTS,
    "null_fractions": NULL_FRACTIONS,
    "describe_raw_tables": DESCRIBE_RAW_TABLES,
    "key_uniqueness": KEY_UNIQUENESS,
})


def _profile_column(t: str, c: str, ty: str) -> str:
    numeric = ty != "string"
    zeros = f"(SELECT count(*) FROM v WHERE x = 0)" if numeric else "CAST(NULL AS BIGINT)"
    negatives = f"(SELECT count(*) FROM v WHERE x < 0)" if numeric else "CAST(NULL AS BIGINT)"
    lengths = ("CAST(NULL AS INTEGER), CAST(NULL AS INTEGER)" if numeric else
               "(SELECT CAST(min(length(x)) AS INTEGER) FROM v), (SELECT CAST(max(length(x)) AS INTEGER) FROM v)")
    return f"""
SELECT * FROM (
  WITH v AS (SELECT {c} AS x FROM {t}),
  c AS (SELECT x, count(*) AS n FROM v WHERE x IS NOT NULL GROUP BY x),
  top AS (SELECT x, n FROM c ORDER BY n DESC, x ASC LIMIT 1)
  SELECT '{t}' AS table_name, '{c}' AS column_name, (SELECT count(*) FROM v) AS rows,
         (SELECT count(*) FROM v WHERE x IS NULL) AS nulls, (SELECT count(*) FROM c) AS distinct_values,
         {zeros} AS zeros, {negatives} AS negatives,
         (SELECT CAST(min(x) AS VARCHAR) FROM v) AS min_value, (SELECT CAST(max(x) AS VARCHAR) FROM v) AS max_value,
         {lengths},
         (SELECT CAST(x AS VARCHAR) FROM top) AS top_value, (SELECT n FROM top) AS top_count
)"""


# Numbers print in DuckDB's shortest plain form (58.9, 100.0, 10000000.0); texts compare in code-point order.
PROFILE_COLUMNS = "\nUNION ALL\n".join(
    _profile_column(t, c, ty) for t, cols in _RAW_COLUMNS.items() for c, ty in cols)

QUERY_SQL["profile_columns"] = PROFILE_COLUMNS

CATEGORY_REVENUE_TREND = _with_marts("""
, b AS (SELECT min(order_purchase_timestamp) AS s FROM stg_orders),
monthly AS (
  SELECT d.product_category_name_english AS category,
         CAST(12 * (f.order_purchase_date_key // 10000 - year(b.s))
              + f.order_purchase_date_key // 100 % 100 - month(b.s) AS INTEGER) AS month_index,
         sum(f.total_cost) AS revenue
  FROM fact_sales f LEFT JOIN dim_product d ON f.product_id = d.product_id CROSS JOIN b
  GROUP BY 1, 2),
fit AS (
  SELECT category, count(*) AS n, avg(revenue) AS mean_revenue,
         CASE WHEN count(*) >= 2 THEN regr_slope(revenue, month_index) END AS slope
  FROM monthly WHERE month_index BETWEEN 4 AND 23 AND revenue IS NOT NULL GROUP BY 1),
active AS (SELECT category, count(month_index) AS months_active FROM monthly GROUP BY 1)
SELECT a.category, a.months_active, coalesce(f.n, 0) AS n, f.mean_revenue, f.slope,
       CASE WHEN f.n >= 12 AND f.mean_revenue > 0 THEN f.slope / f.mean_revenue END AS revenue_risk_score
FROM active a LEFT JOIN fit f ON a.category IS NOT DISTINCT FROM f.category
""")

SELLER_COHORT_RETENTION = f"""
WITH fsm AS (SELECT seller_id, month_index FROM ({FACT_SELLER_MONTH})
             WHERE month_index IS NOT NULL AND seller_id IS NOT NULL),
first AS (SELECT seller_id, min(month_index) AS cohort_month FROM fsm GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT f.cohort_month, CAST(m.month_index - f.cohort_month AS INTEGER) AS months_since_first,
       count(*) AS active_sellers, s.cohort_size, count(*) / s.cohort_size AS retention
FROM fsm m JOIN first f ON m.seller_id = f.seller_id JOIN sizes s ON f.cohort_month = s.cohort_month
GROUP BY f.cohort_month, m.month_index - f.cohort_month, s.cohort_size
"""

QUERY_SQL["category_revenue_trend"] = CATEGORY_REVENUE_TREND
QUERY_SQL["seller_cohort_retention"] = SELLER_COHORT_RETENTION

LATE_DELIVERY_BY_ROUTE = _with_marts("""
, routes AS (
  SELECT DISTINCT s.seller_state, c.customer_state, o.order_id, o.order_delivered_customer_date,
         o.order_estimated_delivery_date
  FROM (SELECT DISTINCT seller_id, order_id, customer_id FROM fact_sales WHERE order_id IS NOT NULL) f
  JOIN dim_order o ON f.order_id = o.order_id
  LEFT JOIN dim_seller s ON f.seller_id = s.seller_id
  LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
  WHERE o.order_delivered_customer_date IS NOT NULL)
SELECT seller_state, customer_state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       (count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)) / count(*) AS late_rate
FROM routes GROUP BY 1, 2
""")

QUERY_SQL["late_delivery_by_route"] = LATE_DELIVERY_BY_ROUTE

BI_REPORT_MEASURES = _with_marts("""
, f AS (SELECT *, CAST(order_purchase_date_key // 10000 AS INTEGER) AS year,
               CAST(order_purchase_date_key // 100 % 100 AS INTEGER) AS month FROM fact_sales),
per_order AS (SELECT order_id, year, month, count(*) AS items, sum(total_cost) AS revenue,
                     sum(freight_value) AS freight
              FROM f WHERE order_id IS NOT NULL GROUP BY order_id, year, month),
sellers AS (SELECT year, month, count(DISTINCT seller_id) AS active_sellers FROM f GROUP BY year, month),
page AS (
  SELECT p.year, p.month, count(*) AS orders, sum(p.items) AS items, sum(p.revenue) AS revenue,
         sum(p.freight) / nullif(sum(p.revenue), 0) AS freight_share, avg(p.revenue) AS avg_order_value,
         sum(y.payment_value) AS paid_value,
         (count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date))
           / nullif(count(o.order_delivered_customer_date), 0) AS late_delivery_rate,
         avg(o.review_score) AS avg_review_score
  FROM per_order p LEFT JOIN dim_order o ON p.order_id = o.order_id
  LEFT JOIN dim_payments y ON p.order_id = y.order_id
  GROUP BY p.year, p.month)
SELECT page.year, page.month, orders, items, revenue, freight_share, avg_order_value, s.active_sellers,
       paid_value, late_delivery_rate, avg_review_score
FROM page LEFT JOIN sellers s ON page.year IS NOT DISTINCT FROM s.year AND page.month IS NOT DISTINCT FROM s.month
""")

QUERY_SQL["bi_report_measures"] = BI_REPORT_MEASURES

DECLINE_DRIVER_SHIFT = _with_marts("""
, b AS (SELECT min(order_purchase_timestamp) AS s FROM stg_orders),
m AS (SELECT o.order_id, 12 * (year(o.order_purchase_timestamp) - year(b.s))
                         + month(o.order_purchase_timestamp) - month(b.s) AS mon
      FROM stg_orders o CROSS JOIN b),
f AS (SELECT DISTINCT seller_id, order_id FROM fact_sales WHERE order_id IS NOT NULL),
x AS (SELECT f.seller_id, d.*, m.mon,
             d.order_delivered_customer_date IS NOT NULL AS dlv,
             d.order_delivered_customer_date > d.order_estimated_delivery_date AS late
      FROM f JOIN dim_order d ON f.order_id = d.order_id LEFT JOIN m ON f.order_id = m.order_id),
per AS (
  SELECT seller_id,
         count(*) FILTER (WHERE mon BETWEEN 4 AND 13) AS early_orders,
         (count(*) FILTER (WHERE mon BETWEEN 4 AND 13 AND late))
           / nullif(count(*) FILTER (WHERE mon BETWEEN 4 AND 13 AND dlv), 0) AS early_late_rate,
         avg(review_score) FILTER (WHERE mon BETWEEN 4 AND 13) AS early_review_score,
         count(*) FILTER (WHERE mon BETWEEN 14 AND 23) AS recent_orders,
         (count(*) FILTER (WHERE mon BETWEEN 14 AND 23 AND late))
           / nullif(count(*) FILTER (WHERE mon BETWEEN 14 AND 23 AND dlv), 0) AS recent_late_rate,
         avg(review_score) FILTER (WHERE mon BETWEEN 14 AND 23) AS recent_review_score
  FROM x GROUP BY seller_id)
SELECT s.seller_id, s.revenue_risk_score, coalesce(p.early_orders, 0) AS early_orders, p.early_late_rate,
       p.early_review_score, coalesce(p.recent_orders, 0) AS recent_orders, p.recent_late_rate,
       p.recent_review_score
FROM dim_seller s LEFT JOIN per p ON s.seller_id = p.seller_id
""")

QUERY_SQL["decline_driver_shift"] = DECLINE_DRIVER_SHIFT

LATE_ORDER_CAUSES = _with_marts(f"""
, stg_order_items AS ({STG_ORDER_ITEMS}),
h AS (
  SELECT i.seller_id, i.order_id,
         any_value(o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late,
         any_value(o.order_delivered_carrier_date) > min(i.shipping_limit_date) AS slow
  FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id GROUP BY 1, 2),
per AS (
  SELECT seller_id, count(*) FILTER (WHERE late) AS late_orders, count(*) FILTER (WHERE late AND slow) AS after_late,
         count(*) FILTER (WHERE late AND NOT slow) AS after_timely,
         count(*) FILTER (WHERE late AND slow IS NULL) AS unknown,
         count(*) FILTER (WHERE slow) / nullif(count(slow), 0) AS late_handover_rate
  FROM h GROUP BY 1)
SELECT s.seller_id, s.revenue_risk_score, coalesce(p.late_orders, 0), coalesce(p.after_late, 0),
       coalesce(p.after_timely, 0), coalesce(p.unknown, 0), p.late_handover_rate
FROM dim_seller s LEFT JOIN per p ON s.seller_id = p.seller_id
""")

QUERY_SQL["late_order_causes"] = LATE_ORDER_CAUSES

SELLER_DECLINE_START = f"""
WITH m AS ({FACT_SELLER_MONTH}), t AS ({SELLER_REVENUE_TREND}),
r AS (
  SELECT m.*, t.revenue_risk_score, row_number() OVER (PARTITION BY m.seller_id ORDER BY month_index) AS k,
         count(*) OVER (PARTITION BY m.seller_id) AS n
  FROM m JOIN t ON m.seller_id = t.seller_id
  WHERE month_index BETWEEN 4 AND 23 AND revenue IS NOT NULL AND revenue_risk_score IS NOT NULL),
splits AS (
  SELECT a.seller_id, a.revenue_risk_score, a.month_index, a.k,
         avg(b.revenue) FILTER (b.k < a.k) AS mean_before, avg(b.revenue) FILTER (b.k >= a.k) AS mean_after,
         var_pop(b.revenue) FILTER (b.k < a.k) * (a.k - 1) + var_pop(b.revenue) FILTER (b.k >= a.k) * (a.n - a.k + 1) AS apart,
         var_pop(b.revenue) * a.n AS whole, max(b.revenue) > min(b.revenue) AS varies, sum(b.revenue * b.revenue) AS squares
  FROM r a JOIN r b ON a.seller_id = b.seller_id WHERE a.k BETWEEN 4 AND a.n - 2
  GROUP BY a.seller_id, a.revenue_risk_score, a.month_index, a.k, a.n),
best AS (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY round(apart / squares, 12), k) AS place FROM splits)
SELECT seller_id, revenue_risk_score, CASE WHEN varies AND mean_after < mean_before THEN month_index END,
       mean_before, mean_after, CASE WHEN varies THEN 1 - apart / whole END
FROM best WHERE place = 1
"""

# Great-circle distance in km between the points (a.lat, a.lng) and (b.lat, b.lng).
_KM = """2 * 6371 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
  + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2)))"""
_POINTS = f"""SELECT zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM ({DIM_GEOLOCATION})
  WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL"""

NEAREST_SELLERS = f"""
WITH p AS ({_POINTS}),
a AS (SELECT DISTINCT p.* FROM shop_customers JOIN p ON customer_zip_code_prefix = zip),
b AS (SELECT seller_id, revenue_risk_score, p.* FROM ({DIM_SELLER}) JOIN p ON seller_zip_code_prefix = zip),
d AS (SELECT a.zip, b.seller_id, b.revenue_risk_score, {_KM} AS km FROM a CROSS JOIN b)
SELECT zip, CAST(row_number() OVER (PARTITION BY zip ORDER BY round(km, 6), seller_id) AS INTEGER) AS rank, seller_id, km, revenue_risk_score
FROM d QUALIFY rank <= 5
"""

LATE_RATE_FOR_DISTANCE = f"""
WITH p AS ({_POINTS}), dim_seller AS ({DIM_SELLER}), o AS ({STG_ORDERS}),
d AS (
  SELECT seller_id, order_id, any_value(late) AS late, any_value(km) AS km
  FROM (SELECT i.seller_id, i.order_id, {_KM} AS km,
               coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, FALSE) AS late
        FROM shop_order_items i JOIN o ON i.order_id = o.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
        JOIN p a ON c.customer_zip_code_prefix = a.zip JOIN dim_seller s ON i.seller_id = s.seller_id
        JOIN p b ON s.seller_zip_code_prefix = b.zip WHERE o.order_delivered_customer_date IS NOT NULL)
  GROUP BY 1, 2),
e AS (SELECT *, avg(CAST(late AS INTEGER)) OVER (PARTITION BY floor(km / 100)) AS expected FROM d)
SELECT s.seller_id, any_value(s.revenue_risk_score), count(e.km), avg(e.km), avg(CAST(e.late AS INTEGER)), avg(e.expected)
FROM dim_seller s LEFT JOIN e ON s.seller_id = e.seller_id GROUP BY 1
"""

QUERY_SQL |= {"seller_decline_start": SELLER_DECLINE_START, "nearest_sellers": NEAREST_SELLERS,
              "late_rate_for_distance": LATE_RATE_FOR_DISTANCE}
