"""Business reports over the marts: who is declining, why, and how sales break down."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import month_of_key, months_since, year_of_key
from marketlens.operators.ranking import global_row_number
from marketlens.plans.marts import calendar_origin_key
from marketlens.operators.trend import DEFAULT_BAND, DEFAULT_MIN_PERIODS, series_trend


def at_risk_sellers(dim_seller: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the lowest revenue risk score, and the scored cohort size.

    No filter on sign: with fewer than ``k`` declining sellers the list goes on
    with the slowest growers. The top-k is a ``TakeOrderedAndProject`` (each
    task keeps its own ``k`` best, so only ``k`` rows per task reach the final
    merge) and the cohort size is a scalar subquery over the same scores.
    """
    scored = dim_seller.filter(F.col("revenue_risk_score").isNotNull())
    cohort = scored.select(F.count(F.lit(1))).scalar()
    top = scored.orderBy(F.col("revenue_risk_score").asc(), F.col("seller_id").asc()).limit(k)
    # The window runs over at most k rows, after the limit.
    rank = F.row_number().over(Window.orderBy(F.col("revenue_risk_score").asc(), F.col("seller_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "seller_id", "seller_city", "seller_state", "months_active", "revenue_risk_score",
        cohort.alias("scored_sellers"),
    )


def monthly_activity(seller_month: DataFrame) -> DataFrame:
    """Active sellers and revenue per dated month: the evidence for the trend band.

    The series has one row per (seller, month), so counting sellers per month
    counts distinct sellers without a distinct aggregate.
    """
    return seller_month.filter(F.col("month_index").isNotNull()).groupBy("month_index").agg(
        F.count("seller_id").alias("active_sellers"),
        F.sum("revenue").alias("revenue"),
    )


def reconcile_payments(fact_sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order, items' total cost against the amount paid, compared in whole cents.

    ``fact_sales`` may be the fact or its item-grain lines (``sales_lines``),
    which give the same sums without the order lookup. Both sides are reduced
    to one row per order before the full outer join.
    """
    items = fact_sales.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.round(F.sum("total_cost"), 2).alias("items_total"))
    paid = payments.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.round(F.sum("payment_value"), 2).alias("paid_total"))
    j = items.withColumn("_i", F.lit(True)).join(paid.withColumn("_p", F.lit(True)), "order_id", "full")
    cents = (F.round(F.col("paid_total") * 100).cast("bigint") - F.round(F.col("items_total") * 100).cast("bigint"))
    status = (
        F.when(F.col("_i").isNull(), "no_items")
        .when(F.col("_p").isNull(), "no_payments")
        .when(F.abs(cents) <= 1, "matched")
        .when(cents > 1, "over")
        .otherwise("under")
    )
    return j.select("order_id", "items_total", "paid_total", (cents / F.lit(100.0)).alias("difference"),
                    status.alias("status"))


def _purchase_parts(key: Column) -> list[Column]:
    year = year_of_key(key)
    month = month_of_key(key)
    return [year.alias("year"), ((month - 1) / 3 + 1).cast("int").alias("quarter"), month.alias("month")]


def sales_by_category_month(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, freight, items and orders per English category and purchase month."""
    cats = dim_product.select("product_id", F.col("product_category_name_english").alias("category"))
    year, _, month = _purchase_parts(F.col("order_purchase_date_key"))
    return fact_sales.join(cats, "product_id", "left").groupBy("category", year, month).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_cost").alias("revenue"),
        F.sum("freight_value").alias("freight"),
        F.avg("price").alias("avg_price"),
    )


def top_categories_by_revenue(fact_sales: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` English categories with the highest revenue over the whole history.

    Needs only item-grain columns, so ``sales_lines`` serves as well as the
    fact. Sales are summed per product before meeting the product dimension, so a
    product sold very widely joins as one row instead of sending all its items
    to one join task.
    """
    cats = dim_product.select("product_id", F.col("product_category_name_english").alias("category"))
    per_product = fact_sales.groupBy("product_id").agg(
        F.sum("total_cost").alias("_revenue"), F.count(F.lit(1)).alias("_items"))
    totals = per_product.join(cats, "product_id", "left").groupBy("category").agg(
        F.sum("_revenue").alias("revenue"), F.sum("_items").alias("items"))
    order = [F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last()]
    top = totals.orderBy(*order).limit(k)
    # The window runs over at most k rows, after the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "category", "revenue", "items")


def sales_by_customer_state(fact_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue, items, orders and buyers per customer state.

    Sales are first reduced to one row per (order, customer), so the join to
    customers carries orders rather than items; an order has one customer, so
    counting orders per state after that needs no distinct aggregate.
    """
    per_order = fact_sales.groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("total_cost").alias("_revenue"))
    states = dim_customer.select("customer_id", "customer_state")
    j = per_order.join(states, "customer_id", "left")
    out = j.groupBy("customer_state").agg(
        F.sum("_items").alias("items"),
        F.count("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("_revenue").alias("revenue"),
    )
    return out.withColumn("avg_order_value", F.try_divide(F.col("revenue"), F.col("orders").cast("double")))


def sales_calendar_rollup(fact_sales: DataFrame) -> DataFrame:
    """Revenue and volumes at month, quarter, year and total level of purchase date.

    An order has one purchase date, so sales are first reduced to one row per
    (month, order) and distinct orders at every level are plain counts. The
    total comes from a global aggregate, so it is present even without sales.
    """
    per_order = fact_sales.groupBy(*_purchase_parts(F.col("order_purchase_date_key")), "order_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("total_cost").alias("_revenue"))
    measures = [F.sum("_items").alias("items"), F.count("order_id").alias("orders"),
                F.sum("_revenue").alias("revenue")]
    rolled = per_order.rollup("year", "quarter", "month").agg(F.grouping_id().alias("_g"), *measures).filter(
        F.col("_g") != 7)
    level = F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter").otherwise("year")
    levels = rolled.select(level.alias("level"), "year", "quarter", "month", "items", "orders", "revenue")
    total = per_order.agg(*measures).select(
        F.lit("total").alias("level"), *[F.lit(None).cast("int").alias(c) for c in ("year", "quarter", "month")],
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"), "orders", "revenue")
    return levels.unionByName(total)


def seller_orders(fact_sales: DataFrame, dim_order: DataFrame) -> DataFrame:
    """Distinct (seller, order) pairs with the order's dates and latest review score.

    A basket with several units from one seller counts once; orders missing from
    the order dimension are left out.
    """
    pairs = fact_sales.filter(F.col("order_id").isNotNull()).select("seller_id", "order_id").distinct()
    return pairs.join(dim_order, "order_id", "inner")


def decline_drivers(dim_seller: DataFrame, fact_sales: DataFrame, dim_order: DataFrame) -> DataFrame:
    """Beside each seller's risk score: late, never-shipped and never-delivered rates and mean review."""
    so = seller_orders(fact_sales, dim_order)
    delivered = F.col("order_delivered_customer_date").isNotNull()
    late = delivered & F.col("order_estimated_delivery_date").isNotNull() & (
        F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    per_seller = so.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.count_if(delivered).alias("_delivered"),
        F.count_if(late).alias("_late"),
        F.count_if(F.col("order_delivered_carrier_date").isNull()).alias("_unshipped"),
        F.count_if(~delivered).alias("_undelivered"),
        F.avg("review_score").alias("avg_review_score"),
    )
    j = dim_seller.select("seller_id", "revenue_risk_score").join(per_seller, "seller_id", "left")
    orders = F.coalesce(F.col("_orders"), F.lit(0))
    delivered_n = F.coalesce(F.col("_delivered"), F.lit(0))

    def rate(num: str, den: Column) -> Column:
        return F.try_divide(F.col(num).cast("double"), F.when(den > 0, den).cast("double"))

    return j.select(
        "seller_id", "revenue_risk_score", orders.alias("orders"), delivered_n.alias("delivered_orders"),
        rate("_late", delivered_n).alias("late_rate"),
        rate("_unshipped", orders).alias("never_shipped_rate"),
        rate("_undelivered", orders).alias("never_delivered_rate"),
        "avg_review_score",
    )


DRIVERS = ("late_rate", "never_shipped_rate", "never_delivered_rate", "avg_review_score")


def decline_driver_effects(drivers: DataFrame) -> DataFrame:
    """How strongly each decline driver goes with the sellers' risk score, alone and beside the others.

    ``drivers`` holds the rows of :func:`decline_drivers`; sellers without a score
    or with a missing driver are left out. ``correlation`` is Pearson's, ``effect``
    the coefficient of a least-squares fit on all drivers, everything scaled to
    standard deviation 1. Such a fit depends on the pairwise covariances alone,
    so the sellers are reduced to one row of them before it is solved. Drivers that
    never vary get NULLs and stay out of the fit; ``effect`` is NULL when the fit
    has no single solution.
    """
    names = ("revenue_risk_score", *DRIVERS)
    used = drivers.select(*names).dropna()
    # Scores are quotients of sums, so a spread below rounding noise counts as none.
    spread = [F.coalesce(F.max(c) - F.min(c) > 1e-12, F.lit(False)) for c in names]
    pairs = [F.covar_pop(a, b) for a in names for b in names]
    summary = used.agg(F.count(F.lit(1)).alias("sellers"), F.array(*spread).alias("varies"),
                       F.array(*pairs).alias("covariances"))

    # Defined here so that it travels with the job: the package need not be installed on executors.
    def standardised_fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(DRIVERS) + 1
        for batch in batches:
            for sellers, varies, covariances in batch.itertuples(index=False):
                correlation, effect = np.full(size, np.nan), np.full(size, np.nan)
                used = [i for i in range(size) if varies[i]]  # the score comes first
                if varies[0] and len(used) > 1:
                    among = np.array(covariances, dtype=float).reshape(size, size)[np.ix_(used, used)]
                    deviation = np.sqrt(np.diag(among))
                    among = among / np.outer(deviation, deviation)
                    correlation[used] = among[0]
                    if sellers >= len(used) and np.linalg.eigvalsh(among[1:, 1:])[0] > 1e-10:
                        effect[used[1:]] = np.linalg.solve(among[1:, 1:], among[0, 1:])
                rows = pd.DataFrame({"driver": DRIVERS, "sellers": sellers, "correlation": correlation[1:],
                                     "effect": effect[1:]})
                yield rows.astype(object).where(rows.notna(), None)

    return summary.mapInPandas(standardised_fit, "driver string, sellers bigint, correlation double, effect double")


def late_order_causes(dim_seller: DataFrame, stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Per seller, late deliveries split by whether the seller handed the order over in time.

    A seller must hand an order to the carrier by the earliest shipping limit among
    its own items in it. Late orders after a late handover point at the seller,
    those after a timely one at the carrier. Items are reduced to one row per
    seller and order before they meet the orders, on the evenly spread order ID.
    """
    limits = stg_items.filter(F.col("order_id").isNotNull()).groupBy("seller_id", "order_id").agg(
        F.min("shipping_limit_date").alias("limit"))
    late_handover = F.col("order_delivered_carrier_date") > F.col("limit")
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    per_seller = limits.join(stg_orders, "order_id").groupBy("seller_id").agg(
        F.count_if(late).alias("late_orders"),
        F.count_if(late & late_handover).alias("late_after_late_handover"),
        F.count_if(late & ~late_handover).alias("late_after_timely_handover"),
        F.count_if(late & late_handover.isNull()).alias("late_handover_unknown"),
        F.avg(late_handover.cast("int")).alias("late_handover_rate"),
    )
    counts = ("late_orders", "late_after_late_handover", "late_after_timely_handover", "late_handover_unknown")
    return dim_seller.select("seller_id", "revenue_risk_score").join(per_seller, "seller_id", "left").select(
        "seller_id", "revenue_risk_score", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "late_handover_rate")


def seller_scorecard(dim_seller: DataFrame, drivers: DataFrame, dim_geolocation: DataFrame) -> DataFrame:
    """Sellers with place, coordinates, decline drivers and their rank by risk score."""
    scored = dim_seller.filter(F.col("revenue_risk_score").isNotNull()).select(
        "seller_id", "revenue_risk_score")
    ranks = global_row_number(
        scored, [F.col("revenue_risk_score").asc(), F.col("seller_id").asc()], "risk_rank"
    ).select("seller_id", "risk_rank")
    geo = dim_geolocation.select(F.col("zip_code_prefix").alias("seller_zip_code_prefix"),
                                 "geolocation_lat", "geolocation_lng")
    return (
        dim_seller.join(drivers.select("seller_id", "late_rate", "avg_review_score"), "seller_id", "left")
        .join(geo, "seller_zip_code_prefix", "left")
        .join(ranks, "seller_id", "left")
        .select("seller_id", "seller_state", "months_active", "revenue_risk_score", "late_rate",
                "avg_review_score", "geolocation_lat", "geolocation_lng", "risk_rank")
    )


def payment_mix_by_month(dim_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Orders, value and mean instalments by primary payment type and purchase month."""
    purchase = stg_orders.select("order_id", "order_purchase_timestamp")
    ts = F.col("order_purchase_timestamp")
    return dim_payments.join(purchase, "order_id", "left").groupBy(
        F.year(ts).alias("year"), F.month(ts).alias("month"), "payment_type"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("payment_value").alias("payment_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )


def review_score_by_category(fact_sales: DataFrame, dim_product: DataFrame, dim_order: DataFrame) -> DataFrame:
    """Mean latest review score and review coverage per English category.

    Needs only the (product, order) pairs of the sales, so ``sales_lines``
    serves as well as the fact.

    Sales are reduced to distinct (product, order) and then (category, order)
    pairs before meeting the order dimension, so each order counts once per
    category however many units it holds.
    """
    pairs = fact_sales.filter(F.col("order_id").isNotNull()).select("product_id", "order_id").distinct()
    cats = dim_product.select("product_id", F.col("product_category_name_english").alias("category"))
    cat_orders = pairs.join(cats, "product_id", "left").select("category", "order_id").distinct()
    scores = dim_order.select("order_id", "review_score")
    return cat_orders.join(scores, "order_id", "left").groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("review_score").alias("reviewed_orders"),
        F.avg("review_score").alias("avg_review_score"),
    )


def bi_report_measures(fact_sales: DataFrame, dim_order: DataFrame, dim_payments: DataFrame) -> DataFrame:
    """The reporting model's monthly page: the measures analysts slice by purchase month.

    Per purchase year and month: orders, items, revenue, freight share, average
    order value, active sellers, paid value, share of orders delivered late,
    and the mean latest review score. Sales are reduced to one row per order
    before meeting the order and payment dimensions.
    """
    year, _, month = _purchase_parts(F.col("order_purchase_date_key"))
    per_order = fact_sales.filter(F.col("order_id").isNotNull()).groupBy("order_id", year, month).agg(
        F.count(F.lit(1)).alias("_items"), F.sum("total_cost").alias("_revenue"),
        F.sum("freight_value").alias("_freight"))
    sellers = fact_sales.groupBy(year, month).agg(F.count_distinct("seller_id").alias("active_sellers"))
    orders = dim_order.select("order_id", "order_delivered_customer_date", "order_estimated_delivery_date",
                              "review_score")
    paid = dim_payments.select("order_id", "payment_value")
    late = (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    page = per_order.join(orders, "order_id", "left").join(paid, "order_id", "left").groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_items").alias("items"),
        F.sum("_revenue").alias("revenue"),
        F.try_divide(F.sum("_freight"), F.sum("_revenue")).alias("freight_share"),
        F.avg("_revenue").alias("avg_order_value"),
        F.sum("payment_value").alias("paid_value"),
        F.try_divide(F.count_if(late).cast("double"),
                     F.count("order_delivered_customer_date").cast("double")).alias("late_delivery_rate"),
        F.avg("review_score").alias("avg_review_score"),
    )
    # NULL-safe on both parts, so the undated group (orders missing from the order table) keeps its sellers.
    s = sellers.select(F.col("year").alias("_y"), F.col("month").alias("_m"), "active_sellers")
    same = page["year"].eqNullSafe(s["_y"]) & page["month"].eqNullSafe(s["_m"])
    return page.join(s, same, "left").select(
        "year", "month", "orders", "items", "revenue", "freight_share", "avg_order_value", "active_sellers",
        "paid_value", "late_delivery_rate", "avg_review_score")


def category_revenue_trend(fact_sales: DataFrame, dim_product: DataFrame, bounds: DataFrame,
                           band: tuple[int, int] = DEFAULT_BAND,
                           min_periods: int = DEFAULT_MIN_PERIODS) -> DataFrame:
    """The revenue trend score of each English category, on the same month index as sellers.

    Tells whether a declining seller sits in a declining category. Monthly
    revenue per category is pre-summed on the map side, then fitted with the
    same least-squares rule as sellers (observed months of the band only).
    """
    origin = calendar_origin_key(bounds)
    key = F.col("order_purchase_date_key")
    month_index = months_since(year_of_key(key), month_of_key(key), year_of_key(origin), month_of_key(origin))
    cats = dim_product.select("product_id", F.col("product_category_name_english").alias("category"))
    # Summing per (product, month) first keeps a widely sold product to one row per month in the join.
    per_product = fact_sales.groupBy("product_id", month_index.alias("month_index")).agg(
        F.sum("total_cost").alias("_revenue"))
    monthly = per_product.join(cats, "product_id", "left").groupBy("category", "month_index").agg(
        F.sum("_revenue").alias("revenue"))
    return series_trend(monthly, "category", "month_index", "revenue", band, min_periods).select(
        "category", F.col("periods_active").alias("months_active"), "n",
        F.col("mean_value").alias("mean_revenue"), "slope", F.col("score").alias("revenue_risk_score"))


def seller_cohort_retention(seller_month: DataFrame) -> DataFrame:
    """Share of each first-sale cohort still selling k months later.

    A seller's cohort is the first dated month with a sale. For every cohort and
    k, ``active_sellers`` counts cohort members with a sale in month cohort + k,
    and ``retention`` divides by the cohort size. Two aggregates over the
    (seller, month) series and one join on seller; nothing is expanded per pair
    of months.
    """
    dated = seller_month.filter(F.col("month_index").isNotNull() & F.col("seller_id").isNotNull()).select(
        "seller_id", "month_index")
    first = dated.groupBy("seller_id").agg(F.min("month_index").alias("cohort_month"))
    activity = dated.join(first, "seller_id").groupBy(
        "cohort_month", (F.col("month_index") - F.col("cohort_month")).alias("months_since_first")
    ).agg(F.count(F.lit(1)).alias("active_sellers"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return activity.join(sizes, "cohort_month").select(
        "cohort_month", F.col("months_since_first").cast("int").alias("months_since_first"),
        "active_sellers", "cohort_size",
        (F.col("active_sellers") / F.col("cohort_size")).alias("retention"))


def late_delivery_by_route(fact_sales: DataFrame, dim_order: DataFrame, dim_seller: DataFrame,
                           dim_customer: DataFrame) -> DataFrame:
    """Delivered orders, lateness and delivery days per route (seller state to customer state).

    Separates slow carrier routes from slow sellers: an order counts once per
    (seller state, customer state) pair it ships on. Sales are reduced to
    distinct (seller, order, customer) triples before meeting the dimensions,
    which are joined on uniformly spread keys (order, seller, customer).
    """
    triples = fact_sales.filter(F.col("order_id").isNotNull()).select(
        "seller_id", "order_id", "customer_id").distinct()
    orders = dim_order.filter(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
    routes = (
        triples.join(orders, "order_id")
        .join(dim_seller.select("seller_id", "seller_state"), "seller_id", "left")
        .join(dim_customer.select("customer_id", "customer_state"), "customer_id", "left")
        .select("seller_state", "customer_state", "order_id", "order_delivered_customer_date",
                "order_estimated_delivery_date")
        .distinct()
    )
    late = F.col("order_estimated_delivery_date").isNotNull() & (
        F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    return routes.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(late).alias("late_orders"),
    ).withColumn("late_rate", F.col("late_orders") / F.col("delivered_orders"))


def decline_driver_shift(dim_seller: DataFrame, fact_sales: DataFrame, dim_order: DataFrame,
                         stg_orders: DataFrame, bounds: DataFrame,
                         band: tuple[int, int] = DEFAULT_BAND) -> DataFrame:
    """How each seller's service moved across the trend band, beside its risk score.

    The band is split into an early half and a recent half by the order's
    purchase month index; for each half: orders, late rate among delivered
    orders and mean latest review score. A seller whose revenue declines while
    its late rate rises or its reviews fall points at service as the driver.
    Sales are reduced to distinct (seller, order) pairs first; the joins are on
    the uniformly spread order ID, and the per-seller aggregate pre-combines.
    """
    lo, hi = band
    mid = lo + (hi - lo + 1) // 2  # first month of the recent half
    origin = calendar_origin_key(bounds)
    ts = F.col("order_purchase_timestamp")
    month_index = months_since(F.year(ts), F.month(ts), year_of_key(origin), month_of_key(origin))
    months = stg_orders.select("order_id", month_index.alias("_month"))
    pairs = fact_sales.filter(F.col("order_id").isNotNull()).select("seller_id", "order_id").distinct()
    facts = pairs.join(dim_order, "order_id").join(months, "order_id", "left")
    delivered = F.col("order_delivered_customer_date").isNotNull()
    late = delivered & F.col("order_estimated_delivery_date").isNotNull() & (
        F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    early = F.col("_month").between(lo, mid - 1)
    recent = F.col("_month").between(mid, hi)

    def half(cond, name):
        return [
            F.count_if(cond).alias(f"{name}_orders"),
            F.try_divide(F.count_if(cond & late).cast("double"),
                         F.when(F.count_if(cond & delivered) > 0, F.count_if(cond & delivered)).cast("double")
                         ).alias(f"{name}_late_rate"),
            F.avg(F.when(cond, F.col("review_score"))).alias(f"{name}_review_score"),
        ]

    per_seller = facts.groupBy("seller_id").agg(*half(early, "early"), *half(recent, "recent"))
    out = dim_seller.select("seller_id", "revenue_risk_score").join(per_seller, "seller_id", "left")
    return out.select(
        "seller_id", "revenue_risk_score",
        F.coalesce("early_orders", F.lit(0)).alias("early_orders"), "early_late_rate", "early_review_score",
        F.coalesce("recent_orders", F.lit(0)).alias("recent_orders"), "recent_late_rate", "recent_review_score",
    )
