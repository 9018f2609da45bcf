"""Named jobs: each takes a session and a folder of raw tables and returns a DataFrame.

These are the entry points a scheduler or the command line calls. Each one
builds a :class:`MarketModel` over ``<root>/<table>.parquet`` and returns the
plan of one result; nothing runs until the caller acts on the DataFrame, except
for jobs whose purpose is a side effect (loading, storing, exporting), which do
their writes before returning a summary.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import build, cities, decline, distance, explore, links, periods, profiling, quality, reports, versions
from marketlens.plans.marts import MART_NAMES
from marketlens.plans.model import MarketModel
from marketlens.sources import load
from marketlens.sources.raw import RawTables
from marketlens.sources.storage import new_run_dir
from marketlens.streaming import items as item_streams
from marketlens.streaming import revenue as revenue_streams


def _model(spark: SparkSession, root: str, marts: str | None = None) -> MarketModel:
    stored = {name: spark.read.parquet(f"{marts.rstrip('/')}/{name}") for name in MART_NAMES} if marts else None
    return MarketModel.from_folder(spark, root, stored=stored)


# Staging
def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers without the person identifier, one row per raw row (for the customer dimension)."""
    return _model(spark, root).stg_customers


def stg_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Geolocation points collapsed to one row per zip prefix: mean coordinates, modal city and state."""
    return _model(spark, root).stg_geolocation


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order items with the shipping limit parsed; repeated rows kept."""
    return _model(spark, root).stg_order_items


def stg_order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments passed through unchanged; the source of the payment dimension."""
    return _model(spark, root).stg_order_payments


def stg_order_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews without comment text, both timestamps parsed; no deduplication."""
    return _model(spark, root).stg_order_reviews


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with the five lifecycle timestamps parsed; a NULL means the step never happened."""
    return _model(spark, root).stg_orders


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Products: identifier, category, weight and sizes."""
    return _model(spark, root).stg_products


def stg_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers passed through unchanged."""
    return _model(spark, root).stg_sellers


def stg_category_translation(spark: SparkSession, root: str) -> DataFrame:
    """Local category name to English name."""
    return _model(spark, root).stg_category_translation


# Intermediate
def order_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """One row: earliest and latest purchase timestamp, the span of the calendar."""
    return _model(spark, root).order_date_bounds


def order_review_latest(spark: SparkSession, root: str) -> DataFrame:
    """Per order, the score of its newest review (the review an order is judged by)."""
    return _model(spark, root).order_review_latest


# Marts and seller enrichments
def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact: one row per order item with its customer, purchase date key and total cost."""
    return _model(spark, root).fact_sales


def fact_seller_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per seller and month index, the series behind the decline score."""
    return _model(spark, root).fact_seller_month


def seller_months_active(spark: SparkSession, root: str) -> DataFrame:
    """Distinct dated months with sales per seller, over the whole history."""
    return _model(spark, root).seller_months_active


def seller_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: observed band months, mean revenue, least-squares slope and slope / mean."""
    return _model(spark, root).seller_revenue_trend


def dim_seller(spark: SparkSession, root: str) -> DataFrame:
    """Every seller with months active and revenue risk score."""
    return _model(spark, root).dim_seller


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Products with the English category name, no fallback to the local name."""
    return _model(spark, root).dim_product


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer identifier with city, state and zip prefix."""
    return _model(spark, root).dim_customer


def dim_order(spark: SparkSession, root: str) -> DataFrame:
    """Order status, four lifecycle timestamps and the latest review score."""
    return _model(spark, root).dim_order


def dim_payments(spark: SparkSession, root: str) -> DataFrame:
    """Per order: primary payment type and instalments, total paid and payment rows."""
    return _model(spark, root).dim_payments


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Daily calendar from the first to the last purchase day, with month index 0 at the start."""
    return _model(spark, root).dim_date


def dim_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Geography shared by sellers and customers, one row per zip prefix."""
    return _model(spark, root).dim_geolocation


# Reports. With ``marts``, the folder where a build stored its marts, they read those instead of
# building their own; what is not stored as a mart still comes from the raw tables.
def at_risk_sellers(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """The ten sellers whose revenue declines fastest, with the scored cohort size."""
    return reports.at_risk_sellers(_model(spark, root, marts).dim_seller, k=10)


def monthly_activity(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Active sellers and revenue per month."""
    return reports.monthly_activity(_model(spark, root, marts).fact_seller_month)


def decline_drivers(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Delivery and review rates beside each seller's risk score."""
    m = _model(spark, root, marts)
    return reports.decline_drivers(m.dim_seller, m.fact_sales, m.dim_order)


def decline_driver_effects(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """How strongly each decline driver goes with the risk score, alone and beside the others."""
    return reports.decline_driver_effects(decline_drivers(spark, root, marts))


def late_order_causes(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Per seller, late deliveries after a late and after a timely handover to the carrier."""
    m = _model(spark, root, marts)
    return reports.late_order_causes(m.dim_seller, m.stg_order_items, m.stg_orders)


def seller_scorecard(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Sellers with place, coordinates, decline drivers and risk rank."""
    m = _model(spark, root, marts)
    if not marts:
        m.materialize(("dim_seller",))  # read for the ranks, the drivers and the output
    drivers = reports.decline_drivers(m.dim_seller, m.fact_sales, m.dim_order)
    return reports.seller_scorecard(m.dim_seller, drivers, m.dim_geolocation)


def reconcile_payments(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Items' total against amount paid, per order."""
    m = _model(spark, root, marts)
    return reports.reconcile_payments(m.sales_lines, m.dim_payments if marts else m.stg_order_payments)


def sales_by_category_month(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Sales per English category and purchase month."""
    m = _model(spark, root, marts)
    return reports.sales_by_category_month(m.fact_sales, m.dim_product)


def top_categories_by_revenue(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """The ten categories with the highest revenue."""
    m = _model(spark, root, marts)
    return reports.top_categories_by_revenue(m.sales_lines, m.dim_product, k=10)


def sales_by_customer_state(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Sales per customer state."""
    m = _model(spark, root, marts)
    return reports.sales_by_customer_state(m.fact_sales, m.dim_customer)


def sales_calendar_rollup(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Sales rolled up over year, quarter and month."""
    return reports.sales_calendar_rollup(_model(spark, root, marts).fact_sales)


def payment_mix_by_month(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Orders and value by primary payment type and purchase month."""
    m = _model(spark, root, marts)
    return reports.payment_mix_by_month(m.dim_payments, m.stg_orders)


def review_score_by_category(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Mean latest review score per English category."""
    m = _model(spark, root, marts)
    return reports.review_score_by_category(m.sales_lines, m.dim_product, m.dim_order)


def bi_report_measures(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Monthly measures of the reporting model."""
    m = _model(spark, root, marts)
    return reports.bi_report_measures(m.fact_sales, m.dim_order, m.dim_payments)


def category_revenue_trend(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Revenue trend score per English category."""
    m = _model(spark, root, marts)
    return reports.category_revenue_trend(m.fact_sales, m.dim_product, m.order_date_bounds)


def seller_cohort_retention(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Share of each first-sale cohort of sellers still selling k months later."""
    return reports.seller_cohort_retention(_model(spark, root, marts).fact_seller_month)


def decline_driver_shift(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Each seller's late rate and review score in the early and recent half of the trend band."""
    m = _model(spark, root, marts)
    return reports.decline_driver_shift(m.dim_seller, m.sales_lines, m.dim_order, m.stg_orders,
                                        m.order_date_bounds)


def seller_decline_start(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """The month from which each seller's revenue stayed lower."""
    m = _model(spark, root, marts)
    return decline.seller_decline_start(m.fact_seller_month, m.seller_revenue_trend)


def seller_trend_net_of_market(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Each seller's revenue trend without the ups and downs that all sellers share."""
    m = _model(spark, root, marts)
    return decline.seller_trend_net_of_market(m.fact_seller_month, m.seller_revenue_trend)


def nearest_sellers(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """The five sellers nearest to every area with buyers."""
    m = _model(spark, root, marts)
    return distance.nearest_sellers(m.dim_customer, m.dim_seller, m.dim_geolocation)


def late_rate_for_distance(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Each seller's late rate beside the one to expect from its distances."""
    m = _model(spark, root, marts)
    return distance.late_rate_for_distance(m.dim_seller, m.fact_sales, m.dim_order, m.dim_customer, m.dim_geolocation)


def buyers_any_period(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Distinct buyers and median order value of every run of months, from stored monthly summaries."""
    m, path = _model(spark, root), f"{location or new_run_dir(spark, 'periods')}/months"
    periods.store_month_summaries(m.stg_orders, m.sales_lines, m.raw["shop_customers"], m.order_date_bounds, path)
    return periods.buyers_any_period(spark, path)


def late_delivery_by_route(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Delivered orders and lateness per seller state and customer state."""
    m = _model(spark, root, marts)
    return reports.late_delivery_by_route(m.fact_sales, m.dim_order, m.dim_seller, m.dim_customer)


def delivery_performance_by_state(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Delivery days and lateness per customer state."""
    m = _model(spark, root, marts)
    return explore.delivery_performance_by_state(m.stg_orders, m.raw["shop_customers"])


def approx_delivery_days_quantiles(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Approximate delivery-day quantiles per customer state."""
    m = _model(spark, root, marts)
    return explore.approx_delivery_days_quantiles(m.stg_orders, m.raw["shop_customers"])


# Quality suite
def check_unique_keys(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Repeated values of the declared unique keys."""
    return quality.check_unique_keys(_model(spark, root, marts))


def check_not_null(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """NULL counts of the declared not-null columns."""
    return quality.check_not_null(_model(spark, root, marts))


def check_relationships(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Orphan counts of the declared relationships."""
    return quality.check_relationships(_model(spark, root, marts))


def check_delivery_after_purchase(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Orders delivered before purchase."""
    return quality.check_delivery_after_purchase(_model(spark, root, marts).stg_orders)


def check_months_active_positive(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Sellers with months_active below one."""
    return quality.check_months_active_positive(_model(spark, root, marts).dim_seller)


def check_non_negative_amounts(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Negative amounts in the sales, payment and seller-month marts."""
    m = _model(spark, root, marts)
    return quality.check_non_negative_amounts(m.sales_lines, m.dim_payments, m.fact_seller_month)


def quality_report(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """All 57 declared checks with failures and status, over stored marts.

    ``marts`` is the folder where a build stored them; without it, they are stored first.
    """
    if not marts:
        marts = new_run_dir(spark, "checked-marts")
        versions.write_marts(spark, _model(spark, root), marts)
    return quality.quality_report(_model(spark, root, marts))


# Profiling and exploration of the raw tables
def _raw(spark: SparkSession, root: str) -> RawTables:
    return RawTables.from_folder(spark, root)


def table_info(spark: SparkSession, root: str) -> DataFrame:
    """Shape and column types of every raw table."""
    return profiling.table_info(_raw(spark, root))


def describe_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of numeric raw columns."""
    return profiling.describe_raw_tables(_raw(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per raw column."""
    return profiling.null_counts(_raw(spark, root))


def null_fractions(spark: SparkSession, root: str) -> DataFrame:
    """NULL share per raw column."""
    return profiling.null_fractions(_raw(spark, root))


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each declared raw key is unique."""
    return profiling.key_uniqueness(_raw(spark, root))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Exact minimal column profile of the raw tables."""
    return profiling.profile_columns(_raw(spark, root))


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Approximate column profile of the raw tables."""
    return profiling.approx_column_profile(_raw(spark, root))


def city_places(spark: SparkSession, root: str) -> DataFrame:
    """State, city and zip prefix of every row that names a city, sellers' sign-up forms included."""
    raw = _raw(spark, root)
    listings = spark.read.parquet(f"{root.rstrip('/')}/shop_seller_listings.parquet")
    return (raw["shop_customers"].selectExpr("customer_state AS state", "customer_city AS city", "customer_zip_code_prefix AS zip")
            .union(raw["shop_sellers"].select("seller_state", "seller_city", "seller_zip_code_prefix"))
            .union(raw["shop_geolocation"].select("geolocation_state", "geolocation_city", "geolocation_zip_code_prefix"))
            .union(listings.select("listing_state", "listing_city", "listing_zip_code_prefix")))


def city_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling of a city with its standard spelling."""
    return cities.city_spellings(city_places(spark, root))


def discover_column_links(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the raw tables whose values are found in a column of another table."""
    return links.discover_column_links(_raw(spark, root))


def missing_dates_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Missing carrier and delivery dates per order status."""
    return explore.missing_dates_by_status(_model(spark, root).stg_orders)


def undelivered_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders without a delivery date."""
    return explore.undelivered_orders(_model(spark, root).stg_orders)


def carrier_bypassed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders delivered without a carrier hand-off."""
    return explore.carrier_bypassed_orders(_model(spark, root).stg_orders)


def heavily_split_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows with a sequence number above five."""
    return explore.heavily_split_payments(_raw(spark, root)["shop_order_payments"], above=5)


def uncategorised_products(spark: SparkSession, root: str) -> DataFrame:
    """Products without a category."""
    return explore.uncategorised_products(_raw(spark, root)["shop_products"])


def untranslated_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories in use without an English name."""
    raw = _raw(spark, root)
    return explore.untranslated_categories(raw["shop_products"], raw["shop_category_names"])


def sellers_without_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Sellers whose zip prefix has no geolocation point."""
    raw = _raw(spark, root)
    return explore.sellers_without_geolocation(raw["shop_sellers"], raw["shop_geolocation"])


def orders_without_payment(spark: SparkSession, root: str) -> DataFrame:
    """Orders that have no payment row."""
    raw = _raw(spark, root)
    return explore.orders_without_payment(raw["shop_orders"], raw["shop_order_payments"], raw["shop_order_items"])


def duplicate_review_rows(spark: SparkSession, root: str) -> DataFrame:
    """Review rows whose review_id repeats."""
    return explore.duplicate_review_rows(_raw(spark, root)["shop_order_reviews"])


def order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each order status."""
    return explore.order_status_counts(_raw(spark, root)["shop_orders"])


def review_score_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each review score."""
    return explore.review_score_counts(_raw(spark, root)["shop_order_reviews"])


def payment_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, orders and value per payment type."""
    return explore.payment_type_counts(_raw(spark, root)["shop_order_payments"])


# Loading, building and exporting. Each stores its output under ``location``;
# by default that is a fresh run folder under the session's shared folder, so a
# bare call never touches earlier output. Scheduled runs pass their stable
# location to replace, resume or keep what is there.
def _database(name: str, location: str | None) -> str:
    """The catalog database of a run: the shared one with a stable location, else one of its own."""
    return name if location else f"{name}_{uuid.uuid4().hex}"


def load_raw_tables(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Load the nine raw tables with quarantine of invalid timestamp text."""
    return load.load_raw_tables(spark, root, _database(load.RAW_DATABASE, location), location or new_run_dir(spark, "raw"))


def resume_raw_load(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Load only the raw tables that are missing or incomplete at ``location``."""
    return load.resume_raw_load(spark, root, _database(load.RAW_DATABASE, location), location or new_run_dir(spark, "raw"))


def check_sources(spark: SparkSession, root: str) -> DataFrame:
    """Preflight of the nine expected raw tables."""
    return load.check_sources(spark, root)


def build_marts(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Rebuild and store the nine marts, then run the quality suite over them.

    Failing checks are logged (warnings for warn checks, errors for error
    checks); use :func:`marketlens.plans.build.run_build` and
    ``raise_for_status()`` to fail the run on error checks.
    """
    run = build.run_build(spark, RawTables.from_folder(spark, root), _database(build.MART_DATABASE, location),
                          location_root=location or new_run_dir(spark, "marts"))
    return run.marts


def publish_reports(spark: SparkSession, root: str, marts: str | None = None,
                    location: str | None = None) -> DataFrame:
    """Store the seller and sales reports as tables, all from the same stored marts.

    ``marts`` is the folder where a build stored its marts; they are read as they
    are and no raw table is. Without it, the marts are built and stored first.
    Earlier reports at ``location`` are replaced.
    """
    folder = location or new_run_dir(spark, "reports")
    if not marts:
        database = _database(build.MART_DATABASE, location)
        build.run_build(spark, RawTables.from_folder(spark, root), database, location_root=folder)
        marts = f"{folder.rstrip('/')}/{database}"
    frames = {report.__name__: report(spark, root, marts) for report in PUBLISHED_REPORTS}
    rows = build.store_tables(frames, _database(build.REPORT_DATABASE, location), folder)
    return spark.createDataFrame(list(rows.items()), "report string, rows bigint")


#: What publish_reports refreshes; every one can be built from the marts alone.
PUBLISHED_REPORTS = (
    at_risk_sellers, monthly_activity, reconcile_payments, sales_by_category_month, sales_by_customer_state,
    sales_calendar_rollup, decline_drivers, seller_scorecard, review_score_by_category, top_categories_by_revenue,
    bi_report_measures, decline_driver_effects,
)


def export_marts_csv(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Build the marts, then export each as a CSV folder with a header row."""
    location = location or new_run_dir(spark, "export")
    model = MarketModel.from_folder(spark, root)
    # An export has tables of its own: it never replaces the marts of a build.
    build.store_marts(spark, model, _database(build.MART_DATABASE, None), f"{location}/tables")
    written = build.export_csv(model.marts(), f"{location}/csv")
    return spark.createDataFrame(written, "mart string, rows_written bigint")


def write_profile_once(spark: SparkSession, root: str, profile_dir: str | None = None) -> DataFrame:
    """Store the raw tables' column profile unless ``profile_dir`` already has one."""
    return build.write_profile_once(spark, _raw(spark, root), profile_dir or new_run_dir(spark, "profile"))


# Streaming
def stream_order_items_staging(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Stage order items through a checkpointed stream; returns the staged table."""
    location = location or new_run_dir(spark, "stream-staging")
    return item_streams.stream_order_items_staging(spark, root, f"{location}/table", f"{location}/checkpoint")


def stream_seller_month_revenue(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Keep seller monthly revenue current from streamed items; returns the result table."""
    location = location or new_run_dir(spark, "stream-revenue")
    return item_streams.stream_seller_month_revenue(
        spark, root, _model(spark, root).stg_orders, f"{location}/table", f"{location}/checkpoint")


def stream_revenue_any_order(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Keep seller monthly revenue current from streamed orders and items, whichever come first; returns the result."""
    location = location or new_run_dir(spark, "stream-any-order")
    revenue_streams.start_revenue(spark, root, location).awaitTermination()
    return revenue_streams.current_revenue(spark, location)
