"""The model graph: every staged view, intermediate block and mart, built lazily.

``MarketModel`` wires the pure functions of :mod:`staging`, :mod:`intermediate`
and :mod:`marts` into one lineage::

    order_date_bounds   <- stg_orders
    order_review_latest <- stg_order_reviews
    dim_date            <- order_date_bounds
    fact_sales          <- stg_order_items, stg_orders
    fact_seller_month   <- fact_sales, order_date_bounds
    dim_seller          <- stg_sellers, fact_seller_month
    dim_order           <- stg_orders, order_review_latest
    dim_payments        <- stg_order_payments
    dim_product         <- stg_products, stg_category_translation
    dim_customer        <- stg_customers
    dim_geolocation     <- stg_geolocation

Each attribute is a DataFrame (a plan, not data) created on first access and
then shared, so a query touching several models shares their sub-plans. A model
can be started from stored marts, in which case the stored tables replace the
lazily built ones for every dependant.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.ranking import cut_lineage
from marketlens.operators.trend import DEFAULT_BAND, DEFAULT_MIN_PERIODS
from marketlens.plans import intermediate, marts, staging
from marketlens.sources.raw import RawTables

STAGING_NAMES = (
    "stg_customers",
    "stg_geolocation",
    "stg_order_items",
    "stg_order_payments",
    "stg_order_reviews",
    "stg_orders",
    "stg_products",
    "stg_sellers",
    "stg_category_translation",
)
INTERMEDIATE_NAMES = ("order_date_bounds", "order_review_latest")


class MarketModel:
    """Lazily built staged views, intermediate blocks and marts over raw tables."""

    def __init__(self, raw: Mapping[str, DataFrame], band: tuple[int, int] = DEFAULT_BAND,
                 min_periods: int = DEFAULT_MIN_PERIODS, stored: Mapping[str, DataFrame] | None = None):
        self.raw = raw
        self.band = band
        self.min_periods = min_periods
        # Pre-seeding the instance dict makes cached_property return the stored table.
        for name, df in (stored or {}).items():
            self.__dict__[name] = df

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, **kw) -> MarketModel:
        """Model over a folder of raw Parquet tables."""
        return cls(RawTables.from_folder(spark, root), **kw)

    def get(self, name: str) -> DataFrame:
        """A model by name."""
        return getattr(self, name)

    # Staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw["shop_customers"])

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return staging.stg_geolocation(self.raw["shop_geolocation"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw["shop_order_items"])

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stg_order_payments(self.raw["shop_order_payments"])

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return staging.stg_order_reviews(self.raw["shop_order_reviews"])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw["shop_orders"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw["shop_products"])

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw["shop_sellers"])

    @cached_property
    def stg_category_translation(self) -> DataFrame:
        return staging.stg_category_translation(self.raw["shop_category_names"])

    # Intermediate
    @cached_property
    def order_date_bounds(self) -> DataFrame:
        return intermediate.order_date_bounds(self.stg_orders)

    @cached_property
    def order_review_latest(self) -> DataFrame:
        return intermediate.order_review_latest(self.stg_order_reviews)

    # Marts and the seller enrichments behind dim_seller
    @cached_property
    def fact_sales(self) -> DataFrame:
        return marts.fact_sales(self.stg_order_items, self.stg_orders)

    @cached_property
    def sales_lines(self) -> DataFrame:
        """Item-grain sales columns; read from the stored fact when there is one."""
        if "fact_sales" in self.__dict__:
            return self.fact_sales.select(*marts.SALES_LINE_COLUMNS)
        return marts.sales_lines(self.stg_order_items)

    @cached_property
    def fact_seller_month(self) -> DataFrame:
        return marts.fact_seller_month(self.fact_sales, self.order_date_bounds)

    @cached_property
    def seller_stats(self) -> DataFrame:
        return marts.seller_stats(self.fact_seller_month, self.band, self.min_periods)

    @cached_property
    def seller_months_active(self) -> DataFrame:
        return marts.seller_months_active(self.seller_stats)

    @cached_property
    def seller_revenue_trend(self) -> DataFrame:
        return marts.seller_revenue_trend(self.seller_stats)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return marts.dim_seller(self.stg_sellers, self.seller_stats)

    @cached_property
    def dim_product(self) -> DataFrame:
        return marts.dim_product(self.stg_products, self.stg_category_translation)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(self.stg_customers)

    @cached_property
    def dim_order(self) -> DataFrame:
        return marts.dim_order(self.stg_orders, self.order_review_latest)

    @cached_property
    def dim_payments(self) -> DataFrame:
        return marts.dim_payments(self.stg_order_payments)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.order_date_bounds)

    @cached_property
    def dim_geolocation(self) -> DataFrame:
        return marts.dim_geolocation(self.stg_geolocation)

    def materialize(self, names: tuple[str, ...]) -> MarketModel:
        """Compute the named models once and have every dependant read the result.

        Each is written to the session's reliable checkpoint folder in the order
        given (list upstream models first), which cuts its lineage: later
        models and any number of checks then scan the stored rows instead of
        re-running joins and shuffles, and a lost executor costs a re-read, not
        a recomputation.
        """
        for name in names:
            self.__dict__[name] = cut_lineage(self.get(name))
        return self

    def marts(self) -> dict[str, DataFrame]:
        """The nine marts by name."""
        return {name: self.get(name) for name in marts.MART_NAMES}
