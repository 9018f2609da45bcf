"""Seller trend scores kept current by monthly deliveries, with every month's scores kept.

A least-squares slope needs five sums per seller. They are stored as they stood after each
month. A delivery reads those of the month before, adds its own revenue and stores the
result under its month; earlier deliveries are not read again. Delivering a month twice
replaces its sums with equal ones. Months are delivered in order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.trend import DEFAULT_BAND, DEFAULT_MIN_PERIODS, trend_score
from marketlens.plans.staging import stg_order_items

SUMS = ("n", "x", "y", "xx", "xy")
STORED = "seller_id string, n bigint, x double, y double, xx double, xy double, month int"


def stored_sums(spark: SparkSession, location: str) -> DataFrame:
    """Per seller and delivered month, the sums over all months of the band up to it."""
    try:
        return spark.read.schema(STORED).parquet(f"{location.rstrip('/')}/sums")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORED)


def add_month(items: DataFrame, month: int, location: str, band: tuple[int, int] = DEFAULT_BAND) -> None:
    """Bring the sums up to date with the raw order items of all orders purchased in ``month``.

    ``month`` is a month index. Months outside the band change no sums. A month without
    items still counts as delivered, so that scores exist for it.
    """
    if not band[0] <= month <= band[1]:
        return
    revenue = stg_order_items(items).groupBy("seller_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("y"))
    x = float(month - band[0])  # counted from the band's start, which keeps the sums small
    new = revenue.filter("y IS NOT NULL").select("seller_id", F.lit(1).alias("n"), F.lit(x).alias("x"), "y", F.lit(x * x).alias("xx"),
                                                 (x * F.col("y")).alias("xy"))
    before = stored_sums(items.sparkSession, location).filter(F.col("month") == month - 1).select("seller_id", *SUMS)
    sums = before.unionByName(new).groupBy("seller_id").agg(*[F.sum(c).alias(c) for c in SUMS])
    sums.write.mode("overwrite").parquet(f"{location.rstrip('/')}/sums/month={month}")


def seller_trend_history(spark: SparkSession, location: str, min_periods: int = DEFAULT_MIN_PERIODS) -> DataFrame:
    """Per seller and month, the risk score as it stood at the end of that month; rows without a score are left out."""
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    slope = F.try_divide(n * F.col("xy") - x * y, n * F.col("xx") - x * x)
    rows = stored_sums(spark, location).select(
        "seller_id", F.col("month").alias("as_of_month"), "n", (y / n).alias("mean_revenue"),
        trend_score(n, y / n, slope, min_periods).alias("revenue_risk_score"))
    return rows.filter("revenue_risk_score IS NOT NULL")
