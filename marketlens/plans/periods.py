"""Distinct buyers and median order values of any period, from small stored summaries of each month.

Neither figure adds up over months: a person may buy in several, and a median has no parts.
So each month keeps a sketch of its buyers and one of its order values. Sketches have a fixed
size, merge without reading the orders again, and give both figures within a known error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import month_of_key, months_since, year_of_key
from marketlens.plans.marts import calendar_origin_key

#: 2 ** 14 registers: the standard error of a count of buyers is 0.8 %.
BUYER_SKETCH = 14
#: A rank in the merged order values is off by less than 0.4 % of them.
VALUE_SKETCH = 1000


def store_month_summaries(orders: DataFrame, sales: DataFrame, customers: DataFrame, bounds: DataFrame, path: str) -> None:
    """Store one summary for each month with orders.

    ``orders`` are staged orders, ``sales`` sales lines, ``customers`` raw customers with their
    ``customer_unique_id``. An order without items has buyers but no value.
    """
    values = sales.groupBy("order_id").agg(F.sum("total_cost").alias("value"))
    people = customers.select("customer_id", "customer_unique_id")
    dated = orders.filter("order_purchase_timestamp IS NOT NULL").select("order_id", "customer_id", "order_purchase_timestamp")
    origin, day = calendar_origin_key(bounds), F.col("order_purchase_timestamp")
    month = months_since(F.year(day), F.month(day), year_of_key(origin), month_of_key(origin))
    joined = dated.join(values, "order_id", "left").join(people, "customer_id", "left")
    joined.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_unique_id", BUYER_SKETCH).alias("buyers"),
        F.kll_sketch_agg_double("value", VALUE_SKETCH).alias("order_values")).write.mode("overwrite").parquet(path)


def buyers_any_period(spark: SparkSession, path: str) -> DataFrame:
    """For every run of whole months: its orders, distinct buyers and median order value, from the summaries at ``path``.

    The number of runs depends on the months alone. Orders are counted exactly. Runs without
    orders show 0, 0 and NULL.
    """
    months = spark.read.parquet(path)
    last = months.agg(F.coalesce(F.max("month"), F.lit(-1))).first()[0]
    runs = spark.range(last + 1).select(F.col("id").cast("int").alias("first_month")).select(
        "first_month", F.explode(F.sequence("first_month", F.lit(last))).alias("last_month"))
    parts = runs.withColumn("month", F.explode(F.sequence("first_month", "last_month")))
    merged = parts.join(months, "month", "left").groupBy("first_month", "last_month").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.hll_union_agg("buyers").alias("buyers"),
        F.kll_merge_agg_double("order_values").alias("order_values"))
    valued = F.kll_sketch_get_n_double("order_values") > 0
    return merged.select("first_month", "last_month", "orders", F.when(F.col("orders") > 0, F.hll_sketch_estimate("buyers")).otherwise(0).alias("buyers"),
                         F.when(valued, F.kll_sketch_get_quantile_double("order_values", F.lit(0.5))).alias("median_order_value"))
