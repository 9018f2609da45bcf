"""Distances between sellers and buyers: who is near, and how much of the lateness distance explains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import cut_lineage

EARTH_KM = 6371.0
#: Side of the grid cells that are searched first, and how much larger they are in each later search.
FIRST_KM, GROWTH = 20.0, 4
BAND_KM = 100


def located(rows: DataFrame, zip_code: str, geolocation: DataFrame, name: str = "at") -> DataFrame:
    """``rows`` whose zip prefix has coordinates, with the point on a sphere of radius 1 as struct ``name``."""
    lat, lng = F.radians("geolocation_lat"), F.radians("geolocation_lng")
    points = geolocation.filter("geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL").select(
        F.col("zip_code_prefix").alias(f"{name}_zip"),
        F.struct((F.cos(lat) * F.cos(lng)).alias("x"), (F.cos(lat) * F.sin(lng)).alias("y"), F.sin(lat).alias("z")).alias(name))
    return rows.join(points, F.col(zip_code) == F.col(f"{name}_zip")).drop(f"{name}_zip")


def straight(a: str, b: str) -> Column:
    """The straight line between two points, through the sphere."""
    return F.sqrt(sum((F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) ** 2 for c in "xyz"))


def km(line: Column) -> Column:
    """The way along the sphere's surface for a straight line through it."""
    return 2 * EARTH_KM * F.asin(F.least(line / 2, F.lit(1.0)))


def nearest_sellers(dim_customer: DataFrame, dim_seller: DataFrame, dim_geolocation: DataFrame, k: int = 5) -> DataFrame:
    """For every zip prefix with customers, its ``k`` nearest sellers; equal distances rank by seller_id.

    Space is cut into cubic cells, and an area looks for sellers in its own and the adjacent
    ones. Whoever is nearer than a cell's side is found there, so an area is done when its
    k-th seller is. The few areas left search again in larger cells, until cells hold the
    whole globe. Of sellers with the same zip prefix only the first ``k`` can be in a list.
    """
    same_zip = F.row_number().over(Window.partitionBy("seller_zip_code_prefix").orderBy("seller_id"))
    sellers = dim_seller.filter("seller_zip_code_prefix IS NOT NULL").withColumn("nth", same_zip).filter(F.col("nth") <= k)
    sellers = cut_lineage(located(sellers, "seller_zip_code_prefix", dim_geolocation, "there").select(
        "seller_id", "revenue_risk_score", "there"))
    areas = dim_customer.select(F.col("customer_zip_code_prefix").alias("zip_code_prefix")).distinct()
    areas = cut_lineage(located(areas, "zip_code_prefix", dim_geolocation, "here"))
    order = Window.partitionBy("zip_code_prefix").orderBy("line", "seller_id")
    shifts = F.array(*map(F.lit, (-1, 0, 1)))
    found, side = [], FIRST_KM / EARTH_KM
    while areas.head(1):
        here, there = ([F.floor(F.col(f"{point}.{c}") / side) for c in "xyz"] for point in ("here", "there"))
        around = areas.withColumn("a", F.explode(shifts)).withColumn("b", F.explode(shifts)).withColumn("c", F.explode(shifts))
        around = around.withColumn("cell", F.struct(*[(at + F.col(s)).alias(s) for at, s in zip(here, "abc", strict=True)]))
        near = around.join(sellers.withColumn("cell", F.struct(*[at.alias(s) for at, s in zip(there, "abc", strict=True)])), "cell")
        near = near.select("zip_code_prefix", "seller_id", "revenue_risk_score", straight("here", "there").alias("line"))
        near = cut_lineage(near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))
        if side > 2:  # the adjacent cells hold the whole globe
            found.append(near)
            break
        done = near.filter((F.col("rank") == k) & (F.col("line") < side)).select("zip_code_prefix")
        found.append(near.join(done, "zip_code_prefix", "left_semi"))
        areas, side = cut_lineage(areas.join(done, "zip_code_prefix", "left_anti")), side * GROWTH
    rows = reduce(DataFrame.unionByName, found, sellers.limit(0).select(
        F.lit(0).cast("bigint").alias("zip_code_prefix"), "seller_id", "revenue_risk_score", F.lit(0.0).alias("line"), F.lit(0).alias("rank")))
    return rows.select("zip_code_prefix", "rank", "seller_id", km(F.col("line")).alias("km"), "revenue_risk_score")


def late_rate_for_distance(dim_seller: DataFrame, fact_sales: DataFrame, dim_order: DataFrame, dim_customer: DataFrame,
                           dim_geolocation: DataFrame) -> DataFrame:
    """Per seller, its late rate beside the one to expect from the distances that it ships over.

    A delivery is a seller's part of a delivered order whose both ends have coordinates. The
    expected rate is the mean, over a seller's deliveries, of the rate of all deliveries over
    a similar distance. Deliveries are summed by seller and distance before anything else is
    compared, so neither large sellers nor common distances meet in one task.
    """
    late = F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False))
    delivered = dim_order.filter("order_delivered_customer_date IS NOT NULL").select("order_id", late.alias("late"))
    buyers = located(dim_customer.select("customer_id", "customer_zip_code_prefix"), "customer_zip_code_prefix", dim_geolocation, "here")
    sellers = located(dim_seller.select("seller_id", "seller_zip_code_prefix"), "seller_zip_code_prefix", dim_geolocation, "there")
    parts = fact_sales.select("seller_id", "order_id", "customer_id").distinct().join(delivered, "order_id")
    parts = parts.join(buyers.select("customer_id", "here"), "customer_id").join(sellers.select("seller_id", "there"), "seller_id")
    sums = parts.select("seller_id", "late", km(straight("here", "there")).alias("km")).groupBy(
        "seller_id", F.floor(F.col("km") / BAND_KM).alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("late").alias("late"), F.sum("km").alias("km"))
    sums = cut_lineage(sums)
    bands = sums.groupBy("band").agg((F.sum("late") / F.sum("n")).alias("rate"))
    rates = sums.join(bands, "band").groupBy("seller_id").agg(
        F.sum("n").alias("deliveries"), (F.sum("km") / F.sum("n")).alias("avg_km"), (F.sum("late") / F.sum("n")).alias("late_rate"),
        (F.sum(F.col("n") * F.col("rate")) / F.sum("n")).alias("expected_late_rate"))
    return dim_seller.select("seller_id", "revenue_risk_score").join(rates, "seller_id", "left").select(
        "seller_id", "revenue_risk_score", F.coalesce("deliveries", F.lit(0)).alias("deliveries"), "avg_km", "late_rate", "expected_late_rate")
