"""When a seller's decline began, and how much of it is the seller's own."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.trend import DEFAULT_BAND

#: Months on either side of a decline's start.
LEAST_MONTHS = 3


def scored_months(seller_month: DataFrame, trend: DataFrame, band: tuple[int, int] = DEFAULT_BAND) -> DataFrame:
    """The months with revenue that the risk scores rest on: seller_id, revenue_risk_score, month_index, revenue."""
    scores = trend.filter(F.col("revenue_risk_score").isNotNull()).select("seller_id", "revenue_risk_score")
    months = seller_month.filter(F.col("month_index").between(*band) & F.col("revenue").isNotNull())
    return months.join(scores, "seller_id").select("seller_id", "revenue_risk_score", "month_index", "revenue")


def seller_decline_start(seller_month: DataFrame, trend: DataFrame) -> DataFrame:
    """Per scored seller, the month from which revenue stayed lower.

    A seller's months are split in two so that the squared deviations from both parts' means
    add up to the least; of equal splits the earliest counts. How much a split explains
    follows from the running sum of deviations from the seller's mean, so all splits are
    compared in one pass. ``decline_start`` is NULL if the later part isn't lower, and
    ``explained`` if revenue never changes.
    """
    seller = Window.partitionBy("seller_id")
    until = seller.orderBy("month_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n, k, mean, above = F.col("n"), F.col("k"), F.col("mean"), F.col("above")
    months = scored_months(seller_month, trend).select(
        "*", F.count(F.lit(1)).over(seller).alias("n"), F.avg("revenue").over(seller).alias("mean"),
        (F.max("revenue").over(seller) > F.min("revenue").over(seller)).alias("varies"),
        F.sum(F.col("revenue") * F.col("revenue")).over(seller).alias("squares"),
        F.lead("month_index").over(seller.orderBy("month_index")).alias("next"))
    deviation = F.col("revenue") - mean
    months = months.select("*", F.count(F.lit(1)).over(until).alias("k"), F.sum(deviation).over(until).alias("above"),
                           F.sum(deviation * deviation).over(seller).alias("total"))
    splits = months.filter(k.between(LEAST_MONTHS, n - LEAST_MONTHS)).withColumn("gain", above * above * n / (k * (n - k)))
    # Rounding must not decide between splits that are equally good.
    good = F.col("gain") >= F.max("gain").over(seller) - F.lit(1e-12) * F.col("squares")
    best = splits.withColumn("good", good).filter("good").groupBy("seller_id").agg(
        F.min_by(F.struct("revenue_risk_score", "next", "mean", "above", "n", "k", "varies", "gain", "total"), "k").alias("best"))
    return best.select("seller_id", "best.*").select(
        "seller_id", "revenue_risk_score", F.when(F.col("varies") & (above > 0), F.col("next")).alias("decline_start"),
        (mean + above / k).alias("mean_before"), (mean - above / (n - k)).alias("mean_after"),
        F.when(F.col("varies"), F.col("gain") / F.col("total")).alias("explained"))


def seller_trend_net_of_market(seller_month: DataFrame, trend: DataFrame, band: tuple[int, int] = DEFAULT_BAND) -> DataFrame:
    """Per scored seller, the slope of its relative revenue once ups and downs common to all sellers are taken out.

    One least-squares fit gives each seller a level and a slope and each month an effect that
    all share. Sellers' levels and slopes are eliminated first: what they leave of a month
    and of each pair of months adds up over all sellers, which gives one equation per month
    of the band. Only these few sums are solved in one place. Slopes average zero.
    """
    months = scored_months(seller_month, trend, band)
    seller = Window.partitionBy("seller_id")
    t, own = F.col("month_index").cast("double"), F.col("revenue") / F.avg("revenue").over(seller)
    months = months.select("seller_id", "revenue_risk_score", "month_index", own.alias("own"), F.count(F.lit(1)).over(seller).alias("n"),
                           (t - F.avg("month_index").over(seller)).alias("t"))
    months = months.withColumn("spread", F.sum(F.col("t") * F.col("t")).over(seller))
    slope = F.sum(F.col("t") * F.col("own")).over(seller) / F.col("spread")
    months = months.withColumn("left", F.col("own") - 1 - slope * F.col("t"))  # the mean of ``own`` is 1

    others = F.collect_list(F.struct("month_index", "t")).over(seller)
    pairs = months.withColumn("others", others).select("month_index", "left", "t", "n", "spread", F.explode("others").alias("other"))
    same = (F.col("month_index") == F.col("other.month_index")).cast("double")
    sums = pairs.groupBy("month_index", F.col("other.month_index").alias("other")).agg(
        F.sum(same - 1 / F.col("n") - F.col("t") * F.col("other.t") / F.col("spread")).alias("weight"),
        F.sum(same * F.col("left")).alias("left")).collect()  # at most one row for each pair of months of the band
    first, size = band[0], band[1] - band[0] + 1
    weights, left = np.zeros((size, size)), np.zeros(size)
    for month, other, weight, value in sums:
        weights[month - first, other - first] = weight
        left[month - first] += value
    effects = np.linalg.lstsq(weights, left, rcond=1e-10)[0]

    effect = F.array(*map(F.lit, effects.tolist()))[F.col("month_index") - first]
    slopes = months.groupBy("seller_id").agg(
        F.first("revenue_risk_score").alias("revenue_risk_score"),
        (F.sum(F.col("t") * (F.col("own") - effect)) / F.first("spread")).alias("slope"))
    return slopes.select("seller_id", "revenue_risk_score", (F.col("slope") - slopes.agg(F.avg("slope")).scalar()).alias("net_trend"))
