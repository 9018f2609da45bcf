"""Exact quantiles of many columns at once, without gathering any column in one task.

Spark's exact ``percentile`` merges a counter per distinct value into a single
final task when there is no grouping key; for a column with billions of
distinct values that task cannot cope. Here the work stays distributed:

1. values are counted per (column, value) with a map-side partial step;
2. the counted values are range-partitioned on (column, value), so partitions
   hold consecutive value ranges, and running counts are taken inside each
   partition (then materialised, which fixes the partition ids);
3. each partition's total per column becomes an offset for the partitions
   after it (one row per partition and column);
4. the value covering each wanted rank is found with an equi-join on the
   column name against the few wanted ranks, and neighbouring ranks are
   interpolated linearly (the definition of ``percentile`` and of
   ``quantile_cont``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import cut_lineage
from marketlens.session import shuffle_partitions


def exact_quantiles(values: DataFrame, key: str, value: str, probs: Sequence[float],
                    partitions: int | None = None) -> DataFrame:
    """Per ``key``: the exact quantiles ``probs`` of non-NULL ``value``, linearly interpolated.

    Returns ``key`` and one column ``q0``, ``q1``, ... per probability; keys
    whose values are all NULL are absent. ``key`` must not be NULL (use an
    identifier column, as the profile does).
    """
    spark = values.sparkSession
    n_parts = partitions or shuffle_partitions(spark)
    counted = values.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_cnt"))
    ranged = counted.repartitionByRange(n_parts, key, value).withColumn("_part", F.spark_partition_id())
    within = Window.partitionBy("_part", key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = cut_lineage(ranged.withColumn("_run", F.sum("_cnt").over(within)))
    # One row per (partition, key): totals turn into offsets for later partitions of the same key.
    totals = local.groupBy("_part", key).agg(F.sum("_cnt").alias("_tot"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", key, F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"),
        F.sum("_tot").over(Window.partitionBy(key)).alias("_n"),
    )
    spans = local.join(F.broadcast(offsets), ["_part", key]).select(
        key, value, "_n",
        (F.col("_off") + F.col("_run") - F.col("_cnt")).alias("_from"),   # first 0-based rank held
        (F.col("_off") + F.col("_run")).alias("_to"),                    # one past the last rank
    )
    # The wanted ranks: for each probability, the ranks just below and above (n - 1) * p.
    sizes = offsets.select(key, "_n").distinct()
    wanted = sizes.select(key, F.inline(F.array(*[
        F.struct(F.lit(i).alias("_q"), ((F.col("_n") - 1) * F.lit(float(p))).alias("_pos"))
        for i, p in enumerate(probs)
    ]))).select(key, "_q", "_pos", F.floor("_pos").cast("bigint").alias("_lo"),
                F.ceil("_pos").cast("bigint").alias("_hi"))
    ranks = wanted.select(key, "_q", F.col("_lo").alias("_rank")).union(
        wanted.select(key, "_q", F.col("_hi").alias("_rank"))).distinct()
    # At most two ranks per probability and key, so the wanted side stays small.
    hits = spans.join(F.broadcast(ranks), key).filter(
        (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    ).select(key, "_q", "_rank", F.col(value).cast("double").alias("_v"))
    lo = hits.select(key, "_q", F.col("_rank").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = hits.select(key, "_q", F.col("_rank").alias("_hi"), F.col("_v").alias("_vhi"))
    interp = wanted.join(lo, [key, "_q", "_lo"]).join(hi, [key, "_q", "_hi"]).select(
        key, "_q", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_pos") - F.col("_lo"))).alias("_x"))
    return interp.groupBy(key).agg(*[
        F.max(F.when(F.col("_q") == i, F.col("_x"))).alias(f"q{i}") for i in range(len(probs))
    ])
