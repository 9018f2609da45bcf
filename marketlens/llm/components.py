"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ranking import cut_lineage


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from each node of ``links``, a table of node pairs ``a`` and ``b``.

    Alternating star contraction: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows, until each component is a star. Rounds grow with
    the logarithm of a component's size. Between rounds the links are checkpointed, so a
    lost executor never costs more than one round. Links of a node with itself say nothing
    and are dropped; nodes without another link are not in the result.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a != b").distinct())
    seen = None
    while True:
        state = tuple(links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut_lineage(small.unionByName(least.select("a", F.col("low").alias("b"))).distinct())
