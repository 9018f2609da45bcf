"""Mixing sources to target weights by Poisson replication.

A source that should fill a share of the mixture is repeated at a mean rate: the
documents it should give divided by those it has. Each document draws its number of
copies from a Poisson distribution with that mean, by inverting the distribution at a
uniform number hashed from the document. The draw depends only on the document and the
seed, so a repeated or retried job gives the same mixture.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import shuffle_partitions

#: Spacing of the hashed uniform numbers. The tail of the distribution below it can't be drawn.
STEP = 2.0 ** -53


def poisson_steps(mean: float) -> list[float]:
    """P(count <= k) for k = 0, 1, ... up to where the rest is smaller than any draw can tell.

    Terms are computed in logarithms, so large means don't underflow.
    """
    if mean <= 0:
        return []
    steps, total, k = [], 0.0, 0
    while True:
        term = math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        total += term
        if total >= 1.0 or (k > mean and term < STEP / 4):
            return steps
        steps.append(total)
        k += 1


def hashed_uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) from the hash of ``columns``, with 53 random bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(STEP)


def repetition_rates(docs: DataFrame, weights: dict[str, float], rest: float, size: float = 1.0,
                     source: str = "source") -> dict[str | None, float]:
    """Mean copies per document for each named source, and under None for all other rows.

    ``weights`` and ``rest`` are shares of a mixture of ``size`` times the input's rows.
    The result has one entry per named source at most, whatever the table holds.
    """
    named = F.when(F.col(source).isin(*weights), F.col(source)) if weights else F.lit(None).cast("string")
    counts = {r[0]: r[1] for r in docs.groupBy(named.alias("s")).count().collect()}
    total, shares = sum(counts.values()), sum(weights.values()) + rest
    if shares <= 0:
        raise ValueError("the target weights must add up to more than zero")
    return {s: size * total * (weights[s] if s is not None else rest) / shares / n for s, n in counts.items()}


def mix_sources(docs: DataFrame, weights: dict[str, float], rest: float = 0.0, size: float = 1.0, seed: int = 17,
                key: str = "doc_id", source: str = "source") -> DataFrame:
    """The mixture: each document as often as drawn, in a random global order.

    Named sources get their weight, all other sources together (and rows without a source)
    get ``rest``. A source without rows leaves its share unfilled. Columns are those of
    ``docs``; copies are equal rows. Rows with equal key and text draw the same number. A
    NULL key or text hashes like any value, and an empty table gives an empty mixture.
    """
    rates = repetition_rates(docs, weights, rest, size, source)
    if not rates:
        return docs.limit(0)
    steps = F.lit(poisson_steps(rates.get(None, 0.0))).cast("array<double>")
    for name, rate in rates.items():
        if name is not None:
            steps = F.when(F.col(source) == name, F.lit(poisson_steps(rate)).cast("array<double>")).otherwise(steps)
    identity = [F.col(key), F.length("text"), F.xxhash64("text")] if "text" in docs.columns else [F.col(key)]
    rows = docs.select(F.struct("*").alias("document"), steps.alias("steps"), hashed_uniform(seed, *identity).alias("draw"),
                       F.xxhash64(F.lit(seed + 1), *identity).alias("identity"))
    # An empty list of steps is a rate of zero: no copies. Else the count is how many steps the draw has passed.
    copies = F.size(F.filter(F.col("steps"), lambda p: p <= F.col("draw")))
    copied = rows.withColumn("copies", copies).filter(F.col("copies") > 0).select(
        "document", "identity", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    # Hashing the place in the shuffle from the document and copy spreads hot sources and copies evenly.
    copied = copied.select("document", F.xxhash64("identity", "copy").alias("place"))
    mixed = copied.repartition(shuffle_partitions(docs.sparkSession), "place").sortWithinPartitions("place")
    return mixed.select("document.*")
