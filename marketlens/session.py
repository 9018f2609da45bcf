"""Session settings for running the jobs.

On a cluster the session comes from the platform; these defaults are what the
jobs assume and what the command line uses when it builds its own session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    # Adaptive execution re-plans at every shuffle: it coalesces small
    # partitions, splits skewed join partitions and turns joins whose measured
    # side is small into broadcasts.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A join partition five times the median and over 256 MB is split across
    # tasks: this is what keeps a product sold in a third of all orders, or an
    # order holding a third of all items, from landing in one join task.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    # Zone-less timestamps throughout; UTC keeps any zoned conversion neutral.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "marketlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, or the default parallelism when it is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return int(value)
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism
