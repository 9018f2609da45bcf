"""Global row numbering without funnelling all rows through one task.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into a
single partition. :func:`global_row_number` instead range-partitions the rows
on the ordering (Spark samples the sort key, so even heavily tied leading keys
split across partitions as long as the full key differs), numbers rows inside
each range partition, and adds the sizes of all earlier partitions. The only
data that meets in one place is one count per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import shuffle_partitions


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's reliable checkpoint folder.

    The folder comes from the session (``spark.checkpoint.dir``); on a cluster
    it is shared storage, so the result survives the loss of any executor.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        raise RuntimeError("set spark.checkpoint.dir (shared storage) before running this job")
    return df.checkpoint(eager=True)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order``.

    ``order`` should be total (end with a unique column) so positions are
    deterministic. Partition ids are fixed by materialising the numbered rows
    before the per-partition offsets are computed from them.
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    local = cut_lineage(local)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # At most one row per range partition, so this window and broadcast are bounded by n.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_local")).cast("int")
    ).drop("_part", "_local", "_offset")
