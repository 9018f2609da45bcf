"""Streaming order items: continuous staging and continuously current seller revenue.

Both jobs read the order-items table as a file stream, so new files landing in
its folder are picked up in order and progress is tracked in a checkpoint.
They use Structured Streaming's exactly-once machinery rather than bookkeeping
of their own: the file sink commits each batch's files in its metadata log,
and the revenue aggregate keeps its per-(seller, month) sums in the
checkpointed state store. Stopping and restarting with the same checkpoint
resumes after the last committed batch, with no row lost or counted twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.dates import date_key, month_of_key, months_since, year_of_key
from marketlens.plans import staging
from marketlens.sources.raw import raw_table_path
from marketlens.sources.schemas import raw_schema

ITEMS = "shop_order_items"


def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    return len(files) == 1 and files[0]["path"].rstrip("/").endswith("/" + posixpath.basename(path.rstrip("/")))


def read_table_stream(spark: SparkSession, source_root: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a stream, with the declared schema.

    The table may be a folder of files (new files are new input) or a single
    file, which is then read from its parent folder through a name filter.
    """
    path = raw_table_path(source_root, table)
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, path):
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return reader.parquet(path)


def read_items_stream(spark: SparkSession, source_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw order items as a stream."""
    return read_table_stream(spark, source_root, ITEMS, max_files_per_trigger)


def start_items_staging(spark: SparkSession, source_root: str, sink_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        trigger_interval: str = "10 seconds") -> StreamingQuery:
    """Start staging order items into a Parquet table at ``sink_dir``.

    Each raw row lands exactly once: the file sink only exposes files of
    committed batches, and the checkpoint records which input files were
    consumed.
    """
    staged = staging.stg_order_items(read_items_stream(spark, source_root, max_files_per_trigger))
    writer = staged.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start(sink_dir)


def stream_order_items_staging(spark: SparkSession, source_root: str, sink_dir: str,
                               checkpoint_dir: str) -> DataFrame:
    """Stage all available order items through the stream, then return the staged table."""
    start_items_staging(spark, source_root, sink_dir, checkpoint_dir).awaitTermination()
    return spark.read.parquet(sink_dir)


def seller_month_revenue_stream(items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Running revenue per (seller, month index) of a stream of raw items.

    Items are joined to the static orders table (a stream-static left join, so
    items without an order stay with a NULL month), and the month index counts
    from the month of the earliest purchase. The orders are static, so that
    origin is one value computed once when the query is defined, not a scan
    of all orders in every micro-batch.
    """
    origin_key = stg_orders.agg(date_key(F.min("order_purchase_timestamp")).alias("k")).first()["k"]
    orders = stg_orders.select("order_id", date_key("order_purchase_timestamp").alias("_key"))
    key, org = F.col("_key"), F.lit(origin_key).cast("int")
    month_index = months_since(year_of_key(key), month_of_key(key), year_of_key(org), month_of_key(org))
    return (
        items.join(orders, "order_id", "left")
        .groupBy("seller_id", month_index.alias("month_index"))
        .agg(F.sum(F.col("price") + F.col("freight_value")).alias("revenue"))
    )


def start_seller_month_revenue(spark: SparkSession, source_root: str, stg_orders: DataFrame, result_dir: str,
                               checkpoint_dir: str, available_now: bool = True,
                               max_files_per_trigger: int | None = None,
                               trigger_interval: str = "10 seconds") -> StreamingQuery:
    """Keep ``result_dir`` holding the current revenue per (seller, month).

    Each batch updates the checkpointed aggregation state and rewrites the full
    (small: sellers times months) result table. A batch replayed after a crash
    rewrites the same content, so the table is correct after any restart.
    """
    agg = seller_month_revenue_stream(read_items_stream(spark, source_root, max_files_per_trigger), stg_orders)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def stream_seller_month_revenue(spark: SparkSession, source_root: str, stg_orders: DataFrame,
                                result_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process all available items through the stream, then return the result table."""
    start_seller_month_revenue(spark, source_root, stg_orders, result_dir, checkpoint_dir).awaitTermination()
    return spark.read.parquet(result_dir)
