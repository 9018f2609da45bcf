"""Seller monthly revenue from two streams: orders and order items, whichever of the two comes first.

Every batch is stored as it came, under its own number. An order's items may have arrived in
earlier batches, so the stored rows of all orders in a batch are looked up. Items count under
month NULL while they wait. When their order arrives, they are taken out there and count under
its month, so the result is right at any time, and at the end of the input those whose order
never came are left under NULL.

Each batch gives only its own changes, summed by seller and month, and stored under its number
too. A batch that is run again after a stop writes the same rows and changes under the same
number, so nothing is lost or counted twice. Readers add the changes up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.dates import parse_timestamp
from marketlens.streaming.items import ITEMS, read_table_stream

#: Months are counted from year 0, as the first purchase of all may arrive last. ``items`` and ``valued`` count a
#: seller's items and those with revenue; rows without a seller also count the ``orders`` purchased in a month.
CHANGES = "seller_id string, month int, revenue double, items long, valued long, orders long"
SUMS = ("revenue", "items", "valued", "orders")
#: An order has a month, and an item has none.
EVENTS = "order_id string, month int, seller_id string, revenue double, batch int"
#: The month of an order without a valid purchase date.
UNKNOWN = -1


def revenue_events(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Raw orders and items as rows of one stream."""
    purchased = parse_timestamp("order_purchase_timestamp")
    month = F.coalesce(12 * F.year(purchased) + F.month(purchased) - 1, F.lit(UNKNOWN))
    return orders.select("order_id", month.alias("month")).unionByName(
        items.select("order_id", "seller_id", (F.col("price") + F.col("freight_value")).alias("revenue")), allowMissingColumns=True)


def revenue_changes(events: DataFrame, batch: int) -> DataFrame:
    """How a batch changes the revenue by seller and month, given the events of all batches until then.

    An order that arrives again changes nothing, unless its purchase month has changed; then
    its items move. Items without an order id never find an order and stay under month NULL.
    """
    new, earlier = events.filter(F.col("batch") == batch), events.filter(F.col("batch") < batch)
    if batch:
        new = new.unionByName(earlier.join(new.select("order_id").distinct(), "order_id", "left_semi"))
    is_new, is_order = F.col("batch") == batch, F.col("month").isNotNull()

    # The month that came last counts. Orders without an id are none of them the same.
    last = F.col("batch").cast("long") * (1 << 20) + F.col("month")
    months = new.filter(is_order).groupBy("order_id", F.when(F.col("order_id").isNull(), F.col("month")).alias("apart")).agg(
        F.nullif(F.max_by("month", F.when(~is_new, last)), F.lit(UNKNOWN)).alias("before"),
        F.nullif(F.max_by("month", last), F.lit(UNKNOWN)).alias("after"))
    months = months.withColumn("moved", ~F.col("before").eqNullSafe(F.col("after")))

    sums = {"revenue": F.coalesce("revenue", F.lit(0.0)), "items": F.lit(1), "valued": F.col("revenue").isNotNull().cast("int")}
    sold = new.filter(~is_order).groupBy("order_id", "seller_id").agg(
        *[F.sum(F.when(is_new, x).otherwise(0)).alias(f"new_{c}") for c, x in sums.items()],
        *[F.sum(F.when(is_new, 0).otherwise(x)).alias(f"held_{c}") for c, x in sums.items()])
    held = {c: F.when(F.col("moved"), F.col(f"held_{c}")).otherwise(0) for c in sums}
    sold = sold.join(months, "order_id", "left").select("seller_id", F.explode(F.array(
        F.struct(F.col("after").alias("month"), *[(F.col(f"new_{c}") + x).alias(c) for c, x in held.items()], F.lit(0).alias("orders")),
        F.struct(F.col("before").alias("month"), *[(-x).alias(c) for c, x in held.items()], F.lit(0).alias("orders")))).alias("of"))
    dated = months.filter("moved").select(F.lit(None).cast("string").alias("seller_id"), F.explode(F.array(*[
        F.struct(F.col(month).alias("month"), F.lit(0.0).alias("revenue"), F.lit(0).alias("items"), F.lit(0).alias("valued"),
                 F.when(F.col(month).isNotNull(), n).otherwise(0).alias("orders")) for month, n in (("before", -1), ("after", 1))])).alias("of"))
    changes = sold.select("seller_id", "of.*").unionByName(dated.select("seller_id", "of.*"))
    return changes.groupBy("seller_id", "month").agg(*[F.sum(c).alias(c) for c in SUMS])


def start_revenue(spark: SparkSession, source_root: str, location: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None, trigger_interval: str = "10 seconds") -> StreamingQuery:
    """Start keeping the revenue at ``location`` current from the raw orders and items under ``source_root``.

    Starting again with the same location goes on after the last complete batch.
    """
    folder = location.rstrip("/")
    orders, items = (read_table_stream(spark, source_root, table, max_files_per_trigger) for table in ("shop_orders", ITEMS))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/events/batch={number}")
        events = spark.read.schema(EVENTS).parquet(f"{folder}/events")
        revenue_changes(events, number).write.mode("overwrite").parquet(f"{folder}/revenue/batch={number}")

    writer = revenue_events(orders, items).writeStream.option("checkpointLocation", f"{folder}/progress").foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def current_revenue(spark: SparkSession, location: str) -> DataFrame:
    """(seller_id, month_index, revenue) after all complete batches.

    Month 0 is that of the earliest purchase so far. Items that wait for their order, or
    whose order has no valid purchase date, are under month NULL.
    """
    changes = spark.read.schema(CHANGES).parquet(f"{location.rstrip('/')}/revenue")
    by_month = changes.groupBy("month").agg(F.sum("orders").alias("orders"))
    first = by_month.filter("orders > 0").agg(F.min("month")).scalar()
    sums = changes.groupBy("seller_id", "month").agg(*[F.sum(c).alias(c) for c in SUMS]).filter("items > 0")
    return sums.select("seller_id", (F.col("month") - first).alias("month_index"),
                       F.when(F.col("valued") > 0, F.col("revenue")).alias("revenue"))
