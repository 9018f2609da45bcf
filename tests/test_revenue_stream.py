"""The revenue stream over orders and items that arrive in any order, with stops in between."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from marketlens.plans.model import MarketModel
from marketlens.sources.raw import RawTables
from marketlens.streaming.revenue import current_revenue, start_revenue


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_any_order_of_arrival_gives_the_seller_months(spark, data_root, tmp_path, table):
    raw = RawTables.from_folder(spark, f"{data_root}/{table}")
    source, location = f"{tmp_path}/source", f"{tmp_path}/revenue"
    orders, items = raw["shop_orders"], raw["shop_order_items"]
    part = F.pmod(F.xxhash64("order_id"), F.lit(3))

    def arrive(name: str, rows) -> None:
        rows.coalesce(2).write.mode("append").parquet(f"{source}/{name}.parquet")

    def run() -> list[tuple]:
        start_revenue(spark, source, location, max_files_per_trigger=1).awaitTermination()
        return spark_rows(current_revenue(spark, location))

    arrive("shop_order_items", items.filter((part == 0) | part.isNull()))  # before their orders
    arrive("shop_orders", orders.filter(part == 1))  # before their items
    waiting = run()
    assert waiting and all(month is None for _, month, _ in waiting)
    arrive("shop_order_items", items.filter(part > 0))
    arrive("shop_orders", orders.filter((part == 2) | part.isNull()))
    run()
    arrive("shop_orders", orders.filter(part == 0))  # long after their items
    expected = spark_rows(MarketModel(raw).fact_seller_month)
    assert_same_rows(run(), expected)
    arrive("shop_orders", orders.filter(part == 0))  # orders that are delivered again change nothing
    assert_same_rows(run(), expected)


def test_no_python_runs_for_each_order(spark, sf001, tmp_path):
    """What is known of an order is found by joins; a Python call per order takes hours over millions of them."""
    query = start_revenue(spark, sf001, str(tmp_path))
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    assert_same_rows(spark_rows(current_revenue(spark, str(tmp_path))), spark_rows(MarketModel.from_folder(spark, sf001).fact_seller_month))


def test_items_move_when_the_month_of_their_order_changes(spark, tmp_path):
    source, location = f"{tmp_path}/source", f"{tmp_path}/revenue"
    schemas = {"shop_orders": "order_id string, order_purchase_timestamp string",
               "shop_order_items": "order_id string, seller_id string, price double, freight_value double"}

    def after(table: str, *rows: tuple) -> list[tuple]:
        spark.createDataFrame(rows, schemas[table]).coalesce(1).write.mode("append").parquet(f"{source}/{table}.parquet")
        if table == "shop_orders":
            start_revenue(spark, source, location).awaitTermination()
            return spark_rows(current_revenue(spark, location))

    after("shop_order_items", ("a", "s", 1.0, 0.5), ("a", "s", None, 1.0), ("a", None, 4.0, 0.0), ("b", "s", 8.0, 0.0), (None, "s", 2.0, 0.0))
    assert_same_rows(after("shop_orders", ("a", "2021-03-01 00:00:00"), ("b", "2021-01-01 00:00:00"), (None, "2020-12-01 00:00:00")),
                     [("s", 3, 1.5), (None, 3, 4.0), ("s", 1, 8.0), ("s", None, 2.0)])
    assert_same_rows(after("shop_orders", ("a", "2021-01-05 00:00:00"), ("b", None)),
                     [("s", 1, 1.5), (None, 1, 4.0), ("s", None, 10.0)])
