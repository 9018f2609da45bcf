"""Stored sums and sketches against figures computed from all rows at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_connect, duck_rows, spark_rows
from marketlens import jobs
from marketlens.operators.trend import series_trend
from marketlens.plans import trend_history
from marketlens.plans.duckdb_sql import STG_ORDERS
from marketlens.plans.model import MarketModel


def test_scores_after_each_month_equal_a_full_fit(spark, sf01, tmp_path):
    m, location = MarketModel.from_folder(spark, sf01), str(tmp_path)
    items = m.raw["shop_order_items"].join(m.fact_sales.select("order_id", "order_purchase_date_key").distinct(), "order_id").join(
        m.dim_date.select(F.col("date_key").alias("order_purchase_date_key"), "month_index"), "order_purchase_date_key").cache()
    expected = {}
    for month in range(0, 27):
        trend_history.add_month(items.filter(F.col("month_index") == month), month, location)
        if month in (10, 16):  # delivered once more
            trend_history.add_month(items.filter(F.col("month_index") == month), month, location)
        if month in (17, 20, 23):
            fit = series_trend(m.fact_seller_month, "seller_id", "month_index", "revenue", (4, month))
            expected[month] = spark_rows(fit.filter("score IS NOT NULL").select("seller_id", F.lit(month), "n", "mean_value", "score"))
    found = trend_history.seller_trend_history(spark, location)
    assert found.agg(F.max("as_of_month")).first()[0] == 23
    for month, rows in expected.items():
        assert rows
        assert_same_rows(spark_rows(found.filter(F.col("as_of_month") == month)), rows, rel=1e-7)
    items.unpersist()


PERIODS = f"""
WITH o AS ({STG_ORDERS}), b AS (SELECT min(order_purchase_timestamp) AS s FROM o),
m AS (SELECT o.order_id, c.customer_unique_id AS buyer, v.value,
             12 * (year(order_purchase_timestamp) - year(s)) + month(order_purchase_timestamp) - month(s) AS month
      FROM o CROSS JOIN b LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
      LEFT JOIN (SELECT order_id, sum(price + freight_value) AS value FROM shop_order_items GROUP BY 1) v ON o.order_id = v.order_id
      WHERE order_purchase_timestamp IS NOT NULL),
r AS (SELECT unnest(range(0, (SELECT max(month) + 1 FROM m))) AS i)
SELECT f.i, l.i, count(m.order_id), count(DISTINCT buyer), list(value) FILTER (value IS NOT NULL)
FROM r f JOIN r l ON f.i <= l.i LEFT JOIN m ON month BETWEEN f.i AND l.i GROUP BY 1, 2
"""


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_periods_are_within_the_stated_error(spark, data_root, table):
    folder = f"{data_root}/{table}"
    exact = {r[:2]: r[2:] for r in duck_rows(duck_connect(folder), PERIODS)}
    found = spark_rows(jobs.buyers_any_period(spark, folder))
    assert len(found) == len(exact) > 300
    for first, last, orders, buyers, median in found:
        count, people, values = exact[first, last]
        assert orders == count and abs(buyers - people) <= max(1, 0.05 * people)
        if not values:
            assert median is None
        else:
            assert any(v == pytest.approx(median) for v in values)
            assert sum(v < median - 1e-6 for v in values) <= 0.51 * len(values) and sum(v > median + 1e-6 for v in values) <= 0.51 * len(values)
