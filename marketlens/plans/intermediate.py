"""Intermediate building blocks shared by several marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.selection import first_by


def order_date_bounds(stg_orders: DataFrame) -> DataFrame:
    """Exactly one row: earliest and latest purchase timestamp over all orders.

    Orders of every status count, with or without items. Both are NULL when no
    order has a valid purchase timestamp.
    """
    return stg_orders.agg(
        F.min("order_purchase_timestamp").alias("start_date"),
        F.max("order_purchase_timestamp").alias("end_date"),
    )


def order_review_latest(stg_reviews: DataFrame) -> DataFrame:
    """Per order, the score of its newest review.

    Newest is the latest creation date, then the latest answer time, then the
    greatest review ID, then the greatest score; NULLs rank last. The order is
    total, so repeated rows and ties on date cannot change the answer.
    """
    return first_by(
        stg_reviews,
        keys=["order_id"],
        order=["review_creation_date", "review_answer_timestamp", "review_id", "review_score"],
        values=["review_score"],
        descending=True,
    )
