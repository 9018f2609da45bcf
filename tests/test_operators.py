"""Operators against brute-force versions, plus plan checks for the scale-sensitive jobs."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators.profile import profile
from marketlens.operators.ranking import global_row_number
from marketlens.plans.profiling import approx_column_profile, profile_columns
from marketlens.sources.raw import RawTables


def test_global_row_number_matches_sorted_positions(spark):
    rnd = random.Random(7)
    # A third of the rows share one score, as a hot value would.
    rows = [(f"s{i:05d}", 0.0 if i % 3 == 0 else round(rnd.uniform(-1, 1), 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "seller_id string, score double")
    got = {r["seller_id"]: r["pos"] for r in global_row_number(
        df, [F.col("score").asc(), F.col("seller_id").asc()], "pos", partitions=7).collect()}
    expected = {sid: i + 1 for i, (sid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected


def test_global_row_number_on_empty_input(spark):
    df = spark.createDataFrame([], "k string, v double")
    assert global_row_number(df, [F.col("v").asc(), F.col("k").asc()]).count() == 0


def _brute_profile(pdf: pd.DataFrame, numeric: set[str]) -> dict:
    out = {}
    for c in pdf.columns:
        s = pdf[c]
        vals = s.dropna()
        if c in numeric:
            counts = vals.value_counts()
            top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0] if len(counts) else (None, None)
            out[c] = dict(rows=len(s), nulls=int(s.isna().sum()), distinct=vals.nunique(),
                          zeros=int((vals == 0).sum()), negatives=int((vals < 0).sum()),
                          min=vals.min() if len(vals) else None, max=vals.max() if len(vals) else None,
                          top=top)
        else:
            counts = vals.value_counts()
            top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0] if len(counts) else (None, None)
            out[c] = dict(rows=len(s), nulls=int(s.isna().sum()), distinct=vals.nunique(),
                          min=min(vals) if len(vals) else None, max=max(vals) if len(vals) else None,
                          minlen=min(map(len, vals)) if len(vals) else None,
                          maxlen=max(map(len, vals)) if len(vals) else None, top=top)
    return out


def test_profile_matches_brute_force(spark):
    # Made-up rows for the test: ties, NULLs, an all-NULL column, empty text, accents and large numbers.
    rows = [("b", 2.0, None, 5), ("a", 2.0, None, -1), ("é", 1.0e7, None, 0), ("", -3.5, None, 0),
            (None, None, None, None), ("b", 1.0e7, None, 5), ("a", 0.0, None, 7)]
    df = spark.createDataFrame(rows, "t string, x double, e string, n bigint")
    got = {r["column_name"]: r for r in profile(df, "tbl").collect()}
    exp = _brute_profile(pd.DataFrame(rows, columns=["t", "x", "e", "n"]), {"x", "n"})
    assert got["t"]["distinct_values"] == exp["t"]["distinct"] == 4
    assert (got["t"]["min_value"], got["t"]["max_value"]) == (exp["t"]["min"], exp["t"]["max"]) == ("", "é")
    assert (got["t"]["min_length"], got["t"]["max_length"]) == (0, 1)
    assert (got["t"]["top_value"], got["t"]["top_count"]) == ("a", 2)  # a and b tie at 2; smallest wins
    assert got["t"]["zeros"] is None and got["t"]["negatives"] is None
    assert (got["x"]["min_value"], got["x"]["max_value"]) == ("-3.5", "10000000.0")
    assert (got["x"]["zeros"], got["x"]["negatives"], got["x"]["nulls"]) == (1, 1, 1)
    assert (got["x"]["top_value"], got["x"]["top_count"]) == ("2.0", 2)  # 2.0 and 1.0E7 tie; numeric order
    assert got["x"]["min_length"] is None
    assert (got["n"]["min_value"], got["n"]["max_value"], got["n"]["top_value"]) == ("-1", "7", "0")
    assert got["e"]["distinct_values"] == 0 and got["e"]["nulls"] == 7 and got["e"]["top_value"] is None
    for c in "txen":
        assert got[c]["rows"] == 7


def test_approx_profile_within_stated_error(spark, sf01):
    raw = RawTables.from_folder(spark, sf01)
    exact = {(r["table_name"], r["column_name"]): r for r in profile_columns(raw).collect()}
    approx = approx_column_profile(raw).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["table_name"], r["column_name"])]
        assert (r["rows"], r["nulls"]) == (e["rows"], e["nulls"])
        d = e["distinct_values"]
        assert abs(r["distinct_estimate"] - d) <= 0.05 * d + 1e-9, (r, d)
    # Median: a present value whose rank lies within 1% of the count from the middle.
    items = raw["shop_order_items"].select("price").toPandas()["price"].sort_values().to_numpy()
    med = next(r["approx_median"] for r in approx if r["column_name"] == "price")
    lo, hi = (items < med).sum(), (items <= med).sum()
    mid = (len(items) - 1) / 2
    assert med in set(items) and lo - 0.01 * len(items) <= mid <= hi + 0.01 * len(items)


def test_approx_quantiles_close_to_exact(spark, sf01):
    import numpy as np

    from marketlens.plans.explore import delivered_orders_by_state
    from marketlens.plans.model import MarketModel
    approx = {r["customer_state"]: r for r in jobs.approx_delivery_days_quantiles(spark, sf01).collect()}
    exact = jobs.delivery_performance_by_state(spark, sf01).collect()
    assert {r["customer_state"]: r["delivered_orders"] for r in exact} == {
        k: v["delivered_orders"] for k, v in approx.items()}
    m = MarketModel.from_folder(spark, sf01)
    days = delivered_orders_by_state(m.stg_orders, m.raw["shop_customers"]).toPandas()
    for state, group in days.groupby("customer_state", dropna=False):
        vals = np.sort(group["delivery_days"].to_numpy())
        n = len(vals)
        row = approx[None if isinstance(state, float) and math.isnan(state) else state]
        for col, p in (("p50_days", 0.5), ("p90_days", 0.9)):
            v = row[col]
            assert np.isclose(vals, v).any()
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right") - 1
            target = p * (n - 1)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


PLAN_JOBS = ["at_risk_sellers", "fact_sales", "fact_seller_month", "dim_seller", "dim_payments", "dim_geolocation",
             "order_review_latest", "decline_drivers", "sales_by_customer_state", "sales_calendar_rollup",
             "quality_report", "profile_columns", "duplicate_review_rows"]


def _physical_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm(spark, sf001, name, capsys):
    plan = _physical_plan(getattr(jobs, name)(spark, sf001), capsys)
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["fact_sales", "fact_seller_month", "dim_seller", "dim_payments",
                                  "order_review_latest", "decline_drivers"])
def test_fact_sized_plans_never_gather_to_one_partition(spark, sf001, name, capsys):
    plan = _physical_plan(getattr(jobs, name)(spark, sf001), capsys)
    # A single-partition exchange may only feed the one-row scalar subqueries.
    if "SinglePartition" in plan:
        assert "Subquery" in plan
    assert "Window" not in plan


@pytest.mark.parametrize("value,text", [
    (58.9, "58.9"), (100.0, "100.0"), (1.0e7, "10000000.0"), (12345678.9, "12345678.9"),
    (0.0001, "0.0001"), (-2.5e-5, "-0.000025"), (0.001, "0.001"), (123456.789, "123456.789"),
    (1e-20, "0.00000000000000000001"), (1.2345678901234568e-5, "0.000012345678901234568"), (-0.0, "-0.0"),
    (1e25, "10000000000000000000000000.0"), (-1.5e21, "-1500000000000000000000.0"), (float("inf"), "Infinity"), (None, None)])
def test_plain_number_text(spark, value, text):
    from marketlens.operators.profile import plain_number_text
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(plain_number_text(F.col("x"))).first()[0] == text


def test_exact_quantiles_match_numpy_with_ties_and_a_hot_value(spark):
    import numpy as np

    from marketlens.operators.quantiles import exact_quantiles
    rnd = random.Random(3)
    rows = []
    for k in range(3):
        for i in range(400 + 50 * k):
            # A third of the rows share one value, as a hot value would; some are NULL.
            v = 7.0 if i % 3 == 0 else (None if i % 17 == 0 else round(rnd.gauss(10 * k, 3), 2))
            rows.append((k, v))
    rows.append((9, None))  # a key with no values
    df = spark.createDataFrame(rows, "k int, v double")
    got = {r["k"]: (r["q0"], r["q1"], r["q2"]) for r in exact_quantiles(df, "k", "v", [0.25, 0.5, 0.9], 5).collect()}
    assert set(got) == {0, 1, 2}
    for k in range(3):
        vals = np.array([v for kk, v in rows if kk == k and v is not None])
        for got_q, p in zip(got[k], [0.25, 0.5, 0.9]):
            assert math.isclose(got_q, float(np.quantile(vals, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_profiles_list_every_column_of_empty_tables(spark):
    from marketlens.plans.profiling import describe_raw_tables
    from marketlens.sources.schemas import RAW_TABLES, raw_schema
    raw = RawTables({t: spark.createDataFrame([], raw_schema(t)) for t in RAW_TABLES})
    n_columns = sum(len(raw_schema(t).fields) for t in RAW_TABLES)
    for job in (profile_columns, approx_column_profile):
        rows = job(raw).collect()
        assert len(rows) == n_columns and all(r["rows"] == 0 and r["nulls"] == 0 for r in rows)
    described = describe_raw_tables(raw).collect()
    assert described and all(r["count"] == 0 and r["p50"] is None for r in described)


def test_hot_product_join_is_split_by_skew_handling(spark, capsys):
    from marketlens.plans.reports import sales_by_category_month
    # Made-up sales: product p0 appears in a third of all items.
    n = 30000
    facts = spark.createDataFrame(
        [(f"o{i}", "s", "p0" if i % 3 == 0 else f"p{i % 500 + 1}", "c", 1.0, 0.5, 20200101 + i % 28, 1.5)
         for i in range(n)],
        "order_id string, seller_id string, product_id string, customer_id string, price double, "
        "freight_value double, order_purchase_date_key int, total_cost double")
    products = spark.createDataFrame([(f"p{i}", f"cat{i % 7}", 1.0, 1.0, 1.0, 1.0) for i in range(501)],
                                     "product_id string, product_category_name_english string, product_weight_g double, "
                                     "product_length_cm double, product_height_cm double, product_width_cm double")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = sales_by_category_month(facts, products)
        rows = df.collect()
        capsys.readouterr()
        df.explain()
        plan = capsys.readouterr().out
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert "isSkewJoin=true" in plan or "skew=true" in plan
    assert sum(r["items"] for r in rows) == n
    assert math.isclose(sum(r["revenue"] for r in rows), 1.5 * n)
