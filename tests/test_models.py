"""Hand-computed cases for the models, built from a few rows each."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marketlens.plans import quality
from marketlens.plans.model import MarketModel
from marketlens.sources.raw import RawTables
from marketlens.sources.schemas import RAW_TABLES, raw_schema


def raw(spark, **rows):
    """Raw tables from row lists; tables not given are empty."""
    return RawTables({t: spark.createDataFrame(rows.get(t, []), raw_schema(t)) for t in RAW_TABLES})


def order(oid, ts, status="delivered", car=None, dlv=None, est="2020-12-31 00:00:00", cust=None):
    return (oid, cust or f"c-{oid}", status, ts, None, car, dlv, est)


def item(oid, seller, price=10.0, freight=2.5, n=1, product="p1"):
    return (oid, n, product, seller, "2020-01-01 00:00:00", price, freight)


def monthly_orders(months, start_year=2020):
    """One order per month index, month 0 being January of ``start_year``."""
    out = []
    for m in months:
        y, mo = start_year + m // 12, m % 12 + 1
        out.append(order(f"o{m}", f"{y}-{mo:02d}-15 10:00:00"))
    return out


def seller_series(spark, revenue_by_month: dict[int, float | None], extra_months=()):
    """A model whose seller 's1' sells ``revenue`` in each month; month 0 anchors the origin."""
    months = sorted(set(revenue_by_month) | {0} | set(extra_months))
    orders = monthly_orders(months)
    items = [item(f"o{m}", "s1", price=r, freight=0.0) for m, r in revenue_by_month.items()]
    items += [item(f"o{m}", "anchor", price=1.0, freight=0.0) for m in months if m not in revenue_by_month]
    sellers = [("s1", 1, "x", "X"), ("lonely", 2, "y", "Y")]
    return MarketModel(raw(spark, shop_orders=orders, shop_order_items=items, shop_sellers=sellers))


def seller_row(model, seller="s1"):
    return model.dim_seller.filter(F.col("seller_id") == seller).first()


def test_declining_seller(spark):
    m = seller_series(spark, {4 + i: 120.0 - 10 * i for i in range(12)})
    t = m.seller_revenue_trend.filter("seller_id = 's1'").first()
    assert t["n"] == 12 and math.isclose(t["slope"], -10.0) and math.isclose(t["mean_revenue"], 65.0)
    assert math.isclose(t["revenue_risk_score"], -10 / 65, rel_tol=1e-12)


def test_gaps_are_not_zero_filled(spark):
    revenue = {mo: 10.0 * mo for mo in list(range(4, 10)) + list(range(18, 24))}
    r = seller_row(seller_series(spark, revenue))
    assert math.isclose(r["revenue_risk_score"], 10 / 135, rel_tol=1e-12)


def test_flat_seller_scores_zero(spark):
    r = seller_row(seller_series(spark, {mo: 50.0 for mo in range(4, 16)}))
    assert r["revenue_risk_score"] == 0.0


def test_band_limits_the_fit_but_not_months_active(spark):
    revenue = {mo: 5.0 for mo in list(range(3, 15)) + [24]}
    r = seller_row(seller_series(spark, revenue))
    assert r["months_active"] == 13 and r["revenue_risk_score"] is None


def test_zero_mean_gives_no_score(spark):
    r = seller_row(seller_series(spark, {mo: 0.0 for mo in range(4, 16)}))
    assert r["months_active"] == 12 and r["revenue_risk_score"] is None


def test_null_revenue_month_leaves_the_fit(spark):
    revenue = {mo: 5.0 + mo for mo in range(4, 16)}
    revenue[9] = None
    r = seller_row(seller_series(spark, revenue))
    assert r["revenue_risk_score"] is None


def test_score_is_scale_free(spark):
    base = {4 + i: 100.0 + 7 * i * (-1) ** i for i in range(14)}
    a = seller_row(seller_series(spark, base))["revenue_risk_score"]
    b = seller_row(seller_series(spark, {k: 3.5 * v for k, v in base.items()}))["revenue_risk_score"]
    assert math.isclose(a, b, rel_tol=1e-9)


def test_seller_without_items_is_kept_with_nulls(spark):
    r = seller_row(seller_series(spark, {4: 1.0}), "lonely")
    assert r is not None and r["months_active"] is None and r["revenue_risk_score"] is None


def test_identical_items_stay_two_rows(spark):
    m = MarketModel(raw(spark, shop_orders=[order("o1", "2020-01-01 10:00:00")],
                        shop_order_items=[item("o1", "s", n=1), item("o1", "s", n=2)]))
    rows = m.fact_sales.collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0]["total_cost"] == 12.5


def test_orphan_item_keeps_order_and_trips_checks(spark):
    m = MarketModel(raw(
        spark, shop_orders=[order("o1", "2020-01-01 10:00:00")],
        shop_order_items=[item("ghost", "s9")], shop_sellers=[("s9", 1, "c", "S")]))
    fs = m.fact_sales.first()
    assert fs["order_id"] == "ghost" and fs["order_purchase_date_key"] is None
    assert m.fact_seller_month.first()["month_index"] is None
    assert seller_row(m, "s9")["months_active"] == 0
    assert quality.check_months_active_positive(m.dim_seller).count() == 1
    rel = {(r["child"], r["parent"], r["column_name"]): r["orphan_rows"]
           for r in quality.check_relationships(m).collect()}
    assert rel[("fact_sales", "dim_order", "order_id")] == 1


def test_primary_payment_is_lowest_sequence(spark):
    pays = [("o1", 3, "voucher", 1, 5.0), ("o1", 2, "card", 4, 20.0), ("o1", 4, "voucher", 1, 5.0),
            ("o2", None, "b", 1, None), ("o2", 1, None, 2, None)]  # odd: NULL sequence, type and values
    rows = {r["order_id"]: r for r in MarketModel(raw(spark, shop_order_payments=pays)).dim_payments.collect()}
    assert tuple(rows["o1"])[1:] == ("card", 4, 30.0, 3)
    assert rows["o2"]["payment_type"] is None and rows["o2"]["payment_installments"] == 2
    assert rows["o2"]["payment_value"] is None and rows["o2"]["payment_methods_count"] == 2


def test_latest_review_breaks_ties_on_answer_time(spark):
    rv = [("r1", "o1", 5, None, None, "2020-01-01 00:00:00", "2020-01-01 00:00:00"),
          ("r2", "o1", 2, None, None, "2020-01-02 00:00:00", "2020-01-03 00:00:00"),
          ("r3", "o1", 4, None, None, "2020-01-02 00:00:00", "2020-01-04 00:00:00"),
          ("r3", "o1", 4, None, None, "2020-01-02 00:00:00", "2020-01-04 00:00:00"),
          ("r4", "o1", 1, None, None, "not a date", "2020-01-09 00:00:00")]
    out = MarketModel(raw(spark, shop_order_reviews=rv)).order_review_latest.collect()
    assert [tuple(r) for r in out] == [("o1", 4)]


def test_geolocation_modes_are_independent(spark):
    pts = [(1, float(i + 1), -1.0, c, s) for i, (c, s) in
           enumerate([("a", "X"), ("a", "Y"), ("a", "Z"), ("b", "W"), ("c", "W")])]
    pts += [(2, 0.0, 0.0, c, "Q") for c in ("b", "a", None, None)]
    rows = {r["zip_code_prefix"]: r for r in MarketModel(raw(spark, shop_geolocation=pts)).stg_geolocation.collect()}
    assert (rows[1]["geolocation_city"], rows[1]["geolocation_state"], rows[1]["geolocation_lat"]) == ("a", "W", 3.0)
    assert rows[2]["geolocation_city"] == "a"


def test_product_translation_has_no_fallback(spark):
    prods = [("p1", "cama", None, None, None, 1.0, 1.0, 1.0, 1.0), ("p2", "Cama", None, None, None, 1.0, 1.0, 1.0, 1.0),
             ("p3", None, None, None, None, None, None, None, None)]
    rows = MarketModel(raw(spark, shop_products=prods, shop_category_names=[("cama", "bed")])).dim_product.collect()
    names = sorted((r["product_id"], r["product_category_name_english"]) for r in rows)
    assert names == [("p1", "bed"), ("p2", None), ("p3", None)]


def test_calendar_covers_both_ends(spark):
    m = MarketModel(raw(spark, shop_orders=[order("a", "2020-02-28 23:59:59"), order("b", "2020-03-01 00:00:00"),
                                            order("c", "31/02/2020 10:00")]))
    cal = [(r["date_key"], r["month_name"], r["month_index"]) for r in m.dim_date.orderBy("date_key").collect()]
    assert cal == [(20200228, "February", 0), (20200229, "February", 0), (20200301, "March", 1)]


def test_no_orders_gives_null_bounds_and_empty_calendar(spark):
    m = MarketModel(raw(spark))
    assert tuple(m.order_date_bounds.first()) == (None, None)
    assert m.dim_date.count() == 0


def test_unique_check_ignores_repeated_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    from marketlens.operators.checks import repeated_key_count, repeated_values
    assert [tuple(r) for r in repeated_values(df, "k").collect()] == [("a", 2)]
    assert repeated_key_count(df, ["k"]).first()["repeated_keys"] == 2


def test_delivery_before_purchase_is_strict(spark):
    orders = [order("early", "2020-01-01 10:00:00", dlv="2020-01-01 09:59:59"),
              order("same", "2020-01-01 10:00:00", dlv="2020-01-01 10:00:00"),
              order("never", "2020-01-01 10:00:00")]
    m = MarketModel(raw(spark, shop_orders=orders))
    assert [r["order_id"] for r in quality.check_delivery_after_purchase(m.stg_orders).collect()] == ["early"]


def test_negative_amounts_land_in_price(spark):
    m = MarketModel(raw(spark, shop_orders=[order("o1", "2020-01-01 10:00:00")],
                        shop_order_items=[item("o1", "s", price=-5.0, freight=2.0)],
                        shop_order_payments=[("o1", 1, "card", 1, -1.0)]))
    rows = quality.check_non_negative_amounts(m.fact_sales, m.dim_payments, m.fact_seller_month).collect()
    assert sorted((r["source_table"], r["price"]) for r in rows) == [
        ("dim_payments", -1.0), ("fact_sales", -5.0), ("fact_seller_month", -3.0)]


@pytest.mark.parametrize("text,expected", [
    ("2021-03-01 10:11:12", "2021-03-01 10:11:12"), ("2021-03-01", "2021-03-01 00:00:00"),
    ("2021-02-30 10:00:00", None), ("", None), ("n/a", None), ("2021-03", None),
    ("2021-03-01T10:00:00", None), (" 2021-03-01", None), (None, None)])
def test_timestamp_text_rule(spark, text, expected):
    from marketlens.functions.dates import parse_timestamp
    v = spark.createDataFrame([(text,)], "s string").select(parse_timestamp("s").cast("string")).first()[0]
    assert v == expected


def test_quality_report_has_57_checks_and_fails_on_orphans(spark):
    m = MarketModel(raw(spark, shop_orders=[order("o1", "2020-01-01 10:00:00")],
                        shop_order_items=[item("ghost", "s9")]))
    rep = quality.quality_report(m).collect()
    assert len(rep) == 57
    status = {(r["model"], r["check_name"], r["column_name"], r["target"]): r["status"] for r in rep}
    assert status[("fact_sales", "relationship", "order_id", "dim_order")] == "fail"
    assert status[("fact_sales", "relationship", "order_id", "dim_payments")] == "warn"
    assert status[("stg_orders", "unique", "order_id", None)] == "pass"


def test_duplicate_rows_keeps_every_copy(spark):
    from marketlens.operators.checks import duplicate_rows
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 2), ("c", None)],
                               "k string, v int")
    assert sorted(map(tuple, duplicate_rows(df, ["k"]).collect()), key=str) == sorted(
        [("a", 1), ("a", 1), ("a", 2), (None, 1), (None, 2)], key=str)
    assert sorted(map(tuple, duplicate_rows(df, ["k", "v"]).collect())) == [("a", 1), ("a", 1)]


def test_materialized_model_gives_the_same_report(spark, sf001):
    plain = quality.quality_report(MarketModel.from_folder(spark, sf001)).collect()
    stored = quality.quality_report(MarketModel.from_folder(spark, sf001).materialize(
        ("fact_sales", "fact_seller_month", "dim_seller", "dim_order", "dim_payments"))).collect()
    assert sorted(map(tuple, plain), key=str) == sorted(map(tuple, stored), key=str)


def test_reports_read_stored_marts(spark, sf001, scratch_dir, capsys):
    from conftest import assert_same_rows, spark_rows
    from marketlens import jobs
    jobs.build_marts(spark, sf001, scratch_dir)
    marts = f"{scratch_dir}/marketlens_marts"
    for name in ("at_risk_sellers", "seller_scorecard", "sales_by_category_month", "bi_report_measures", "quality_report"):
        job = getattr(jobs, name)
        assert_same_rows(spark_rows(job(spark, sf001, marts)), spark_rows(job(spark, sf001)))
    capsys.readouterr()
    jobs.at_risk_sellers(spark, sf001, marts).explain()
    plan = capsys.readouterr().out
    assert "marketlens_marts/dim_seller" in plan and "shop_order" not in plan


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_sales_lines_equal_the_fact_item_columns(spark, request, folder):
    from conftest import assert_same_rows, spark_rows
    from marketlens.plans.marts import SALES_LINE_COLUMNS
    m = MarketModel.from_folder(spark, request.getfixturevalue(folder))
    assert_same_rows(spark_rows(m.sales_lines), spark_rows(m.fact_sales.select(*SALES_LINE_COLUMNS)), rel=0)


def test_long_calendar_matches_known_days(spark):
    m = MarketModel(raw(spark, shop_orders=[order("first", "2016-09-04 21:15:19"), order("last", "2018-10-17 17:30:18"),
                                            order("mid", "2017-05-01 00:00:00")]))
    cal = {r["date_key"]: r for r in m.dim_date.collect()}
    assert len(cal) == 774
    expected = [
        (20160904, "September", 2016, 3, 9, 0), (20161001, "October", 2016, 4, 10, 1),
        (20161231, "December", 2016, 4, 12, 3), (20170101, "January", 2017, 1, 1, 4),
        (20181017, "October", 2018, 4, 10, 25),
    ]
    for key, name, year, quarter, month, index in expected:
        r = cal[key]
        assert (r["month_name"], r["year"], r["quarter"], r["month"], r["month_index"]) == (
            name, year, quarter, month, index)
        assert r["full_date"].strftime("%Y%m%d") == str(key)


def test_invariants_rows_revenue_and_partitioning(spark, sf01):
    from conftest import assert_same_rows, spark_rows
    base = MarketModel.from_folder(spark, sf01)
    items = base.raw["shop_order_items"]
    assert base.fact_sales.count() == items.count()
    item_total = items.agg(F.sum(F.col("price") + F.col("freight_value"))).first()[0]
    month_total = base.fact_seller_month.agg(F.sum("revenue")).first()[0]
    assert math.isclose(item_total, month_total, rel_tol=1e-9)
    # The same inputs cut into different partitions give the same marts.
    shuffled = RawTables({t: base.raw[t].repartition(13) for t in RAW_TABLES})
    again = MarketModel(shuffled)
    for name in ("dim_seller", "dim_payments", "order_review_latest", "stg_geolocation"):
        assert_same_rows(spark_rows(again.get(name)), spark_rows(base.get(name)))


def test_every_check_that_can_fail_does(spark):
    # Made-up rows for the test, each planted to break one or more declared checks.
    orders = [order("o1", "2020-01-10 10:00:00", cust="c1"), order("o1", "2020-01-11 10:00:00", cust="c2"),
              order("o2", "2020-02-10 10:00:00", cust="c1", dlv="2020-02-09 10:00:00"),
              order("o3", "2020-03-10 10:00:00", cust="c-missing"),
              (None, None, "created", "2020-03-11 10:00:00", None, None, None, "2020-04-01")]
    customers = [("c1", "u1", 1, "x", "X"), ("c1", "u1", 1, "x", "X"), (None, "u2", 2, "y", "Y")]
    items = [item("o1", "s1"), item("o2", "s1", product="p-missing"), item("ghost", "s-orphan"),
             item("o3", "s-unknown"), (None, 1, None, None, "2020-01-01 00:00:00", 1.0, 1.0)]
    payments = [("o1", 1, "card", 1, 10.0), ("o9", 1, "card", 1, -4.0), (None, 1, "card", 1, 1.0)]
    reviews = [(None, None, 5, None, None, "2020-01-01 00:00:00", "2020-01-02 00:00:00")]
    products = [("p1", "a", None, None, None, 1.0, 1.0, 1.0, 1.0), ("p1", "a", None, None, None, 1.0, 1.0, 1.0, 1.0),
                (None, "a", None, None, None, 1.0, 1.0, 1.0, 1.0)]
    sellers = [("s1", 99, "c", "S"), ("s1", 99, "c", "S"), (None, 1, "c", "S"), ("s-orphan", 1, "c", "S")]
    names = [("a", "x"), ("a", "y"), ("b", "x"), (None, None)]
    geo = [(None, 1.0, 1.0, "c", "S"), (1, 1.0, 1.0, "c", "S")]
    m = MarketModel(raw(spark, shop_orders=orders, shop_customers=customers, shop_order_items=items,
                        shop_order_payments=payments, shop_order_reviews=reviews, shop_products=products,
                        shop_sellers=sellers, shop_category_names=names, shop_geolocation=geo))
    report = {(r["model"], r["check_name"], r["column_name"], r["target"]): r for r in quality.quality_report(m).collect()}
    assert len(report) == 57
    cannot_fail = {
        ("stg_geolocation", "unique", "zip_code_prefix", None), ("order_review_latest", "unique", "order_id", None),
        ("dim_payments", "unique", "order_id", None), ("dim_date", "unique", "date_key", None),
        ("dim_geolocation", "unique", "zip_code_prefix", None), ("order_date_bounds", "not_null", "start_date", None),
        ("order_date_bounds", "not_null", "end_date", None), ("dim_date", "not_null", "date_key", None),
        ("fact_sales", "relationship", "order_purchase_date_key", "dim_date"),
    }
    for key, r in report.items():
        if key in cannot_fail:
            assert r["status"] == "pass", key
        else:
            assert r["failures"] > 0 and r["status"] == ("warn" if r["severity"] == "warn" else "fail"), key


def expected_effects(rows):
    """Driver effects by a plain least-squares fit with intercept over scaled columns."""
    import numpy as np
    data = np.array([r for r in rows if None not in r], dtype=float)
    scaled = (data - data.mean(axis=0)) / data.std(axis=0)
    design = np.column_stack([np.ones(len(data)), scaled[:, 1:]])
    return np.corrcoef(data.T)[0, 1:], np.linalg.lstsq(design, scaled[:, 0], rcond=None)[0][1:]


def test_driver_effects_match_a_least_squares_fit(spark, sf01):
    from marketlens import jobs
    from marketlens.plans.reports import DRIVERS
    rows = jobs.decline_drivers(spark, sf01).select("revenue_risk_score", *DRIVERS).collect()
    correlations, effects = expected_effects([tuple(r) for r in rows])
    got = jobs.decline_driver_effects(spark, sf01).collect()
    assert [r["driver"] for r in got] == list(DRIVERS)
    for r, correlation, effect in zip(got, correlations, effects):
        assert math.isclose(r["correlation"], correlation, abs_tol=1e-9)
        assert math.isclose(r["effect"], effect, abs_tol=1e-9)


DRIVER_DDL = ("revenue_risk_score double, late_rate double, never_shipped_rate double, "
              "never_delivered_rate double, avg_review_score double")


@pytest.mark.parametrize("rows, correlated, fitted", [
    ([], 0, 0),
    ([(0.1, 0.0, 0.0, 0.0, 4.0)], 0, 0),
    # A constant driver stays out; the others are fitted.
    ([(0.1, 0.0, 0.5, 0.1, 4.0), (0.2, 0.1, 0.5, 0.4, 3.0), (0.4, 0.3, 0.5, 0.2, 5.0), (0.3, 0.7, 0.5, 0.9, 1.0),
      (None, 0.7, 0.1, 0.9, 1.0)], 3, 3),
    # As many sellers as drivers, and a driver that doubles another: no single solution.
    ([(0.1, 0.0, 0.5, 0.1, 4.0), (0.2, 0.1, 0.5, 0.4, 3.0), (0.4, 0.3, 0.5, 0.2, 5.0)], 3, 0),
    ([(0.1, 0.1, 0.2, 0.1, 4.0), (0.2, 0.2, 0.4, 0.4, 4.0), (0.4, 0.3, 0.6, 0.2, 4.0), (0.3, 0.7, 1.4, 0.9, 4.0),
      (0.6, 0.3, 0.6, 0.5, 4.0)], 3, 0),
    # A constant score has no drivers.
    ([(0.1, 0.0, 0.5, 0.1, 4.0), (0.1, 0.1, 0.2, 0.4, 3.0)], 0, 0),
])
def test_driver_effects_without_a_fit(spark, rows, correlated, fitted):
    from marketlens.plans.reports import decline_driver_effects
    got = decline_driver_effects(spark.createDataFrame(rows, DRIVER_DDL)).collect()
    assert len(got) == 4 and {r["sellers"] for r in got} == {sum(None not in r for r in rows)}
    assert sum(r["correlation"] is not None for r in got) == correlated
    assert sum(r["effect"] is not None for r in got) == fitted


def test_published_reports_come_from_the_given_marts_alone(spark, sf001, scratch_dir):
    from conftest import assert_same_rows, spark_rows
    from marketlens import jobs
    built = {r["report"]: r["rows"] for r in jobs.publish_reports(spark, sf001, location=scratch_dir).collect()}
    again = jobs.publish_reports(spark, "/no/such/folder", f"{scratch_dir}/marketlens_marts", scratch_dir).collect()
    assert built == {r["report"]: r["rows"] for r in again} and len(built) == 12
    for name in built:
        stored = spark.read.parquet(f"{scratch_dir}/marketlens_reports/{name}")
        assert stored.count() == built[name]
        assert_same_rows(spark_rows(stored), spark_rows(getattr(jobs, name)(spark, sf001)))


def test_quality_report_sends_the_keys_of_a_column_once(spark, capsys):
    quality.quality_report(MarketModel(raw(spark))).explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line]
    assert sum("digest_1" in line for line in dealt) == 1 and not any("key_value" in line for line in dealt)
