"""Property tests against brute force: trend fit and exact quantiles against NumPy; row selection, global ranking and duplicate rows against plain Python."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.operators.trend import series_trend

periods = st.lists(st.integers(min_value=0, max_value=30), min_size=0, max_size=25, unique=True)
values = st.one_of(st.none(), st.floats(min_value=-1e4, max_value=1e6, allow_nan=False))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.data())
def test_trend_matches_numpy(spark, data):
    months = data.draw(periods)
    rows = [("k", m, data.draw(values)) for m in months]
    got = series_trend(spark.createDataFrame(rows, "key string, period int, value double"),
                       "key", "period", "value", band=(4, 23), min_periods=12).collect()
    if not rows:
        assert got == []
        return
    (r,) = got
    assert r["periods_active"] == len(months)
    pts = [(m, v) for _, m, v in rows if 4 <= m <= 23 and v is not None]
    assert r["n"] == len(pts)
    if len(pts) >= 2:
        x = np.array([p[0] for p in pts], dtype=float)
        y = np.array([p[1] for p in pts], dtype=float)
        slope = np.polyfit(x, y, 1)[0]
        assert math.isclose(r["slope"], slope, rel_tol=1e-6, abs_tol=1e-6)
        mean = y.mean()
        if len(pts) >= 12 and mean > 0:
            assert math.isclose(r["score"], slope / mean, rel_tol=1e-6, abs_tol=1e-9)
        else:
            assert r["score"] is None
    else:
        assert r["slope"] is None and r["score"] is None


def test_top_row_per_key_keeps_first_row(spark):
    from pyspark.sql import functions as F

    from marketlens.operators.selection import first_by, top_row_per_key
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", None, "z"), ("b", 2, "w")],
                               "k string, o int, v string")
    top = {r["k"]: r["v"] for r in top_row_per_key(df, ["k"], [F.col("o").asc_nulls_last()]).collect()}
    assert top == {"a": "y", "b": "w"}
    first = {r["k"]: r["v"] for r in first_by(df, ["k"], ["o"], ["v"]).collect()}
    assert first == top


keys = st.sampled_from(["a", "b", None])
small = st.one_of(st.none(), st.integers(min_value=0, max_value=3))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(keys, small, small, st.integers(min_value=0, max_value=9)), min_size=0, max_size=30),
       descending=st.booleans())
def test_first_by_matches_brute_force(spark, rows, descending):
    from marketlens.operators.selection import first_by
    df = spark.createDataFrame(rows, "k string, o1 int, o2 int, v int")
    got = {r["k"]: r["v"] for r in first_by(df, ["k"], ["o1", "o2", "v"], ["v"], descending=descending).collect()}

    def rank(row):
        # NULLs last in either direction; among present values the wanted end first.
        parts = []
        for x in (row[1], row[2], row[3]):
            parts.append((x is None, 0 if x is None else (-x if descending else x)))
        return parts

    expected = {}
    for k in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == k]
        expected[k] = min(group, key=rank)[3]
    assert got == expected


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(min_value=0, max_value=2),
                               st.one_of(st.none(), st.integers(min_value=-5, max_value=5).map(float))),
                     min_size=0, max_size=40),
       probs=st.lists(st.floats(min_value=0.0, max_value=1.0), min_size=1, max_size=3))
def test_exact_quantiles_match_numpy(spark, rows, probs):
    from marketlens.operators.quantiles import exact_quantiles
    df = spark.createDataFrame(rows, "k int, v double")
    got = {r["k"]: [r[f"q{i}"] for i in range(len(probs))] for r in exact_quantiles(df, "k", "v", probs, 3).collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        vals = np.array([v for kk, v in rows if kk == k and v is not None])
        if len(vals):
            expected[k] = [float(np.quantile(vals, p)) for p in probs]
    assert set(got) == set(expected)
    for k, qs in expected.items():
        for a, b in zip(got[k], qs):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(scores=st.lists(st.integers(min_value=0, max_value=4), min_size=0, max_size=60),
       parts=st.integers(min_value=1, max_value=6))
def test_global_row_number_matches_sorting(spark, scores, parts):
    from pyspark.sql import functions as F

    from marketlens.operators.ranking import global_row_number
    rows = [(f"id{i:03d}", float(s)) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "id string, score double")
    got = {r["id"]: r["pos"] for r in global_row_number(
        df, [F.col("score").asc(), F.col("id").asc()], "pos", partitions=parts).collect()}
    expected = {rid: i + 1 for i, (rid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.sampled_from("abc")),
                               st.one_of(st.none(), st.integers(min_value=0, max_value=2))), max_size=25))
def test_duplicate_rows_matches_brute_force(spark, rows):
    from collections import Counter

    from marketlens.operators.checks import duplicate_rows
    df = spark.createDataFrame(rows, "k string, v int")
    for cols, key in ((["k"], lambda r: r[0]), (["k", "v"], lambda r: r)):
        counts = Counter(key(r) for r in rows)
        expected = sorted((r for r in rows if counts[key(r)] > 1), key=repr)
        got = sorted((tuple(r) for r in duplicate_rows(df, cols).collect()), key=repr)
        assert got == expected
