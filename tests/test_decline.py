"""Decline start and market-free trends against brute force on series made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.operators.trend import series_trend
from marketlens.plans import decline, marts


def fitted(spark, rows: list[tuple[str, int, float | None]]):
    series = spark.createDataFrame(rows, "seller_id string, month_index int, revenue double")
    return series, marts.seller_revenue_trend(series_trend(series, "seller_id", "month_index", "revenue"))


def series(draw: np.random.Generator, sellers: int) -> list[tuple[str, int, float | None]]:
    rows = []
    for s in range(sellers):
        months = sorted(draw.choice(30, draw.integers(10, 28), replace=False).tolist())
        level, slope = draw.uniform(10, 1e5), draw.normal(0, 0.02)
        rows += [(f"s{s}", m, None if draw.random() < 0.03 else round(float(level * (1 + slope * m + draw.normal(0, 0.1) + 0.2 * np.sin(m))), 2))
                 for m in months]
    return rows


def test_decline_start(spark):
    rows = [("even", m, 7.1) for m in range(4, 24)] + [("drop", m, 100.0 if m < 15 else 40.0) for m in range(4, 24)]
    rows += [("rise", m, 1.1 if m < 9 else 2.2) for m in range(0, 30)]
    rows += [("tie", m, v) for m, v in zip(range(4, 17), [1, 1, 1, 5, 5, 5, 5, 5, 5, 5, 1, 1, 1], strict=True)]
    rows += [("short", m, 1.0) for m in range(4, 15)]
    found = {r["seller_id"]: r[2:] for r in decline.seller_decline_start(*fitted(spark, [(s, m, float(v)) for s, m, v in rows])).collect()}
    assert found.keys() == {"even", "drop", "rise", "tie"}
    assert found["even"] == (None, pytest.approx(7.1), pytest.approx(7.1), None)
    assert found["drop"] == (15, 100.0, 40.0, pytest.approx(1))
    assert found["rise"][0] is None and found["rise"][1:3] == (pytest.approx(1.1), pytest.approx(2.2))
    assert found["tie"][0] is None and found["tie"][1] == pytest.approx(1)  # the earlier of two equal splits


@pytest.mark.parametrize("seed,sellers", [(1, 40), (2, 3), (3, 1)])
def test_net_trend_equals_one_dense_fit(spark, seed, sellers):
    rows = series(np.random.default_rng(seed), sellers) + [("z", m, 5.0 + m) for m in range(4, 24)] * (sellers == 1)
    months, trend = fitted(spark, rows)
    found = {r["seller_id"]: r["net_trend"] for r in decline.seller_trend_net_of_market(months, trend).collect()}
    scored = {r["seller_id"] for r in trend.collect() if r["revenue_risk_score"] is not None}
    names = {s: n for n, s in enumerate(sorted(scored))}
    used = [(names[s], m, v) for s, m, v in rows if s in names and 4 <= m <= 23 and v is not None]
    means = {n: np.mean([v for o, _, v in used if o == n]) for n in names.values()}
    dense = np.zeros((len(used), 2 * len(names) + 20))
    for row, (n, m, _) in zip(dense, used, strict=True):
        row[n], row[len(names) + n], row[2 * len(names) + m - 4] = 1, m, 1
    slopes = np.linalg.lstsq(dense, np.array([v / means[n] for n, _, v in used]), rcond=None)[0][len(names):2 * len(names)]
    assert found.keys() == scored and len(scored) >= 1
    for s, n in names.items():
        assert found[s] == pytest.approx(slopes[n] - slopes.mean(), abs=1e-8)
    if len(scored) == 1:
        assert found.popitem()[1] == pytest.approx(0, abs=1e-12)
