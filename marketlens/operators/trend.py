"""Least-squares trend of a sparse periodic series, scaled by its mean.

The score of an entity is ``slope / mean`` of its observed values over a band of
periods: the fraction of its average that it gains (positive) or loses
(negative) per period. Periods without a row are left out rather than
zero-filled, and a NULL value leaves its period out of the fit entirely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BAND = (4, 23)
DEFAULT_MIN_PERIODS = 12


def trend_score(n: Column, mean: Column, slope: Column, min_periods: int = DEFAULT_MIN_PERIODS) -> Column:
    """``slope / mean`` when at least ``min_periods`` points exist and the mean is positive."""
    ok = (n >= F.lit(min_periods)) & (mean > 0) & ~F.isnan(mean)
    return F.when(ok, slope / mean)


def series_trend(series: DataFrame, key: str, period: str, value: str,
                 band: tuple[int, int] = DEFAULT_BAND,
                 min_periods: int = DEFAULT_MIN_PERIODS) -> DataFrame:
    """Per ``key``: periods active, and the trend fit over the band.

    ``series`` holds at most one row per (key, period). Returns ``key``,
    ``periods_active`` (non-NULL periods over the whole history, whatever the
    value), ``n``, ``mean_value``, ``slope`` and ``score``. The sums behind
    ``regr_*`` are additive, so the whole result is one hash aggregate with a
    map-side partial step and a single shuffle on ``key``.
    """
    lo, hi = band
    p, v = F.col(period), F.col(value)
    in_band = p.between(lo, hi) & v.isNotNull()
    y = F.when(in_band, v)
    x = F.when(in_band, p).cast("double")
    stats = series.groupBy(key).agg(
        F.count(p).alias("periods_active"),
        F.regr_count(y, x).alias("n"),
        F.regr_avgy(y, x).alias("mean_value"),
        F.regr_slope(y, x).alias("slope"),
    )
    return stats.withColumn(
        "score", trend_score(F.col("n"), F.col("mean_value"), F.col("slope"), min_periods)
    )
