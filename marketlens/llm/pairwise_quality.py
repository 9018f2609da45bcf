"""Document quality by Bradley-Terry ranking.

The model never sees a label as such, only preferences: of two documents, which is the
better one. The chance that a document wins is the logistic function of the difference of
two scores, each a weighted sum of measurements. A threshold is then a quantile of the
scores of the whole corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.quality_rules import quality_ledger
from marketlens.llm.storage import stored

SAMPLE_ROWS = 20_000
#: Documents on each side of the threshold, as a share of all, between which the threshold lies.
BAND = 0.01
#: Preferences drawn for each document of the rarer label.
RIVALS = 20

#: What the score weighs, from the measurements of the quality ledger. Rates are damped so that extremes don't dominate.
FEATURES: dict[str, str] = {
    "symbols": "ln(1 + 10 * n_symbols / greatest(n_words, 1))",
    "repeats": "ln(1 + 10 * n_repeat_words / greatest(n_words, 1))",
    "stutters": "ln(1 + 10 * n_stutters / greatest(n_words, 1))",
    "duplicate_lines": "ln(1 + n_dup_lines)",
    "word_length": "ln(1 + word_chars / greatest(n_words, 1))",
    "length": "ln(1 + n_words)",
}


def fit_preferences(better: np.ndarray, worse: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights that minimise the logistic loss of (better - worse), by Newton's method. Rows are documents' features."""
    order = np.random.default_rng(7)
    n = RIVALS * min(len(better), len(worse))
    difference = better[order.integers(0, len(better), n)] - worse[order.integers(0, len(worse), n)]
    weights = np.zeros(difference.shape[1])
    for _ in range(steps):
        won = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        gradient = difference.T @ (1 - won) - ridge * weights
        curve = (difference * (won * (1 - won))[:, None]).T @ difference + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, gradient)
    return weights


def score_quality(docs: DataFrame, labels: DataFrame, learnable: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, score) for every document, from 0 to 1; 0.5 and above is good enough to keep.

    ``labels`` has doc_id and quality. Preferences are drawn among at most ``sample_rows``
    labels that are ``learnable``, chosen by a hash of the id. The threshold is the quantile of
    all documents' scores at the share of bad ones among the labels; where scores have a gap
    there, it lies in the middle of the gap. A NULL or empty text is measured as having no words. Without
    labels of both kinds every score is 0.5. Repeated rows get equal scores and an empty
    table gives an empty result.
    """
    features = quality_ledger(docs.select("doc_id", "text")).select(
        "doc_id", *[F.expr(rule).cast("double").alias(name) for name, rule in FEATURES.items()])
    features = stored(features, "quality-features")
    chosen = (labels.filter(learnable & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    seen = features.join(F.broadcast(chosen), "doc_id").toPandas()
    x, good = seen[list(FEATURES)].to_numpy(float), seen["quality"].to_numpy() == 1
    if good.all() or not good.any():
        return features.select("doc_id", F.lit(0.5).alias("score"))
    weights = fit_preferences(x[good], x[~good])
    raw = sum((float(w) * F.col(name) for name, w in zip(FEATURES, weights, strict=True)), F.lit(0.0))
    scored = features.select("doc_id", raw.alias("raw"))
    # A band around the share covers the sampling error of the labels: its ends lie on both sides of a gap.
    share = float(1 - good.mean())
    levels = [max(share - BAND, 0.0), min(share + BAND, 1.0)]
    low, high = scored.agg(F.percentile_approx("raw", levels, 10_000)).first()[0]
    return scored.select("doc_id", (1 / (1 + F.exp(-(F.col("raw") - (low + high) / 2)))).alias("score"))
