"""Maximum-likelihood Beta distributions for relevance scores."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.measures import row_count
from tailgauge.functions.validity import all_not_null

# The Bernoulli numbers B2 to B10, for the asymptotic series of the digamma function.
_BERNOULLI_NUMBERS = (1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66)
_SERIES_SHIFT = 15

_MAX_ITERATIONS = 200

# When both shapes exceed this, floating-point error makes Newton's method less accurate than the
# method-of-moments estimate.
_LARGE_SHAPE_THRESHOLD = 1e9


def fit_beta(requests: DataFrame, min_scores: int = 30) -> DataFrame:
    """Estimate the shapes ``alpha`` and ``beta`` of each service's scores by maximum likelihood.

    Scores of exactly 0 or 1 are outside the Beta distribution's support and are excluded. The
    likelihood has two means as its sufficient statistics, so a single aggregation is enough.
    """
    score = F.col("relevance_score")
    shapes_udf = F.pandas_udf(most_likely_shapes, "alpha double, beta double")
    return (
        requests.where(all_not_null("service_name") & (score > 0) & (score < 1))
        .groupBy("service_name")
        .agg(
            row_count().alias("score_count"),
            (F.min(score) < F.max(score)).alias("varies"),
            F.avg(score).alias("mean"),
            F.var_pop(score).alias("variance"),
            F.avg(F.log(score)).alias("mean_log"),
            F.avg(F.log1p(-score)).alias("mean_log_rest"),
        )
        .where(F.col("varies") & (F.col("score_count") >= min_scores))
        .withColumn(
            "shapes", shapes_udf("mean", "variance", "mean_log", "mean_log_rest")
        )
        .select("service_name", "score_count", "shapes.*")
    )


def most_likely_shapes(
    mean: pd.Series, variance: pd.Series, mean_log: pd.Series, mean_log_rest: pd.Series
) -> pd.DataFrame:
    """Solve the likelihood equations by Newton's method, initialised by the method of moments."""
    concentration = (mean * (1 - mean) / variance - 1).clip(1e-3, 1e300)
    shapes = np.array([mean * concentration, (1 - mean) * concentration])
    sufficient_stats = np.array([mean_log, mean_log_rest])
    active = shapes.min(axis=0) < _LARGE_SHAPE_THRESHOLD
    for _ in range(_MAX_ITERATIONS):
        if not active.any():
            break
        current = shapes[:, active]
        step = _newton_step(current, sufficient_stats[:, active])
        # Damp the step so that no shape decreases by more than 90%, which keeps it positive.
        shapes[:, active] += step / np.maximum(1, (-step / (0.9 * current)).max(axis=0))
        active[active] = np.abs(step / current).max(axis=0) > 1e-10
    return pd.DataFrame({"alpha": shapes[0], "beta": shapes[1]})


def _newton_step(shapes: np.ndarray, sufficient_stats: np.ndarray) -> np.ndarray:
    digamma, trigamma = _polygammas(shapes)
    digamma_of_sum, trigamma_of_sum = _polygammas(shapes.sum(axis=0))
    gradient = sufficient_stats - digamma + digamma_of_sum
    curvature = trigamma - trigamma_of_sum
    determinant = curvature.prod(axis=0) - trigamma_of_sum**2
    return (curvature[::-1] * gradient + trigamma_of_sum * gradient[::-1]) / determinant


def _polygammas(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute digamma and trigamma by recurrence from the asymptotic series at a shifted ``x``."""
    inverse = 1 / (x + _SERIES_SHIFT)
    reciprocals = [1 / (x + k) for k in range(_SERIES_SHIFT)]
    terms = {
        2 * n: b * inverse ** (2 * n) for n, b in enumerate(_BERNOULLI_NUMBERS, start=1)
    }
    digamma = (
        -np.log(inverse)
        - inverse / 2
        - sum(t / n for n, t in terms.items())
        - sum(reciprocals)
    )
    trigamma = inverse * (1 + inverse / 2 + sum(terms.values())) + sum(
        r * r for r in reciprocals
    )
    return digamma, trigamma
