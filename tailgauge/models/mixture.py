"""Per-service latency mixtures with a fast and a slow component, such as cache hits and misses."""

from math import log, tau

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.buckets import log_bucket
from tailgauge.functions.measures import row_count, sums
from tailgauge.functions.validity import all_not_null
from tailgauge.operators.joins import materialize_lookup, join_null_safe
from tailgauge.operators.lineage import materialize
from tailgauge.operators.partitions import repartition_by_keys

# Keeps a component from collapsing onto one repeated value, such as a timeout.
MIN_SIGMA = 0.05

_PARAMETERS = ["fast_weight", "fast_mu", "fast_sigma", "slow_mu", "slow_sigma"]

# The bin width is MIN_SIGMA / 5, so responsibilities are nearly constant within a bin.
_BIN_RESOLUTION = 100

# EM is initialised by splitting at each quantile. Only the best fit continues past the trial steps.
_SPLIT_QUANTILES = (0.01, *(decile / 10 for decile in range(1, 10)), 0.99)
_TRIAL_STEPS = 15
_MAX_STEPS = 500
_MIN_GAIN = 1e-7


def fit_latency_mixture(requests: DataFrame, min_distinct: int = 100) -> DataFrame:
    """Fit a two-component Gaussian mixture to each service's log latency.

    Expectation-maximisation (EM) runs on a histogram, whose size depends on the latency range and
    not the row count. ``mean_log_likelihood`` is then computed exactly over all distinct latencies.
    """
    x, frequency = F.col("x"), F.col("copies")
    latency_counts = materialize(
        requests.where(all_not_null("service_name"))
        .groupBy("service_name", "latency_ms")
        .agg(row_count().alias("copies"))
    ).withColumn("x", F.log("latency_ms"))
    histograms = latency_counts.groupBy(
        "service_name", log_bucket("latency_ms", _BIN_RESOLUTION).alias("bin")
    ).agg(
        row_count().alias("distinct"),
        *sums("copies"),
        F.sum(frequency * x).alias("total"),
        F.sum(frequency * x * x).alias("total_square"),
    )

    def fit_service(bins: pd.DataFrame) -> pd.DataFrame:
        if bins["distinct"].sum() < min_distinct:
            return pd.DataFrame()
        moments = bins.sort_values("bin")[["copies", "total", "total_square"]].to_numpy(
            float
        )
        return pd.DataFrame(
            [[bins["service_name"].iloc[0], *fit_two_component_mixture(moments)]]
        )

    schema = ", ".join(
        ["service_name string", *(f"{name} double" for name in _PARAMETERS)]
    )
    params = (
        repartition_by_keys(histograms, "service_name")
        .groupBy("service_name")
        .applyInPandas(fit_service, schema)
    )
    return (
        join_null_safe(latency_counts, materialize_lookup(params), ["service_name"])
        .groupBy("service_name")
        .agg(
            F.sum(frequency).alias("record_count"),
            *(F.max(name).alias(name) for name in _PARAMETERS),
            (F.sum(frequency * _log_density(x)) / F.sum(frequency)).alias(
                "mean_log_likelihood"
            ),
        )
    )


def _log_density(x: Column) -> Column:
    def weighted_log_pdf(component: str, weight: Column) -> Column:
        mu = F.col(f"{component}_mu")
        sigma = F.col(f"{component}_sigma")
        return F.log(weight / sigma) - ((x - mu) / sigma) ** 2 / 2

    fast = weighted_log_pdf("fast", F.col("fast_weight"))
    slow = weighted_log_pdf("slow", 1 - F.col("fast_weight"))
    return F.greatest(fast, slow) + F.log1p(F.exp(-F.abs(fast - slow))) - log(tau) / 2


def fit_two_component_mixture(moments: np.ndarray) -> list[float]:
    """Fit the five mixture parameters to a histogram of (count, sum, sum of squares) rows."""
    moments = moments / moments[:, 0].sum()
    responsibilities = _initial_responsibilities(moments[:, 0])
    for _ in range(_TRIAL_STEPS):
        responsibilities, log_likelihoods = _e_step(
            moments, *_m_step(moments, responsibilities)
        )

    responsibilities, prev_log_likelihood = (
        responsibilities[[log_likelihoods.argmax()]],
        log_likelihoods.max(),
    )
    for _ in range(_MAX_STEPS):
        responsibilities, [log_likelihood] = _e_step(
            moments, *_m_step(moments, responsibilities)
        )
        if log_likelihood - prev_log_likelihood < _MIN_GAIN:
            break
        prev_log_likelihood = log_likelihood

    weight, mu, sigma = (
        values.ravel() for values in _m_step(moments, responsibilities)
    )
    fast, slow = np.argsort(mu)
    return [weight[fast], mu[fast], sigma[fast], mu[slow], sigma[slow]]


def _initial_responsibilities(mass: np.ndarray) -> np.ndarray:
    """Return the fraction of each bin below the split point, for each initialisation.

    A heavy bin containing a split point may hold tied values, so both its edges are also tried.
    """
    cdf = np.cumsum(mass)
    split_bins = np.searchsorted(cdf, _SPLIT_QUANTILES)
    heavy_bins = split_bins[mass[split_bins] > 0.02]
    split_points = np.unique(
        [*_SPLIT_QUANTILES, *cdf[heavy_bins], *(cdf - mass)[heavy_bins]]
    )
    return np.clip((split_points[:, None] - (cdf - mass)) / mass, 0, 1)


def _m_step(
    moments: np.ndarray, fast_responsibilities: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Estimate weight, mu and sigma from the responsibilities, per component and initialisation."""
    responsibilities = np.clip(
        np.stack([fast_responsibilities, 1 - fast_responsibilities]), 1e-12, 1 - 1e-12
    )
    weight, sum_x, sum_squares = np.split(responsibilities @ moments, 3, axis=-1)
    mu = sum_x / weight
    return (
        weight,
        mu,
        np.maximum(np.sqrt(np.abs(sum_squares / weight - mu**2)), MIN_SIGMA),
    )


def _e_step(
    moments: np.ndarray, weight: np.ndarray, mu: np.ndarray, sigma: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the first component's responsibilities and the log-likelihood per initialisation.

    The log-likelihood omits an additive constant.
    """
    mass, sum_x, sum_squares = moments.T
    mean_square_distance = (sum_squares - 2 * mu * sum_x) / mass + mu**2
    weighted_log_pdfs = np.log(weight / sigma) - mean_square_distance / (2 * sigma**2)
    log_density = np.logaddexp(*weighted_log_pdfs)
    return np.exp(weighted_log_pdfs[0] - log_density), log_density @ mass
