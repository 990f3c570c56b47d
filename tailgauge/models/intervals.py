"""Confidence intervals that account for correlation between requests from the same user."""

from collections.abc import Iterator
from math import ceil, e, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.draws import DEFAULT_SEED
from tailgauge.functions.measures import percentage, sums, traffic_counts
from tailgauge.functions.validity import all_not_null

_TOTALS = ["request_count", "failed_requests", "latency_ms"]

# The increment and the two xorshift-multiply rounds of the SplitMix64 generator.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))

# Number of users whose bootstrap weights are held in memory at once.
_CHUNK_USERS = 1024


def confidence_intervals(
    requests: DataFrame,
    confidence_level: float = 0.95,
    num_resamples: int = 400,
    min_users: int = 30,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each service's failure rate and mean latency, with confidence intervals.

    Uses a Poisson bootstrap clustered by user. Weights are seeded by a hash of the user ID, so the
    intervals do not depend on partitioning. Requests are pre-aggregated per service and user. Each
    task computes weighted partial sums for the services in its partition, and Spark merges them.
    """
    user_totals = (
        requests.where(all_not_null("service_name", "user_id"))
        .groupBy("service_name", "user_id")
        .agg(*traffic_counts(), *sums("latency_ms"))
        .select(
            "service_name", F.xxhash64(F.lit(seed), "user_id").alias("key"), *_TOTALS
        )
    )
    partial_totals = user_totals.mapInPandas(
        lambda batches: _resampled_totals(batches, num_resamples),
        "service_name string, user_count long, "
        + ", ".join(f"{t} array<double>" for t in _TOTALS),
    )
    resample_metrics = (
        partial_totals.select(
            "service_name", "user_count", F.posexplode(F.arrays_zip(*_TOTALS))
        )
        .select("service_name", "user_count", F.col("pos").alias("resample"), "col.*")
        .groupBy("service_name", "resample")
        .agg(
            *sums("user_count"),
            percentage(F.sum("failed_requests"), F.sum("request_count")).alias("rate"),
            F.try_divide(F.sum("latency_ms"), F.sum("request_count")).alias("latency"),
        )
        .where(F.col("user_count") >= min_users)
    )

    def estimate_with_bounds(
        column: str, name: str, low_name: str, high_name: str
    ) -> list[Column]:
        value = F.col(column)
        is_observed = F.col("resample") == 0
        bounds = F.percentile(
            F.when(~is_observed, value),
            [(1 - confidence_level) / 2, (1 + confidence_level) / 2],
        )
        return [
            F.max(F.when(is_observed, value)).alias(name),
            F.array_min(bounds).alias(low_name),
            F.array_max(bounds).alias(high_name),
        ]

    return resample_metrics.groupBy("service_name", "user_count").agg(
        *estimate_with_bounds(
            "rate", "failure_rate_pct", "failure_low_pct", "failure_high_pct"
        ),
        *estimate_with_bounds(
            "latency", "mean_latency_ms", "latency_low_ms", "latency_high_ms"
        ),
    )


def _resampled_totals(
    batches: Iterator[pd.DataFrame], num_resamples: int
) -> Iterator[pd.DataFrame]:
    """Yield each batch's per-service totals as arrays: observed first, then one per resample."""
    for batch in batches:
        rows = []
        for service, users in batch.groupby("service_name"):
            keys, values = users["key"].to_numpy(), users[_TOTALS].to_numpy(float)
            chunks = (
                slice(i, i + _CHUNK_USERS) for i in range(0, len(users), _CHUNK_USERS)
            )
            resampled = sum(
                values[chunk].T @ poisson_draws(keys[chunk], num_resamples)
                for chunk in chunks
            )
            rows.append(
                [service, len(users), *np.column_stack([values.sum(axis=0), resampled])]
            )
        yield pd.DataFrame(rows, columns=["service_name", "user_count", *_TOTALS])


def poisson_draws(keys: np.ndarray, num_draws: int) -> np.ndarray:
    """Generate ``num_draws`` Poisson(1) samples per 64-bit key, seeded only by that key."""
    bits = keys.view(np.uint64)[:, None] + _SPLITMIX_INCREMENT * np.arange(
        ceil(num_draws / 4), dtype=np.uint64
    )
    for shift, multiplier in _SPLITMIX_ROUNDS:
        bits = (bits ^ (bits >> shift)) * multiplier
    uniform = (bits ^ (bits >> 31)).astype("<u8").view("<u2")[:, :num_draws]
    # Inverse transform sampling: count the CDF thresholds at or below each uniform 16-bit value.
    thresholds = np.rint(
        np.cumsum([2**16 / e / factorial(k) for k in range(8)])
    ).astype(np.uint16)
    return sum(
        (uniform >= threshold).view(np.uint8) for threshold in thresholds
    ).astype(float)
