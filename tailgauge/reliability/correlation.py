"""Correlate hourly failure rates across services to identify possible shared dependencies."""

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.clock import HOUR, time_bucket_index
from tailgauge.functions.measures import failure_count, row_count
from tailgauge.functions.validity import all_not_null
from tailgauge.operators.lineage import materialize
from tailgauge.operators.partitions import repartition_by_keys

_RESULT_SCHEMA = (
    "service_a string, service_b string, shared_hours long, correlation double"
)


def compute_failure_correlation(
    requests: DataFrame,
    min_requests: int = 3,
    min_hours: int = 12,
    tile_size: int = 256,
) -> DataFrame:
    """Compute the Pearson correlation of hourly failure rates over each service pair's shared hours.

    An hour counts for a service if it has at least ``min_requests``, and a pair needs ``min_hours``
    such hours in common. The correlation is null if either rate is constant over them.

    A self-join on hour would produce a row per pair and hour. Instead, each service's time series
    is collected into one row, services are hash-partitioned into tiles of about ``tile_size``, and
    a task compares two tiles as matrices, emitting only result rows.
    """
    hourly_series = materialize(
        requests.where(all_not_null("service_name", "timestamp"))
        .groupBy("service_name", time_bucket_index("timestamp", HOUR).alias("hour"))
        .agg(
            row_count().alias("requests"), (failure_count() / row_count()).alias("rate")
        )
        .where(F.col("requests") >= min_requests)
        .groupBy("service_name")
        .agg(F.collect_list(F.struct("hour", "rate")).alias("points"))
        .where(F.size("points") >= min_hours)
        .select("service_name", "points.hour", "points.rate")
    )
    num_tiles = max(ceil(hourly_series.count() / tile_size), 1)
    replicated_series = (
        hourly_series.withColumn(
            "tile", F.pmod(F.hash("service_name"), F.lit(num_tiles))
        )
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))))
        .withColumn("low_tile", F.least("tile", "other_tile"))
        .withColumn("high_tile", F.greatest("tile", "other_tile"))
    )
    return (
        repartition_by_keys(replicated_series, "low_tile", "high_tile")
        .groupBy("low_tile", "high_tile")
        .applyInPandas(
            lambda services: _correlate_tiles(services, min_hours), _RESULT_SCHEMA
        )
    )


def _correlate_tiles(services: pd.DataFrame, min_hours: int) -> pd.DataFrame:
    """Compute pairwise service correlations between two tiles, or within a single tile."""
    services = services.sort_values("service_name")
    names = services["service_name"].to_numpy()
    tiles = services["tile"].to_numpy()
    hours = np.unique(np.concatenate(services["hour"].tolist()))
    rates = np.full((len(names), len(hours)), np.nan)
    for row, service in zip(rates, services.itertuples()):
        row[np.searchsorted(hours, service.hour)] = service.rate

    results = []
    for index, other_tile in enumerate(services["other_tile"]):
        other_indices = index + 1 + np.flatnonzero(tiles[index + 1 :] == other_tile)
        overlap_mask = ~np.isnan(rates[other_indices] + rates[index])
        has_min_hours = overlap_mask.sum(axis=1) >= max(min_hours, 1)
        other_indices = other_indices[has_min_hours]
        overlap_mask = overlap_mask[has_min_hours]
        service_rates = np.broadcast_to(rates[index], overlap_mask.shape)
        correlations = _pearson(service_rates, rates[other_indices], overlap_mask)
        results += zip(
            [names[index]] * len(other_indices),
            names[other_indices],
            overlap_mask.sum(1),
            correlations,
        )
    return pd.DataFrame(
        results, columns=["service_a", "service_b", "shared_hours", "correlation"]
    )


def _pearson(left: np.ndarray, right: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute row-wise correlation where ``mask`` is true; NaN if either row is constant there."""

    def center_and_normalize(values: np.ndarray) -> np.ndarray:
        # Subtract the minimum first so that a constant row has deviations of exactly 0.
        shifted = values - values.min(axis=1, where=mask, initial=np.inf, keepdims=True)
        centered = np.where(
            mask, shifted - shifted.mean(axis=1, where=mask, keepdims=True), 0
        )
        norm = np.linalg.norm(centered, axis=1, keepdims=True)
        return centered / np.where(norm > 0, norm, np.nan)

    return np.clip(
        (center_and_normalize(left) * center_and_normalize(right)).sum(axis=1), -1, 1
    )
