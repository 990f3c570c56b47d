"""Latency change point detection using binary segmentation."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.clock import HOUR, time_bucket_index, time_bucket_start
from tailgauge.functions.validity import all_not_null

# Differences this small are floating-point noise, and count as ties.
_TIE_TOLERANCE = 1e-11


def latency_change_points(
    requests: DataFrame, min_hours: int = 12, min_shift: float = 0.25
) -> DataFrame:
    """Split each service's history at sustained mean log latency shifts of at least ``min_shift``.

    Returns one row per segment. A split needs at least ``min_hours`` hours with traffic on each
    side. Each series has one point per hour, so it fits in one task regardless of traffic volume.
    """
    hourly_series = (
        requests.where(all_not_null("service_name", "timestamp"))
        .groupBy("service_name", time_bucket_index("timestamp", HOUR).alias("hour"))
        .agg(F.avg(F.log("latency_ms")).alias("level"))
    )

    def segment_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour")
        service, hours, levels = (pdf[name].to_numpy() for name in pdf.columns)
        return pd.DataFrame(
            (
                service[0],
                hours[start],
                hours[stop - 1],
                stop - start,
                levels[start:stop].mean(),
            )
            for start, stop in find_stable_segments(levels, min_hours, min_shift)
        )

    segments = hourly_series.groupBy("service_name").applyInPandas(
        segment_series,
        "service_name string, first long, last long, hour_count long, level double",
    )
    return segments.select(
        "service_name",
        time_bucket_start(F.col("first"), HOUR).alias("first_hour"),
        time_bucket_start(F.col("last"), HOUR).alias("last_hour"),
        "hour_count",
        F.exp("level").alias("typical_ms"),
    )


def find_stable_segments(
    levels: np.ndarray, min_points: int, min_shift: float
) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, stop)`` ranges of segments that cannot be split further, in order."""
    stack = [(0, len(levels))]
    while stack:
        start, stop = stack.pop()
        split = _find_best_split(levels[start:stop], min_points, min_shift)
        if split is None:
            yield start, stop
        else:
            stack += [(start + split, stop), (start, start + split)]


def _find_best_split(
    levels: np.ndarray, min_points: int, min_shift: float
) -> int | None:
    """Return the earliest split that minimises squared error.

    Returns None if the series is too short or that split's mean shift is below ``min_shift``.
    """
    n_points = len(levels)
    left_sizes = np.arange(min_points, n_points - min_points + 1)
    if not len(left_sizes):
        return None
    cusum = np.cumsum(levels - levels.mean())[left_sizes - 1]
    shift = cusum * n_points / (left_sizes * (n_points - left_sizes))
    sse_reduction = cusum * shift
    best_idx = np.argmax(sse_reduction >= sse_reduction.max() * (1 - _TIE_TOLERANCE))
    return (
        int(left_sizes[best_idx])
        if abs(shift[best_idx]) >= min_shift - _TIE_TOLERANCE
        else None
    )
