"""Latency anomaly and distribution shift detection per service."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions.clock import at, utc_hour
from tailgauge.functions.validity import holds, all_not_null
from tailgauge.operators.distance import compute_ks_distances
from tailgauge.operators.quantiles import exact_quantiles

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def hourly_anomalies(
    requests: DataFrame, min_requests: int = 5, threshold: float = 3.5
) -> DataFrame:
    """Compute a robust z-score for each hour's exact median latency, per service.

    Baseline and spread are the median and the median absolute deviation of the hourly medians,
    so anomalous hours do not distort them. Hours with fewer than ``min_requests`` requests are
    excluded.
    """
    medians = exact_quantiles(
        requests.filter(all_not_null("service_name", "timestamp")).withColumn(
            "hour", utc_hour()
        ),
        ["service_name", "hour"],
        "latency_ms",
        {"median_latency_ms": 0.5},
    )
    deviation = F.col("median_latency_ms") - F.col("baseline_ms")
    return (
        medians.withColumnRenamed("value_count", "request_count")
        .filter(F.col("request_count") >= min_requests)
        .withColumn("baseline_ms", _median_over_hours("median_latency_ms"))
        .withColumn(
            "spread_ms", _median_over_hours("abs(median_latency_ms - baseline_ms)")
        )
        .withColumn(
            "score", F.try_divide(deviation, _MAD_SCALE_FACTOR * F.col("spread_ms"))
        )
        .withColumn("is_anomaly", holds(F.col("score") > threshold))
    )


def _median_over_hours(expression: str) -> Column:
    lower_median = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {expression})")
    return lower_median.over(Window.partitionBy("service_name"))


def distribution_shift(requests: DataFrame, change_point: datetime) -> DataFrame:
    """Measure each service's latency distribution shift at a change point, in both directions.

    ``slower_gap`` and ``faster_gap`` are the exact one-sided Kolmogorov-Smirnov distances between
    requests before ``change_point`` and those at or after it. Services without requests in both
    periods are excluded.
    """
    filtered = requests.filter(all_not_null("service_name", "timestamp"))
    distances = compute_ks_distances(
        filtered, ["service_name"], "latency_ms", F.col("timestamp") < at(change_point)
    )
    return distances.filter(all_not_null("higher_gap")).toDF(
        "service_name", "requests_before", "requests_after", "slower_gap", "faster_gap"
    )
