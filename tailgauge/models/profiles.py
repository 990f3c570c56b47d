"""Log-normal latency profiles for each service."""

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.measures import row_count
from tailgauge.functions.validity import all_not_null
from tailgauge.operators.joins import fits_broadcast, join_null_safe
from tailgauge.operators.lineage import materialize

# Retains values that lie exactly on a clipping limit, regardless of floating-point rounding.
_LIMIT_TOLERANCE_FACTOR = 1 + 1e-11


def fit_service_profiles(requests: DataFrame) -> DataFrame:
    """Compute each service's traffic share and the mean and standard deviation of its log latency.

    The result can serve as the ``service_profiles`` catalogue, so that load tests resemble the log.
    """
    log_latency = F.log("latency_ms")
    service_stats = materialize(
        requests.filter(all_not_null("service_name"))
        .groupBy("service_name")
        .agg(
            row_count().alias("record_count"),
            F.avg(log_latency).alias("latency_mu"),
            _zero_if_constant(log_latency, F.stddev_pop(log_latency)).alias(
                "latency_sigma"
            ),
        )
    )
    weight = F.col("record_count") / service_stats.agg(F.sum("record_count")).scalar()
    return service_stats.withColumn("traffic_weight", weight).select(
        "service_name", "record_count", "traffic_weight", "latency_mu", "latency_sigma"
    )


def clipped_baseline(
    requests: DataFrame, num_stddevs: float = 3, max_iterations: int = 20
) -> DataFrame:
    """Compute each service's ``typical_ms`` and ``upper_limit_ms`` by iterative sigma clipping.

    Each iteration permanently drops requests whose log latency is more than ``num_stddevs``
    standard deviations from the current mean, until convergence or ``max_iterations``.

    The retained values always form an interval, so the log is scanned once into counts per
    distinct latency, and the only state between iterations is one row of limits per service.
    """
    x = F.col("x")
    frequency = F.col("copies")
    mean = F.col("mean")
    latency_counts = materialize(
        requests.groupBy("service_name", "latency_ms")
        .agg(row_count().alias("copies"))
        .select("service_name", F.log("latency_ms").alias("x"), "copies")
    )
    limits = materialize(
        latency_counts.groupBy("service_name")
        .agg(
            F.sum(frequency).alias("request_count"),
            (F.sum(frequency * x) / F.sum(frequency)).alias("mean"),
        )
        .withColumns(
            {"deviation": F.lit(inf), "least": F.lit(-inf), "greatest": F.lit(inf)}
        )
    )
    can_broadcast = fits_broadcast(limits)

    threshold = num_stddevs * _LIMIT_TOLERANCE_FACTOR * F.col("deviation")
    is_inlier = x.between(F.col("least"), F.col("greatest")) & (
        F.abs(x - mean) <= threshold
    )
    max_distance = F.greatest(mean - F.col("least"), F.col("greatest") - mean)
    has_outlier = (threshold > 0) & (max_distance > threshold)
    # Centre the moments on the previous mean to avoid catastrophic cancellation in the variance.
    mean_shift, second_moment = (
        F.sum(frequency * (x - mean) ** power) / F.sum(frequency) for power in (1, 2)
    )
    stddev = F.sqrt(F.greatest(second_moment - mean_shift * mean_shift, F.lit(0.0)))
    aggregations = [
        F.sum(frequency).alias("kept_count"),
        (F.max(mean) + mean_shift).alias("mean"),
        _zero_if_constant(x, stddev).alias("deviation"),
        F.min(x).alias("least"),
        F.max(x).alias("greatest"),
    ]
    # The initial limits are infinite, so the first iteration only computes statistics.
    for _ in range(max_iterations + 1):
        lookup = F.broadcast(limits) if can_broadcast else limits
        inliers = join_null_safe(latency_counts, lookup, ["service_name"]).filter(
            is_inlier
        )
        limits = materialize(
            inliers.groupBy("service_name", "request_count").agg(*aggregations)
        )
        if limits.filter(has_outlier).isEmpty():
            break
    return limits.select(
        "service_name",
        "request_count",
        "kept_count",
        F.exp(mean).alias("typical_ms"),
        F.exp(mean + num_stddevs * F.col("deviation")).alias("upper_limit_ms"),
    )


def _zero_if_constant(value: Column, stddev: Column) -> Column:
    """Return ``stddev``, or exactly 0 for a group whose values are all equal."""
    return F.when(F.min(value) < F.max(value), stddev).otherwise(0.0)
