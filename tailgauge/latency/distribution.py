"""Latency distribution metrics per service."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions.buckets import doubling_bucket
from tailgauge.functions.clock import utc_day, utc_hour
from tailgauge.functions.measures import row_count, traffic_counts
from tailgauge.functions.validity import is_failure, all_not_null
from tailgauge.operators.grains import explode_grains
from tailgauge.operators.joins import materialize_lookup, join_null_safe
from tailgauge.operators.quantiles import exact_quantiles
from tailgauge.operators.running import cumulative_window

_PERCENTILES = {
    "p50_latency_ms": 0.5,
    "p95_latency_ms": 0.95,
    "p99_latency_ms": 0.99,
    "p999_latency_ms": 0.999,
}


def exact_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact, unrounded latency percentiles per service and overall, tagged by ``grain``."""
    exploded = explode_grains(requests, {"service": ["service_name"], "total": []})
    percentiles = exact_quantiles(
        exploded, ["grain", "service_name"], "latency_ms", _PERCENTILES
    )
    return percentiles.withColumnRenamed("value_count", "record_count")


def heatmap(requests: DataFrame) -> DataFrame:
    """Count requests by service, UTC hour and log2 latency bucket, with their cumulative share."""
    keys = ["service_name", "hour"]
    cumulative_count = F.sum("request_count").over(cumulative_window(keys, "bucket"))
    total = F.sum("request_count").over(Window.partitionBy(*keys))
    return (
        requests.filter(all_not_null("timestamp"))
        .withColumns(
            {"hour": utc_hour(), "bucket": doubling_bucket(F.col("latency_ms"))}
        )
        .groupBy(*keys, "bucket")
        .agg(row_count().alias("request_count"))
        .withColumn("cumulative_share", cumulative_count / total)
    )


def quality_by_band(requests: DataFrame, num_bands: int = 10) -> DataFrame:
    """Aggregate failures and relevance by service and equal-frequency latency band.

    Band 1 is the fastest. Equal latencies share a band, so some bands may be empty and omitted.
    A request's band is 1 plus the number of the service's exact quantile edges that it exceeds,
    which avoids sorting the log.
    """
    edges = {
        f"edge_{band}": Fraction(band, num_bands) for band in range(1, num_bands + 1)
    }
    service_edges = materialize_lookup(
        exact_quantiles(requests, ["service_name"], "latency_ms", edges)
    )
    band = sum(
        ((F.col("latency_ms") > F.col(edge)).cast("int") for edge in edges), F.lit(1)
    )
    return (
        join_null_safe(requests, service_edges, ["service_name"])
        .groupBy("service_name", band.alias("band"))
        .agg(
            *traffic_counts(),
            F.min("latency_ms").alias("min_latency_ms"),
            F.max("latency_ms").alias("max_latency_ms"),
            F.avg("relevance_score").alias("mean_relevance"),
        )
    )


def apdex(requests: DataFrame, threshold_ms: float = 100) -> DataFrame:
    """Compute the Apdex score per service and UTC day, from 0 (worst) to 1 (best).

    A request counts as satisfied within ``threshold_ms``, or as tolerated (half weight) within
    four times that. Failed requests count as neither, regardless of latency.
    """

    def count_served_within(limit_ms: float) -> Column:
        return F.count_if(~is_failure() & (F.col("latency_ms") <= limit_ms))

    satisfied = count_served_within(threshold_ms)
    tolerated = count_served_within(4 * threshold_ms) - satisfied
    return (
        requests.filter(all_not_null("timestamp"))
        .groupBy("service_name", utc_day().alias("utc_day"))
        .agg(
            row_count().alias("request_count"),
            satisfied.alias("satisfied_requests"),
            tolerated.alias("tolerated_requests"),
            ((satisfied + tolerated / 2) / row_count()).alias("apdex"),
        )
    )
