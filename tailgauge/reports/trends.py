"""Rolling and period-over-period hourly metrics per service.

The log is pre-aggregated by hour, so window sizes scale with the time range, not with traffic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions.buckets import bucket_centre, log_bucket
from tailgauge.functions.clock import (
    HOUR,
    floor_div,
    time_bucket_index,
    time_bucket_start,
)
from tailgauge.functions.measures import failure_pct, row_count, sums, traffic_counts
from tailgauge.functions.validity import all_not_null
from tailgauge.operators.partitions import repartition_by_keys
from tailgauge.operators.quantiles import histogram_quantiles


def rolling_service_metrics(requests: DataFrame, hours: int = 24) -> DataFrame:
    """Compute metrics over the trailing ``hours`` for each hour in which a service has traffic.

    Counts and means are exact. The P95 is estimated from the merged hourly latency histograms and
    is accurate to within 1 percent. Only histogram rows are exploded into their windows, and only
    after the last shuffle: a task computes one service's windows for one block of hours.
    """
    hourly_histograms = (
        requests.filter(all_not_null("timestamp"))
        .groupBy(
            "service_name",
            time_bucket_index("timestamp", HOUR).alias("source_hour"),
            log_bucket("latency_ms").alias("bucket"),
        )
        .agg(*traffic_counts(), *sums("latency_ms", "relevance_score"))
    )
    source_hour = F.col("source_hour")
    block_start = F.col("block") * hours
    source_block = floor_div(source_hour, hours)
    min_end_hour = F.greatest(source_hour, block_start)
    max_end_hour = F.least(source_hour, block_start) + hours - 1
    by_block = hourly_histograms.withColumn(
        "block", F.explode(F.array(source_block, source_block + 1))
    )
    by_window = repartition_by_keys(
        by_block.filter(min_end_hour <= max_end_hour), "service_name", "block"
    ).withColumn("end_hour", F.explode(F.sequence(min_end_hour, max_end_hour)))
    window_metrics = histogram_quantiles(
        by_window.groupBy("service_name", "block", "end_hour", "bucket").agg(
            *sums("request_count", "failed_requests", "latency_ms", "relevance_score"),
            F.max(source_hour).alias("source_hour"),
        ),
        ["service_name", "block", "end_hour"],
        "bucket",
        "request_count",
        {"p95_bucket": 0.95},
        *sums("failed_requests", "latency_ms", "relevance_score"),
        F.max(source_hour).alias("newest_hour"),
    )
    return window_metrics.filter(F.col("newest_hour") == F.col("end_hour")).select(
        "service_name",
        time_bucket_start(F.col("end_hour"), HOUR).alias("hour"),
        "request_count",
        "failed_requests",
        (F.col("latency_ms") / F.col("request_count")).alias("mean_latency_ms"),
        bucket_centre(F.col("p95_bucket")).alias("p95_latency_ms"),
        (F.col("relevance_score") / F.col("request_count")).alias("mean_relevance"),
    )


def compare_period_over_period(requests: DataFrame, lag_hours: int = 24) -> DataFrame:
    """Compare each service's hourly metrics with those exactly ``lag_hours`` earlier.

    If the prior hour had no requests, there is no fallback to another hour.
    """
    hourly = (
        requests.filter(all_not_null("timestamp"))
        .groupBy(
            "service_name", time_bucket_index("timestamp", HOUR).alias("hour_number")
        )
        .agg(
            row_count().alias("request_count"),
            failure_pct().alias("failure_rate_pct"),
            F.avg("latency_ms").alias("latency"),
        )
    )
    service_window = Window.partitionBy("service_name").orderBy("hour_number")
    lag_window = service_window.rangeBetween(-lag_hours, -lag_hours)
    return hourly.select(
        "service_name",
        time_bucket_start(F.col("hour_number"), HOUR).alias("hour"),
        "request_count",
        F.coalesce(F.max("request_count").over(lag_window), F.lit(0)).alias(
            "prior_request_count"
        ),
        "failure_rate_pct",
        F.max("failure_rate_pct").over(lag_window).alias("prior_failure_rate_pct"),
        F.try_divide("latency", F.max("latency").over(lag_window)).alias(
            "latency_ratio"
        ),
    )
