"""Sketches, histograms and samples for computing metrics after the raw log has expired."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.buckets import bucket_centre, log_bucket
from tailgauge.functions.clock import utc_day, utc_hour
from tailgauge.functions.draws import DEFAULT_SEED, random_int
from tailgauge.functions.measures import row_count, sums
from tailgauge.functions.validity import is_failure, all_not_null
from tailgauge.operators.grains import explode_grains
from tailgauge.operators.quantiles import histogram_quantiles

# 2^14 HyperLogLog registers take at most 16 kB and have a standard error of 0.8 percent.
_USER_SKETCH_BITS = 14

_KEYS = ["grain", "service_name", "utc_day"]
_LATENCY_GRAINS = {
    "service_day": ["service_name", "utc_day"],
    "service": ["service_name"],
    "total": [],
}
_USER_GRAINS = {**_LATENCY_GRAINS, "day": ["utc_day"]}
_PERCENTILES = {"p50_latency_ms": 0.5, "p95_latency_ms": 0.95, "p99_latency_ms": 0.99}


def daily_user_sketches(requests: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct ``users`` per service and UTC day."""
    # Hash first, because the sketch would skip a user whose ID is an empty string.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _USER_SKETCH_BITS)
    return (
        requests.filter(all_not_null("user_id", "timestamp"))
        .groupBy("service_name", utc_day().alias("utc_day"))
        .agg(row_count().alias("request_count"), user_sketch.alias("users"))
    )


def roll_up_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per service and day, per service, per day and in total."""
    distinct_users = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return (
        explode_grains(sketches, _USER_GRAINS)
        .groupBy(*_KEYS)
        .agg(*sums("request_count"), distinct_users.alias("distinct_users"))
    )


def hourly_latency_histograms(requests: DataFrame) -> DataFrame:
    """Build a latency ``histogram`` per service and UTC hour, mapping logarithmic bucket to count.

    Its size, a few hundred entries, depends on the latency range rather than the request count.
    """
    entries = F.sort_array(F.collect_list(F.struct("bucket", "count")))
    return (
        requests.filter(all_not_null("timestamp"))
        .groupBy(
            "service_name",
            utc_hour().alias("hour"),
            log_bucket("latency_ms").alias("bucket"),
        )
        .count()
        .groupBy("service_name", "hour")
        .agg(F.map_from_entries(entries).alias("histogram"))
    )


def roll_up_latency(histograms: DataFrame) -> DataFrame:
    """Estimate latency percentiles to within 1% per service and day, per service and in total."""
    bucket_counts = histograms.select(
        "service_name",
        utc_day("hour").alias("utc_day"),
        F.explode("histogram").alias("bucket", "record_count"),
    )
    merged_counts = (
        explode_grains(bucket_counts, _LATENCY_GRAINS)
        .groupBy(*_KEYS, "bucket")
        .agg(*sums("record_count"))
    )
    percentile_buckets = histogram_quantiles(
        merged_counts, _KEYS, "bucket", "record_count", _PERCENTILES
    )
    return percentile_buckets.withColumns(
        {name: bucket_centre(F.col(name)) for name in _PERCENTILES}
    )


def failure_keeping_sample(
    requests: DataFrame,
    downsample_factor: int = 20,
    slow_threshold_ms: float = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return all failed or slow requests, plus a 1-in-``downsample_factor`` sample of the rest.

    ``sample_weight`` is the number of requests each row represents, so weighted counts stay
    unbiased. Sampling is deterministic by request ID; rows with a null ID are always kept.
    """
    always_keep = (
        is_failure()
        | (F.col("latency_ms") >= slow_threshold_ms)
        | F.col("request_id").isNull()
    )
    is_sampled = random_int("request_id", downsample_factor, seed, "retention") == 0
    weight = F.when(always_keep, 1).otherwise(downsample_factor)
    return requests.filter(always_keep | is_sampled).withColumn("sample_weight", weight)
