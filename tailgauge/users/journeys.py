"""Sessionization and retry chain detection for each user's requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions.clock import MINUTE, shift_timestamp, time_bucket_index
from tailgauge.functions.measures import sums, traffic_counts
from tailgauge.functions.validity import all_not_null
from tailgauge.operators.joins import materialize_lookup
from tailgauge.operators.runs import label_runs

_RETRY_KEYS = ["user_id", "service_name", "endpoint"]

# Width of the time blocks used for retry detection, as a multiple of the maximum retry wait.
_WAITS_PER_BLOCK = 60


def sessionize(requests: DataFrame, max_gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Group each user's requests into sessions that end after more than ``max_gap`` of inactivity.

    Requests in the same time bucket of that width always share a session, so they are aggregated
    before sorting. This leaves one row per user, bucket and service, regardless of request volume.
    """
    buckets_df = (
        requests.filter(all_not_null("user_id", "timestamp"))
        .groupBy("user_id", time_bucket_index("timestamp", max_gap), "service_name")
        .agg(
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            *traffic_counts(),
            F.sum("latency_ms").alias("total_latency_ms"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
    )
    return (
        label_runs(buckets_df, ["user_id"], "first_at", "last_at", max_gap)
        .groupBy("user_id", F.col("run_start").alias("started_at"))
        .agg(
            F.max("last_at").alias("ended_at"),
            *sums("request_count", "failed_requests"),
            F.count_distinct("service_name").alias("service_count"),
            *sums("total_latency_ms"),
            F.max("max_latency_ms").alias("max_latency_ms"),
        )
    )


def find_retry_chains(requests: DataFrame, max_wait: timedelta = MINUTE) -> DataFrame:
    """Find chains of two or more attempts per user and endpoint, and whether they ``recovered``.

    An attempt is a retry if the previous one failed at most ``max_wait`` earlier. Failures are
    ordered first when timestamps tie. Duplicate rows are counted once.

    Chains are first built within time blocks. Only segments that could extend into an adjacent
    block, at most two per block, are then merged per user and endpoint.
    """
    block_width = _WAITS_PER_BLOCK * max_wait
    block = F.col("block")
    attempts_df = _aggregate_attempts_by_timestamp(requests, max_wait).withColumn(
        "block", time_bucket_index("started_at", block_width)
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy(*_RETRY_KEYS, "block").orderBy("started_at")
        )
        == 1
    )
    may_extend_backward = is_first & (
        time_bucket_index(shift_timestamp("started_at", -max_wait), block_width) < block
    )
    may_extend_forward = ~F.col("recovered") & (
        time_bucket_index(shift_timestamp("ended_at", max_wait), block_width) > block
    )
    segments_df = (
        _merge_chains_within_blocks(attempts_df, max_wait)
        .withColumn("block", F.when(~may_extend_backward & ~may_extend_forward, block))
        .filter(block.isNull() | (F.col("attempts") > 1))
    )
    return (
        _merge_chains_within_blocks(segments_df, max_wait)
        .filter(F.col("attempts") > 1)
        .drop("block")
    )


def _aggregate_attempts_by_timestamp(
    requests: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Build one chain segment per timestamp from its distinct failures and at most one success.

    Further successes at that timestamp cannot belong to a chain, so successes need no
    deduplication. Most have no failure in the same or previous time bucket and are dropped early.
    """
    attempts_df = requests.filter(all_not_null(*_RETRY_KEYS, "timestamp")).select(
        *_RETRY_KEYS, "timestamp", "is_success", "request_id"
    )
    bucket = time_bucket_index("timestamp", max_wait)
    bucket_key = F.xxhash64(*_RETRY_KEYS, bucket)
    next_bucket_key = F.xxhash64(*_RETRY_KEYS, bucket + 1)
    failures_df = attempts_df.filter(~F.col("is_success"))
    failure_keys_df = failures_df.select(
        F.explode(F.array(bucket_key, next_bucket_key)).alias("near")
    ).distinct()
    successes_df = attempts_df.filter("is_success").drop("request_id")
    candidate_retries_df = successes_df.join(
        materialize_lookup(failure_keys_df), bucket_key == F.col("near"), "left_semi"
    )
    recovered = F.bool_or("is_success")
    return (
        failures_df.distinct()
        .unionByName(candidate_retries_df, allowMissingColumns=True)
        .groupBy(*_RETRY_KEYS, F.col("timestamp").alias("started_at"))
        .agg(
            (F.count_if(~F.col("is_success")) + recovered.cast("long")).alias(
                "attempts"
            ),
            recovered.alias("recovered"),
        )
        .withColumn("ended_at", F.col("started_at"))
    )


def _merge_chains_within_blocks(
    segments_df: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Merge consecutive chain segments within each ``block``, treating null as its own block."""
    keys = [*_RETRY_KEYS, "block"]
    return (
        label_runs(
            segments_df,
            keys,
            "started_at",
            "ended_at",
            max_wait,
            ends_run=F.col("recovered"),
        )
        .groupBy(*keys, F.col("run_start").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            *sums("attempts"),
            F.bool_or("recovered").alias("recovered"),
        )
    )
