"""Tail latency analysis: the slowest requests and their sources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions.buckets import doubling_bucket, log_bucket
from tailgauge.functions.clock import utc_day
from tailgauge.functions.measures import row_count
from tailgauge.functions.validity import is_failure, all_not_null
from tailgauge.operators.joins import materialize_lookup, join_null_safe
from tailgauge.operators.lineage import materialize
from tailgauge.operators.quantiles import exact_quantiles
from tailgauge.operators.ranking import get_top_n


def slowest_requests(requests: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` slowest distinct requests per service and UTC day.

    Deduplicating the whole log would require a full shuffle. Every non-empty latency bucket holds
    at least one request, so the result must lie in a group's top ``limit`` buckets, and only those
    rows are deduplicated and ranked.
    """
    keys = ["service_name", "utc_day"]
    detail_cols = ["latency_ms", "timestamp", "request_id", "endpoint"]
    bucketed = requests.filter(all_not_null("timestamp")).withColumns(
        {"utc_day": utc_day(), "bucket": log_bucket("latency_ms")}
    )
    top_buckets = get_top_n(
        bucketed.select(*keys, "bucket").distinct(), [F.desc("bucket")], limit, keys
    )
    candidates = join_null_safe(
        bucketed,
        materialize_lookup(top_buckets.drop("place")),
        [*keys, "bucket"],
        "left_semi",
    )
    order_by = [F.desc("latency_ms"), "timestamp", "request_id", "endpoint"]
    return get_top_n(
        candidates.select(*keys, *detail_cols).distinct(), order_by, limit, keys
    )


def tail_sources(requests: DataFrame) -> DataFrame:
    """Break down each service's requests above its exact P99 latency by endpoint and region.

    ``tail_share`` is a source's fraction of the service's tail requests. ``lift`` divides that by
    its fraction of the service's traffic, so a value above 1 means the source is over-represented.
    """
    p99 = exact_quantiles(
        requests, ["service_name"], "latency_ms", {"p99_latency_ms": 0.99}
    )
    sources = materialize(
        join_null_safe(requests, materialize_lookup(p99), ["service_name"])
        .groupBy("service_name", "endpoint", "region", "p99_latency_ms", "value_count")
        .agg(
            row_count().alias("request_count"),
            F.count_if(F.col("latency_ms") > F.col("p99_latency_ms")).alias(
                "tail_requests"
            ),
        )
        .filter(F.col("tail_requests") > 0)
    )
    tail_totals = sources.groupBy("service_name").agg(
        F.sum("tail_requests").alias("service_tail")
    )
    tail_share = F.col("tail_requests") / F.col("service_tail")
    traffic_share = F.col("request_count") / F.col("value_count")
    return (
        join_null_safe(sources, tail_totals, ["service_name"])
        .withColumns({"tail_share": tail_share, "lift": tail_share / traffic_share})
        .drop("service_tail", "value_count")
    )


def detect_timeouts(requests: DataFrame, min_failures: int = 3) -> DataFrame:
    """Infer each service's timeouts from the exact latencies at which its failures cluster.

    Measured latencies rarely repeat. A latency is reported as a timeout if it has at least
    ``min_failures`` failures and most of the service's failures in its power-of-two bucket.
    """
    total_failures = F.sum("nearby").over(Window.partitionBy("service_name"))
    timeout_count = F.col("commonest.count")
    return (
        requests.filter(is_failure())
        .groupBy("service_name", "latency_ms")
        .count()
        .groupBy("service_name", doubling_bucket(F.col("latency_ms")))
        .agg(
            F.sum("count").alias("nearby"),
            F.max(F.struct("count", "latency_ms")).alias("commonest"),
        )
        .withColumn("share_of_failures", timeout_count / total_failures)
        .filter((timeout_count >= min_failures) & (2 * timeout_count > F.col("nearby")))
        .select(
            "service_name",
            F.col("commonest.latency_ms").alias("ceiling_ms"),
            timeout_count.alias("timed_out_requests"),
            "share_of_failures",
        )
    )
