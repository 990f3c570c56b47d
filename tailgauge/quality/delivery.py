"""Log delivery checks for timeliness, schema drift and completeness."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.clock import (
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    time_bucket_index,
    utc_day,
)
from tailgauge.functions.measures import row_count
from tailgauge.functions.text import clean_log_field
from tailgauge.operators.lineage import materialize
from tailgauge.operators.mergeable import count, maximum, value_count
from tailgauge.operators.runs import find_gaps
from tailgauge.operators.summary import Percentile, summarize
from tailgauge.sources.json_lines import MALFORMED, PAYLOAD_KEYS, parse_lines


def arrival_lag(lines: DataFrame, late_threshold: timedelta = HOUR) -> DataFrame:
    """Summarize the lag from event time to arrival time, per collector and arrival day.

    Lags are in seconds, and negative where a service's clock runs ahead. Lines without a parseable
    timestamp count in ``line_count`` only. Parsing is expensive, so the lags are materialized for
    reuse by both scans.
    """
    lags = parse_lines(lines).select(
        "collector",
        utc_day("received_at").alias("utc_day"),
        (micros_between("timestamp", "received_at") / to_micros(SECOND)).alias("lag"),
    )
    measures = {
        "line_count": count(),
        "timed_lines": value_count("lag"),
        "early_lines": count("early", F.col("lag") < 0),
        "late_lines": count("late", F.col("lag") > late_threshold.total_seconds()),
        "p50_lag_s": Percentile("lag", 0.5),
        "p99_lag_s": Percentile("lag", 0.99),
        "max_lag_s": maximum("lag"),
    }
    return summarize(materialize(lags), ["collector", "utc_day"], measures)


def find_collector_stalls(
    lines: DataFrame, gap_threshold: timedelta = HOUR
) -> DataFrame:
    """Find intervals in which a collector received no lines, leaving reports incomplete.

    Every collector is expected to be active over the table's full ``received_at`` range. One that
    starts late or never resumes has a stall extending to the start or end of that range.
    """
    bucket_bounds = materialize(
        lines.groupBy("collector", time_bucket_index("received_at", gap_threshold))
        .agg(F.array(F.min("received_at"), F.max("received_at")).alias("edges"))
        .select("collector", F.explode("edges").alias("received_at"))
    )
    global_bounds = bucket_bounds.agg(
        F.array(F.min("received_at"), F.max("received_at"))
    ).scalar()
    expected_bounds = (
        bucket_bounds.select("collector").distinct().withColumn("ends", global_bounds)
    )
    timestamps = bucket_bounds.union(
        expected_bounds.select("collector", F.explode("ends"))
    )
    gaps = find_gaps(timestamps, ["collector"], "received_at", gap_threshold)
    return gaps.toDF("collector", "stalled_from", "stalled_until", "stalled_seconds")


def profile_payload_keys(lines: DataFrame) -> DataFrame:
    """Profile the top-level keys of well-formed payloads, with their first and last arrival times.

    A key that is new, or that the parser ignores (``is_read`` is false), indicates schema drift in
    a producer. ``unusable_lines`` counts the null or unparseable values of an expected key.
    """
    key = F.col("payload_key")
    null_fields = F.array(
        *(F.when(F.col(name).isNull(), name) for name in PAYLOAD_KEYS)
    )
    return (
        parse_lines(lines)
        .filter(F.col("outcome") != MALFORMED)
        .withColumn(
            "payload_key", F.explode(F.array_distinct(F.json_object_keys("payload")))
        )
        .groupBy(key)
        .agg(
            key.isin(PAYLOAD_KEYS).alias("is_read"),
            row_count().alias("line_count"),
            F.count_if(F.array_contains(null_fields, key)).alias("unusable_lines"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def reconcile(proxy_requests: DataFrame, requests: DataFrame) -> DataFrame:
    """Check whether each proxy request appears in the request log with the same status.

    Both inputs are request records. IDs are trimmed and compared case-insensitively. The verdict is
    ``missing``, ``unknown`` (either source has no status), ``agrees`` or ``differs``.

    The logs are unioned and aggregated rather than joined, so an ID duplicated in both sources
    costs the sum of its row counts, not their product.
    """

    def normalize_and_tag(df: DataFrame, is_proxy: bool) -> DataFrame:
        return df.filter(clean_log_field("request_id").isNotNull()).select(
            F.lower(F.trim("request_id")).alias("request_id"),
            "status_code",
            F.lit(is_proxy).alias("by_proxy"),
        )

    def has_status(source_filter: Column) -> Column:
        return F.bool_or(source_filter & F.col("status_code").isNotNull())

    from_proxy = F.col("by_proxy")
    from_log = ~F.col("by_proxy")
    verdict = (
        F.when(F.count_if(from_log) == 0, "missing")
        .when(~has_status(from_proxy) | ~has_status(from_log), "unknown")
        .when(F.min("status_code") == F.max("status_code"), "agrees")
        .otherwise("differs")
    )
    return (
        normalize_and_tag(proxy_requests, True)
        .unionByName(normalize_and_tag(requests, False))
        .groupBy("request_id")
        .agg(
            F.count_if(from_proxy).alias("proxy_entries"),
            F.count_if(from_log).alias("logged_rows"),
            verdict.alias("verdict"),
        )
        .filter(F.col("proxy_entries") > 0)
    )
