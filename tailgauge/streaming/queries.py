"""Queries that replay a directory of recorded tables through the streaming tables.

Each query runs in a new scratch directory and returns its result once all input is processed. A
source table may be a single file, so it is copied into smaller files to produce multiple batches.
"""

from pyspark.sql import DataFrame, SparkSession

from tailgauge.sources.files import create_scratch_dir
from tailgauge.sources.replay import replay_table
from tailgauge.sources.tables import read_table
from tailgauge.streaming.feeds import (
    LatencyBreachStream,
    LineIngestStream,
    ProxyOverheadStream,
)
from tailgauge.streaming.health import EndpointHealthStream
from tailgauge.streaming.metrics import (
    FinalizedHourlyCountsStream,
    FailureAlertStream,
    HourlyMetricsStream,
)


def _replay(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay_table(spark, data_dir, table, copy=True)


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed JSON lines and return the valid, deduplicated requests."""
    stream = LineIngestStream(spark, create_scratch_dir(spark, "line-feed"))
    return stream.catch_up(_replay(spark, data_dir, "request_lines"))


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume, latency, failure and relevance metrics incrementally."""
    stream = HourlyMetricsStream(spark, create_scratch_dir(spark, "live-hours"))
    return stream.catch_up(_replay(spark, data_dir, "requests"))


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for services with a high failure rate in a one-hour sliding window."""
    stream = FailureAlertStream(spark, create_scratch_dir(spark, "alerts"))
    return stream.catch_up(_replay(spark, data_dir, "requests"))


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts finalized after a two-hour grace period, with counts of late lines."""
    stream = FinalizedHourlyCountsStream(
        spark, create_scratch_dir(spark, "closed-hours")
    )
    return stream.catch_up(_replay(spark, data_dir, "request_lines"))


def stream_endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's last request time, last success time and failures since then."""
    stream = EndpointHealthStream(spark, create_scratch_dir(spark, "health"))
    return stream.catch_up(_replay(spark, data_dir, "requests"))


def stream_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed requests that exceeded their service's latency limit."""
    targets = read_table(spark, data_dir, "service_targets")
    stream = LatencyBreachStream(spark, create_scratch_dir(spark, "breaches"), targets)
    return stream.catch_up(_replay(spark, data_dir, "requests"))


def stream_proxy_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each call spent outside its service from the proxy and request streams."""
    stream = ProxyOverheadStream(spark, create_scratch_dir(spark, "overhead"))
    return stream.catch_up(
        _replay(spark, data_dir, "proxy_log"), _replay(spark, data_dir, "requests")
    )
