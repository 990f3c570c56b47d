"""Latency queries over the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tailgauge.latency import concurrency, distribution, shifts, tail
from tailgauge.periods import CHANGE_POINT
from tailgauge.sources.tables import read_valid_requests


def exact_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per service and overall."""
    return distribution.exact_percentiles(read_valid_requests(spark, data_dir))


def latency_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly latency histogram per service, using power-of-two buckets."""
    return distribution.heatmap(read_valid_requests(spark, data_dir))


def relevance_by_latency_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate relevance and failures by service and latency decile."""
    return distribution.quality_by_band(read_valid_requests(spark, data_dir))


def slowest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest requests per service and day."""
    return tail.slowest_requests(read_valid_requests(spark, data_dir))


def tail_latency_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each service's slowest one percent of requests by endpoint and region."""
    return tail.tail_sources(read_valid_requests(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of in-flight requests per service and hour."""
    return concurrency.peak_concurrency(read_valid_requests(spark, data_dir))


def hourly_latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each service's hourly latency and flag hours far above its baseline."""
    return shifts.hourly_anomalies(read_valid_requests(spark, data_dir))


def latency_distribution_shift(
    spark: SparkSession, data_dir: str, moment: datetime = CHANGE_POINT
) -> DataFrame:
    """Compare each service's latency distributions before and after a change point."""
    return shifts.distribution_shift(read_valid_requests(spark, data_dir), moment)


def apdex_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's daily Apdex score with a 100 ms threshold."""
    return distribution.apdex(read_valid_requests(spark, data_dir))


def timeout_ceilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each service's timeouts from the latencies at which its failures cluster."""
    return tail.detect_timeouts(read_valid_requests(spark, data_dir))
