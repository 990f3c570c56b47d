"""Queries that fit models to the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.functions.clock import DAY, at
from tailgauge.functions.validity import all_not_null
from tailgauge.models import (
    change_points,
    factors,
    forecast,
    intervals,
    mixture,
    profiles,
    relevance,
    risk,
    segments,
    templates,
    thresholds,
)
from tailgauge.periods import FORECAST_START, TRAINING_END
from tailgauge.sources.tables import read_requests, read_valid_requests


def fit_service_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each service's traffic weight and log-normal latency profile."""
    return profiles.fit_service_profiles(read_valid_requests(spark, data_dir))


def clipped_latency_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's baseline latency and alert threshold, excluding outliers."""
    return profiles.clipped_baseline(read_valid_requests(spark, data_dir))


def fit_relevance_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Beta distribution to each service's relevance scores."""
    return relevance.fit_beta(read_valid_requests(spark, data_dir))


def latency_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture of a fast and a slow component to each service's latency."""
    return mixture.fit_latency_mixture(read_valid_requests(spark, data_dir))


def latency_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each service's history into periods of stable latency."""
    return change_points.latency_change_points(read_valid_requests(spark, data_dir))


def latency_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate service, region and time-of-day effects on latency, each adjusted for the others."""
    return factors.latency_factor_effects(read_valid_requests(spark, data_dir))


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95 percent confidence intervals for each service's failure rate and mean latency."""
    return intervals.confidence_intervals(read_valid_requests(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by request volume and quality of service."""
    return segments.segment_users(read_valid_requests(spark, data_dir))


def traffic_forecast(
    spark: SparkSession, data_dir: str, moment: datetime = FORECAST_START
) -> DataFrame:
    """Return forecast and actual hourly volume by service and region for a day from ``moment``."""
    return forecast.forecast_traffic(read_requests(spark, data_dir), moment)


def route_template_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer route templates from raw paths and report the traffic for each."""
    return templates.build_template_report(read_valid_requests(spark, data_dir))


def failure_risk_model(
    spark: SparkSession, data_dir: str, moment: datetime = TRAINING_END
) -> DataFrame:
    """Train on requests before ``moment`` and predict the failure risk of the rest."""
    train_df, test_df = _split_by_time(read_valid_requests(spark, data_dir), moment)
    model = risk.fit_failure_risk(train_df)
    scored = risk.with_failure_risk(test_df.filter(all_not_null("is_success")), model)
    return scored.select(
        "request_id", "timestamp", "service_name", "is_success", "failure_risk"
    )


def latency_quantile_model(
    spark: SparkSession, data_dir: str, moment: datetime = TRAINING_END
) -> DataFrame:
    """Train on requests before ``moment`` and predict the P95 latency of the rest."""
    train_df, test_df = _split_by_time(read_valid_requests(spark, data_dir), moment)
    model = thresholds.fit_latency_quantile(train_df, recent_from=moment - DAY)
    scored = thresholds.with_latency_threshold(test_df, model, "predicted_p95_ms")
    return scored.select(
        "request_id", "timestamp", "service_name", "latency_ms", "predicted_p95_ms"
    )


def _split_by_time(
    requests: DataFrame, moment: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("timestamp") < at(moment)
    return requests.filter(is_before_cutoff), requests.filter(~is_before_cutoff)
