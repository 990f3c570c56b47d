"""Queries that generate seeded columns and synthetic logs from a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tailgauge.functions import draws
from tailgauge.functions.clock import WEEK
from tailgauge.functions.draws import DEFAULT_SEED
from tailgauge.functions.validity import all_not_null
from tailgauge.periods import WEEK_END
from tailgauge.sources.tables import read_requests, read_table, read_valid_requests
from tailgauge.synthetic import catalogues, fidelity, traffic


def synthetic_table(
    spark: SparkSession, data_dir: str, moment: datetime = WEEK_END
) -> DataFrame:
    """Generate a synthetic log for the week before ``moment``, sized to match the real log."""
    plan = traffic.TrafficPlan.read(spark, data_dir)
    return traffic.generate_requests(
        plan, read_requests(spark, data_dir).count(), moment
    )


def weighted_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an HTTP status for each request by weighted sampling."""
    status = traffic.generate_status("request_id", DEFAULT_SEED)
    return read_requests(spark, data_dir).select(
        "request_id", status.alias("drawn_status")
    )


def uniform_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a region for each request uniformly from the region catalogue."""
    requests = read_requests(spark, data_dir).select("request_id")
    regions = read_table(spark, data_dir, "deploy_regions")
    return catalogues.sample_region(
        requests, regions, "request_id", DEFAULT_SEED, "drawn_region"
    )


def dependent_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample an endpoint for each request from those declared for its service."""
    requests = read_requests(spark, data_dir).select("request_id", "service_name")
    endpoints = read_table(spark, data_dir, "service_endpoints")
    return catalogues.sample_endpoint(
        requests, endpoints, "request_id", DEFAULT_SEED, "drawn_endpoint"
    )


def lognormal_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a latency for each request from its service's log-normal distribution."""
    requests = read_requests(spark, data_dir).select("request_id", "service_name")
    profiles = read_table(spark, data_dir, "service_profiles")
    return catalogues.sample_latency(
        requests, profiles, "request_id", DEFAULT_SEED, "drawn_latency_ms"
    )


def beta_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a relevance score for each request from a Beta distribution."""
    score = traffic.generate_relevance("request_id", DEFAULT_SEED)
    return read_requests(spark, data_dir).select(
        "request_id", score.alias("drawn_score")
    )


def timestamp_spread(
    spark: SparkSession, data_dir: str, moment: datetime = WEEK_END
) -> DataFrame:
    """Sample a timestamp for each request uniformly from the week before ``moment``."""
    moment = draws.random_timestamp_before("request_id", moment, WEEK, DEFAULT_SEED)
    return read_requests(spark, data_dir).select("request_id", moment.alias("drawn_at"))


def hashed_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a pseudonymous ID for each user, so test data can still be analysed per user."""
    users = (
        read_requests(spark, data_dir)
        .filter(all_not_null("user_id"))
        .select("user_id")
        .distinct()
    )
    return users.withColumn(
        "stand_in_id", draws.stand_in_id("user_id", "user_", DEFAULT_SEED)
    )


def row_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic UUID for each raw log line."""
    lines = read_table(spark, data_dir, "request_lines")
    return lines.select(
        "line_id", draws.uuid("line_id", DEFAULT_SEED).alias("row_uuid")
    )


def load_test_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely each service's synthetic traffic matches its real traffic."""
    real_df = read_valid_requests(spark, data_dir)
    return fidelity.compare_logs(real_df, synthetic_table(spark, data_dir))
