"""User behaviour queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tailgauge.sources.tables import read_requests, read_valid_requests
from tailgauge.users import flow, journeys, load, paths


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions with their failures and wait time."""
    return journeys.sessionize(read_valid_requests(spark, data_dir))


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry chains that follow failures and whether each ended in success."""
    return journeys.find_retry_chains(read_requests(spark, data_dir))


def user_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's peak request rate over a one-minute sliding window."""
    return load.compute_peak_rates(read_requests(spark, data_dir))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who send at least 0.4 percent of all traffic, with approximate counts."""
    return load.find_heavy_hitters(read_requests(spark, data_dir))


def user_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users affected by failures per service and day."""
    return load.compute_failure_impact(read_valid_requests(spark, data_dir))


def service_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users' service-to-service transitions, after a failure and otherwise."""
    return flow.service_flow(read_valid_requests(spark, data_dir))


def frequent_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent service sequences with their total and failure-free session counts."""
    return paths.mine_frequent_journeys(read_valid_requests(spark, data_dir))


def failure_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions abandoned after a failure, per service."""
    return flow.failure_abandonment(read_valid_requests(spark, data_dir))
