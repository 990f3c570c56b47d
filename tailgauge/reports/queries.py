"""Report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tailgauge.reports import breakdowns, bundle, endpoints, rollups, standard, trends
from tailgauge.sources.tables import read_table, read_valid_requests


def valid_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that pass validation."""
    return standard.VALID_RECORD_COUNT.of(read_valid_requests(spark, data_dir))


def overall_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical and tail latency across all valid requests."""
    return standard.OVERALL_LATENCY.of(read_valid_requests(spark, data_dir))


def per_service_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, median and tail latency per service."""
    return standard.PER_SERVICE_LATENCY.of(read_valid_requests(spark, data_dir))


def per_region_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, median and tail latency per region."""
    return standard.PER_REGION_LATENCY.of(read_valid_requests(spark, data_dir))


def failure_rates_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request count, failure count and failure percentage per service, worst first."""
    return standard.FAILURE_RATES_BY_SERVICE.of(read_valid_requests(spark, data_dir))


def failure_rates_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request count, failure count and failure percentage per service and endpoint."""
    return standard.FAILURE_RATES_BY_ENDPOINT.of(read_valid_requests(spark, data_dir))


def status_class_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each service's errors into client errors (4xx) and server errors (5xx)."""
    return standard.STATUS_CLASS_BREAKDOWN.of(read_valid_requests(spark, data_dir))


def relevance_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each service's relevance scores."""
    return standard.RELEVANCE_BY_SERVICE.of(read_valid_requests(spark, data_dir))


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, latency, failure percentage and relevance for each UTC hour."""
    return standard.HOURLY_METRICS.of(read_valid_requests(spark, data_dir))


def region_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, tail latency and failure percentage per region."""
    return standard.REGION_METRICS.of(read_valid_requests(spark, data_dir))


def top_failing_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 services with the highest failure rate."""
    report = standard.FAILURE_RATES_BY_SERVICE
    return report.leaders(read_valid_requests(spark, data_dir), report.dashboard_rows)


def first_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest 24 rows of the hourly report as a preview."""
    return hourly_metrics(spark, data_dir).limit(standard.HOURLY_METRICS.dashboard_rows)


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked top rows of the standard reports in one small DataFrame."""
    return bundle.build_dashboard_extract(
        bundle.build_reports(read_valid_requests(spark, data_dir))
    )


def worst_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 endpoints ranked by the Wilson lower bound of their failure rate."""
    return endpoints.rank_worst_endpoints(read_valid_requests(spark, data_dir))


def route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failures and latency per route, including undeclared and unused routes."""
    declared_routes = read_table(spark, data_dir, "service_endpoints")
    return endpoints.build_route_report(
        read_valid_requests(spark, data_dir), declared_routes
    )


def service_region_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics per service and region, with subtotals and a grand total."""
    return breakdowns.build_service_region_cube(read_valid_requests(spark, data_dir))


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's traffic, failures and latency by local hour of day."""
    regions = read_table(spark, data_dir, "deploy_regions")
    return breakdowns.build_local_hour_profile(
        read_valid_requests(spark, data_dir), regions
    )


def region_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's latency and failures with the values expected for its endpoint mix."""
    return breakdowns.compare_regions(read_valid_requests(spark, data_dir))


def rolling_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's volume, failures and tail latency over a rolling 24-hour window."""
    return trends.rolling_service_metrics(read_valid_requests(spark, data_dir))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each service's hourly metrics with the same hour of the previous day."""
    return trends.compare_period_over_period(
        read_valid_requests(spark, data_dir), lag_hours=24
    )


def failure_keeping_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed or slow requests, plus a weighted 1-in-20 sample of the rest."""
    return rollups.failure_keeping_sample(read_valid_requests(spark, data_dir))
