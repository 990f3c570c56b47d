"""Data-quality queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tailgauge.quality import audit, delivery, names, restatement, validation
from tailgauge.sources.mapping import get_proxy_mapping, to_request_log
from tailgauge.sources.tables import read_name_catalogues, read_requests, read_table


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the proxy log to the ten-column request schema."""
    return to_request_log(read_table(spark, data_dir, "proxy_log"), get_proxy_mapping())


def success_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests with the success flag derived from the HTTP status."""
    return validation.repair_success_flag(read_requests(spark, data_dir))


def deduplicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log, removing redelivered and conflicting records."""
    return validation.deduplicate(read_requests(spark, data_dir))


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each data-quality rule."""
    return audit.count_violations(
        read_requests(spark, data_dir), audit.get_standard_violations()
    )


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each service name and each status code in the raw log."""
    return audit.count_value_frequencies(
        read_requests(spark, data_dir), ["service_name", "status_code"]
    )


def validation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's rejected row counts and the effect on its failure rate."""
    return audit.compute_validation_impact(read_requests(spark, data_dir))


def proxy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile proxy requests against the log to find missing records and status mismatches."""
    return delivery.reconcile(
        request_log(spark, data_dir), read_requests(spark, data_dir)
    )


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival lag of log lines per collector and day."""
    return delivery.arrival_lag(read_table(spark, data_dir, "request_lines"))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys of raw lines to detect schema drift."""
    return delivery.profile_payload_keys(read_table(spark, data_dir, "request_lines"))


def collector_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals longer than an hour in which a collector received no lines."""
    return delivery.find_collector_stalls(read_table(spark, data_dir, "request_lines"))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics before and after pending changes for each affected service and day."""
    changes = read_table(spark, data_dir, "request_changes")
    return restatement.compute_correction_impact(
        read_requests(spark, data_dir), changes
    )


def unlisted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service and region names missing from the catalogues, with their canonical matches."""
    return names.find_unlisted_names(
        read_requests(spark, data_dir), read_name_catalogues(spark, data_dir)
    )


def repair_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests with service and region name variants mapped to canonical names."""
    return names.repair_names(
        read_requests(spark, data_dir), read_name_catalogues(spark, data_dir)
    )
