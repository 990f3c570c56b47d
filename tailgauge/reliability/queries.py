"""Reliability queries over the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tailgauge.functions.clock import WEEK
from tailgauge.periods import BASELINE_END, CHANGE_POINT, WEEK_END
from tailgauge.quality.names import repair_names
from tailgauge.reliability import (
    capacity,
    changes,
    correlation,
    incidents,
    outages,
    root_causes,
    targets,
)
from tailgauge.sources.tables import (
    read_name_catalogues,
    read_requests,
    read_table,
    read_valid_requests,
)


def sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each service's daily latency and failure rate against the targets in effect."""
    target_history = read_table(spark, data_dir, "service_targets")
    return targets.compute_compliance(
        read_valid_requests(spark, data_dir), target_history
    )


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly error budget burn rate for each service."""
    target_history = read_table(spark, data_dir, "service_targets")
    return targets.compute_error_budget_burn(
        read_valid_requests(spark, data_dir), target_history
    )


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods in which a service had a high failure rate."""
    return outages.find_failure_episodes(read_valid_requests(spark, data_dir))


def silent_periods(
    spark: SparkSession, data_dir: str, as_of: datetime = WEEK_END
) -> DataFrame:
    """Find each catalogued service's log gaps of over 30 minutes in the week before ``as_of``."""
    services = read_table(spark, data_dir, "service_profiles")
    return outages.find_silent_periods(
        read_requests(spark, data_dir), services, as_of - WEEK, as_of
    )


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failure spikes across services, regions and time into incidents."""
    return incidents.cluster_incidents(read_valid_requests(spark, data_dir))


def incident_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the traffic slices that best explain each spike in failures or latency."""
    return root_causes.find_root_causes(read_valid_requests(spark, data_dir))


def failure_change_breakdown(
    spark: SparkSession, data_dir: str, change_point: datetime = CHANGE_POINT
) -> DataFrame:
    """Decompose the failure rate change at ``change_point`` into traffic mix and rate effects."""
    return changes.decompose_failure_rate_change(
        read_valid_requests(spark, data_dir), change_point
    )


def relevance_drift(
    spark: SparkSession, data_dir: str, baseline_end: datetime = BASELINE_END
) -> DataFrame:
    """Measure each service's daily relevance drift against the scores before ``baseline_end``."""
    return changes.relevance_drift(read_valid_requests(spark, data_dir), baseline_end)


def service_failure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between services' hourly failure rates."""
    return correlation.compute_failure_correlation(read_valid_requests(spark, data_dir))


def service_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's availability, mean time to recovery and mean time between outages."""
    return outages.compute_availability(read_valid_requests(spark, data_dir))


def burn_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours in which a service's error budget burn rate was at least 2."""
    target_history = read_table(spark, data_dir, "service_targets")
    return targets.find_burn_rate_alerts(
        read_valid_requests(spark, data_dir), target_history
    )


def latency_under_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much each service's latency increases when its traffic doubles."""
    return capacity.compute_latency_under_load(read_valid_requests(spark, data_dir))


def region_failover_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per service, how much losing each region would overload the remaining regions."""
    requests = repair_names(
        read_requests(spark, data_dir), read_name_catalogues(spark, data_dir)
    )
    return capacity.compute_failover_headroom(requests)
