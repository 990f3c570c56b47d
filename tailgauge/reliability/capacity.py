"""Capacity analysis: latency under load and regional failover headroom."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions.clock import HOUR, QUARTER_HOUR, time_bucket_index
from tailgauge.functions.measures import row_count
from tailgauge.functions.validity import all_not_null


def compute_latency_under_load(
    requests: DataFrame, min_requests: int = 5, min_hours: int = 12
) -> DataFrame:
    """Estimate each service's growth factor in geometric mean latency when hourly traffic doubles.

    ``slowdown_per_doubling`` comes from a regression of log latency on log volume over the hours
    with at least ``min_requests``. A value near 1 indicates headroom; well above 1, the service is
    close to saturation. It is null if the volume is constant.
    """
    hourly_stats = (
        requests.filter(all_not_null("service_name", "timestamp"))
        .groupBy("service_name", time_bucket_index("timestamp", HOUR))
        .agg(row_count().alias("volume"), F.avg(F.log("latency_ms")).alias("level"))
        .filter(F.col("volume") >= min_requests)
    )
    slowdown = F.exp(F.regr_slope("level", F.log2("volume")))
    return (
        hourly_stats.groupBy("service_name")
        .agg(
            row_count().alias("hour_count"),
            F.min("volume").alias("least_volume"),
            F.max("volume").alias("peak_volume"),
            F.when(F.min("volume") < F.max("volume"), slowdown).alias(
                "slowdown_per_doubling"
            ),
        )
        .filter(F.col("hour_count") >= min_hours)
    )


def compute_failover_headroom(
    requests: DataFrame, bucket_size: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Estimate, per service and region, whether the other regions could handle the service's peak.

    Peaks are requests per ``bucket_size``. A region's observed peak is used as its capacity, and
    ``surviving_peak`` sums the peaks of the other regions. ``overload_factor`` is the service's peak
    divided by that sum, so above 1 means overload; it is null for a single-region service.

    Blank service and region names are excluded. Standardize names with ``repair_names`` first.
    """
    has_service_and_region = (F.trim("service_name") != "") & (F.trim("region") != "")
    regional_load = (
        requests.filter(has_service_and_region & all_not_null("timestamp"))
        .groupBy(
            "service_name",
            "region",
            time_bucket_index("timestamp", bucket_size).alias("slot"),
        )
        .agg(row_count().alias("load"))
        .withColumn(
            "service_load",
            F.sum("load").over(Window.partitionBy("service_name", "slot")),
        )
    )
    service_window = Window.partitionBy("service_name")
    region_peak = F.col("region_peak")
    return (
        regional_load.groupBy("service_name", F.col("region").alias("lost_region"))
        .agg(
            F.max("load").alias("region_peak"),
            F.max("service_load").alias("service_peak"),
        )
        .withColumn("service_peak", F.max("service_peak").over(service_window))
        .withColumn(
            "surviving_peak", F.sum(region_peak).over(service_window) - region_peak
        )
        .withColumn("overload_factor", F.try_divide("service_peak", "surviving_peak"))
    )
