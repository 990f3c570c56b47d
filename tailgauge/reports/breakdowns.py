"""Reports that compare metrics across services and regions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions.clock import DAY, HOUR, MINUTE, floor_div, time_bucket_index
from tailgauge.functions.measures import sums, traffic_counts
from tailgauge.functions.validity import all_not_null
from tailgauge.operators.grains import explode_grains
from tailgauge.operators.joins import join_null_safe
from tailgauge.operators.quantiles import exact_quantiles_at_grains

_CUBE_GRAINS = {
    "service_region": ["service_name", "region"],
    "service": ["service_name"],
    "region": ["region"],
    "total": [],
}
_CUBE_PERCENTILES = {"p95_latency_ms": 0.95, "p99_latency_ms": 0.99}


def build_service_region_cube(requests: DataFrame) -> DataFrame:
    """Compute unrounded metrics per service and region, with subtotals and a grand total.

    ``grain`` distinguishes a subtotal from a group with a null key. Percentiles are exact, which
    is also cheaper here than adding every request to four sketches.
    """
    keys = ["grain", "service_name", "region"]
    request_count = F.col("request_count")
    service_region_totals = requests.groupBy("service_name", "region").agg(
        *traffic_counts(), *sums("latency_ms", "relevance_score")
    )
    totals = (
        explode_grains(service_region_totals, _CUBE_GRAINS)
        .groupBy(*keys)
        .agg(*sums("request_count", "failed_requests", "latency_ms", "relevance_score"))
    )
    percentiles = exact_quantiles_at_grains(
        requests, _CUBE_GRAINS, "latency_ms", _CUBE_PERCENTILES
    )
    return join_null_safe(totals, percentiles, keys).select(
        *keys,
        "request_count",
        "failed_requests",
        (F.col("latency_ms") / request_count).alias("mean_latency_ms"),
        *_CUBE_PERCENTILES,
        (F.col("relevance_score") / request_count).alias("mean_relevance"),
    )


def build_local_hour_profile(requests: DataFrame, regions: DataFrame) -> DataFrame:
    """Aggregate each region's traffic, failures and latency by local hour of day.

    A region without a ``utc_offset_minutes`` in ``regions`` falls back to UTC, with
    ``offset_known`` false. Requests are pre-aggregated by minute of day before joining the offsets.
    """
    offset = F.col("utc_offset_minutes")
    minutes_per_day = F.lit(DAY // MINUTE)
    utc_minute = F.pmod(time_bucket_index("timestamp", MINUTE), minutes_per_day)
    local_minute = F.pmod(F.col("utc_minute") + F.zeroifnull(offset), minutes_per_day)
    region_total = F.sum("request_count").over(Window.partitionBy("region"))
    return (
        requests.filter(all_not_null("timestamp"))
        .groupBy("region", utc_minute.alias("utc_minute"))
        .agg(*traffic_counts(), *sums("latency_ms"))
        .join(regions, "region", "left")
        .groupBy(
            "region",
            floor_div(local_minute, HOUR // MINUTE).cast("int").alias("local_hour"),
            offset.isNotNull().alias("offset_known"),
        )
        .agg(
            *sums("request_count", "failed_requests"),
            (F.sum("latency_ms") / F.sum("request_count")).alias("mean_latency_ms"),
        )
        .withColumn("traffic_share", F.col("request_count") / region_total)
    )


def compare_regions(requests: DataFrame) -> DataFrame:
    """Compare each region's failures and latency with the values expected for its endpoint mix.

    Expected values use each endpoint's average across all regions, so a region is not penalized
    for serving slow endpoints. A ``latency_ratio`` above 1 is attributable to the region itself.
    """
    endpoint_region_totals = requests.groupBy("service_name", "endpoint", "region").agg(
        *traffic_counts(), F.sum("latency_ms").alias("latency")
    )
    endpoint_window = Window.partitionBy("service_name", "endpoint")
    region_share = F.col("request_count") / F.sum("request_count").over(endpoint_window)
    return (
        endpoint_region_totals.withColumns(
            {
                "expected_failures": region_share
                * F.sum("failed_requests").over(endpoint_window),
                "expected_latency": region_share
                * F.sum("latency").over(endpoint_window),
            }
        )
        .groupBy("region")
        .agg(
            *sums("request_count", "failed_requests", "expected_failures"),
            (F.sum("latency") / F.sum("request_count")).alias("mean_latency_ms"),
            (F.sum("expected_latency") / F.sum("request_count")).alias(
                "expected_latency_ms"
            ),
            F.try_divide(F.sum("latency"), F.sum("expected_latency")).alias(
                "latency_ratio"
            ),
        )
    )
