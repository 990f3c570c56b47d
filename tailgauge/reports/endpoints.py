"""Endpoint reports that stay readable when paths contain IDs and query strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.measures import (
    failure_count,
    row_count,
    traffic_counts,
    wilson_lower_bound,
)
from tailgauge.functions.text import extract_path, route_of
from tailgauge.functions.validity import all_not_null
from tailgauge.operators.ranking import get_top_n


def rank_worst_endpoints(
    requests: DataFrame, limit: int = 50, z: float = 1.96
) -> DataFrame:
    """Return the top endpoints ranked by the Wilson lower bound of their failure rate.

    The bound accounts for sample size, so one failure in one request does not outrank 900 failures
    in 1,000 requests.
    """
    lower_bound = wilson_lower_bound(
        F.col("failed_requests"), F.col("total_requests"), z
    )
    failing_endpoints = (
        requests.filter(all_not_null("service_name", "endpoint"))
        .groupBy("service_name", "endpoint")
        .agg(
            row_count().alias("total_requests"),
            failure_count().alias("failed_requests"),
        )
        .filter(F.col("failed_requests") > 0)
        .withColumn("rate_lower_bound", lower_bound)
    )
    return get_top_n(
        failing_endpoints,
        [F.desc("rate_lower_bound"), "service_name", "endpoint"],
        limit,
    )


def build_route_report(requests: DataFrame, declared_routes: DataFrame) -> DataFrame:
    """Aggregate traffic per service and route, and reconcile it with the declared routes.

    Undeclared routes have ``is_declared`` false; unused declared routes have a request count of 0.
    Requests are pre-aggregated by path, so the route patterns run once per distinct path.
    """
    path_totals = (
        requests.filter(all_not_null("service_name", "endpoint"))
        .groupBy("service_name", extract_path("endpoint").alias("endpoint"))
        .agg(*traffic_counts(), F.sum("latency_ms").alias("latency"))
    )
    declarations = declared_routes.select(
        "service_name", "endpoint", F.lit(True).alias("declaration")
    )
    return (
        path_totals.unionByName(declarations, allowMissingColumns=True)
        .groupBy("service_name", route_of("endpoint").alias("route"))
        .agg(
            (F.count("declaration") > 0).alias("is_declared"),
            F.zeroifnull(F.sum("request_count")).alias("request_count"),
            F.zeroifnull(F.sum("failed_requests")).alias("failed_requests"),
            (F.sum("latency") / F.sum("request_count")).alias("mean_latency_ms"),
        )
    )
