"""Synthetic request logs of any size, generated on the executors without a shuffle."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.functions import draws
from tailgauge.functions.clock import WEEK
from tailgauge.functions.validity import is_valid, all_not_null, status_is_success
from tailgauge.operators.lineage import with_columns_no_inline
from tailgauge.schema import REQUEST_COLUMNS
from tailgauge.sources.tables import read_table
from tailgauge.synthetic.catalogues import (
    DEFAULT_LATENCY_SIGMA,
    sample_endpoint,
    sample_latency,
    sample_region,
    sample_service,
)

# Percentage of synthetic requests that get each HTTP status.
STATUS_PERCENTAGES = {200: 90, 201: 3, 400: 2, 404: 1.5, 500: 1.5, 502: 1, 503: 1}

# Shape parameters of the Beta distribution for synthetic relevance scores.
RELEVANCE_SHAPES = (2, 5)

_ROWS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class TrafficPlan:
    """The catalogue tables that configure synthetic traffic generation."""

    profiles: DataFrame
    endpoints: DataFrame
    regions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "TrafficPlan":
        """Load a plan from the catalogue tables in ``data_dir``."""
        table_names = ("service_profiles", "service_endpoints", "deploy_regions")
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    @classmethod
    def generic(
        cls,
        spark: SparkSession,
        num_services: int = 10,
        num_endpoints: int = 3,
        num_regions: int = 5,
    ) -> "TrafficPlan":
        """Build a default plan of numbered services with decreasing traffic and rising latency."""
        row_id = F.col("id")
        profiles = spark.range(1, num_services + 1).select(
            F.format_string("service-%02d", row_id).alias("service_name"),
            (1 / row_id).alias("traffic_weight"),
            F.log(15 * row_id).alias("latency_mu"),
            F.lit(DEFAULT_LATENCY_SIGMA).alias("latency_sigma"),
        )
        paths = F.lit([f"/call-{index + 1}" for index in range(num_endpoints)])
        return cls(
            profiles,
            profiles.select("service_name", F.explode(paths).alias("endpoint")),
            spark.range(num_regions).select(
                F.format_string("region-%d", row_id + 1).alias("region")
            ),
        )


def generate_status(key: str, seed: int) -> Column:
    """Generate an HTTP status code with a 7% failure rate."""
    return draws.weighted_choice(key, STATUS_PERCENTAGES, seed, "status")


def generate_relevance(key: str, seed: int) -> Column:
    """Generate a right-skewed relevance score rounded to 4 decimal places."""
    return draws.fast_round(draws.beta(key, *RELEVANCE_SHAPES, seed, "relevance"), 4)


def generate_requests(
    plan: TrafficPlan,
    records: int,
    end: datetime,
    duration: timedelta = WEEK,
    seed: int = draws.DEFAULT_SEED,
    num_users: int = draws.ID_POPULATION,
    partitions: int | None = None,
) -> DataFrame:
    """Generate ``records`` requests over the ``duration`` before ``end`` and return the valid ones.

    Every value is derived from the seed and row ID, so the result is deterministic across
    evaluations and for any number of ``partitions``, without caching. The result is empty if the
    plan has no service with a valid weight or no region.
    """
    spark = plan.profiles.sparkSession
    if partitions is None:
        partitions = max(
            spark.sparkContext.defaultParallelism, ceil(records / _ROWS_PER_TASK)
        )
    df = spark.range(records, numPartitions=partitions)
    df = sample_service(df, plan.profiles, "id", seed, "service_name")
    df = sample_endpoint(df, plan.endpoints, "id", seed, "endpoint")
    df = sample_latency(df, plan.profiles, "id", seed, "latency_ms")
    df = sample_region(df, plan.regions, "id", seed, "region")
    columns_to_validate = {
        "latency_ms": F.col("latency_ms"),
        "status_code": generate_status("id", seed),
        "relevance_score": generate_relevance("id", seed),
    }
    remaining_columns = {
        "request_id": draws.uuid("id", seed),
        "timestamp": draws.random_timestamp_before("id", end, duration, seed),
        "is_success": status_is_success(F.col("status_code")),
        "user_id": draws.stand_in_id("id", "user_", seed, num_users),
    }
    return (
        with_columns_no_inline(df, columns_to_validate)
        .filter(is_valid() & all_not_null("service_name", "region"))
        .withColumns(remaining_columns)
        .select(*REQUEST_COLUMNS)
    )
