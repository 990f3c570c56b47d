"""Evaluate requests against the service-level targets in effect at request time."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tailgauge.functions.clock import (
    HOUR,
    shift_timestamp,
    time_bucket_index,
    utc_day,
    utc_hour,
    utc_week,
)
from tailgauge.functions.measures import failure_pct, row_count, sums, traffic_counts
from tailgauge.functions.validity import all_not_null
from tailgauge.operators.joins import materialize_lookup
from tailgauge.operators.running import cumulative_window
from tailgauge.operators.runs import label_runs

_LIMIT_COLUMNS = ("p99_limit_ms", "max_failure_pct")


def with_target(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the ``target_id`` and limits in effect for each request, or nulls if there is no target.

    A target applies from its ``valid_from`` until the service's next target; on a tie, the highest
    ID applies. The validity periods are disjoint, so the point-in-time join matches at most one row
    per request and the log needs no ranking. NaN limits are treated as null. Supports streaming
    DataFrames.
    """
    history_window = Window.partitionBy("service_name").orderBy(
        "valid_from", "target_id"
    )
    validity_periods = targets.filter(all_not_null("service_name")).select(
        F.col("service_name").alias("target_service"),
        "valid_from",
        F.lead("valid_from").over(history_window).alias("valid_until"),
        "target_id",
        *(
            F.when(~F.isnan(limit), F.col(limit)).alias(limit)
            for limit in _LIMIT_COLUMNS
        ),
    )
    join_conditions = [
        # Use null-safe equality, as in ``join_null_safe``, so skewed partitions can be split.
        F.col("service_name").eqNullSafe(F.col("target_service")),
        F.col("timestamp") >= F.col("valid_from"),
        F.col("valid_until").isNull() | (F.col("timestamp") < F.col("valid_until")),
    ]
    joined = requests.join(
        materialize_lookup(validity_periods), join_conditions, "left"
    )
    return joined.select(*requests.columns, "target_id", *_LIMIT_COLUMNS)


def _exceeds_latency_limit() -> Column:
    return F.col("latency_ms") > F.col("p99_limit_ms")


def find_latency_breaches(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Return requests that exceeded their service's P99 limit. Supports streaming DataFrames."""
    return (
        with_target(requests, targets)
        .filter(_exceeds_latency_limit())
        .select(
            "request_id",
            "timestamp",
            "service_name",
            "latency_ms",
            "target_id",
            _LIMIT_COLUMNS[0],
        )
    )


def compute_compliance(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute latency and failure rate compliance per service, UTC day and target.

    A P99 limit is met if at most 1 percent of requests exceed it, so a count is enough and no
    percentile is computed. Columns that depend on a missing limit are null.
    """
    slow_requests = F.sum(_exceeds_latency_limit().cast("long"))
    return (
        with_target(requests.filter(all_not_null("service_name", "timestamp")), targets)
        .groupBy("service_name", utc_day().alias("utc_day"), "target_id")
        .agg(
            *traffic_counts(),
            slow_requests.alias("slow_requests"),
            (100 * slow_requests <= row_count()).alias("latency_met"),
            (failure_pct() <= F.max("max_failure_pct")).alias("failure_met"),
        )
    )


def compute_error_budget_burn(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute hourly, trailing six-hour and week-to-date error budget burn rates per service.

    The burn rate is actual failures divided by allowed failures. Each request adds its target's
    allowed failure rate to the budget, so a burn rate above 1 consumes the budget faster than it
    accrues. Requests without a valid, positive failure rate target are excluded.
    """
    max_failure_pct = F.col("max_failure_pct")
    hourly_counts = (
        with_target(requests, targets)
        .filter((max_failure_pct > 0) & (max_failure_pct <= 100))
        .groupBy("service_name", utc_hour().alias("hour"))
        .agg(*traffic_counts(), (F.sum(max_failure_pct) / 100).alias("budget"))
    )

    def burn_rate(window: WindowSpec) -> Column:
        return F.try_divide(
            F.sum("failed_requests").over(window), F.sum("budget").over(window)
        )

    service_window = Window.partitionBy("service_name").orderBy(
        time_bucket_index("hour", HOUR)
    )
    return (
        hourly_counts.withColumn("burn_1h", F.try_divide("failed_requests", "budget"))
        .withColumn(
            "burn_6h", burn_rate(service_window.rangeBetween(-5, Window.currentRow))
        )
        .withColumn(
            "burn_week",
            burn_rate(cumulative_window(["service_name", utc_week("hour")], "hour")),
        )
        .drop("failed_requests", "budget")
    )


def find_burn_rate_alerts(
    requests: DataFrame, targets: DataFrame, min_burn_rate: float = 2
) -> DataFrame:
    """Find runs of consecutive hours in which a service would have triggered a burn rate alert.

    Both the one-hour and trailing six-hour rates must reach ``min_burn_rate``. The long window
    suppresses alerts on brief spikes, and the short window clears the alert soon after recovery.
    """
    # Round so that floating-point summation error cannot exclude a rate exactly at the threshold.
    is_alerting = F.round(F.least("burn_1h", "burn_6h"), 9) >= min_burn_rate
    alert_hours = compute_error_budget_burn(requests, targets).filter(is_alerting)
    return (
        label_runs(alert_hours, ["service_name"], "hour", "hour", HOUR)
        .groupBy("service_name", F.col("run_start").alias("started_at"))
        .agg(
            shift_timestamp(F.max("hour"), HOUR).alias("ended_at"),
            *sums("request_count"),
            F.max("burn_1h").alias("peak_burn_1h"),
            F.max("burn_6h").alias("peak_burn_6h"),
        )
    )
