"""Standard reports, built from a shared set of measures and different grouping keys.

Latencies and percentages are rounded half-up to 2 decimals and relevance to 4. Percentiles are
exact: observed values, never interpolated. Null keys form their own group.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.clock import utc_hour
from tailgauge.functions.measures import percentage, round_half_up
from tailgauge.functions.validity import is_failure
from tailgauge.operators.mergeable import (
    Mergeable,
    count,
    maximum,
    mean,
    minimum,
    standard_deviation,
)
from tailgauge.operators.ranking import get_top_n
from tailgauge.operators.summary import Measures, Percentile, summarize


def _failure_count() -> Mergeable:
    return count("failures", is_failure())


def _status_class_count(base_code: int) -> Mergeable:
    return count(
        f"status_{base_code}", F.col("status_code").between(base_code, base_code + 99)
    )


def _percentage_of_rows(numerator: Mergeable) -> Mergeable:
    return numerator.then(percentage, count()).then(F.round, 2)


# Column names that the reports use for the request count.
COUNT_COLUMNS = (
    "valid_records",
    "total_records",
    "record_count",
    "total_requests",
    "request_count",
)

MEASURES = {
    **dict.fromkeys(COUNT_COLUMNS, count),
    "failed_requests": _failure_count,
    "failure_rate_pct": lambda: _percentage_of_rows(_failure_count()),
    "client_errors": lambda: _status_class_count(400),
    "server_errors": lambda: _status_class_count(500),
    "client_error_pct": lambda: _percentage_of_rows(_status_class_count(400)),
    "server_error_pct": lambda: _percentage_of_rows(_status_class_count(500)),
    "mean_latency_ms": lambda: mean("latency_ms").then(round_half_up, 2),
    "p50_latency_ms": lambda: Percentile("latency_ms", 0.5, decimals=2),
    "p95_latency_ms": lambda: Percentile("latency_ms", 0.95, decimals=2),
    "p99_latency_ms": lambda: Percentile("latency_ms", 0.99, decimals=2),
    "min_latency_ms": lambda: minimum("latency_ms").then(F.round, 2),
    "max_latency_ms": lambda: maximum("latency_ms").then(F.round, 2),
    "mean_relevance": lambda: mean("relevance_score").then(round_half_up, 4),
    "median_relevance": lambda: Percentile("relevance_score", 0.5, decimals=4),
    "stddev_relevance": lambda: standard_deviation("relevance_score").then(
        round_half_up, 4
    ),
    "min_relevance": lambda: minimum("relevance_score").then(F.round, 4),
    "max_relevance": lambda: maximum("relevance_score").then(F.round, 4),
}


def get_measures(names: Iterable[str]) -> Measures:
    """Build the named ``MEASURES`` for aggregation."""
    return {name: MEASURES[name]() for name in names}


def aggregate_measures(
    requests: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Compute the named ``MEASURES`` per group. Keys are columns, or ``hour`` for the UTC hour."""
    if "hour" in keys:
        requests = requests.withColumn("hour", utc_hour())
    return summarize(requests, keys, get_measures(names))


@dataclass(frozen=True)
class Report:
    """A report definition: grouping keys, measures and sort order."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    worst_first: str | None = None
    dashboard_rows: int = 20

    def order(self, condition: Column | None = None) -> list[Column]:
        """Return the sort order: ``worst_first`` descending if set, then the keys, nulls first.

        In a table that combines several reports, ``condition`` selects the rows it applies to.
        """

        def sort_column(name: str) -> Column:
            return F.col(name) if condition is None else F.when(condition, F.col(name))

        measure_order = (
            [sort_column(self.worst_first).desc()] if self.worst_first else []
        )
        return [*measure_order, *(sort_column(key).asc() for key in self.keys)]

    def arrange(self, summary: DataFrame) -> DataFrame:
        """Select the report's columns from a summary, dropping extra measures, and sort it."""
        report_df = summary.select(*self.keys, *self.measures)
        return report_df.orderBy(*self.order()) if self.keys else report_df

    def of(self, requests: DataFrame) -> DataFrame:
        """Compute the full report for the given requests."""
        return self.arrange(aggregate_measures(requests, self.keys, self.measures))

    def leaders(self, requests: DataFrame, limit: int) -> DataFrame:
        """Return the report's top ``limit`` rows, with their rank in ``place``."""
        return get_top_n(
            aggregate_measures(requests, self.keys, self.measures), self.order(), limit
        )


_LATENCY_MEASURES = (
    "mean_latency_ms",
    "p50_latency_ms",
    "p95_latency_ms",
    "p99_latency_ms",
)
_FAILURE_MEASURES = ("total_requests", "failed_requests", "failure_rate_pct")

VALID_RECORD_COUNT = Report("valid_record_count", (), ("valid_records",))
OVERALL_LATENCY = Report(
    "overall_latency",
    (),
    ("total_records", *_LATENCY_MEASURES, "min_latency_ms", "max_latency_ms"),
)
PER_SERVICE_LATENCY = Report(
    "per_service_latency", ("service_name",), ("record_count", *_LATENCY_MEASURES)
)
PER_REGION_LATENCY = Report(
    "per_region_latency", ("region",), ("record_count", *_LATENCY_MEASURES)
)
FAILURE_RATES_BY_SERVICE = Report(
    "failure_rates_by_service",
    ("service_name",),
    _FAILURE_MEASURES,
    worst_first="failure_rate_pct",
)
FAILURE_RATES_BY_ENDPOINT = Report(
    "failure_rates_by_endpoint",
    ("service_name", "endpoint"),
    _FAILURE_MEASURES,
    dashboard_rows=50,
)
STATUS_CLASS_BREAKDOWN = Report(
    "status_class_breakdown",
    ("service_name",),
    (
        "total_requests",
        "client_errors",
        "server_errors",
        "client_error_pct",
        "server_error_pct",
    ),
)
RELEVANCE_BY_SERVICE = Report(
    "relevance_by_service",
    ("service_name",),
    (
        "mean_relevance",
        "median_relevance",
        "stddev_relevance",
        "min_relevance",
        "max_relevance",
    ),
)
HOURLY_METRICS = Report(
    "hourly_metrics",
    ("hour",),
    (
        "request_count",
        "mean_latency_ms",
        "p95_latency_ms",
        "failure_rate_pct",
        "mean_relevance",
    ),
    dashboard_rows=24,
)
REGION_METRICS = Report(
    "region_metrics",
    ("region",),
    (
        "request_count",
        "mean_latency_ms",
        "p95_latency_ms",
        "p99_latency_ms",
        "failure_rate_pct",
    ),
)

HOURLY_METRICS_SCHEMA = (
    "hour timestamp, request_count long, mean_latency_ms double, p95_latency_ms double, "
    "failure_rate_pct double, mean_relevance double"
)
