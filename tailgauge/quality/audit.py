"""Data-quality metrics for a raw request log, each computed in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.measures import failure_pct, percentage, row_count
from tailgauge.functions.validity import (
    holds,
    is_failure,
    is_finite,
    is_valid,
    status_is_success,
    validity_rules,
)

# Columns that should never be null, and the HTTP statuses that services are expected to send.
REQUIRED_COLUMNS = (
    "service_name",
    "endpoint",
    "latency_ms",
    "status_code",
    "is_success",
)
KNOWN_STATUSES = (200, 201, 400, 404, 500, 502, 503)


def get_standard_violations(
    known_statuses: Sequence[int] = KNOWN_STATUSES,
) -> dict[str, Column]:
    """Return predicates that flag data-quality violations, keyed by rule name."""
    latency = F.col("latency_ms")
    status = F.col("status_code")
    return {
        **{f"null_{name}": F.col(name).isNull() for name in REQUIRED_COLUMNS},
        "latency_not_positive": latency <= 0,
        "latency_not_finite": ~is_finite(latency),
        "relevance_out_of_range": ~F.col("relevance_score").between(0, 1),
        "unknown_status": ~status.isin(*known_statuses),
        "flag_contradicts_status": F.col("is_success") != status_is_success(status),
    }


def count_violations(df: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    """Count the rows that violate each ``rule``, including rules with no violations."""
    counts = df.agg(
        *(F.count_if(predicate).alias(name) for name, predicate in violations.items())
    )
    rule_structs = [
        F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations"))
        for n in violations
    ]
    return counts.select(F.inline(F.sort_array(F.array(*rule_structs))))


def count_value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each value per column, including nulls. Values are cast to string."""
    return (
        df.select(*(F.col(name).cast("string") for name in columns))
        .unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(row_count().alias("row_count"))
    )


def compute_validation_impact(
    requests: DataFrame, keys: Sequence[str] = ("service_name",)
) -> DataFrame:
    """Return each group's rejected row counts by rule and failure rate before and after validation.

    A gap between the two rates means that validation hides, or exaggerates, the group's failures.
    """
    valid_rows = F.count_if(is_valid())
    valid_failures = F.count_if(is_valid() & is_failure())
    return requests.groupBy(*keys).agg(
        row_count().alias("raw_rows"),
        valid_rows.alias("valid_rows"),
        *(
            F.count_if(~holds(rule)).alias(name)
            for name, rule in validity_rules().items()
        ),
        failure_pct().alias("raw_failure_pct"),
        percentage(valid_failures, valid_rows).alias("valid_failure_pct"),
    )
