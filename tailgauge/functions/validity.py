"""Validation rules and failure predicates for requests."""

from functools import reduce
from math import inf
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_ERROR_STATUS = 400


def is_finite(value: Column) -> Column:
    """Check that a double is neither infinite nor NaN, which Spark sorts above infinity."""
    return (value > -inf) & (value < inf)


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false so it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def has_valid_latency() -> Column:
    """Check that ``latency_ms`` is finite and positive."""
    return (F.col("latency_ms") > 0) & (F.col("latency_ms") < inf)


def validity_rules() -> dict[str, Column]:
    """Return the conditions a valid request must meet, keyed by violation name."""
    return {
        "bad_latency": has_valid_latency(),
        "bad_relevance": F.col("relevance_score").between(0, 1),
        "missing_status": F.col("status_code").isNotNull(),
    }


def is_valid() -> Column:
    """Check that a request passes every rule. Uses simple comparisons for predicate pushdown."""
    return reduce(and_, validity_rules().values())


def broken_rules() -> Column:
    """Return an array with the names of all rules the request violates."""
    violations = [F.when(~holds(rule), name) for name, rule in validity_rules().items()]
    return F.array_compact(F.array(*violations))


def is_failure() -> Column:
    """Check whether the service flagged the request as failed. A null flag is not a failure."""
    return F.col("is_success").eqNullSafe(False)


def status_is_success(status: Column) -> Column:
    """Check whether an HTTP status is below 400. Returns null if the status is null."""
    return status < FIRST_ERROR_STATUS
