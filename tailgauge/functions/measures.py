"""Aggregate expressions shared by the reports."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailgauge.functions.clock import floor_div
from tailgauge.functions.validity import is_failure

_GUARD_DECIMALS = 7


def row_count() -> Column:
    """Count the rows in the group."""
    return F.count(F.lit(1))


def failure_count() -> Column:
    """Count the rows in the group that are flagged as failed."""
    return F.count_if(is_failure())


def traffic_counts() -> list[Column]:
    """Return the ``request_count`` and ``failed_requests`` aggregates."""
    return [
        row_count().alias("request_count"),
        failure_count().alias("failed_requests"),
    ]


def sums(*columns: str) -> list[Column]:
    """Sum each column and keep its name, for rolling up partial aggregates."""
    return [F.sum(column).alias(column) for column in columns]


def percentage(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole``, or null if ``whole`` is 0.

    Dividing last incurs only one rounding error, which preserves exact ties such as 14.375.
    """
    return F.try_divide(part * 100.0, whole)


def failure_pct() -> Column:
    """Return the percentage of rows in the group that are flagged as failed."""
    return percentage(failure_count(), row_count())


def round_half_up(statistic: Column, decimals: int) -> Column:
    """Round a floating-point statistic half up, matching decimal arithmetic.

    The mean of 10.01 and 10.02 may be slightly below 10.015, depending on summation order.
    Removing that floating-point error first makes ties round up regardless of partitioning.
    """
    return F.round(F.round(statistic, decimals + _GUARD_DECIMALS), decimals)


def nearest_rank(count: Column, quantile: float) -> Column:
    """Compute the nearest rank, ``ceil(quantile * count)``, using integer arithmetic."""
    if not 0 < quantile <= 1:
        raise ValueError(f"a percentile must lie in (0, 1], not {quantile}")
    ratio = Fraction(str(quantile))
    return floor_div(
        count * ratio.numerator + (ratio.denominator - 1), ratio.denominator
    )


def wilson_lower_bound(successes: Column, trials: Column, z: float) -> Column:
    """Compute the lower bound of the Wilson score interval for a proportion."""
    margin = z * F.sqrt(successes * (1 - successes / trials) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)
