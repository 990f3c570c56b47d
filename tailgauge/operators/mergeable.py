"""Mergeable measures that can be rolled up from partial aggregates across groups or batches."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PartialAggregate:
    """An aggregate over input rows (``of_rows``) and the function to ``merge`` its results."""

    of_rows: Column
    merge: Callable[[str], Column] = F.sum


@dataclass(frozen=True)
class Mergeable:
    """A measure whose ``value`` is computed from the partial aggregate columns in ``parts``."""

    parts: Mapping[str, PartialAggregate]
    value: Column

    def then(self, func: Callable[..., Column], *args) -> "Mergeable":
        """Return the derived measure ``func(value, *args)``. Arguments may also be measures."""
        partials = dict(self.parts)
        for arg in args:
            partials |= arg.parts if isinstance(arg, Mergeable) else {}
        values = (arg.value if isinstance(arg, Mergeable) else arg for arg in args)
        return Mergeable(partials, func(self.value, *values))


def of_rows(partials: Mapping[str, PartialAggregate]) -> list[Column]:
    """Return the expressions that compute partial aggregates from input rows."""
    return [partial.of_rows.alias(name) for name, partial in partials.items()]


def merge_partials(partials: Mapping[str, PartialAggregate]) -> list[Column]:
    """Return the expressions that merge partial aggregates across groups."""
    return [partial.merge(name).alias(name) for name, partial in partials.items()]


def count(name: str = "rows", condition: Column | None = None) -> Mergeable:
    """Count all rows, or only those that match a named condition."""
    count_expr = F.count(F.lit(1)) if condition is None else F.count_if(condition)
    return _from_single_partial(f"_count_{name}", PartialAggregate(count_expr)).then(
        F.zeroifnull
    )


def minimum(column: str) -> Mergeable:
    """Return the minimum of a column."""
    return _from_single_partial(
        f"_min_{column}", PartialAggregate(F.min(column), F.min)
    )


def maximum(column: str) -> Mergeable:
    """Return the maximum of a column."""
    return _from_single_partial(
        f"_max_{column}", PartialAggregate(F.max(column), F.max)
    )


def value_count(column: str) -> Mergeable:
    """Count the non-null values in a column."""
    return count(column, F.col(column).isNotNull())


def mean(column: str) -> Mergeable:
    """Return the mean of a column."""
    return _total(column).then(F.try_divide, value_count(column))


def standard_deviation(column: str) -> Mergeable:
    """Return the sample standard deviation, accurate to about 1e-8 times the column's mean."""

    def compute_stddev(sum_of_squares: Column, total: Column, n: Column) -> Column:
        squared_deviations = F.greatest(sum_of_squares - total * total / n, F.lit(0.0))
        return F.when(n > 1, F.sqrt(squared_deviations / (n - 1)))

    sum_of_squares = _from_single_partial(
        f"_squares_{column}", PartialAggregate(F.sum(F.col(column) * F.col(column)))
    )
    return sum_of_squares.then(compute_stddev, _total(column), value_count(column))


def _total(column: str) -> Mergeable:
    return _from_single_partial(f"_sum_{column}", PartialAggregate(F.sum(column)))


def _from_single_partial(name: str, partial: PartialAggregate) -> Mergeable:
    return Mergeable({name: partial}, F.col(name))
