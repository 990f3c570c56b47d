"""Count-based percentiles: approximate from a histogram, or exact in two scans.

Percentile ``p`` of ``n`` values is the value at ascending rank ``ceil(p * n)``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions.buckets import DEFAULT_RESOLUTION, signed_bucket
from tailgauge.functions.measures import nearest_rank, row_count, sums
from tailgauge.operators.grains import Grains, explode_grains, get_grain_keys
from tailgauge.operators.joins import fits_broadcast, join_null_safe
from tailgauge.operators.lineage import materialize
from tailgauge.operators.running import with_running_totals, cumulative_window

_BLOCKS_PER_BUCKET = 4096


def histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    fractions: Mapping[str, float],
    *measures: Column,
) -> DataFrame:
    """Compute percentiles per group from a histogram of value counts.

    Returns the keys, the sum of ``count_col``, one column per entry of ``fractions``, and any extra
    aggregate ``measures``. Each group is sorted in a single task, so its values must be bucketed.
    """
    cumulative = histogram.withColumns(
        {
            "_reached": F.sum(count_col).over(cumulative_window(keys, value_col)),
            "_total": F.sum(count_col).over(Window.partitionBy(*keys)),
        }
    )
    aggs = _build_quantile_aggs(
        F.col(value_col), F.col("_reached"), F.col("_total"), fractions
    )
    return cumulative.groupBy(*keys).agg(
        F.sum(count_col).alias(count_col), *aggs, *measures
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute exact percentiles of a column per group, for groups of any size.

    Returns the keys, ``value_count`` and one column per entry of ``fractions``. Nulls are
    ignored, and groups with only nulls are omitted.

    The first scan builds a logarithmic histogram to locate the bucket of each target rank. The
    second keeps only the values in those buckets, typically under one percent of the rows per
    percentile, and computes their cumulative counts block by block.
    """
    values = _bucketize(df, keys, column)
    targets = _find_target_buckets(_build_histogram(values, keys), keys, fractions)
    return _resolve_target_ranks(values, targets, keys, fractions)


def exact_quantiles_at_grains(
    df: DataFrame, grains: Grains, column: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute ``exact_quantiles`` for each named ``grain``, sharing the same two scans.

    Only the histogram and the values in target buckets are replicated per grain.
    """
    keys = get_grain_keys(grains)
    values = _bucketize(df, keys, column)
    return quantiles_from_counts(
        values, materialize(_build_histogram(values, keys)), grains, fractions
    )


def quantiles_from_counts(
    values: DataFrame,
    base_histogram: DataFrame,
    grains: Grains,
    fractions: Mapping[str, float],
    predicate: Column | None = None,
) -> DataFrame:
    """Run the second scan of ``exact_quantiles_at_grains`` using a precomputed histogram.

    ``values`` has all keys, ``_value`` and its signed ``_bucket``; ``base_histogram`` has each
    bucket's ``_size`` at the finest grain. ``predicate`` optionally filters the grains and keys.
    """
    keys = get_grain_keys(grains)
    group_keys = ["grain", *keys]

    def explode_and_filter(df: DataFrame) -> DataFrame:
        return explode_grains(df, grains).filter(
            F.lit(True) if predicate is None else predicate
        )

    if len(grains) == 1:
        targets = _find_target_buckets(
            explode_and_filter(base_histogram), group_keys, fractions
        )
    else:
        histogram = (
            explode_and_filter(base_histogram)
            .groupBy(*group_keys, "_bucket")
            .agg(*sums("_size"))
        )
        targets = _find_target_buckets(histogram, group_keys, fractions)
        values = _filter_to_target_buckets(values, targets)
    return _resolve_target_ranks(
        explode_and_filter(values), targets, group_keys, fractions
    )


def _build_quantile_aggs(
    value: Column,
    cumulative_count: Column,
    total: Column,
    fractions: Mapping[str, float],
) -> list[Column]:
    """Build one aggregate per percentile: the lowest value whose cumulative count meets its rank."""
    return [
        F.min(F.when(cumulative_count >= nearest_rank(total, fraction), value)).alias(
            name
        )
        for name, fraction in fractions.items()
    ]


def _bucketize(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return df.filter(F.col(column).isNotNull()).select(
        *keys, F.col(column).alias("_value"), signed_bucket(column).alias("_bucket")
    )


def _build_histogram(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys, "_bucket").agg(row_count().alias("_size"))


def _find_target_buckets(
    histogram: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Return the buckets containing a target rank, with the group's count of values below each."""
    buckets = histogram.withColumns(
        {
            "_below": F.sum("_size").over(cumulative_window(keys, "_bucket"))
            - F.col("_size"),
            "value_count": F.sum("_size").over(Window.partitionBy(*keys)),
        }
    )
    ranks = F.array(
        *(nearest_rank(F.col("value_count"), p) for p in fractions.values())
    )
    is_target = F.exists(
        ranks, lambda rank: (rank - F.col("_below")).between(1, F.col("_size"))
    )
    return materialize(buckets.filter(is_target).drop("_size"))


def _filter_to_target_buckets(values: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep values in target buckets. Doubles span under 94,000 buckets, so broadcasting is safe."""
    return values.join(
        F.broadcast(targets.select("_bucket").distinct()), "_bucket", "semi"
    )


def _resolve_target_ranks(
    values: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
) -> DataFrame:
    """Find the value at each target rank among the distinct values in its bucket."""
    if fits_broadcast(targets):
        targets = F.broadcast(targets)
    else:
        values = _filter_to_target_buckets(values, targets)
    counts = materialize(
        join_null_safe(values, targets, [*keys, "_bucket"])
        .groupBy(*targets.columns, "_value")
        .agg(row_count().alias("copies"))
    )
    block = signed_bucket("_value", DEFAULT_RESOLUTION * _BLOCKS_PER_BUCKET)
    cumulative = with_running_totals(
        counts, [*keys, "_bucket"], ["_value"], block, ["copies"]
    )
    cumulative_count = F.col("_below") + F.col("running_copies")
    aggs = _build_quantile_aggs(
        F.col("_value"), cumulative_count, F.col("value_count"), fractions
    )
    return cumulative.groupBy(*keys, "value_count").agg(*aggs)
