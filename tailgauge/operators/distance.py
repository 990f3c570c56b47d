"""Exact distances between two distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.buckets import signed_bucket
from tailgauge.functions.measures import sums
from tailgauge.operators.running import with_running_totals

# Each block spans a relative range of about 0.1% and is sorted by a single task.
_BLOCK_RESOLUTION = 1024

_COUNT_COLUMNS = ["first_count", "second_count"]


def compute_ks_distances(
    df: DataFrame, keys: Sequence[str], value_col: str, is_first_sample: Column
) -> DataFrame:
    """Compute the one-sided Kolmogorov-Smirnov distances between two samples in each group.

    Returns the keys, ``first_count``, ``second_count``, ``higher_gap`` and ``lower_gap``. The gaps
    are the maximum CDF differences where the second sample's values are higher and lower than the
    first's, respectively. Both are null if either sample is empty.
    """
    frequencies = df.groupBy(*keys, value_col).agg(
        F.count_if(is_first_sample).alias("first_count"),
        F.count_if(~is_first_sample).alias("second_count"),
    )
    block = signed_bucket(value_col, _BLOCK_RESOLUTION)
    first_cdf, second_cdf = (
        F.try_divide(f"running_{name}", f"total_{name}") for name in _COUNT_COLUMNS
    )
    return (
        with_running_totals(frequencies, keys, [value_col], block, _COUNT_COLUMNS)
        .groupBy(*keys)
        .agg(
            *sums(*_COUNT_COLUMNS),
            F.max(first_cdf - second_cdf).alias("higher_gap"),
            F.max(second_cdf - first_cdf).alias("lower_gap"),
        )
    )
