"""Gaps and islands: group time intervals into runs and find gaps between timestamps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions.clock import (
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    time_bucket_index,
)


def label_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    ends_run: Column | None = None,
) -> DataFrame:
    """Add ``run_start``, the start of the run that each interval belongs to.

    An interval continues its group's run if it starts at most ``max_gap`` after the preceding
    intervals end, unless ``ends_run`` is true for the previous interval. Intervals may overlap.

    Each group is sorted in a single task. Callers bound its size by pre-aggregating rows into time
    buckets, or by adding a time bucket to the keys.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    max_prior_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = micros_between(max_prior_end, start_col) <= to_micros(max_gap)
    if ends_run is not None:
        continues_run &= ~F.lag(ends_run).over(window)
    return intervals.withColumn(
        "run_start", F.when(continues_run, None).otherwise(F.col(start_col))
    ).withColumn("run_start", F.max("run_start").over(window))


def find_gaps(
    df: DataFrame, keys: Sequence[str], timestamp_col: str, threshold: timedelta
) -> DataFrame:
    """Return each group's gaps longer than ``threshold``: ``gap_from``, ``gap_until``, ``seconds``.

    Such a gap cannot fit inside a time bucket of width ``threshold``, so only the first and last
    timestamp of each bucket are compared.
    """
    window = Window.partitionBy(*keys).orderBy("gap_until")
    gap_micros = micros_between("gap_from", "gap_until")
    return (
        df.groupBy(*keys, time_bucket_index(timestamp_col, threshold))
        .agg(
            F.min(timestamp_col).alias("gap_until"),
            F.max(timestamp_col).alias("last_at"),
        )
        .select(*keys, F.lag("last_at").over(window).alias("gap_from"), "gap_until")
        .filter(gap_micros > to_micros(threshold))
        .withColumn("seconds", floor_div(gap_micros, to_micros(SECOND)))
    )
