"""Running totals over groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tailgauge.functions.measures import sums


def cumulative_window(
    keys: Sequence[Column | str], *order_by: Column | str
) -> WindowSpec:
    """Return a window from a group's first row through the current row. For bounded groups only."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<col>``, including the current row, and the group's ``total_<col>``.

    ``block`` splits each group into ranges and must be non-decreasing in ``order_by``, such as a
    timestamp's minute or a value's bucket. Blocks are sorted independently. Each gets an offset
    row with the sums of all preceding blocks, so a task processes either one block of a group or
    one row per block, and no join or broadcast is needed.
    """
    detail = df.withColumns({"_block": block, "_is_detail": F.lit(True)})
    group_window = Window.partitionBy(*keys)
    preceding_blocks = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        detail.groupBy(*keys, "_block")
        .agg(*sums(*sum_cols))
        .select(
            *keys,
            "_block",
            F.lit(False).alias("_is_detail"),
            *(F.sum(col).over(preceding_blocks).alias(col) for col in sum_cols),
            *(F.sum(col).over(group_window).alias(f"total_{col}") for col in sum_cols),
        )
    )
    block_window = cumulative_window([*keys, "_block"], "_is_detail", *order_by)
    running = {f"running_{col}": F.sum(col).over(block_window) for col in sum_cols}
    totals = {
        f"total_{col}": F.first(f"total_{col}").over(block_window) for col in sum_cols
    }
    return (
        detail.unionByName(offsets, allowMissingColumns=True)
        .withColumns(running | totals)
        .filter("_is_detail")
        .drop("_block", "_is_detail")
    )
