"""Top-N ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_n(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit`` rows per group, or overall, ranked from 1 in ``place``.

    In both cases, each task applies the limit locally before the shuffle.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(limit)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    non_key_cols = [column for column in df.columns if column not in keys]
    return df.select(*keys, rank.alias("place"), *non_key_cols).filter(
        F.col("place") <= limit
    )
