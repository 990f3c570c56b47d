"""Aggregation at multiple grains, such as per service and overall, in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each grain name to its grouping keys.
Grains = Mapping[str, Sequence[str]]


def get_grain_keys(grains: Grains) -> list[str]:
    """Return the distinct grouping keys across all grains, in order of first use."""
    return list(dict.fromkeys(key for keys in grains.values() for key in keys))


def explode_grains(df: DataFrame, grains: Grains) -> DataFrame:
    """Emit each row once per ``grain``, setting the keys that the grain does not use to null.

    Grouping the result by ``grain`` and all keys is equivalent to grouping sets. Unlike grouping
    sets, the result also supports window functions and multi-step percentiles.
    """
    grains_by_key = {
        key: [name for name in grains if key in grains[name]]
        for key in get_grain_keys(grains)
    }
    return df.withColumn("grain", F.explode(F.lit(list(grains)))).withColumns(
        {
            key: F.when(F.col("grain").isin(names), F.col(key))
            for key, names in grains_by_key.items()
        }
    )
