"""Metrics for how closely a synthetic request log matches the real one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.measures import sums
from tailgauge.operators.distance import compute_ks_distances
from tailgauge.operators.lineage import materialize


def compare_logs(real_df: DataFrame, synthetic_df: DataFrame) -> DataFrame:
    """Compare each service's traffic share and latency distribution between the two logs.

    The gaps are one-sided Kolmogorov-Smirnov distances: a ``too_slow_gap`` of 0.2 means that the
    real latency CDF exceeds the synthetic one by up to 0.2. Gaps are null for a service missing
    from either log. Large gaps indicate that the service profiles should be refitted.
    """
    labelled_dfs = [
        df.select("service_name", "latency_ms", F.lit(is_real).alias("is_real"))
        for df, is_real in ((real_df, True), (synthetic_df, False))
    ]
    distances_df = materialize(
        compute_ks_distances(
            DataFrame.union(*labelled_dfs),
            ["service_name"],
            "latency_ms",
            F.col("is_real"),
        )
    )
    [(real_total, synthetic_total)] = distances_df.agg(
        *sums("first_count", "second_count")
    ).collect()
    return distances_df.select(
        "service_name",
        F.try_divide("first_count", F.lit(real_total or 0)).alias("real_share"),
        F.try_divide("second_count", F.lit(synthetic_total or 0)).alias(
            "stand_in_share"
        ),
        F.col("higher_gap").alias("too_slow_gap"),
        F.col("lower_gap").alias("too_fast_gap"),
    )
