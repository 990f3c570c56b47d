"""Period-over-period changes in failure rate and relevance score distribution."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions.clock import at, utc_day
from tailgauge.functions.measures import row_count, sums
from tailgauge.functions.validity import is_failure, all_not_null
from tailgauge.operators.lineage import materialize


def decompose_failure_rate_change(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Decompose the change in overall failure rate across ``cutoff`` by service and region.

    ``mix_effect`` comes from traffic moving between groups and ``rate_effect`` from changes in a
    group's failure rate (Kitagawa decomposition). The effects sum to the overall change, as a
    fraction. A group seen in only one period uses that rate for both. The result is empty if
    either period is empty.
    """
    is_before = F.col("timestamp") < at(cutoff)

    def failure_rate(in_period: Column) -> Column:
        return F.try_divide(F.count_if(in_period & is_failure()), F.count_if(in_period))

    group_stats = materialize(
        requests.filter(all_not_null("timestamp"))
        .groupBy("service_name", "region")
        .agg(
            F.count_if(is_before).alias("requests_before"),
            F.count_if(~is_before).alias("requests_after"),
            failure_rate(is_before).alias("rate_before"),
            failure_rate(~is_before).alias("rate_after"),
        )
    )
    [(total_before, total_after)] = group_stats.agg(
        *sums("requests_before", "requests_after")
    ).collect()
    weight_before = F.try_divide("requests_before", F.lit(total_before or 0))
    weight_after = F.try_divide("requests_after", F.lit(total_after or 0))
    rate_before = F.coalesce("rate_before", "rate_after")
    rate_after = F.coalesce("rate_after", "rate_before")
    return group_stats.filter(F.lit(bool(total_before and total_after))).select(
        "service_name",
        "region",
        "requests_before",
        "requests_after",
        ((weight_after - weight_before) * (rate_before + rate_after) / 2).alias(
            "mix_effect"
        ),
        ((rate_after - rate_before) * (weight_before + weight_after) / 2).alias(
            "rate_effect"
        ),
    )


def relevance_drift(
    requests: DataFrame, baseline_end: datetime, bins: int = 10
) -> DataFrame:
    """Measure each service's daily relevance drift against its scores before ``baseline_end``.

    ``drift_index`` is the population stability index (PSI) over equal-width bins of [0, 1], with
    add-one smoothing to handle empty bins. By convention, a value above 0.25 is a major shift.
    """
    score = F.col("relevance_score")
    tail_counts = [
        row_count(),
        *(F.count_if(score >= edge / bins) for edge in range(1, bins)),
        0,
    ]
    bin_proportions = [
        (low - high + 1) / (row_count() + bins) for low, high in pairwise(tail_counts)
    ]
    comparison_day = F.when(F.col("timestamp") >= at(baseline_end), utc_day())
    period_stats = (
        requests.filter(all_not_null("service_name", "timestamp"))
        .groupBy("service_name", comparison_day.alias("utc_day"))
        .agg(
            row_count().alias("request_count"),
            F.avg(score).alias("mean_relevance"),
            F.array(*bin_proportions).alias("shares"),
        )
    )
    metrics = F.struct("request_count", "mean_relevance", "shares")
    baseline = F.max(F.when(F.col("utc_day").isNull(), metrics))
    psi_terms = F.zip_with(
        "shares", "baseline.shares", lambda d, b: (d - b) * F.log(d / b)
    )
    return (
        period_stats.withColumn(
            "baseline", baseline.over(Window.partitionBy("service_name"))
        )
        .filter(all_not_null("utc_day", "baseline"))
        .select(
            "service_name",
            "utc_day",
            "request_count",
            F.col("baseline.request_count").alias("baseline_count"),
            "mean_relevance",
            F.col("baseline.mean_relevance").alias("baseline_mean"),
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias(
                "drift_index"
            ),
        )
    )
