"""User transitions between services, and session abandonment after failures."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions.clock import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    time_bucket_index,
)
from tailgauge.functions.measures import percentage, row_count
from tailgauge.functions.validity import is_failure, all_not_null
from tailgauge.operators.partitions import estimate_partitions_from_files


def service_flow(requests: DataFrame, max_gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Count user transitions between services, split by whether the source step had a failure.

    A step groups requests by user, service and timestamp; ties on timestamp are ordered by service
    name. ``next_service`` is null if no step follows within ``max_gap``. ``share`` is the
    transition's fraction of all steps with the same service and ``after_failure`` value.
    """
    total_steps = F.sum("step_count").over(
        Window.partitionBy("service_name", "after_failure")
    )
    return (
        _build_transitions(requests, max_gap)
        .groupBy("service_name", "after_failure", "next_service")
        .agg(row_count().alias("step_count"), F.avg("wait_s").alias("mean_wait_s"))
        .withColumn("share", F.col("step_count") / total_steps)
    )


def failure_abandonment(
    requests: DataFrame, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Compare each service's session exit rate after failures with that after other responses.

    ``visits_lost`` is the number of exits in excess of the baseline rate. It is negative when
    users tend to stay and retry after a failure.
    """
    is_failed = F.col("after_failure")
    is_exit = F.col("next_service").isNull()

    def compute_exit_pct(condition: Column) -> Column:
        return percentage(F.count_if(condition & is_exit), F.count_if(condition))

    excess_exits = (
        F.count_if(is_failed & is_exit)
        - F.count_if(is_failed) * compute_exit_pct(~is_failed) / 100
    )
    return (
        _build_transitions(requests, max_gap)
        .groupBy("service_name")
        .agg(
            F.count_if(is_failed).alias("failed_steps"),
            compute_exit_pct(is_failed).alias("left_after_failure_pct"),
            compute_exit_pct(~is_failed).alias("left_otherwise_pct"),
            excess_exits.alias("visits_lost"),
        )
    )


def _build_transitions(requests: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return each step with its ``next_service`` and the seconds until that step (``wait_s``).

    One shuffle by user and time block of width ``max_gap`` serves both the aggregation and the
    window. A block's last step can only transition to the next block's first, so only those
    boundary steps are shuffled again. Both shuffles derive their partition count from input size.
    """
    num_partitions = estimate_partitions_from_files(requests)
    window_spec = Window.partitionBy("user_id", "block").orderBy(
        "timestamp", "service_name"
    )
    steps_df = (
        requests.filter(all_not_null("user_id", "service_name", "timestamp"))
        .withColumn("block", time_bucket_index("timestamp", max_gap))
        .repartition(num_partitions, "user_id", "block")
        .groupBy("user_id", "block", "service_name", "timestamp")
        .agg(F.bool_or(is_failure()).alias("after_failure"))
        .withColumn("step", F.struct("timestamp", "service_name", "after_failure"))
        .withColumn("next", F.lead("step").over(window_spec))
        .withColumn("is_first", F.row_number().over(window_spec) == 1)
    )
    block, boundary = F.col("block"), F.col("border")
    boundaries = F.array(
        F.when(F.col("is_first"), block - 1), F.when(~all_not_null("next"), block)
    )
    cross_block_df = (
        steps_df.withColumn("border", F.explode(F.array_compact(boundaries)))
        .repartition(num_partitions, "user_id", "border")
        .groupBy("user_id", "border")
        .agg(
            F.max(F.when(boundary == block, F.col("step"))).alias("step"),
            F.max(F.when(boundary < block, F.col("step"))).alias("next"),
        )
        .filter(all_not_null("step"))
    )
    pairs_df = (
        steps_df.filter(all_not_null("next"))
        .select("step", "next")
        .union(cross_block_df.select("step", "next"))
    )
    gap_micros = micros_between("step.timestamp", "next.timestamp")
    is_within_gap = gap_micros <= to_micros(max_gap)
    return pairs_df.select(
        "step.*",
        F.when(is_within_gap, F.col("next.service_name")).alias("next_service"),
        F.when(is_within_gap, gap_micros / to_micros(SECOND)).alias("wait_s"),
    )
