"""Per-user peak request rates, heavy hitters and the impact of failures on users."""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions.clock import MINUTE, floor_div, to_micros, utc_day
from tailgauge.functions.measures import row_count, sums, traffic_counts
from tailgauge.functions.validity import all_not_null

# Width of the time blocks used for peak rates, as a multiple of the sliding window duration.
_WINDOWS_PER_BLOCK = 30

# Number of intermediate tasks that merge the scan tasks' sketches before the final merge.
_MERGE_FAN_IN = 1024


def compute_peak_rates(
    requests: DataFrame, window_duration: timedelta = MINUTE
) -> DataFrame:
    """Return each user's peak request count in any sliding window, and when it was first reached.

    Each user's timestamps are partitioned into time blocks. Rows near the end of a block are
    replicated to the next block, because its earliest windows include them.
    """
    window_micros = to_micros(window_duration)
    event_micros = F.col("instant")
    event_block = floor_div(event_micros, window_micros * _WINDOWS_PER_BLOCK)
    last_block = floor_div(
        event_micros + window_micros - 1, window_micros * _WINDOWS_PER_BLOCK
    )
    counts_df = (
        requests.filter(all_not_null("user_id", "timestamp"))
        .groupBy("user_id", F.unix_micros("timestamp").alias("instant"))
        .agg(row_count().alias("request_count"))
        .withColumn("block", F.explode(F.sequence(event_block, last_block)))
    )
    # Subtracting two cumulative sums takes linear time; a sliding frame is recomputed per row.
    window_spec = Window.partitionBy("user_id", "block").orderBy("instant")
    cumulative_count, expired_count = (
        F.sum("request_count").over(
            window_spec.rangeBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (Window.currentRow, -window_micros)
    )
    peak = F.max(F.struct("in_span", (-event_micros).alias("earliness")))
    return (
        counts_df.withColumn(
            "in_span", cumulative_count - F.coalesce(expired_count, F.lit(0))
        )
        .filter(F.col("block") == event_block)
        .groupBy("user_id")
        .agg(
            *sums("request_count"),
            peak["in_span"].alias("peak_requests"),
            F.timestamp_micros(-peak["earliness"]).alias("peak_at"),
        )
    )


def find_heavy_hitters(
    requests: DataFrame, share: float = 0.004, error: float = 0.001
) -> DataFrame:
    """Find users who send at least ``share`` of all requests, using one scan and fixed memory.

    No user below ``share - error`` is returned, and counts are accurate to within ``error`` times
    the total request count. The frequent-items sketch guarantees this for any input order: its
    error is at most ``3.5 / max_items_tracked`` of the total, which is kept below ``error / 2``.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    max_items_tracked = ceil(8 / error)
    threshold = share - error / 2
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("user_id"), F.lit(max_items_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_users = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(ceil(2 / threshold))
    )
    return (
        requests.filter(all_not_null("user_id"))
        .withColumn("merger", F.spark_partition_id() % _MERGE_FAN_IN)
        .groupBy("merger")
        .agg(sketch.alias("sketch"), row_count().alias("total_requests"))
        # Group by a constant so that empty input, whose sketches cannot be merged, yields no rows.
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), *sums("total_requests"))
        .select(
            F.inline(top_users).alias("user_id", "estimated_requests"), "total_requests"
        )
        .filter(F.col("estimated_requests") >= threshold * F.col("total_requests"))
    )


def compute_failure_impact(requests: DataFrame) -> DataFrame:
    """Compute the exact number of users affected by failures per service and UTC day.

    ``blocked_users`` counts users whose requests all failed. If ``top_user_failures`` accounts for
    most of ``failed_requests``, the cause is a single noisy client rather than an outage.
    """
    failure_count = F.col("failed_requests")
    return (
        requests.filter(all_not_null("user_id", "timestamp"))
        .groupBy("service_name", utc_day().alias("utc_day"), "user_id")
        .agg(*traffic_counts())
        .groupBy("service_name", "utc_day")
        .agg(
            row_count().alias("active_users"),
            F.count_if(failure_count > 0).alias("affected_users"),
            F.count_if(failure_count == F.col("request_count")).alias("blocked_users"),
            *sums("failed_requests"),
            F.max(failure_count).alias("top_user_failures"),
        )
    )
