"""Detect outages, where a service had a high failure rate or logged no requests."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions.clock import (
    DAY,
    MINUTE,
    QUARTER_HOUR,
    at,
    floor_time,
    shift_timestamp,
    time_bucket_index,
)
from tailgauge.functions.measures import percentage, sums, traffic_counts
from tailgauge.functions.validity import is_failure, all_not_null
from tailgauge.operators.joins import materialize_lookup
from tailgauge.operators.lineage import materialize
from tailgauge.operators.running import cumulative_window
from tailgauge.operators.runs import find_gaps, label_runs

# A time slot counts as recorded if it has at least this share of the mean volume per slot, which
# excludes sparse slots caused by clock skew. A recording period is a run of recorded slots with no
# gap longer than _MAX_RECORDING_GAP.
_MIN_RECORDING_SHARE = 0.1
_MAX_RECORDING_GAP = DAY

_INTERVAL_SCHEMA = "struct<start: bigint, length: bigint, is_down: boolean>"


def exceeds_failure_thresholds(min_failures: int, min_failure_rate: float) -> Column:
    """Return whether both the failure count and the failure rate reach their thresholds."""
    failures = F.col("failed_requests")
    return (failures >= min_failures) & (
        failures / F.col("request_count") >= min_failure_rate
    )


def find_failure_episodes(
    requests: DataFrame,
    slot_duration: timedelta = QUARTER_HOUR,
    min_failures: int = 3,
    min_failure_rate: float = 0.25,
) -> DataFrame:
    """Find each service's runs of consecutive high-failure slots and count the affected users.

    Episodes are detected from per-slot counts. A second pass counts users for only the failed
    requests within those episodes, so the full log is never shuffled by user.
    """
    slotted_requests = requests.filter(
        all_not_null("service_name", "timestamp")
    ).withColumn("slot_start", floor_time("timestamp", slot_duration))
    failing_slots = (
        slotted_requests.groupBy("service_name", "slot_start")
        .agg(*traffic_counts())
        .filter(exceeds_failure_thresholds(max(min_failures, 1), min_failure_rate))
    )
    episode_window = Window.partitionBy("service_name", "run_start")
    metrics = {
        "started_at": F.col("run_start"),
        "ended_at": shift_timestamp(
            F.max("slot_start").over(episode_window), slot_duration
        ),
        "request_count": F.sum("request_count").over(episode_window),
        "failed_requests": F.sum("failed_requests").over(episode_window),
    }
    labelled = label_runs(
        failing_slots, ["service_name"], "slot_start", "slot_start", slot_duration
    )
    return (
        slotted_requests.filter(is_failure())
        .join(
            materialize_lookup(labelled.withColumns(metrics)),
            ["service_name", "slot_start"],
        )
        .groupBy("service_name", *metrics)
        .agg(F.count_distinct("user_id").alias("affected_users"))
    )


def compute_availability(
    requests: DataFrame,
    slot_duration: timedelta = QUARTER_HOUR,
    min_failures: int = 3,
    min_failure_rate: float = 0.25,
    min_missing_requests: int = 50,
) -> DataFrame:
    """Compute availability, outage count and outage durations for each service.

    A service is down during failure episodes (see ``find_failure_episodes``) and during any gap in
    which its mean request rate predicts at least ``min_missing_requests`` requests. Other gaps,
    such as those of low-traffic services, count as uptime. Each service is observed from its first
    request to the end of the recording period.
    """
    slots = materialize(
        requests.filter(all_not_null("service_name", "timestamp"))
        .groupBy(
            "service_name", floor_time("timestamp", slot_duration).alias("slot_start")
        )
        .agg(*traffic_counts())
        .withColumn("slot", time_bucket_index("slot_start", slot_duration))
    )
    gap_length = F.col("silence")
    recording_window = Window.partitionBy("service_name", "recorded_until")
    missing_requests = (
        gap_length
        * F.sum("request_count").over(recording_window)
        / F.sum(gap_length + 1).over(recording_window)
    )
    intervals = F.array(
        F.struct(
            "slot",
            F.lit(1),
            exceeds_failure_thresholds(max(min_failures, 1), min_failure_rate),
        ).cast(_INTERVAL_SCHEMA),
        F.struct(
            F.col("slot") + 1, gap_length, F.col("missing") >= min_missing_requests
        ).cast(_INTERVAL_SCHEMA),
    )
    # Gaps and islands: adjacent intervals in the same state (up or down) are preceded by the same
    # total time outside that state, which serves as the run key.
    cumulative_length = F.sum("length").over(
        cumulative_window(["service_name", "is_down"], "start")
    )
    runs = (
        _with_gap_length(slots)
        .withColumn("missing", missing_requests)
        .select("service_name", F.inline(intervals))
        .filter(F.col("length") > 0)
        .withColumn("run", F.col("start") + F.col("length") - cumulative_length)
        .groupBy("service_name", "is_down", "run")
        .agg((F.sum("length") * (slot_duration / MINUTE)).alias("minutes"))
    )
    outage_minutes = F.when(F.col("is_down"), F.col("minutes"))
    uptime_minutes = F.sum("minutes") - F.zeroifnull(F.sum(outage_minutes))
    return runs.groupBy("service_name").agg(
        F.sum("minutes").alias("observed_minutes"),
        percentage(uptime_minutes, F.sum("minutes")).alias("availability_pct"),
        F.count(outage_minutes).alias("outages"),
        F.max(outage_minutes).alias("longest_outage_minutes"),
        F.avg(outage_minutes).alias("mean_minutes_to_recover"),
        F.try_divide(uptime_minutes, F.count(outage_minutes)).alias(
            "mean_minutes_between_outages"
        ),
    )


def _with_gap_length(slots: DataFrame) -> DataFrame:
    """Add ``silence``: empty slots until the service's next request or the end of recording."""
    volumes = slots.groupBy("slot", "slot_start").agg(*sums("request_count"))
    mean_volume = volumes.agg(F.avg("request_count")).scalar()
    recorded_slots = volumes.filter(
        F.col("request_count") >= _MIN_RECORDING_SHARE * mean_volume
    )
    recording_ends = label_runs(
        recorded_slots, [], "slot_start", "slot_start", _MAX_RECORDING_GAP
    ).select(
        "slot", (F.max("slot").over(Window.partitionBy("run_start")) + 1).alias("end")
    )
    recording_end_by_slot = volumes.join(recording_ends, "slot", "left").select(
        "slot", F.max("end").over(cumulative_window([], "slot")).alias("recorded_until")
    )
    next_slot = F.lead("slot").over(Window.partitionBy("service_name").orderBy("slot"))
    gap_end = F.when(
        all_not_null("recorded_until"), F.least(next_slot, "recorded_until")
    )
    gap_length = F.greatest(gap_end - F.col("slot") - 1, F.lit(0))
    return slots.join(recording_end_by_slot, "slot").withColumn("silence", gap_length)


def find_silent_periods(
    requests: DataFrame,
    services: DataFrame,
    start: datetime,
    end: datetime,
    gap_threshold: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Find gaps between ``start`` and ``end`` in which a listed service logged no requests."""
    service_names = services.select("service_name")
    timestamps = (
        requests.filter(F.col("timestamp").between(at(start), at(end)))
        .select("service_name", "timestamp")
        .union(
            service_names.withColumn(
                "timestamp", F.explode(F.array(at(start), at(end)))
            )
        )
    )
    return (
        find_gaps(timestamps, ["service_name"], "timestamp", gap_threshold)
        .join(service_names.distinct(), "service_name")
        .toDF("service_name", "silent_from", "silent_until", "silent_seconds")
    )
