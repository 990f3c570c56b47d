"""Sequential pattern mining over the services called in user sessions."""

from datetime import timedelta
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.clock import MINUTE, SECOND, shift_timestamp, time_bucket_index
from tailgauge.functions.measures import row_count
from tailgauge.functions.validity import is_failure, all_not_null
from tailgauge.operators.joins import broadcast_if_small
from tailgauge.operators.lineage import materialize
from tailgauge.operators.partitions import estimate_partitions
from tailgauge.operators.runs import label_runs

# Sessions with more calls than this are salted into buckets (``lane``) of about this size.
LANE_CALLS = 1000


def mine_frequent_journeys(
    requests: DataFrame,
    max_gap: timedelta = 30 * MINUTE,
    min_visits: int = 10,
    min_percent: float = 1,
) -> DataFrame:
    """Return journeys found in at least ``min_visits`` sessions and ``min_percent`` of sessions.

    A journey is a sequence of two or more distinct services. A session (``visit``) matches it if
    it calls them in order at strictly increasing times, possibly with other calls in between. The
    match is clean if it can be made without using a failed call.

    Each iteration extends the frequent journeys by one service and prunes the rest. The only state
    per session and journey is the earliest completion time and the earliest clean completion time,
    so the requests of a long session, which may last all week, are never collected in one task.
    The partition count scales with the row count to keep memory per task bounded.
    """
    spark = requests.sparkSession
    rows = requests.filter(all_not_null("user_id", "service_name", "timestamp"))
    call_count = rows.count()
    num_partitions = estimate_partitions(spark, call_count)
    calls, sessions = _assign_calls_to_sessions(rows, max_gap, num_partitions)
    min_support = max(min_visits, ceil(sessions.count() * min_percent / 100))
    short_session_times = materialize(
        _aggregate_call_times(
            calls.filter(~_is_long_session()).repartition(num_partitions, "visit")
        )
    )
    long_session_calls = materialize(calls.filter(_is_long_session()))
    before_start = shift_timestamp("run_start", -SECOND)
    matches = sessions.select(
        "visit",
        "lanes",
        F.array().cast("array<string>").alias("journey"),
        before_start.alias("done_at"),
        before_start.alias("clean_done_at"),
    )
    levels = []
    while True:
        call_times = short_session_times.union(
            _aggregate_call_times(
                _select_candidate_calls(long_session_calls, matches, num_partitions)
            )
        )
        matches = materialize(_extend_journeys(matches, call_times, num_partitions))
        frequent = materialize(
            matches.groupBy("journey")
            .agg(
                row_count().alias("visit_count"),
                F.count("clean_done_at").alias("clean_visits"),
            )
            .filter(F.col("visit_count") >= min_support)
        )
        levels.append(frequent)
        [(match_count,)] = frequent.agg(F.sum("visit_count")).collect()
        if not match_count:
            break
        matches = matches.join(broadcast_if_small(frequent), "journey", "semi")
        num_partitions = estimate_partitions(spark, max(call_count, match_count))
    return (
        reduce(DataFrame.union, levels)
        .filter(F.size("journey") > 1)
        .select(
            F.array_join("journey", " > ").alias("journey"),
            F.size("journey").alias("service_count"),
            "visit_count",
            "clean_visits",
        )
    )


def _is_long_session() -> Column:
    return F.col("lanes") > 1


def _assign_calls_to_sessions(
    rows: DataFrame, max_gap: timedelta, num_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Return the calls with their session id (``visit``) and salt (``lane``), and the sessions."""
    slot_keys = ["user_id", "slot"]
    rows = rows.withColumn("slot", time_bucket_index("timestamp", max_gap)).repartition(
        num_partitions, *slot_keys
    )
    slot_stats = rows.groupBy(*slot_keys).agg(
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        row_count().alias("calls"),
    )
    sessions = materialize(
        label_runs(
            slot_stats.repartition(num_partitions, "user_id"),
            ["user_id"],
            "first_at",
            "last_at",
            max_gap,
        )
        .groupBy("user_id", "run_start")
        .agg(
            F.sequence(F.min("slot"), F.max("slot")).alias("slots"),
            F.ceil(F.sum("calls") / LANE_CALLS).alias("lanes"),
        )
        .withColumn("visit", F.monotonically_increasing_id())
    )
    session_slots = sessions.select(
        "user_id", F.explode("slots").alias("slot"), "visit", "lanes"
    )
    # A hash join keeps only the slots in memory, regardless of the number of requests per slot.
    calls = rows.join(
        session_slots.repartition(num_partitions, *slot_keys).hint("shuffle_hash"),
        slot_keys,
    ).select(
        "visit",
        "lanes",
        (F.monotonically_increasing_id() % F.col("lanes")).alias("lane"),
        "service_name",
        F.col("timestamp").alias("at"),
        F.when(~is_failure(), F.col("timestamp")).alias("clean_at"),
    )
    return materialize(calls), sessions


def _select_candidate_calls(
    long_session_calls: DataFrame, matches: DataFrame, num_partitions: int
) -> DataFrame:
    """Select the calls in long sessions that could extend a journey.

    Between two consecutive journey completion times in a session, only the first call to each
    service matters. Calls are pre-aggregated per salt bucket, so only those first calls are
    shuffled to the final aggregation.
    """
    completion_times = (
        matches.filter(_is_long_session())
        .repartition(num_partitions, "visit")
        .groupBy("visit", "lanes")
        .agg(
            F.array_union(
                F.collect_set("done_at"), F.collect_set("clean_done_at")
            ).alias("moments")
        )
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
        .drop("lanes")
    )
    salted_keys = ["visit", "lane"]
    min_time_aggs = [F.min(name).alias(name) for name in ("at", "clean_at")]
    return (
        long_session_calls.repartition(num_partitions, *salted_keys)
        .join(
            completion_times.repartition(num_partitions, *salted_keys).hint("merge"),
            salted_keys,
        )
        .withColumn(
            "interval", F.size(F.filter("moments", lambda ts: ts < F.col("at")))
        )
        .groupBy(*salted_keys, "service_name", "interval")
        .agg(*min_time_aggs)
        .repartition(num_partitions, "visit", "service_name")
        .groupBy("visit", "service_name", "interval")
        .agg(*min_time_aggs)
    )


def _aggregate_call_times(calls: DataFrame) -> DataFrame:
    """Collect call ``times`` per session and service; ``clean_times`` excludes failed calls."""
    return calls.groupBy("visit", "service_name").agg(
        F.collect_set("at").alias("times"),
        F.collect_set("clean_at").alias("clean_times"),
    )


def _extend_journeys(
    matches: DataFrame, call_times: DataFrame, num_partitions: int
) -> DataFrame:
    """Extend each session's journeys by one service.

    The join yields one row per session, journey and service, so its large output needs no grouping.
    """

    def first_time_after(times_col: str, cutoff_col: str) -> Column:
        return F.array_min(
            F.filter(times_col, lambda ts: ts > F.col(cutoff_col))
        ).alias(cutoff_col)

    service = F.col("service_name")
    return (
        matches.repartition(num_partitions, "visit")
        .join(call_times.repartition(num_partitions, "visit").hint("merge"), "visit")
        .filter(
            (F.array_max("times") > F.col("done_at"))
            & ~F.array_contains("journey", service)
        )
        .select(
            "visit",
            "lanes",
            F.array_append("journey", service).alias("journey"),
            first_time_after("times", "done_at"),
            first_time_after("clean_times", "clean_done_at"),
        )
    )
