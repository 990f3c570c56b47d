"""Request concurrency, computed with a sweep line over start and end events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.clock import (
    HOUR,
    MILLISECOND,
    MINUTE,
    floor_div,
    to_micros,
    time_bucket_start,
)
from tailgauge.functions.measures import sums
from tailgauge.functions.validity import all_not_null
from tailgauge.operators.running import cumulative_window

# Exceeds the timestamp range (years 1 to 9999) but still fits in a bigint as microseconds.
_MAX_DURATION_MS = 1e15


def peak_concurrency(requests: DataFrame) -> DataFrame:
    """Compute peak in-flight requests per service and UTC hour, measured at request starts.

    A request is in flight during ``[timestamp, timestamp + latency)``, with latency rounded up to
    whole milliseconds. ``peak_at`` is the earliest start time that reaches the peak.

    Start (+1) and end (-1) events are summed per timestamp. A running sum finds the local peak in
    each minute, and the concurrency at the start of that minute is added afterwards. This limits
    skew from busy services: a window partition holds one minute of events or one row per minute.
    """
    start = F.unix_micros("timestamp")
    duration = F.ceil(F.least("latency_ms", F.lit(_MAX_DURATION_MS))) * to_micros(
        MILLISECOND
    )
    events = (
        requests.filter(all_not_null("timestamp"))
        .select("service_name", F.posexplode(F.array(start + duration, start)))
        .toDF("service_name", "starts", "instant")
        .groupBy("service_name", "instant")
        .agg(*sums("starts"), F.sum(2 * F.col("starts") - 1).alias("change"))
        .withColumn("minute", floor_div(F.col("instant"), to_micros(MINUTE)))
    )
    # Negate the timestamp so that max() breaks ties by picking the earliest peak.
    peak_candidate = F.struct("rise", (-F.col("instant")).alias("earliness"))
    minute_peaks = (
        events.withColumn(
            "rise",
            F.sum("change").over(
                cumulative_window(["service_name", "minute"], "instant")
            ),
        )
        .groupBy("service_name", "minute")
        .agg(
            *sums("starts", "change"),
            F.max(F.when(F.col("starts") > 0, peak_candidate)).alias("best")
        )
    )
    initial_in_flight = F.sum("change").over(
        cumulative_window(["service_name"], "minute")
    ) - F.col("change")
    hour = time_bucket_start(floor_div(F.col("minute"), HOUR // MINUTE), HOUR)
    return (
        minute_peaks.withColumn("in_flight", initial_in_flight + F.col("best.rise"))
        .filter(F.col("starts") > 0)
        .groupBy("service_name", hour.alias("hour"))
        .agg(
            *sums("starts"),
            F.max(F.struct("in_flight", "best.earliness")).alias("peak")
        )
        .select(
            "service_name",
            "hour",
            F.col("starts").alias("started_requests"),
            F.col("peak.in_flight").alias("peak_in_flight"),
            F.timestamp_micros(-F.col("peak.earliness")).alias("peak_at"),
        )
    )
