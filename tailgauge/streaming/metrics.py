"""Streaming metrics over hourly and sliding windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tailgauge.functions.clock import HOUR, to_micros, micros_between, utc_day, utc_hour
from tailgauge.functions.measures import sums, traffic_counts
from tailgauge.functions.validity import is_failure, is_valid, all_not_null
from tailgauge.operators.lineage import cached
from tailgauge.operators.mergeable import merge_partials, of_rows
from tailgauge.operators.summary import (
    Percentile,
    get_partial_aggregates,
    finalize_measures,
)
from tailgauge.reliability.outages import exceeds_failure_thresholds
from tailgauge.reports.standard import HOURLY_METRICS, get_measures
from tailgauge.schema import REQUEST_SCHEMA, REQUEST_LINE_SCHEMA
from tailgauge.sources.json_lines import parse_lines
from tailgauge.sources.stored import MergeOnReadTable, TransactionalTable
from tailgauge.streaming.live import MicroBatch, StreamingTable


class HourlyMetricsStream(StreamingTable):
    """Maintains the hourly report from a request stream. Late rows update their event-time hour.

    Each hour stores its metrics along with the partial sums and latency sketch that later batches
    are merged into. Live traffic is skewed to a single hour, so the scan tasks' sketches are merged
    in two stages: first in up to ``num_salt_buckets`` tasks, then in one.
    """

    def __init__(self, spark: SparkSession, location: str, num_salt_buckets: int = 100):
        super().__init__(spark, location)
        self._lanes = num_salt_buckets
        self._measures = {
            name: measure.sketched() if isinstance(measure, Percentile) else measure
            for name, measure in get_measures(HOURLY_METRICS.measures).items()
        }
        schema = self._by_hour(
            self._by_lane(spark.createDataFrame([], REQUEST_SCHEMA))
        ).schema
        self.report = TransactionalTable(
            spark, f"{location}/report", schema, utc_day("hour")
        )

    def writer(self, requests: DataFrame) -> DataStreamWriter:
        valid_df = requests.filter(is_valid() & all_not_null("timestamp"))
        projected_df = valid_df.select(
            "timestamp", "latency_ms", "is_success", "relevance_score"
        )
        return self.each_batch(projected_df, self._store)

    def _store(self, requests: DataFrame, batch: MicroBatch) -> None:
        if batch.is_due(self.report):
            with cached(self._by_lane(requests)) as partials_df:
                affected_days = self.report.partitions_of(partials_df)
                hourly_df = self._by_hour(
                    partials_df.union(
                        self.report.read(affected_days).select(*partials_df.columns)
                    )
                )
                self.report.commit(
                    hourly_df, replacing=affected_days, note=batch.note()
                )

    def _by_lane(self, requests: DataFrame) -> DataFrame:
        salt = F.spark_partition_id() % self._lanes
        salted_df = requests.withColumns({"hour": utc_hour(), "lane": salt})
        return (
            salted_df.groupBy("hour", "lane")
            .agg(*of_rows(get_partial_aggregates(self._measures)))
            .drop("lane")
        )

    def _by_hour(self, partials_df: DataFrame) -> DataFrame:
        hourly_df = partials_df.groupBy("hour").agg(
            *merge_partials(get_partial_aggregates(self._measures))
        )
        return hourly_df.select("*", *finalize_measures(self._measures))

    def read(self) -> DataFrame:
        return HOURLY_METRICS.arrange(self.report.read())


class FailureAlertStream(StreamingTable):
    """Maintains alerts for sliding windows in which a service reaches the failure thresholds.

    Alerts are upserted as rows arrive, and deleted if the window no longer meets the thresholds.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        window: str = "60 minutes",
        slide: str = "15 minutes",
        min_failures: int = 3,
        min_failure_rate: float = 0.2,
    ):
        super().__init__(spark, location)
        schema = (
            "service_name string, window_start timestamp, window_end timestamp, "
            "request_count long, failed_requests long"
        )
        keys = ["service_name", "window_start"]
        self.alerts = MergeOnReadTable(spark, f"{location}/alerts", schema, keys)
        self._window = F.window("timestamp", window, slide)
        self._min_failures = min_failures
        self._is_alert = exceeds_failure_thresholds(min_failures, min_failure_rate)

    def writer(self, requests: DataFrame) -> DataStreamWriter:
        window_counts_df = (
            requests.filter(is_valid() & all_not_null("service_name", "timestamp"))
            .groupBy("service_name", self._window)
            .agg(*traffic_counts())
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )
        return self.each_batch(window_counts_df, self._store).outputMode("update")

    def _store(self, updated_windows_df: DataFrame, batch: MicroBatch) -> None:
        # A replayed batch must still be fully consumed so that Spark commits its state.
        # The rows are running totals, so the upsert is idempotent.
        batch.claim(self.alerts)
        # Failure counts never decrease, so a window below the minimum has no alert to delete.
        candidates_df = updated_windows_df.filter(
            F.col("failed_requests") >= self._min_failures
        )
        self.alerts.upsert(candidates_df, remove_if=~self._is_alert, note=batch.note())

    def read(self) -> DataFrame:
        return self.alerts.read()


class FinalizedHourlyCountsStream(StreamingTable):
    """Maintains hourly counts from raw lines, finalized ``grace_period`` after each hour ends.

    Lines received at or after that cutoff are written to ``late_lines`` and only counted as late.
    Lateness is based on each line's event and arrival times rather than a watermark, so a replay
    produces the same counts as the live run.
    """

    def __init__(
        self, spark: SparkSession, location: str, grace_period: timedelta = 2 * HOUR
    ):
        super().__init__(spark, location)
        schema = (
            "hour timestamp, request_count long, failed_requests long, late_lines long"
        )
        self.counts = MergeOnReadTable(spark, f"{location}/counts", schema, ["hour"])
        self.late_lines = TransactionalTable(
            spark,
            f"{location}/late_lines",
            f"{REQUEST_LINE_SCHEMA.toDDL()}, hour timestamp",
        )
        self._open_for = HOUR + grace_period

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        flagged_df = (
            parse_lines(lines)
            .filter(all_not_null("timestamp", "status_code"))
            .withColumn("hour", utc_hour())
            .withColumn(
                "is_late",
                micros_between("hour", "received_at") >= to_micros(self._open_for),
            )
            .withColumn("payload", F.when(F.col("is_late"), F.col("payload")))
            .select(*REQUEST_LINE_SCHEMA.names, "hour", "is_late", "is_success")
        )
        return self.each_batch(flagged_df, self._store)

    def _store(self, flagged_df: DataFrame, batch: MicroBatch) -> None:
        with cached(flagged_df) as lines:
            if batch.is_due(self.late_lines):
                self.late_lines.commit(lines.filter("is_late"), note=batch.note())
            if batch.is_due(self.counts):
                self.counts.upsert(self._new_totals(lines), note=batch.note())

    def _new_totals(self, lines: DataFrame) -> DataFrame:
        is_late = F.col("is_late")
        increments_df = lines.select(
            "hour",
            (~is_late).cast("long").alias("request_count"),
            (~is_late & is_failure()).cast("long").alias("failed_requests"),
            is_late.cast("long").alias("late_lines"),
            F.lit(True).alias("is_touched"),
        )
        return (
            increments_df.unionByName(self.counts.read(), allowMissingColumns=True)
            .groupBy("hour")
            .agg(
                *sums("request_count", "failed_requests", "late_lines"),
                F.bool_or("is_touched").alias("is_touched"),
            )
            .filter("is_touched")
            .drop("is_touched")
        )

    def read(self) -> DataFrame:
        return self.counts.read()
