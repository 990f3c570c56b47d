"""Resumable backfill of the daily per-service report."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.functions.clock import DAY, at, in_time_buckets, utc_day
from tailgauge.functions.validity import is_failure, is_valid, all_not_null
from tailgauge.operators.mergeable import count, mean
from tailgauge.operators.summary import Percentile, summarize
from tailgauge.sources.stored import TransactionalTable

_SCHEMA = (
    "utc_day date, service_name string, request_count long, failed_requests long, "
    "mean_latency_ms double, p50_latency_ms double, p95_latency_ms double, p99_latency_ms double, "
    "mean_relevance double"
)


def build_daily_report(requests: DataFrame) -> DataFrame:
    """Compute unrounded volume, failure, latency and relevance metrics per UTC day and service."""
    measures = {
        "request_count": count(),
        "failed_requests": count("failures", is_failure()),
        "mean_latency_ms": mean("latency_ms"),
        "p50_latency_ms": Percentile("latency_ms", 0.5),
        "p95_latency_ms": Percentile("latency_ms", 0.95),
        "p99_latency_ms": Percentile("latency_ms", 0.99),
        "mean_relevance": mean("relevance_score"),
    }
    requests_with_day = requests.withColumn("utc_day", utc_day())
    return summarize(requests_with_day, ["utc_day", "service_name"], measures)


class DailyReportStore:
    """The daily report table, partitioned by day. A day is complete once it is committed."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = TransactionalTable(spark, location, _SCHEMA, F.col("utc_day"))

    def complete_days(self) -> list[str]:
        """Return the committed days as ISO dates."""
        return self.table.partitions()

    def read(self) -> DataFrame:
        """Read the report for all committed days."""
        return self.table.read()

    def backfill(
        self,
        requests: DataFrame,
        start_date: date | None = None,
        end_date: date | None = None,
        rebuild: bool = False,
        days_per_commit: int = 14,
    ) -> list[str]:
        """Build the report for uncommitted days that have valid requests, and return those days.

        ``start_date`` and ``end_date`` are inclusive bounds. With ``rebuild``, committed days in
        the range are recomputed. Each scan covers several days, since the log may not be
        partitioned by day. An interruption loses at most ``days_per_commit`` days of progress.
        """
        timestamp = F.col("timestamp")
        df = requests.filter(is_valid() & all_not_null("timestamp"))
        committed_days = set(self.complete_days())
        if start_date:
            df = df.filter(timestamp >= at(datetime.combine(start_date, time())))
            committed_days = {
                day for day in committed_days if day >= start_date.isoformat()
            }
        if end_date:
            df = df.filter(timestamp < at(datetime.combine(end_date, time()) + DAY))
            committed_days = {
                day for day in committed_days if day <= end_date.isoformat()
            }

        epoch_days = _collect_epoch_days(df)
        pending_days = [
            day for day in epoch_days if rebuild or day not in committed_days
        ]
        for offset in range(0, len(pending_days), days_per_commit):
            batch_days = pending_days[offset : offset + days_per_commit]
            in_batch = in_time_buckets(
                "timestamp", [epoch_days[day] for day in batch_days], DAY
            )
            self.table.commit(
                build_daily_report(df.filter(in_batch)), replacing=batch_days
            )
        if rebuild and (empty_days := committed_days - set(epoch_days)):
            self.table.commit(self.table.read([]), replacing=empty_days)
        return pending_days


def _collect_epoch_days(requests: DataFrame) -> dict[str, int]:
    """Map each ISO date that has requests to its epoch day, in chronological order."""
    days = requests.select(utc_day().alias("day")).distinct()
    rows = days.select(F.col("day").cast("string"), F.unix_date("day")).collect()
    return dict(sorted(rows, key=lambda row: row[1]))
