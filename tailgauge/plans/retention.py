"""Log retention: replace expired partitions with summaries so reports still cover all history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.functions.buckets import bucket_centre, log_bucket
from tailgauge.functions.clock import utc_day
from tailgauge.functions.measures import row_count, sums
from tailgauge.functions.validity import is_failure, is_valid, all_not_null
from tailgauge.operators.joins import join_null_safe
from tailgauge.operators.lineage import materialize
from tailgauge.operators.quantiles import histogram_quantiles
from tailgauge.schema import REQUEST_SCHEMA
from tailgauge.sources.stored import NULL_PARTITION, TransactionalTable

_METRIC_COLUMNS = [
    "all_rows",
    "valid_rows",
    "failed_requests",
    "latency_ms",
    "relevance_score",
]
_SUMMARY_SCHEMA = (
    "service_name string, utc_day date, oldest_at timestamp, all_rows long, valid_rows long, "
    "failed_requests long, latency_ms double, relevance_score double, histogram map<long, long>"
)


class ExpiringLog:
    """Raw ``requests`` partitioned by UTC day, with a ``summaries`` row per service and expired day.

    Expiry logically deletes a partition, hiding its rows from readers. As in every job here, no
    files are deleted: ``expired_folders`` lists them for storage-level cleanup.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.requests = TransactionalTable(
            spark, f"{location}/requests", REQUEST_SCHEMA, utc_day()
        )
        self.summaries = TransactionalTable(
            spark, f"{location}/summaries", _SUMMARY_SCHEMA, F.col("utc_day")
        )

    def create(self, requests: DataFrame) -> None:
        """Write the initial log, including invalid rows, unless the table already has a commit."""
        if not self.requests.version():
            self.requests.commit(requests)

    def expire(self, cutoff: date) -> list[str]:
        """Summarize and then drop the partitions before the UTC ``cutoff``; return their names.

        Rows with a null timestamp never expire, and other partitions' files are untouched. If a
        run stops between the two steps, the next run completes it regardless of its own cutoff.
        """
        summarized_days = set(self.summaries.partitions())
        stored_days = self.requests.partitions()
        expired_days = [
            day
            for day in stored_days
            if day in summarized_days or _is_partition_before(day, cutoff)
        ]
        if unsummarized_days := set(expired_days) - summarized_days:
            self.summaries.commit(
                _build_daily_summaries(self.requests.read(unsummarized_days))
            )
        if expired_days:
            metadata = {
                "expired": self.expired_folders()
                + self.requests.live_folders(expired_days)
            }
            self.requests.commit(
                self.requests.read([]), replacing=expired_days, note=metadata
            )
        return expired_days

    def expired_folders(self) -> list[str]:
        """Return the directories of all expired partitions, which are no longer read."""
        return self.requests.note().get("expired", [])

    def report(self) -> DataFrame:
        """Return all-time row counts, failures, means and P95 latency (within 1%) per service."""
        retained_days = set(self.requests.partitions()) - set(
            self.summaries.partitions()
        )
        retained = _build_daily_summaries(self.requests.read(retained_days)).withColumn(
            "is_kept", F.lit(True)
        )
        expired = self.summaries.read().withColumn("is_kept", F.lit(False))
        daily_summaries = materialize(retained.union(expired))
        is_retained = F.col("is_kept")
        valid_rows = F.sum("valid_rows")
        totals = daily_summaries.groupBy("service_name").agg(
            F.sum(F.when(is_retained, F.col("all_rows")).otherwise(0)).alias(
                "retained_rows"
            ),
            F.sum(F.when(is_retained, 0).otherwise(F.col("all_rows"))).alias(
                "expired_rows"
            ),
            F.min(F.when(is_retained, F.col("oldest_at"))).alias("oldest_retained_at"),
            *sums("valid_rows", "failed_requests"),
            F.try_divide(F.sum("latency_ms"), valid_rows).alias("mean_latency_ms"),
            F.try_divide(F.sum("relevance_score"), valid_rows).alias("mean_relevance"),
        )
        buckets = daily_summaries.select(
            "service_name", F.explode("histogram").alias("bucket", "count")
        )
        p95_latency = histogram_quantiles(
            buckets, ["service_name"], "bucket", "count", {"p95": 0.95}
        )
        p95_latency = p95_latency.select(
            "service_name", bucket_centre(F.col("p95")).alias("p95_latency_ms")
        )
        return join_null_safe(totals, p95_latency, ["service_name"], "left")


def _is_partition_before(partition: str, cutoff: date) -> bool:
    """Return whether a date partition precedes ``cutoff``.

    Partition names sort chronologically, except for years after 9999, which have a ``+`` prefix.
    """
    return (
        partition != NULL_PARTITION
        and partition[0] != "+"
        and partition < cutoff.isoformat()
    )


def _build_daily_summaries(requests: DataFrame) -> DataFrame:
    """Aggregate by service and day: total rows, plus sums and a latency histogram of valid rows."""
    valid_metrics = {
        name: F.when(is_valid(), F.col(name))
        for name in ("latency_ms", "relevance_score")
    }
    histogram_entries = F.collect_list(
        F.when(all_not_null("bucket"), F.struct("bucket", "valid_rows"))
    )
    return (
        requests.withColumns(valid_metrics)
        .withColumns({"utc_day": utc_day(), "bucket": log_bucket("latency_ms")})
        .groupBy("service_name", "utc_day", "bucket")
        .agg(
            F.min("timestamp").alias("oldest_at"),
            row_count().alias("all_rows"),
            F.count("latency_ms").alias("valid_rows"),
            F.count_if(all_not_null("latency_ms") & is_failure()).alias(
                "failed_requests"
            ),
            *sums(*valid_metrics),
        )
        .groupBy("service_name", "utc_day")
        .agg(
            F.min("oldest_at").alias("oldest_at"),
            *sums(*_METRIC_COLUMNS),
            F.map_from_entries(histogram_entries).alias("histogram"),
        )
    )
