"""Streaming health status for each endpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tailgauge.functions.measures import row_count, sums
from tailgauge.functions.validity import holds, is_failure, all_not_null
from tailgauge.operators.joins import broadcast_if_small, join_null_safe
from tailgauge.operators.lineage import cached
from tailgauge.sources.stored import TransactionalTable
from tailgauge.streaming.live import MicroBatch, StreamingTable

_ENDPOINT_KEYS = ["service_name", "endpoint"]


class EndpointHealthStream(StreamingTable):
    """Track each endpoint's last request, last success, and failure count since that success.

    A late-arriving success clears only failures up to its event time, so the timestamps of open
    failures must be retained. These grow without bound while an endpoint is down, so they are
    stored as counts per timestamp in the ``open_failures`` table rather than in per-key state.

    Both tables are hash-partitioned by endpoint into ``buckets`` partitions, and a batch reads and
    rewrites only those containing its endpoints. A location's first batch fixes the bucket count.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 16):
        super().__init__(spark, location)
        self._buckets = buckets
        bucket = F.pmod(F.xxhash64(*_ENDPOINT_KEYS), buckets)
        self.status = TransactionalTable(
            spark,
            f"{location}/status",
            "service_name string, endpoint string, request_count long, last_seen_at timestamp, "
            "last_success_at timestamp, failures_since long, failing_since timestamp",
            bucket,
            sorted_by=_ENDPOINT_KEYS,
        )
        self.open_failures = TransactionalTable(
            spark,
            f"{location}/open_failures",
            "service_name string, endpoint string, failed_at timestamp, failures long",
            bucket,
            sorted_by=_ENDPOINT_KEYS,
        )

    def writer(self, requests: DataFrame) -> DataStreamWriter:
        if (
            stored_buckets := self.status.note().get("buckets", self._buckets)
        ) != self._buckets:
            raise ValueError(
                f"{self.location} has {stored_buckets} buckets, not {self._buckets}"
            )
        valid_requests = requests.filter(all_not_null(*_ENDPOINT_KEYS, "timestamp"))
        projected = valid_requests.select(*_ENDPOINT_KEYS, "timestamp", "is_success")
        return self.each_batch(projected, self._store)

    def _store(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        # Commit the status table last, so a retry before that commit can recompute the totals.
        if not batch.is_due(self.status):
            return
        partitions = self.status.partitions_of(batch_df)
        metadata = batch.note() | {"buckets": self._buckets}
        with cached(self._new_totals(batch_df, partitions)) as totals:
            if batch.is_due(self.open_failures):
                self.open_failures.commit(
                    self._still_open(batch_df, totals, partitions), partitions, metadata
                )
            unchanged = self.status.read(partitions).join(
                totals, _ENDPOINT_KEYS, "left_anti"
            )
            merged = unchanged.unionByName(self._with_open_failures(totals, partitions))
            self.status.commit(merged, partitions, metadata)

    def _new_totals(self, batch_df: DataFrame, partitions: list[str]) -> DataFrame:
        """Return the cumulative request count and latest timestamps per endpoint in the batch."""
        timestamp = F.col("timestamp")
        batch_totals = batch_df.groupBy(*_ENDPOINT_KEYS).agg(
            row_count().alias("arrived"),
            F.max(timestamp).alias("seen_at"),
            F.max(F.when(F.col("is_success"), timestamp)).alias("success_at"),
        )
        return batch_totals.join(
            self.status.read(partitions), _ENDPOINT_KEYS, "left"
        ).select(
            *_ENDPOINT_KEYS,
            (F.col("arrived") + F.zeroifnull("request_count")).alias("request_count"),
            F.greatest("seen_at", "last_seen_at").alias("last_seen_at"),
            F.greatest("success_at", "last_success_at").alias("last_success_at"),
        )

    def _still_open(
        self, batch_df: DataFrame, totals: DataFrame, partitions: list[str]
    ) -> DataFrame:
        """Return the stored and new failures that have not been cleared by a success."""
        last_successes = broadcast_if_small(
            totals.select(*_ENDPOINT_KEYS, "last_success_at")
        )
        new_failures = batch_df.filter(is_failure()).select(
            *_ENDPOINT_KEYS,
            F.col("timestamp").alias("failed_at"),
            F.lit(1).alias("failures"),
        )
        failures = new_failures.unionByName(self.open_failures.read(partitions))
        return (
            join_null_safe(failures, last_successes, _ENDPOINT_KEYS, "left")
            .filter(~holds(F.col("failed_at") <= F.col("last_success_at")))
            .groupBy(*_ENDPOINT_KEYS, "failed_at")
            .agg(*sums("failures"))
        )

    def _with_open_failures(
        self, totals: DataFrame, partitions: list[str]
    ) -> DataFrame:
        failure_stats = (
            self.open_failures.read(partitions)
            .groupBy(*_ENDPOINT_KEYS)
            .agg(
                F.sum("failures").alias("failures_since"),
                F.min("failed_at").alias("failing_since"),
            )
        )
        return totals.join(failure_stats, _ENDPOINT_KEYS, "left").fillna(
            {"failures_since": 0}
        )

    def read(self) -> DataFrame:
        return self.status.read()
