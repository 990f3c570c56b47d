"""Append-only streaming tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tailgauge.functions.clock import (
    MINUTE,
    hour_label,
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket_index,
)
from tailgauge.functions.validity import has_valid_latency, is_valid, all_not_null
from tailgauge.operators.joins import broadcast_if_small
from tailgauge.operators.lineage import cached
from tailgauge.plans.ingest import LineStore
from tailgauge.reliability.targets import find_latency_breaches
from tailgauge.sources.mapping import get_proxy_mapping, proxy_start_timestamp
from tailgauge.sources.stored import TransactionalTable
from tailgauge.streaming.live import MicroBatch, StreamingTable

# Include a time bucket in the join key to limit fan-out from frequently reused request IDs.
_JOIN_KEYS = ["request_id", "slot"]


class LineIngestStream(StreamingTable):
    """Ingest raw JSON lines, deduplicating redelivered records however late they arrive.

    Malformed and invalid lines are available from ``store.quarantine()``.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.store = LineStore(spark, f"{location}/lines", by_hour=True)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return self.each_batch(lines, self._store)

    def _store(self, lines: DataFrame, batch: MicroBatch) -> None:
        if batch.is_due(self.store.table):
            self.store.load_distinct(lines, batch.note())

    def read(self) -> DataFrame:
        return self.store.requests()


class LatencyBreachStream(StreamingTable):
    """Emit each request that exceeds its service's latency limit, with exactly-once semantics.

    The query is stateless, and Spark's file sink prevents a batch from being written twice.
    """

    _SCHEMA = (
        "request_id string, timestamp timestamp, service_name string, latency_ms double, "
        "target_id long, p99_limit_ms double"
    )

    def __init__(self, spark: SparkSession, location: str, targets: DataFrame):
        super().__init__(spark, location)
        self._targets = targets
        self._breaches = f"{location}/breaches"

    def writer(self, requests: DataFrame) -> DataStreamWriter:
        breaches = find_latency_breaches(requests.filter(is_valid()), self._targets)
        return breaches.writeStream.format("parquet").option("path", self._breaches)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(self._breaches)


class ProxyOverheadStream(StreamingTable):
    """Join proxy entries to their requests and compute the time spent outside the service.

    Rows match if they share a request ID and started at most ``tolerance`` apart. Either side may
    arrive arbitrarily late, so a stream-stream join would keep both logs in state indefinitely.
    Instead, both go to a table partitioned by hour, and each batch reads only the hours it needs.
    """

    def __init__(
        self, spark: SparkSession, location: str, tolerance: timedelta = MINUTE
    ):
        super().__init__(spark, location)
        self.pairs = TransactionalTable(
            spark,
            f"{location}/pairs",
            "entry_id long, request_id string, service_name string, latency_ms double, "
            "overhead_ms double",
        )
        self.calls = TransactionalTable(
            spark,
            f"{location}/calls",
            "entry_id long, request_id string, timestamp timestamp, latency_ms double, "
            "service_name string",
            hour_label(),
            sorted_by=["timestamp"],
        )
        self._tolerance = tolerance

    def writer(self, proxy_log: DataFrame, requests: DataFrame) -> DataStreamWriter:
        mapping = get_proxy_mapping()
        proxy_entries = proxy_log.select(
            "entry_id",
            mapping["request_id"].alias("request_id"),
            proxy_start_timestamp().alias("timestamp"),
            mapping["latency_ms"].alias("latency_ms"),
        )
        service_requests = requests.filter(has_valid_latency()).select(
            "request_id", "timestamp", "latency_ms", "service_name"
        )
        calls = proxy_entries.unionByName(service_requests, allowMissingColumns=True)
        valid_calls = calls.filter(
            all_not_null("request_id", "timestamp", "latency_ms")
        )
        return self.each_batch(valid_calls, self._store)

    def _store(self, calls: DataFrame, batch: MicroBatch) -> None:
        # Commit pairs first, so the calls table holds only earlier batches when they are computed.
        with cached(calls) as new_calls:
            if batch.is_due(self.pairs):
                self.pairs.commit(self._new_pairs(new_calls), note=batch.note())
            if batch.is_due(self.calls):
                self.calls.commit(new_calls, note=batch.note())

    def _new_pairs(self, new_calls: DataFrame) -> DataFrame:
        """Return pairs involving a new call. Only very large batches shuffle the stored calls."""
        time_bounds = new_calls.select(
            F.explode(F.array(*self._reach())).alias("timestamp")
        )
        stored_calls = self.calls.read(self.calls.partitions_of(time_bounds))
        new_entries = self._entries(new_calls)
        new_requests = self._requests(new_calls)
        all_requests = self._requests(stored_calls).unionByName(new_requests)
        candidates = all_requests.join(
            broadcast_if_small(new_entries), _JOIN_KEYS
        ).unionByName(
            self._entries(stored_calls).join(
                broadcast_if_small(new_requests), _JOIN_KEYS
            )
        )
        within_tolerance = F.abs(
            micros_between("started_at", "timestamp")
        ) <= to_micros(self._tolerance)
        overhead = F.col("duration_ms") - F.col("latency_ms")
        return candidates.filter(within_tolerance).withColumn("overhead_ms", overhead)

    def _reach(self) -> list[Column]:
        return [
            shift_timestamp("timestamp", -self._tolerance),
            shift_timestamp("timestamp", self._tolerance),
        ]

    def _slot(self, timestamp_col: Column | str) -> Column:
        return time_bucket_index(timestamp_col, 2 * self._tolerance)

    def _entries(self, calls: DataFrame) -> DataFrame:
        """Explode each proxy entry into the two time buckets its request may have started in."""
        return calls.filter(all_not_null("entry_id")).select(
            "entry_id",
            "request_id",
            F.col("timestamp").alias("started_at"),
            F.col("latency_ms").alias("duration_ms"),
            F.explode(F.array(*map(self._slot, self._reach()))).alias("slot"),
        )

    def _requests(self, calls: DataFrame) -> DataFrame:
        service_requests = calls.filter(~all_not_null("entry_id")).drop("entry_id")
        return service_requests.withColumn("slot", self._slot("timestamp"))

    def read(self) -> DataFrame:
        return self.pairs.read()
