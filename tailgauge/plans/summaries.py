"""Pre-aggregated summaries for querying user and latency metrics without scanning the raw log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.functions.clock import utc_day
from tailgauge.reports import rollups
from tailgauge.sources.stored import TransactionalTable


class SummaryStore:
    """Mergeable log summaries, appended in batches and partitioned by UTC day."""

    def __init__(
        self,
        table: TransactionalTable,
        summarize: Callable[[DataFrame], DataFrame],
        roll_up: Callable[[DataFrame], DataFrame],
    ):
        self.table = table
        self._condense = summarize
        self._roll_up = roll_up

    def add(self, requests: DataFrame, delivery: str) -> None:
        """Summarize and append a batch of requests, using ``delivery`` as the idempotency key."""
        committed_deliveries = self.table.note().get("deliveries", [])
        if delivery not in committed_deliveries:
            metadata = {"deliveries": [*committed_deliveries, delivery]}
            self.table.commit(self._condense(requests), note=metadata)

    def report(self, days: list[str] | None = None) -> DataFrame:
        """Roll up the stored summaries to every grain for the given days (all by default)."""
        return self._roll_up(self.table.read(days))


def user_summaries(spark: SparkSession, location: str) -> SummaryStore:
    """Return a store of distinct-user sketches per service and day."""
    schema = "service_name string, utc_day date, request_count long, users binary"
    table = TransactionalTable(spark, location, schema, F.col("utc_day"))
    return SummaryStore(table, rollups.daily_user_sketches, rollups.roll_up_users)


def latency_summaries(spark: SparkSession, location: str) -> SummaryStore:
    """Return a store of latency histograms per service and hour. It expects valid requests."""
    schema = "service_name string, hour timestamp, histogram map<long, long>"
    table = TransactionalTable(spark, location, schema, utc_day("hour"))
    return SummaryStore(
        table, rollups.hourly_latency_histograms, rollups.roll_up_latency
    )
