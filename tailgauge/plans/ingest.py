"""Ingest requests and quarantine invalid records."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.functions.clock import hour_label, utc_day
from tailgauge.functions.validity import broken_rules
from tailgauge.operators.joins import broadcast_if_small, join_null_safe
from tailgauge.operators.lineage import cached
from tailgauge.quality.validation import split_by_validity
from tailgauge.schema import REQUEST_SCHEMA, REQUEST_COLUMNS
from tailgauge.sources.json_lines import INVALID, LOADED, MALFORMED, parse_lines
from tailgauge.sources.published import publish
from tailgauge.sources.stored import TransactionalTable

QUARANTINE = "quarantine"
VALID = "valid"


def quarantine_invalid(
    requests: DataFrame, output: str, copy_valid: bool = False
) -> DataFrame:
    """Publish invalid requests with their ``broken_rules``, and return the valid requests.

    The valid requests are a filtered view of the input, written only if ``copy_valid`` is set.
    """
    valid, rejected = split_by_validity(requests)
    tables = {QUARANTINE: rejected} | ({VALID: valid} if copy_valid else {})
    return publish(requests.sparkSession, output, tables).get(VALID, valid)


class LineStore:
    """A request table loaded from raw JSON lines, partitioned by UTC day, with a quarantine.

    The quarantine is an extra partition of the same table, so a load parses once, writes once, and
    commits valid and rejected lines atomically. Use ``by_hour`` partitioning for many small
    batches, since each batch is deduplicated against the partitions it touches.
    """

    def __init__(self, spark: SparkSession, location: str, by_hour: bool = False):
        schema = (
            f"line_id long, outcome string, {REQUEST_SCHEMA.toDDL()}, payload string"
        )
        period = hour_label() if by_hour else utc_day().cast("string")
        partition = F.when(F.col("outcome") == LOADED, period).otherwise(QUARANTINE)
        self.table = TransactionalTable(
            spark, location, schema, partition, ["timestamp"] * by_hour
        )

    def load(self, lines: DataFrame) -> None:
        """Append lines whose ``line_id`` is not stored yet, so reruns are idempotent."""
        if self.table.version():
            [(min_id, max_id)] = lines.agg(F.min("line_id"), F.max("line_id")).collect()
            stored = self.table.read().filter(F.col("line_id").between(min_id, max_id))
            lines = lines.join(
                broadcast_if_small(stored.select("line_id")), "line_id", "left_anti"
            )
        self.table.commit(_parse_for_ingest(lines))

    def load_distinct(
        self, lines: DataFrame, note: Mapping[str, Any] | None = None
    ) -> None:
        """Append new records, deduplicated regardless of ``line_id``, and all rejected lines."""
        with cached(_parse_for_ingest(lines)) as parsed:
            is_loaded = F.col("outcome") == LOADED
            records = (
                parsed.filter(is_loaded)
                .groupBy(*REQUEST_COLUMNS)
                .agg(F.min("line_id").alias("line_id"), F.lit(LOADED).alias("outcome"))
            )
            if self.table.version():
                stored = self._lookalikes(parsed.filter(is_loaded))
                records = join_null_safe(records, stored, REQUEST_COLUMNS, "left_anti")
            batch = parsed.filter(~is_loaded).unionByName(
                records, allowMissingColumns=True
            )
            self.table.commit(batch, note=note)

    def _lookalikes(self, records: DataFrame) -> DataFrame:
        """Return candidate duplicates: stored records in the same partitions with a matching hash.

        For a typical batch size, this scans a few partitions and needs no shuffle.
        """
        record_hash = F.xxhash64(*REQUEST_COLUMNS)
        incoming_hashes = broadcast_if_small(
            records.select(record_hash.alias("sought"))
        )
        stored = self.table.read(self.table.partitions_of(records))
        return stored.join(incoming_hashes, record_hash == F.col("sought"), "left_semi")

    def outcomes(self) -> DataFrame:
        """Return every stored line with its outcome and any request fields that could be parsed."""
        return self.table.read().drop("payload")

    def requests(self) -> DataFrame:
        """Return the successfully loaded requests."""
        partitions = [name for name in self.table.partitions() if name != QUARANTINE]
        return self.table.read(partitions).select(*REQUEST_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return malformed and invalid lines with their raw payload and rejection ``reason``."""
        reason = F.when(F.col("outcome") == INVALID, F.array_join(broken_rules(), ","))
        return self.table.read([QUARANTINE]).select(
            "line_id", "payload", "outcome", reason.otherwise(MALFORMED).alias("reason")
        )


def _parse_for_ingest(lines: DataFrame) -> DataFrame:
    """Parse lines, keeping the raw payload only for those that will be quarantined."""
    rejected_payload = F.when(F.col("outcome") != LOADED, F.col("payload"))
    return parse_lines(lines.select("line_id", "payload")).withColumn(
        "payload", rejected_payload
    )
