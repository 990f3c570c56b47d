"""Base classes for streaming tables: storage location, checkpointing and idempotent writes."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tailgauge.sources.files import HadoopDirectory
from tailgauge.sources.stored import MergeOnReadTable, TransactionalTable

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_CHECKPOINT_METADATA_PATH = "checkpoint/metadata"


class CheckpointMismatchError(RuntimeError):
    """The tables were written under a different checkpoint, so batch IDs are not comparable."""

    def __init__(self, location: str):
        super().__init__(
            f"the tables in {location} were written under another checkpoint; "
            "restore that checkpoint, or start in a new location"
        )


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch by output location, streaming query ID and batch number."""

    location: str
    stream_id: str
    number: int

    def note(self) -> dict[str, str | int]:
        """Return the commit metadata for this batch."""
        return {"stream_id": self.stream_id, "batch_id": self.number}

    def claim(self, table: TransactionalTable | MergeOnReadTable) -> None:
        """Raise ``CheckpointMismatchError`` if another streaming query wrote the table."""
        if table.note().get("stream_id", self.stream_id) != self.stream_id:
            raise CheckpointMismatchError(self.location)

    def is_due(self, table: TransactionalTable | MergeOnReadTable) -> bool:
        """Return whether this batch is uncommitted. Spark may replay the last batch on restart."""
        self.claim(table)
        return table.note().get("batch_id", -1) < self.number


class StreamingTable(ABC):
    """A table that is updated incrementally from one or more streams.

    The output tables and checkpoint share one location. Restarting from that location resumes
    processing without losing or duplicating rows. If the checkpoint is missing or has been
    replaced, the query fails with ``CheckpointMismatchError``.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer, without a trigger or checkpoint location."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result. Safe to call while the query is running."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query.

        ``every`` is the trigger interval, such as "1 minute". If omitted, the query processes all
        available data and stops.

        Each state partition writes files in every batch, so queries with few keys may benefit from
        setting ``state_partitions`` below the session default. It only applies on the first start.
        """
        directory = HadoopDirectory(self.spark, self.location)
        if not directory.has(_CHECKPOINT_METADATA_PATH) and directory.glob(
            "*/_{commits,spark_metadata}"
        ):
            raise CheckpointMismatchError(self.location)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).trigger(**trigger)
        with _override_shuffle_partitions(streams[0].sparkSession, state_partitions):
            return writer.start(checkpointLocation=directory.path("checkpoint"))

    def each_batch(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, MicroBatch], None]
    ) -> DataStreamWriter:
        """Return a ``foreachBatch`` writer that calls ``write_batch`` for each micro-batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            metadata_json = HadoopDirectory(self.spark, self.location).read_text(
                _CHECKPOINT_METADATA_PATH
            )
            write_batch(
                batch_df,
                MicroBatch(self.location, json.loads(metadata_json)["id"], batch_id),
            )

        return stream_df.writeStream.foreachBatch(process_batch)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    """Temporarily set the shuffle partition count, which a streaming query copies at startup."""
    if count is None:
        yield
        return
    original_count = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, count)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_count)
