"""Helpers for joining a large table to aggregates derived from it."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tailgauge.operators.lineage import cached, materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20

# Fixed overhead per row and per column of a broadcast table, excluding variable-length data.
_ROW_BYTES = 32
_COLUMN_BYTES = 8


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Also use this join before grouping by a potentially skewed key. A plain join would share its
    partitioning with that aggregation, preventing adaptive query execution (AQE) from splitting
    skewed partitions.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check the estimated size, with variable-length data, against ``BROADCAST_LIMIT_BYTES``."""
    fixed_bytes = F.lit(_ROW_BYTES + _COLUMN_BYTES * len(table.columns)).cast("long")
    [(size,)] = table.agg(
        F.sum(sum(map(_estimate_text_bytes, table.schema), fixed_bytes))
    ).collect()
    return (size or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is within the size limit.

    The size check scans the table, so it should be cheap to read. Larger tables fall back to a
    shuffle join, where AQE splits skewed partitions.
    """
    return F.broadcast(table) if fits_broadcast(table) else table


def materialize_lookup(table: DataFrame) -> DataFrame:
    """Materialize a derived table and add a broadcast hint if it is within the size limit.

    Spark cannot tell that an aggregate of a huge log has few rows, and would shuffle the log by
    its most skewed keys before the size is known.
    """
    return broadcast_if_small(materialize(table))


def join_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join on a nullable key. ``table`` must be cheap to read, as a size check scans it."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, "left")
    return _shuffle_join_lookup(rows, table, key)


@contextmanager
def looked_up_once(rows: DataFrame, table: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield a ``join_lookup`` result that can be read repeatedly with at most one shuffle.

    A shuffle join is cached in memory only. Partitions that do not fit are recomputed from the
    shuffle files, so the rows are never written to disk a second time.
    """
    if fits_broadcast(table):
        yield rows.join(F.broadcast(table), key, "left")
    else:
        with cached(
            _shuffle_join_lookup(rows, table, key), StorageLevel.MEMORY_ONLY
        ) as joined:
            yield joined


def _shuffle_join_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join, salting null keys with a hash of the row to avoid skew. Null keys never match."""
    salt = F.when(F.col(key).isNull(), F.hash(*rows.columns)).otherwise(F.hash(key))
    salted_table = table.withColumn("_lane", F.hash(key))
    return (
        rows.withColumn("_lane", salt)
        .join(salted_table, [key, "_lane"], "left")
        .drop("_lane")
    )


def _estimate_text_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, AtomicType):
        return 0
    return F.zeroifnull(F.octet_length(F.to_json(field.name)))
