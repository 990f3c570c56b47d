"""Partitioning for compute- or memory-intensive stages with a small shuffle input."""

import re
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# A task can aggregate and sort this many narrow rows in a few hundred megabytes of memory.
TASK_ROWS = 500_000

# These settings let Spark count Parquet rows from the file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key into ``spark.sql.shuffle.partitions`` partitions, without AQE coalescing.

    AQE sizes partitions by bytes, so it would send a small input to a single task even when that
    input is about to be exploded or used for expensive model fitting.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses all cores and caps partitions at about ``TASK_ROWS`` rows.

    The session's setting does not scale with the data, and AQE uses compressed bytes, which are a
    small fraction of the memory that narrow rows need in hash tables and sorts.
    """
    return max(spark.sparkContext.defaultParallelism, ceil(row_count / TASK_ROWS))


def estimate_partitions_from_files(rows: DataFrame) -> int:
    """Apply ``estimate_partitions`` to the total row count of the input Parquet files.

    The count comes from the footers and needs no scan. File size is unreliable, as a row may take
    one byte or hundreds. Other sources fall back to a separate ``count()`` pass.
    """
    spark = rows.sparkSession
    files = rows.inputFiles()
    if files and all(file.endswith(".parquet") for file in files):
        return estimate_partitions(spark, _count_parquet_rows(spark, files))
    return estimate_partitions(spark, rows.count())


def _count_parquet_rows(spark: SparkSession, uris: list[str]) -> int:
    """Count rows in Parquet files, using a new session to leave the caller's config unchanged."""
    session = spark.newSession()
    settings = spark.conf.getAll | _AGGREGATE_PUSHDOWN_CONF
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    # The reader expects glob patterns, not URIs. Any schema works because no column is read.
    patterns = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    return session.read.schema("unread int").parquet(*patterns).count()
