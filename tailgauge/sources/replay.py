"""Replay historical tables in batches to backfill an incremental job."""

from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.schema import TABLE_SCHEMAS
from tailgauge.sources.files import create_scratch_dir
from tailgauge.sources.tables import read_with_schema, read_table, get_table_path

FILES_PER_BATCH = 10_000

# Each file is read by one task, so a large batch is split across several files.
_ROWS_PER_FILE = 100_000


def read_parquet_stream(
    spark: SparkSession,
    location: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the named table's schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(location)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, *, copy: bool, min_batches: int = 3
) -> DataFrame:
    """Stream a whole table in at least ``min_batches`` micro-batches, if it has enough files.

    Batches consist of whole files. With ``copy``, the rows are first rewritten to enough small
    files in a scratch directory; otherwise the table is streamed from its original location.
    """
    df = read_table(spark, data_dir, table)
    location = get_table_path(data_dir, table)
    if copy:
        location = f"{create_scratch_dir(spark, 'replay')}/{table}"
        rows_per_file = min(ceil(df.count() / min_batches), _ROWS_PER_FILE)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(location)
    num_files = len(read_with_schema(spark, location, table).inputFiles())
    return read_parquet_stream(
        spark, location, table, min(max(num_files // min_batches, 1), FILES_PER_BATCH)
    )


def split_into_time_ranges(
    df: DataFrame, timestamp_col: str, num_ranges: int
) -> list[DataFrame]:
    """Split rows into ``num_ranges`` consecutive, equal-length ranges of a non-null timestamp."""
    epoch_us = F.unix_micros(timestamp_col)
    [(min_us, max_us)] = df.agg(F.min(epoch_us), F.max(epoch_us)).fillna(0).collect()
    boundaries = [
        min_us + (max_us - min_us) * index // num_ranges
        for index in range(1, num_ranges)
    ]
    lower_bound_filters = [
        F.lit(True),
        *(epoch_us > boundary for boundary in boundaries),
        F.lit(False),
    ]
    return [
        df.filter(after_start & ~after_end)
        for after_start, after_end in pairwise(lower_bound_filters)
    ]
