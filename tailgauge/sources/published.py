"""Atomic publishing of a set of plain Parquet tables.

Each run writes to its own directory::

    <output>/run-000002/<table>/
    <output>/run-000002/_PUBLISHED

The latest published run is the current output, so a rerun replaces all tables atomically and a
failed run leaves the previous tables in place.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tailgauge.operators.lineage import run_concurrently
from tailgauge.sources.files import HadoopDirectory

_RUN_DIR_GLOB = "run-" + "[0-9]" * 6
_PUBLISHED = "_PUBLISHED"


def publish(
    spark: SparkSession,
    output_dir: str,
    tables: Mapping[str, DataFrame],
    partition_by: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Publish the named tables as a new run and return DataFrames that read the written files.

    ``partition_by`` maps the name of each partitioned table to its partition column.
    """
    directory = HadoopDirectory(spark, output_dir)
    last_run_id = max(
        (int(name.removeprefix("run-")) for name in directory.glob(_RUN_DIR_GLOB)),
        default=0,
    )
    run_name = f"run-{last_run_id + 1:06d}"

    def write_table(name: str) -> DataFrame:
        location = directory.path(f"{run_name}/{name}")
        tables[name].write.parquet(location, partitionBy=(partition_by or {}).get(name))
        return spark.read.schema(tables[name].schema).parquet(location)

    written_tables = dict(
        zip(tables, run_concurrently(spark, write_table, list(tables)))
    )
    directory.create_text(f"{run_name}/{_PUBLISHED}")
    return written_tables


def get_current_run_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the directory of the latest published run."""
    directory = HadoopDirectory(spark, output_dir)
    if markers := directory.glob(f"{_RUN_DIR_GLOB}/{_PUBLISHED}"):
        return directory.path(markers[-1].removesuffix(f"/{_PUBLISHED}"))
    raise FileNotFoundError(f"nothing has been published in {output_dir}")
