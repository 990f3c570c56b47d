"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from tailgauge.functions.validity import is_valid
from tailgauge.schema import TABLE_SCHEMAS


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_with_schema(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read any Parquet location using the named table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(location)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_with_schema(spark, get_table_path(data_dir, name), name)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unfiltered request log."""
    return read_table(spark, data_dir, "requests")


def read_name_catalogues(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the lookup tables of canonical service and region names, keyed by column name."""
    return {
        "service_name": read_table(spark, data_dir, "service_profiles"),
        "region": read_table(spark, data_dir, "deploy_regions"),
    }


def read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests that pass validation for reporting."""
    return read_requests(spark, data_dir).filter(is_valid())
