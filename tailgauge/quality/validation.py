"""Validate, clean and deduplicate a raw request log for reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.measures import row_count
from tailgauge.functions.validity import (
    broken_rules,
    holds,
    is_valid,
    status_is_success,
)


def split_by_validity(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into valid rows and quarantined rows annotated with ``broken_rules``.

    Every input row, including duplicates, appears in exactly one of the two DataFrames.
    """
    quarantined = requests.filter(~holds(is_valid())).withColumn(
        "broken_rules", broken_rules()
    )
    return requests.filter(is_valid()), quarantined


def repair_success_flag(requests: DataFrame) -> DataFrame:
    """Recompute ``is_success`` from the status code: 3xx succeeds, 4xx fails, null gives null."""
    return requests.withColumn("is_success", status_is_success(F.col("status_code")))


def deduplicate(requests: DataFrame) -> DataFrame:
    """Keep one whole row per ``request_id``, adding a ``copies`` count and an ``is_valid`` flag.

    Valid rows take precedence, then the latest timestamp. The remaining columns break ties, so the
    result is independent of input order. Rows with a null ID cannot be matched: they are all kept
    and bypass the shuffle. Map-side partial aggregation keeps one row per ID in each task, so
    heavily skewed IDs are safe.
    """
    flagged = requests.withColumn("is_valid", holds(is_valid()))
    tiebreaker_columns = [
        name for name in requests.columns if name not in ("request_id", "timestamp")
    ]
    deduplicated = (
        flagged.filter(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            F.max(F.struct("is_valid", "timestamp", *tiebreaker_columns)).alias("best"),
            row_count().alias("copies"),
        )
        .select("request_id", "best.*", "copies")
    )
    null_id_rows = flagged.filter(F.col("request_id").isNull()).withColumn(
        "copies", F.lit(1)
    )
    return deduplicated.unionByName(null_id_rows).select(
        *requests.columns, "copies", "is_valid"
    )
