"""Find names missing from the reference catalogues and map them to canonical names.

Reports match names exactly, so ``MAPS`` and ``maps`` would each get a row. Two names are treated
as equivalent here if they differ only in case, surrounding whitespace or dash character.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.text import ascii_lower
from tailgauge.functions.validity import all_not_null
from tailgauge.operators.joins import broadcast_if_small, join_null_safe
from tailgauge.operators.lineage import materialize
from tailgauge.quality.audit import count_value_frequencies


def find_unlisted_names(
    requests: DataFrame, catalogues: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each logged name missing from its column's catalogue, with its row count.

    ``catalogues`` maps a column name to a table with the canonical values in a column of that name.
    ``listed_name`` is the canonical match after normalization; it is null unless the match is unique.
    """
    catalogue_dfs = (
        table.select(F.lit(column).alias("column_name"), F.col(column).alias("value"))
        for column, table in catalogues.items()
    )
    canonical_names = reduce(DataFrame.union, catalogue_dfs)
    name_lookup = (
        canonical_names.groupBy("column_name", _normalize_name().alias("spelling"))
        .agg(F.min("value").alias("listed_name"), F.max("value").alias("last_name"))
        .filter(F.col("listed_name") == F.col("last_name"))
    )
    return (
        count_value_frequencies(requests, list(catalogues))
        .filter(all_not_null("value"))
        .join(canonical_names, ["column_name", "value"], "left_anti")
        .withColumn("spelling", _normalize_name())
        .join(name_lookup, ["column_name", "spelling"], "left")
        .select(
            "column_name",
            F.col("value").alias("logged_name"),
            "listed_name",
            "row_count",
        )
    )


def repair_names(requests: DataFrame, catalogues: Mapping[str, DataFrame]) -> DataFrame:
    """Replace name variants with their canonical names, leaving unmatched names unchanged.

    Normalization runs once per distinct name, not once per row.
    """
    replacements = materialize(
        find_unlisted_names(requests, catalogues).filter(all_not_null("listed_name"))
    )
    for column in catalogues:
        column_replacements = replacements.filter(
            F.col("column_name") == column
        ).select(F.col("logged_name").alias(column), "listed_name")
        requests = (
            join_null_safe(
                requests, broadcast_if_small(column_replacements), [column], "left"
            )
            .withColumn(column, F.coalesce("listed_name", column))
            .drop("listed_name")
        )
    return requests


def _normalize_name() -> Column:
    trimmed = F.btrim("value", F.lit(" \t\r\n\N{NO-BREAK SPACE}"))
    return F.regexp_replace(ascii_lower(trimmed), r"\p{Pd}", "-")
