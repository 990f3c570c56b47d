"""Merge and deduplicate all sources into one authoritative record per request."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.clock import utc_day
from tailgauge.functions.validity import holds, is_valid, all_not_null
from tailgauge.operators.lineage import cached
from tailgauge.plans.ingest import QUARANTINE
from tailgauge.schema import REQUEST_COLUMNS
from tailgauge.sources.json_lines import MALFORMED, parse_lines
from tailgauge.sources.mapping import get_proxy_mapping, to_request_log
from tailgauge.sources.published import publish

REQUESTS = "requests"
MISSING_ID = "missing_id"

# Ordered from lowest to highest priority.
_SOURCES = ["proxy", "line", "log", "change"]


def consolidate(
    requests: DataFrame,
    lines: DataFrame,
    changes: DataFrame,
    proxy_log: DataFrame,
    output: str,
) -> DataFrame:
    """Publish ``requests``, partitioned by ``utc_day``, and ``quarantine``; return the requests.

    Each id keeps one whole record from its highest-priority ``source``: its latest change, then
    the log, then a raw line, then the proxy. Within a source, valid records are preferred, then
    the latest. Deleted ids are dropped. Malformed lines and records without an id are quarantined
    with their source and ``reason``. A rerun replaces both tables atomically.

    The sources are unioned and aggregated rather than joined, so there is a single shuffle by id,
    and map-side aggregation deduplicates ids within each task before the shuffle.
    """
    parsed = parse_lines(lines.select("line_id", "payload"))
    rejected_payload = F.when(~all_not_null("request_id"), F.col("payload"))
    with cached(parsed.withColumn("payload", rejected_payload)) as cached_lines:
        tables = (
            to_request_log(proxy_log, get_proxy_mapping()),
            cached_lines,
            requests,
            changes,
        )
        records = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            (
                table.withColumn("source", F.lit(name))
                for name, table in zip(_SOURCES, tables)
            ),
        )
        reason = F.when(F.col("outcome") == MALFORMED, MALFORMED).otherwise(MISSING_ID)
        rejected = records.filter(~all_not_null("request_id")).select(
            "source", reason.alias("reason"), "line_id", "payload", *REQUEST_COLUMNS
        )
        deduplicated = _select_preferred_records(
            records.filter(all_not_null("request_id"))
        ).withColumn("utc_day", utc_day())
        outputs = {REQUESTS: deduplicated, QUARANTINE: rejected}
        published = publish(
            requests.sparkSession, output, outputs, {REQUESTS: "utc_day"}
        )
    return published[REQUESTS].drop("utc_day")


def _select_preferred_records(records: DataFrame) -> DataFrame:
    priority = F.array_position(F.lit(_SOURCES), F.col("source")).cast("int")
    # Compare the record's values last so that ties are broken deterministically across reruns.
    value_cols = [
        name for name in REQUEST_COLUMNS if name not in ("request_id", "timestamp")
    ]
    sort_key = F.struct(
        priority,
        "change_id",
        "is_valid",
        "timestamp",
        *value_cols,
        "source",
        "is_deleted"
    )
    source_count = F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1), priority))
    )
    return (
        records.withColumn("is_valid", holds(is_valid()))
        .groupBy("request_id")
        .agg(F.max(sort_key).alias("best"), source_count.alias("source_count"))
        .select("request_id", "source_count", "best.*")
        .filter(~holds(F.col("is_deleted")))
        .select(*REQUEST_COLUMNS, "source", "source_count", "is_valid")
    )
