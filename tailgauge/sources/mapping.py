"""Map other log formats to the request schema so that every report can run on them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.clock import SECOND, floor_time
from tailgauge.functions.text import parse_digits, clean_log_field, parse_decimal
from tailgauge.functions.validity import status_is_success
from tailgauge.schema import REQUEST_SCHEMA, REQUEST_COLUMNS

# Bounds of the years 1 to 9999, in epoch milliseconds.
_MIN_EPOCH_MS = -62_135_596_800_000
_MAX_EPOCH_MS = 253_402_300_799_999


def to_request_log(log_df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Map each row of a log to the ten request columns, in schema order.

    ``mapping`` gives each request column's source, as a column or a SQL expression. Unmapped
    columns and values that cannot be cast are null. ``is_success`` is derived from the status code
    unless it is mapped.
    """
    if unknown_columns := sorted(set(mapping) - set(REQUEST_COLUMNS)):
        raise ValueError(f"not request columns: {', '.join(unknown_columns)}")
    sources = {
        name: F.expr(s) if isinstance(s, str) else s for name, s in mapping.items()
    }
    requests = log_df.select(
        *(
            sources.get(f.name, F.lit(None)).try_cast(f.dataType).alias(f.name)
            for f in REQUEST_SCHEMA
        )
    )
    if "is_success" in mapping:
        return requests
    return requests.withColumn("is_success", status_is_success(F.col("status_code")))


def proxy_start_timestamp() -> Column:
    """Return a proxy entry's start time to the millisecond, or null outside the years 1 to 9999."""
    started_ms = F.col("started_ms")
    return F.timestamp_millis(
        F.when(started_ms.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS), started_ms)
    )


def get_proxy_mapping() -> dict[str, Column]:
    """Return the column mapping for the proxy access log (padded strings, with ``-`` for null)."""
    return {
        "request_id": F.lower(clean_log_field("request_ref")),
        "timestamp": floor_time(proxy_start_timestamp(), SECOND),
        "service_name": clean_log_field("upstream"),
        "endpoint": clean_log_field("url_path"),
        "latency_ms": parse_digits(F.trim("duration_us"), 15) / 1000,
        "status_code": parse_digits(F.trim("http_status"), 9).cast("int"),
        "relevance_score": parse_decimal(F.trim("score_text")),
        "region": clean_log_field("site_name"),
        "user_id": clean_log_field("caller"),
    }
