"""Schemas for the request log and its related tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


REQUEST_SCHEMA = StructType(
    _build_fields(
        request_id=StringType(),
        timestamp=TimestampType(),
        service_name=StringType(),
        endpoint=StringType(),
        latency_ms=DoubleType(),
        status_code=IntegerType(),
        is_success=BooleanType(),
        relevance_score=DoubleType(),
        region=StringType(),
        user_id=StringType(),
    )
)
REQUEST_COLUMNS = tuple(REQUEST_SCHEMA.names)

REQUEST_LINE_SCHEMA = StructType(
    _build_fields(
        line_id=LongType(),
        received_at=TimestampType(),
        collector=StringType(),
        payload=StringType(),
    )
)

REQUEST_CHANGE_SCHEMA = StructType(
    _build_fields(
        change_id=LongType(), changed_at=TimestampType(), is_deleted=BooleanType()
    )
    + REQUEST_SCHEMA.fields
)

PROXY_ENTRY_SCHEMA = StructType(
    _build_fields(
        entry_id=LongType(),
        request_ref=StringType(),
        started_ms=LongType(),
        upstream=StringType(),
        url_path=StringType(),
        duration_us=StringType(),
        http_status=StringType(),
        score_text=StringType(),
        site_name=StringType(),
        caller=StringType(),
    )
)

SERVICE_PROFILE_SCHEMA = StructType(
    _build_fields(
        service_name=StringType(),
        traffic_weight=DoubleType(),
        latency_mu=DoubleType(),
        latency_sigma=DoubleType(),
    )
)

SERVICE_ENDPOINT_SCHEMA = StructType(
    _build_fields(service_name=StringType(), endpoint=StringType())
)

SERVICE_TARGET_SCHEMA = StructType(
    _build_fields(
        target_id=LongType(),
        service_name=StringType(),
        valid_from=TimestampType(),
        p99_limit_ms=DoubleType(),
        max_failure_pct=DoubleType(),
    )
)

DEPLOY_REGION_SCHEMA = StructType(
    _build_fields(region=StringType(), utc_offset_minutes=IntegerType())
)

TABLE_SCHEMAS = {
    "requests": REQUEST_SCHEMA,
    "request_lines": REQUEST_LINE_SCHEMA,
    "request_changes": REQUEST_CHANGE_SCHEMA,
    "proxy_log": PROXY_ENTRY_SCHEMA,
    "service_profiles": SERVICE_PROFILE_SCHEMA,
    "service_endpoints": SERVICE_ENDPOINT_SCHEMA,
    "service_targets": SERVICE_TARGET_SCHEMA,
    "deploy_regions": DEPLOY_REGION_SCHEMA,
}
