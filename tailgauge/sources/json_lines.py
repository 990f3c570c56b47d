"""Parse raw JSON log lines into typed requests. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.text import finite_number, iso_instant, whole_number
from tailgauge.functions.validity import is_valid, status_is_success
from tailgauge.operators.lineage import with_columns_no_inline
from tailgauge.schema import REQUEST_COLUMNS

LOADED = "loaded"
INVALID = "invalid"
MALFORMED = "malformed"

_FIELD_PARSERS = {
    "timestamp": iso_instant,
    "latency_ms": finite_number,
    "status_code": whole_number,
    "relevance_score": finite_number,
}
PAYLOAD_KEYS = [name for name in REQUEST_COLUMNS if name != "is_success"]

# Read every field as a string first, so an unparseable value does not affect other columns.
_RECORD_SCHEMA = ", ".join(f"`{key}` string" for key in [*PAYLOAD_KEYS, "_seal"])
_ENVELOPE_SCHEMA = f"records array<struct<{_RECORD_SCHEMA}>>, _error string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's ``payload`` and add ``outcome`` and the ten request columns.

    The outcome is ``malformed`` if the payload is not exactly one JSON object, ``invalid`` if the
    request fails validation, and otherwise ``loaded``. Numbers may be quoted. Missing, unparseable
    or non-finite values become null. The success flag is derived from the status code.
    """
    envelope_df = with_columns_no_inline(
        lines, {"_envelope": _parse_envelope(F.col("payload"))}
    )
    record_df = with_columns_no_inline(
        envelope_df, {"_record": _extract_single_record(F.col("_envelope"))}
    )
    raw_fields = {key: F.col("_record")[key] for key in PAYLOAD_KEYS}
    typed_df = with_columns_no_inline(
        record_df,
        raw_fields | {k: parse(raw_fields[k]) for k, parse in _FIELD_PARSERS.items()},
    )
    outcome = F.when(F.col("_record").isNull(), MALFORMED).when(is_valid(), LOADED)
    return typed_df.withColumns(
        {
            "outcome": outcome.otherwise(INVALID),
            "is_success": status_is_success(F.col("status_code")),
        }
    ).select(*lines.columns, "outcome", *REQUEST_COLUMNS)


def _seal() -> Column:
    return F.xxhash64("payload").cast("string")


def _parse_envelope(payload: Column) -> Column:
    """Parse the payload inside an array, followed by a sentinel object (``_seal``).

    ``from_json`` ignores anything after the first value, so it would accept two concatenated
    lines. The sentinel is the second element only if the payload is exactly one JSON value.
    """
    json_text = F.concat(
        F.lit('{"records":['), payload, F.lit(',{"_seal":"'), _seal(), F.lit('"}]}')
    )
    return F.from_json(json_text, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def _extract_single_record(envelope: Column) -> Column:
    records = envelope["records"]
    is_well_formed = envelope["_error"].isNull() & (
        F.get(records, 1)["_seal"] == _seal()
    )
    return F.when(is_well_formed, F.get(records, 0))
