"""Strict string parsers for numbers, timestamps and paths. Malformed input returns null.

Each parser validates the format before casting, because Spark's casts also accept strings such
as ``1.5d``, ``0x1p3`` or a timestamp without a time zone.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailgauge.functions.validity import is_finite

_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_NUMBER_PATTERN = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
_ISO_TIMESTAMP_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d(Z|[+-]\d\d(:?\d\d)?)"
_ID_SEGMENT_PATTERN = r"/([0-9]+|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})(?=/|\z)"
_REDUNDANT_SLASH_PATTERN = r"/(?=/|\z)"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def clean_log_field(text: Column | str) -> Column:
    """Trim spaces from an access log field, returning null if the result is empty or a dash."""
    stripped = F.trim(text)
    return F.when(~stripped.isin("", "-"), stripped)


def parse_digits(text: Column, max_digits: int) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as a bigint."""
    return F.when(_full_match(text, f"[0-9]{{1,{max_digits}}}"), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a double from digits with an optional minus sign and optional fractional part."""
    return F.when(_full_match(text, _DECIMAL_PATTERN), text.try_cast("double"))


def finite_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    number = text.try_cast("double")
    return F.when(is_finite(number) & _full_match(text, _NUMBER_PATTERN), number)


def whole_number(text: Column) -> Column:
    """Parse an integer-valued number, such as ``200`` or ``200.0``, as an int."""
    number = text.try_cast("double")
    return F.when(
        (number == F.rint(number)) & _full_match(text, _NUMBER_PATTERN),
        number.try_cast("int"),
    )


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or a UTC offset. Seconds are optional."""
    with_seconds = F.when(_full_match(text, _ISO_TIMESTAMP_PATTERN), text).when(
        _full_match(text, _ISO_TIMESTAMP_MINUTE_PATTERN),
        F.regexp_replace(text, r"T\d\d:\d\d", "$0:00"),
    )
    return with_seconds.try_cast("timestamp")


def extract_path(endpoint: Column | str) -> Column:
    """Strip the query string and fragment from an endpoint."""
    return F.substring_index(F.substring_index(endpoint, "?", 1), "#", 1)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(text.rlike("[A-Z]"), lowered).otherwise(text)


def route_of(endpoint: Column | str) -> Column:
    """The route that an endpoint calls: ``/V1//users/42/?page=2`` gives ``/v1/users/{id}``.

    A segment becomes ``{id}`` if it is all digits or a UUID.
    """
    absolute_path = F.concat(F.lit("/"), ascii_lower(extract_path(endpoint)))
    route = F.regexp_replace(
        F.regexp_replace(absolute_path, _REDUNDANT_SLASH_PATTERN, ""),
        _ID_SEGMENT_PATTERN,
        "/{id}",
    )
    # Restore the leading slash so a path with no segments normalizes to "/".
    return F.overlay(route, F.lit("/"), 1, 1)
