"""UTC time arithmetic.

All calculations use microseconds since the Unix epoch. Unlike ``date_trunc``, ``to_date`` and
day intervals, they do not depend on the session time zone.
"""

from collections.abc import Collection
from datetime import datetime, timedelta, timezone
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Maximum number of gaps between time buckets, widest first, that a pushed-down filter skips.
_MAX_SKIPPED_GAPS = 8


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def at(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal. Naive datetimes are assumed to be UTC."""
    return F.timestamp_micros(F.lit(to_micros(to_utc(dt) - EPOCH)))


def shift_timestamp(instant: Column | str, offset: timedelta) -> Column:
    """Add ``offset``, which may be negative, to a timestamp."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full bigint range."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket_index(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket containing the timestamp."""
    return floor_div(F.unix_micros(instant), to_micros(width))


def time_bucket_start(index: Column, width: timedelta) -> Column:
    """Return the start timestamp of a time bucket; the inverse of ``time_bucket_index``."""
    return F.timestamp_micros(index.cast("long") * to_micros(width))


def in_time_buckets(
    instant: str, indices: Collection[int | None], width: timedelta
) -> Column:
    """Build a predicate for timestamps in the given buckets. ``None`` matches null timestamps.

    The predicate includes a few timestamp ranges so the scan can skip the files between them.
    """
    ts = F.col(instant)
    sorted_indices = sorted(index for index in indices if index is not None)
    gaps = sorted(pairwise(sorted_indices), key=lambda gap: gap[0] - gap[1])[
        :_MAX_SKIPPED_GAPS
    ]
    bounds = sorted(
        [
            *sorted_indices[:1],
            *sorted_indices[-1:],
            *(bound for gap in gaps for bound in gap),
        ]
    )
    in_ranges = F.lit(False)
    for first, last in zip(bounds[::2], bounds[1::2]):
        start, stop = (
            time_bucket_start(F.lit(index), width) for index in (first, last + 1)
        )
        in_ranges |= (ts >= start) & (ts < stop)
    in_buckets = in_ranges & time_bucket_index(ts, width).isin(sorted_indices)
    return in_buckets | ts.isNull() if None in indices else in_buckets


def floor_time(instant: Column | str, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its time bucket."""
    epoch_micros = F.unix_micros(instant)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(width)))
    )


def utc_hour(instant: Column | str = "timestamp") -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return floor_time(instant, HOUR)


def utc_day(instant: Column | str = "timestamp") -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(time_bucket_index(instant, DAY).cast("int"))


def hour_label(instant: Column | str = "timestamp") -> Column:
    """Format the timestamp's UTC date and hour as a directory name, such as ``2025-02-03T05``."""
    return F.concat(
        utc_day(instant).cast("string"), F.format_string("T%02d", hour_of_day(instant))
    )


def utc_week(instant: Column | str = "timestamp") -> Column:
    """Return the week index since the epoch, with weeks starting on Monday 00:00 UTC."""
    return time_bucket_index(shift_timestamp(instant, EPOCH.weekday() * DAY), WEEK)


def hour_of_day(instant: Column | str = "timestamp") -> Column:
    """Return the timestamp's UTC hour of day, from 0 to 23."""
    return F.pmod(time_bucket_index(instant, HOUR), F.lit(24)).cast("int")
