"""Timestamp and duration helpers. All arithmetic is in UTC, regardless of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from hoptrail.functions.columns import as_column

EPOCH = date(1970, 1, 1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# At this bucket width, one row in six is close enough to a boundary to be replicated into two buckets.
_BUCKET_WIDTH_FACTOR = 12
# Matches an ISO-8601 timestamp in UTC. Validating the calendar date is left to the cast.
_INSTANT_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?Z\z"
)


def parse_instant(column: str) -> Column:
    """Parse an ISO-8601 UTC string column into a timestamp truncated to microseconds, or null if invalid."""
    return when(col(column).rlike(_INSTANT_PATTERN), col(column).try_cast("timestamp"))


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> Column:
    """Convert ``duration`` to a seconds-only interval, which is unaffected by daylight saving time."""
    return expr(f"make_interval(0, 0, 0, 0, 0, 0, {duration.total_seconds():.6f})")


def is_within(
    left_ts: Column | str, right_ts: Column | str, limit: timedelta
) -> Column:
    """Check that two timestamps are at most ``limit`` apart, as a range condition that lets a stream evict state."""
    return as_column(right_ts).between(
        as_column(left_ts) - interval(limit), as_column(left_ts) + interval(limit)
    )


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole milliseconds from ``start`` to ``end``, truncating toward zero after subtracting."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1000))


def floor_to(value: Column, step: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def period_start(timestamp: Column | str, period_length: timedelta) -> Column:
    """Return the start of the fixed-length period, such as the hour, that contains ``timestamp``."""
    return timestamp_micros(floor_to(unix_micros(timestamp), micros(period_length)))


def period_no(timestamp: Column | str, period_length: timedelta) -> Column:
    """Return the index of the period containing ``timestamp``, numbered consecutively from the Unix epoch."""
    return call_function(
        "div",
        floor_to(unix_micros(timestamp), micros(period_length)),
        lit(micros(period_length)),
    )


def time_bucket(timestamp: Column | str, limit: timedelta) -> Column:
    """Return the time bucket of ``timestamp``, as an extra join key for rows that are at most ``limit`` apart.

    This spreads a long-lived key across many tasks and only compares rows that are close in time.
    """
    return floor_to(unix_micros(timestamp), _bucket_width(limit))


def candidate_time_buckets(timestamp: Column | str, limit: timedelta) -> Column:
    """Return the buckets to probe from the other side of a ``time_bucket`` join: one, or two near a boundary."""
    bounds = (
        unix_micros(timestamp) - micros(limit),
        unix_micros(timestamp) + micros(limit),
    )
    return array_distinct(
        array(*[floor_to(bound, _bucket_width(limit)) for bound in bounds])
    )


def _bucket_width(limit: timedelta) -> int:
    return max(_BUCKET_WIDTH_FACTOR * micros(limit), 1)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_no(timestamp, DAY).cast("int"))


def midnight(day: date) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return timestamp_micros(lit(micros(day - EPOCH)))
