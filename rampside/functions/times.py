"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rampside.functions.values import as_column

MICROSECOND = timedelta(microseconds=1)
# Timestamps have microsecond precision. Interpolated quantiles are rounded to match before any
# comparison or further rounding, so that floating-point error cannot break ties.
SECOND_DECIMALS = 6

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `F.lit` would attach the local time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Build a day-time interval literal."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def periods_between(
    start: Column | str, end: Column | str, period: timedelta
) -> Column:
    """Return the number of whole periods from `start` to `end`.

    Uses subtraction because `timestampdiff` converts through the session time zone and is off by
    an hour around daylight saving time (DST) transitions.
    """
    return F.call_function(
        "div", as_column(end) - as_column(start), interval_literal(period)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return signed, fractional seconds from `start` to `end`, or null if either is null."""
    return periods_between(start, end, MICROSECOND) / 1e6


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the floor of `seconds_between`, so -0.5 becomes -1."""
    return F.floor(seconds_between(start, end)).cast("double")


def add_seconds(timestamp: Column | str, seconds: Column | str) -> Column:
    """Add `seconds` to `timestamp`."""
    return as_column(timestamp) + interval_literal(timedelta(seconds=1)) * as_column(
        seconds
    )


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the order-preserving index of the time bucket containing `timestamp`."""
    return periods_between(timestamp_literal(_EPOCH), timestamp, width)
