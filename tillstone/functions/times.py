"""Conversions for `timestamp_ntz` values interpreted as UTC, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000


def time_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal. Aware datetimes are converted to UTC; naive ones are assumed to be UTC."""
    if timestamp.utcoffset() is not None:
        timestamp = (timestamp - timestamp.utcoffset()).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ'{timestamp.isoformat(' ')}'")


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.call_function(
        "div", timestamp - F.expr(_EPOCH), F.expr("INTERVAL '0.000001' SECOND")
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch, rounding down."""
    return floor_div(epoch_micros(timestamp), MICROS_PER_SECOND)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert whole seconds since the Unix epoch to a timestamp."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))
