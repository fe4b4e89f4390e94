"""Ratio and byte-size formatting helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Binary size units, in increasing powers of 1024.
SIZE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB")


def safe_ratio(
    numerator: Column | str, denominator: Column | str, decimal_places: int
) -> Column:
    """Return the rounded quotient, or null if the denominator is zero."""
    return F.round(F.try_divide(numerator, denominator), decimal_places)


def readable_size(size: Column) -> Column:
    """Format a byte count using the largest unit in which it is at least 1, such as '3.50 KiB'."""
    formatted = F.format_string(f"%.2f {SIZE_UNITS[0]}", size.cast("double"))
    for power, unit in enumerate(SIZE_UNITS[1:], 1):
        scale = 1024**power
        formatted = F.when(
            size >= scale, F.format_string(f"%.2f {unit}", size / scale)
        ).otherwise(formatted)
    return formatted
