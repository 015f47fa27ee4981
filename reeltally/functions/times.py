"""Date and window helpers for Unix timestamps in seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, pmod, when

SECONDS_PER_DAY = 86_400

# The first second of the year 1 and the last second of the year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def valid_epoch_or_null(ts: Column) -> Column:
    """Return the Unix timestamp, or null if it is out of range for dates and windows."""
    return when(ts.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), ts)


def to_utc_date(ts: Column) -> Column:
    """Convert a Unix timestamp to a UTC date; -1 maps to 1969-12-31."""
    return date_from_unix_date(floor(ts / SECONDS_PER_DAY).cast("int"))


def floor_to_window(ts: Column, window_seconds: Column | int) -> Column:
    """Floor a Unix timestamp to the start of its half-open, epoch-aligned tumbling window."""
    return ts - pmod(ts, window_seconds)
