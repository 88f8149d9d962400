"""Arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

``date_trunc`` and ``unix_timestamp`` use the session time zone and shift timestamps that fall in
a daylight saving gap. These functions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def duration(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return F.expr(f"INTERVAL {seconds} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two timestamps, as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def time_bucket(timestamp_col: str, seconds: int) -> Column:
    """Return the index of the ``seconds``-wide time bucket that contains the timestamp."""
    return F.expr(f"CAST({timestamp_col} - {_EPOCH} AS BIGINT) DIV {seconds}")


def time_bucket_start(bucket_index: Column, seconds: int) -> Column:
    """Return the start timestamp of a ``time_bucket``."""
    return F.expr(_EPOCH) + duration(seconds) * bucket_index


def hour_start(timestamp_col: str) -> Column:
    """Truncate the timestamp to the hour."""
    return time_bucket_start(time_bucket(timestamp_col, HOUR), HOUR)


def day_fraction(timestamp_col: str) -> Column:
    """Return the fraction of the day elapsed at the timestamp, in the range [0, 1)."""
    return time_bucket(timestamp_col, 1) % DAY / DAY
