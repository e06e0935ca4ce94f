"""Date and time expressions. Timestamps are truncated in UTC, regardless of session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, timestamp_micros

from plantledger.functions.columns import floor_div

# Sentinel end date that the source systems use for open-ended periods.
OPEN_END_DATE = date(9999, 12, 31)


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_number(timestamp: str, duration: timedelta) -> Column:
    """Return the index of the timestamp's tumbling window, counted from the Unix epoch."""
    return floor_div(f"unix_micros({timestamp})", to_microseconds(duration))


def period_start(timestamp: str, duration: timedelta) -> Column:
    """Return the start of the tumbling window that contains the timestamp."""
    return timestamp_micros(
        period_number(timestamp, duration) * to_microseconds(duration)
    )


def utc_date(timestamp: str) -> Column:
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))


def seconds_between(start: str, end: str) -> Column:
    """Return the number of seconds from start to end, rounded down."""
    return floor_div(f"unix_micros({end}) - unix_micros({start})", 1_000_000)
