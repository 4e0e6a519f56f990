"""Date and duration expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_micros, unix_seconds

SECONDS_PER_DAY = 86_400
MICROSECONDS_PER_HOUR = 3_600_000_000


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / MICROSECONDS_PER_HOUR
