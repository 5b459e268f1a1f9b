"""Date and time functions for timezone-naive timestamps. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_format,
    datediff,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    month,
    sequence,
    to_date,
    transform,
    trunc,
    unix_date,
    year,
)

MINUTES_PER_DAY = 24 * 60


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return to_date(timestamp)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which is affected by the session time zone and DST."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def format_month(timestamp: Column | str) -> Column:
    """Format a timestamp as 'yyyy-MM'."""
    return date_format(truncate_to_day(timestamp), "yyyy-MM")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar days, e.g. 1 from 23:59 to 00:01."""
    return datediff(end, start).cast("long")


def months_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar months, e.g. 1 from 31 December to 1 January."""
    return ((year(end) - year(start)) * 12 + month(end) - month(start)).cast("long")


def each_day(first: Column, last: Column) -> Column:
    """Return an array of dates from `first` to `last`, inclusive."""
    return transform(
        sequence(lit(0), datediff(last, first)), lambda offset: date_add(first, offset)
    )


def each_month(first: Column, last: Column) -> Column:
    """Return an array of month start dates from `first` to `last`, inclusive."""
    offsets = sequence(lit(0), months_between(first, last).cast("int"))
    return transform(offsets, lambda offset: add_months(first, offset))


def minutes_interval(minutes: int) -> Column:
    """Return a day-time interval of the given number of minutes."""
    return make_dt_interval(mins=lit(minutes))


def time_bucket(timestamp: Column | str, bucket_minutes: int) -> Column:
    """Return the timestamp's bucket index, counting buckets of `bucket_minutes` from the Unix epoch."""
    epoch_minutes = (
        unix_date(truncate_to_day(timestamp)).cast("long") * MINUTES_PER_DAY
        + hour(timestamp) * 60
        + minute(timestamp)
    )
    return floor(epoch_minutes / bucket_minutes)
