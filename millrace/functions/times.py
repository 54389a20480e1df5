"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc)


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(micros(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(period_index.cast("bigint") * micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour_start(timestamp: Column | str) -> Column:
    return period_start(period_number(timestamp, HOUR), HOUR)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def add_interval(timestamp: Column | str, duration: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros(duration))
