"""Date and time arithmetic that is independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_micros,
    weekday,
)

MINUTES_PER_DAY = 24 * 60
SECONDS_PER_HOUR = 60 * 60

_EPOCH = datetime(1970, 1, 1)


def to_timestamp_ntz(day: Column, minutes: Column) -> Column:
    """Return the TIMESTAMP_NTZ that is `minutes` after the start of `day`."""
    epoch_minutes = unix_date(day).cast("bigint") * MINUTES_PER_DAY + minutes
    return timestamp_ntz_literal(_EPOCH) + epoch_minutes.cast("interval minute")


def hour_of(minutes: Column) -> Column:
    """Return the hour (0 to 23) of a time given in minutes since midnight."""
    return (minutes / 60).cast("int")


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def interval_start(timestamp: Column, seconds: int) -> Column:
    """Floor a TIMESTAMP_NTZ to the start of its interval, with intervals aligned to midnight."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    elapsed = (timestamp - midnight).cast("bigint")
    return timestamp_add("SECOND", elapsed - elapsed % seconds, midnight)


def calendar_day(day: date) -> Column:
    """Build a date literal for any year. A plain literal uses the JVM zone and legacy calendar."""
    return lit(day.isoformat()).cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def instant_to_utc_ntz(instant: Column) -> Column:
    """Convert an instant (TIMESTAMP) to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), timestamp_ntz_literal(_EPOCH)
    )


def utc_ntz_to_instant(utc_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to an instant (TIMESTAMP), as required for watermarks."""
    return timestamp_seconds(
        (utc_ntz - timestamp_ntz_literal(_EPOCH)).cast("decimal(20, 6)")
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)
