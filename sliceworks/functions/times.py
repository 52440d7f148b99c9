"""Arithmetic on ``timestamp_ntz`` values interpreted as UTC.

Nothing here casts to a time-zone-aware timestamp, so results don't depend on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_sub, expr, lit, pmod

from sliceworks.functions import ColumnOrName, as_column

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(value: date | datetime) -> Column:
    """Create a timestamp literal. Dates map to midnight, and aware datetimes are converted to UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def start_of_day(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to midnight."""
    return as_column(timestamp).cast("date").cast("timestamp_ntz")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in whole microseconds."""
    return call_function("div", as_column(end) - as_column(start), expr(_MICROSECOND))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(_EPOCH), timestamp)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`epoch_micros`."""
    return timestamp_literal(_EPOCH) + expr(_MICROSECOND) * as_column(micros)


def floor_to_multiple(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to a multiple of ``step``, toward negative infinity."""
    return as_column(value) - pmod(value, lit(step))


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add a number of seconds to a timestamp."""
    return as_column(timestamp) + expr("INTERVAL '1' SECOND") * seconds


def last_complete_day(as_of: datetime) -> Column:
    """Return the latest day that is complete at ``as_of``."""
    return date_sub(timestamp_literal(as_of).cast("date"), 1)


def days_ago(n: int, as_of: ColumnOrName) -> Column:
    """Return the start of the day ``n`` days before ``as_of``."""
    return start_of_day(date_sub(as_column(as_of).cast("date"), n))
