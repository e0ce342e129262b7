"""Date and time arithmetic on timezone-naive UTC timestamps.

Spark's built-ins (``date_trunc``, ``unix_micros``, ``date_format``) first convert these values using
the session time zone. These helpers avoid that conversion, so results are the same in every session.
"""

import calendar
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    pmod,
    substring_index,
    translate,
    trunc,
)

HOUR = timedelta(hours=1)
EPOCH = datetime(1970, 1, 1)

# The hourly refresh starts at 10 minutes past the hour.
SCHEDULE_OFFSET = timedelta(minutes=10)

_MICROSECOND = "INTERVAL '0.000001' SECOND"


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def instant(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal in UTC."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(moment).isoformat()}'")


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def add_micros(timestamp: Column, micros: Column | int) -> Column:
    """Add an integer number of microseconds to ``timestamp``."""
    return timestamp + expr(_MICROSECOND) * micros


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact difference in microseconds, negative if ``end`` precedes ``start``."""
    return call_function("div", end - start, expr(_MICROSECOND))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / 1_000_000


def hours_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional hours."""
    return micros_between(start, end) / to_micros(HOUR)


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, counted from the Unix epoch."""
    epoch_micros = micros_between(instant(EPOCH), timestamp)
    width_micros = lit(to_micros(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def next_scheduled_run(timestamp: Column) -> Column:
    """Return the first scheduled start of the hourly refresh at or after ``timestamp``."""
    return add_micros(
        timestamp,
        pmod(
            micros_between(timestamp, instant(EPOCH + SCHEDULE_OFFSET)), to_micros(HOUR)
        ),
    )


def month_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def format_date(timestamp: Column) -> Column:
    """Format ``timestamp`` as an ISO date, e.g. ``2025-04-30``."""
    return timestamp.cast("date").cast("string")


def format_iso_seconds(timestamp: Column) -> Column:
    """Format ``timestamp`` as ISO 8601 truncated to seconds, e.g. ``2025-04-30T01:02:03+00:00``."""
    whole_seconds = substring_index(timestamp.cast("string"), ".", 1)
    return concat(translate(whole_seconds, " ", "T"), lit("+00:00"))


def subtract_months(day: date, months: int) -> date:
    """Subtract calendar months from ``day``, clamping to the last day of a shorter month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    month = month_index + 1
    return date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def format_run_key(moment: datetime) -> str:
    """Format ``moment`` as a path-safe run key that sorts chronologically.

    The key can be parsed with ``datetime.fromisoformat``.
    """
    return (
        as_utc(moment)
        .isoformat(timespec="microseconds")
        .replace("-", "")
        .replace(":", "")
    )
