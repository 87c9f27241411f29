"""Date and time arithmetic on ``timestamp_ntz`` values.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, to_date, trunc

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def parse_day(day: str | date) -> date:
    """Parse a YYYY-MM-DD date, raising ``ValueError`` for any other format or an invalid date."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(day)):
        raise ValueError(f"{day!r} is not a day written as YYYY-MM-DD")
    return date.fromisoformat(str(day))


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return to_date(timestamp)


def truncate_to_week(timestamp: Column | str) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return trunc(truncate_to_day(timestamp), "week")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(truncate_to_day(timestamp)) + make_dt_interval(
        hours=hour(timestamp)
    )


def start_of_day(day: Column) -> Column:
    """Return midnight at the start of a date."""
    return day.cast("timestamp_ntz")


def duration(*, days: int = 0, hours: int = 0, minutes: int = 0) -> Column:
    """Build a day-time interval to add to a timestamp or compare with a timestamp difference."""
    return make_dt_interval(lit(days), lit(hours), lit(minutes))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(19,6)")


def is_within_day(
    timestamp: Column, day: date, *, next_midnight: bool = True
) -> Column:
    """Check whether a timestamp is in a single-day load window, which includes the next midnight by default."""
    start = start_of_day(lit(day.isoformat()))
    end = start + duration(days=1)
    return (timestamp >= start) & (
        (timestamp <= end) if next_midnight else (timestamp < end)
    )
