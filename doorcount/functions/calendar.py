"""Opening calendar: closed weekdays, open hours, ISO weeks.

All expressions work on DATE and TIMESTAMP_NTZ values, so results never
depend on the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorcount.config import CLOSE_HOUR, CLOSED_WEEKDAYS, OPEN_HOUR


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_of(ts: Column | str) -> Column:
    """Wall-clock hour 0 to 23 of a timestamp, as an int."""
    return F.hour(_c(ts)).cast("int")


def is_closed_day(open_date: Column | str, closed_weekdays=CLOSED_WEEKDAYS) -> Column:
    """True when the date falls on a closing weekday (Monday = 0 ... Sunday = 6)."""
    return F.weekday(_c(open_date)).isin(list(closed_weekdays))


def is_open_hour(hour: Column | str, open_hour: int = OPEN_HOUR,
                 close_hour: int = CLOSE_HOUR) -> Column:
    h = _c(hour)
    return (h >= open_hour) & (h < close_hour)


def is_open_slot(open_date: Column | str, hour: Column | str,
                 closed_weekdays=CLOSED_WEEKDAYS) -> Column:
    """True for an hour within opening hours of a day that is not closed."""
    return is_open_hour(hour) & ~is_closed_day(open_date, closed_weekdays)


def open_day_calendar(start: date, end: date, closed_weekdays=CLOSED_WEEKDAYS) -> Column:
    """Array of the open dates from ``start`` to ``end`` inclusive."""
    if start > end:
        raise ValueError(f"empty span: start {start} is after end {end}")
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    closed = list(closed_weekdays)
    return F.filter(days, lambda d: ~F.weekday(d).isin(closed))


def open_hours(open_hour: int = OPEN_HOUR, close_hour: int = CLOSE_HOUR) -> Column:
    """Array of the opening hours, e.g. 8 to 19."""
    return F.sequence(F.lit(open_hour), F.lit(close_hour - 1))


def week_start(open_date: Column | str) -> Column:
    """Monday of the ISO week holding the date."""
    d = _c(open_date)
    return F.date_add(d, -F.weekday(d))
