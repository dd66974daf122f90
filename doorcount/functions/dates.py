"""Parsing of request date texts as the visits service accepts them.

Accepted forms, with nothing before or after the text:

* calendar dates ``yyyy-MM-dd`` and ``yyyyMMdd`` naming a real day of the
  years 0001 to 9999;
* ISO week dates ``yyyy-Www-d``, ``yyyyWwwd``, ``yyyy-Www`` and ``yyyyWww``
  (dashes everywhere or nowhere, day 1 to 7, default 1).  A week date is the
  Monday of ISO week 1 (the week holding 4 January) plus
  ``7 * (ww - 1) + (d - 1)`` days, and is valid only when that ISO week-year
  really has week ``ww``.

Everything else parses to NULL; the expression never raises, so one bad text
cannot fail a job over millions of requests.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the accepted texts.  ``\z`` anchors at the very end, so a
# trailing line break does not match (``$`` would allow one).
CALENDAR_PATTERN = r"^(?!0000)[0-9]{4}(-[0-9]{2}-[0-9]{2}|[0-9]{4})\z"
WEEK_DASHED_PATTERN = r"^(?!0000)([0-9]{4})-W([0-9]{2})(-([1-7]))?\z"
WEEK_COMPACT_PATTERN = r"^(?!0000)([0-9]{4})W([0-9]{2})([1-7])?\z"
LAST_DAY = date(9999, 12, 31)


def _week_date(text: Column, pattern: str, day_group: int) -> Column:
    year = F.regexp_extract(text, pattern, 1).try_cast("int")
    week = F.regexp_extract(text, pattern, 2).try_cast("int")
    day = F.coalesce(F.regexp_extract(text, pattern, day_group).try_cast("int"), F.lit(1))
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    week1_monday = F.date_add(jan4, -F.weekday(jan4))
    candidate = F.date_add(week1_monday, (week - 1) * 7 + (day - 1))
    in_year = F.extract(F.lit("YEAROFWEEK"), candidate) == year
    # Week dates late in ISO year 9999 fall in calendar year 10000, which no
    # client date type can hold; they are rejected like any invalid text.
    in_range = candidate <= F.lit(LAST_DAY)
    return F.when((week >= 1) & in_year & in_range, candidate)


def parse_open_date(col: Column | str) -> Column:
    """Date named by an open-date text, or NULL when the text is not accepted."""
    text = F.col(col) if isinstance(col, str) else col
    calendar = F.try_to_date(F.regexp_replace(text, "-", ""), "yyyyMMdd")
    return (
        F.when(text.rlike(CALENDAR_PATTERN), calendar)
        .when(text.rlike(WEEK_DASHED_PATTERN), _week_date(text, WEEK_DASHED_PATTERN, 4))
        .when(text.rlike(WEEK_COMPACT_PATTERN), _week_date(text, WEEK_COMPACT_PATTERN, 3))
    )
