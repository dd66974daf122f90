"""Column expressions shared by the operators (all JVM-side built-ins)."""

from doorcount.functions.calendar import (
    hour_of,
    is_closed_day,
    is_open_slot,
    open_day_calendar,
    week_start,
)
from doorcount.functions.dates import parse_open_date
from doorcount.functions.numbers import round_half_even, truncate_toward_zero

__all__ = [
    "hour_of",
    "is_closed_day",
    "is_open_slot",
    "open_day_calendar",
    "parse_open_date",
    "round_half_even",
    "truncate_toward_zero",
    "week_start",
]
