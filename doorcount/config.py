"""Business constants of the visits service and the reporting defaults."""

from __future__ import annotations

from datetime import date

# Opening hours: hour h is open when OPEN_HOUR <= h < CLOSE_HOUR (08:00 to 20:00).
OPEN_HOUR = 8
CLOSE_HOUR = 20

# Closing weekdays in Spark's ``weekday`` numbering (Monday = 0 ... Sunday = 6).
CLOSED_WEEKDAYS = (6,)

# Fault probabilities assumed for a catalog door that has none configured.
DEFAULT_PCT_DYSFUNCTION = 0.05
DEFAULT_PCT_BREAKDOWN = 0.015

# An undercounting sensor reports a tenth of the true count.
UNDERCOUNT_FACTOR = 0.1
# Multiplying by ten undoes a logged undercount.
CORRECTION_FACTOR = 10.0

# A reading below RATIO times its expected visits is taken for an undercount.
DYSFUNCTION_RATIO = 0.2

# Reporting span used by the scheduled jobs unless a caller passes another one.
DEFAULT_START = date(2026, 1, 5)
DEFAULT_END = date(2026, 3, 29)

# Messages of the visits service; braces take the request's texts as written.
MSG_MISSING = "Missing door_name or open_date"
MSG_UNKNOWN_DOOR = "The door %s does not exist in the database"
MSG_BAD_DATE = "Error on input date %s, date format is yyyy-mm-dd"
MSG_CLOSED_DAY = "Error, weekday selected is a Sunday, no data provided"
MSG_NO_DATA = "No readings for the day %s and the %s door"
MSG_OK = "Successfully fetched visits for the day %s and the %s door"
