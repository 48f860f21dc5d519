"""Default parameters for the named queries."""

from datetime import date

AS_OF = date(2024, 6, 7)
HISTORY_DAYS = 60
