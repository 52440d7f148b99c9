"""Default dates for jobs. Jobs take their dates as parameters and never read the system clock."""

from datetime import date, datetime

AS_OF = datetime(2024, 4, 1)
"""Reference timestamp for evaluating schedules."""

FIRST_DAY = date(2024, 2, 1)
"""First day of the service's recorded history."""

CUTOVER = date(2024, 3, 1)
"""Boundary between previously loaded data and incoming data."""

TWO_BATCH_CUTOFFS = (CUTOVER,)
THREE_BATCH_CUTOFFS = (CUTOVER, date(2024, 3, 16))
"""Dates on which a new batch starts."""
