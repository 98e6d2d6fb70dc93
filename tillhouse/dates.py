"""Default reporting period and cutoff dates for jobs. All times are UTC."""

from datetime import date, datetime

AS_OF = datetime(2024, 5, 1)
TODAY = AS_OF.date()

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 4, 30)

# Train/test split: models train on data before this date and are evaluated on the rest.
TRAINING_END = date(2024, 4, 1)

# Event data before this date is considered complete, including late arrivals.
SETTLED_BEFORE = date(2024, 4, 1)
