"""Default reference timestamps for the named queries, used when no ``moment`` is given."""

from datetime import datetime, timezone

WEEK_START = datetime(2025, 2, 3, tzinfo=timezone.utc)
WEEK_END = datetime(2025, 2, 10, tzinfo=timezone.utc)

# Relevance before this timestamp is the baseline that later days are compared against.
BASELINE_END = datetime(2025, 2, 5, tzinfo=timezone.utc)

# Before-and-after comparisons split the log at this timestamp.
CHANGE_POINT = datetime(2025, 2, 7, tzinfo=timezone.utc)

# Models train on requests before this timestamp and score the rest.
TRAINING_END = datetime(2025, 2, 8, tzinfo=timezone.utc)

# Cutoffs for the two retention runs. Each run expires raw rows older than its cutoff.
EXPIRY_CUTOFFS = tuple(datetime(2025, 2, day, tzinfo=timezone.utc) for day in (5, 7))

# Start of the day whose traffic is forecast.
FORECAST_START = datetime(2025, 2, 9, tzinfo=timezone.utc)
