"""Fixed dates and timestamps that make the results of the named queries reproducible."""

from datetime import date, datetime

# Timestamp of the nightly run that the queries perform.
RUN_TIME = datetime(2027, 1, 4, 2)

# Timestamp of the first run for queries that track a table across two runs. That run sees only rows
# loaded before this time; the second run, at RUN_TIME, sees all rows.
EARLIER_RUN_TIME = datetime(2025, 1, 1)

# Start (inclusive) and end (exclusive) of the quarter used for the fact table range read.
REPORT_QUARTER = (datetime(2025, 4, 1), datetime(2025, 7, 1))

# First forecast month. Only earlier facts are used for training.
FORECAST_START = date(2026, 1, 1)
