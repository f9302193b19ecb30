"""Default dates for jobs.

These are constants rather than values from the system clock, so job output is reproducible.
"""

from datetime import UTC, date, datetime

FIRST_MONTH = date(2021, 1, 1)
REPORT_DATE = date(2024, 12, 31)
LOAD_TIME = datetime(2025, 4, 1, tzinfo=UTC)
CLOSING_QUARTER = date(2025, 1, 1)
ARCHIVE_BEFORE = date(2023, 1, 1)
