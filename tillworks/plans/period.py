"""Default reporting period for jobs."""

from datetime import date, datetime

# The start date is inclusive and the end date is exclusive.
START_DATE = date(2024, 1, 1)
END_DATE = date(2025, 2, 1)

# Reference timestamps for freshness checks on the warehouse and on the exports, which cover one more month.
AS_OF = datetime(2025, 2, 1, 12)
EXPORTS_AS_OF = datetime(2025, 3, 1, 12)
