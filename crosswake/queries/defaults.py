"""Default reporting period for the named queries."""

from datetime import date, datetime

HISTORY_START = date(2023, 12, 4)
HISTORY_END = date(2024, 1, 31)

# The last loaded day, the label of the week it completes, and the load timestamp for both.
REPORT_DAY = date(2024, 1, 28)
REPORT_LABEL = date(2024, 1, 29)
LOADED_AT = datetime(2024, 1, 29, 0, 15)

# The latest week label among the stored weekly records pending publication.
PUBLISH_LABEL = date(2023, 12, 4)
