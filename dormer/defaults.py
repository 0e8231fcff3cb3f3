"""Default dates for queries over an export.

These are fixed rather than read from the system clock so that query results are reproducible.
"""

from datetime import UTC, datetime

# Timestamp of the pipeline run that loads and cleans the export.
RUN_TIME = datetime(2026, 7, 1, tzinfo=UTC)
RUN_YEAR = RUN_TIME.year

# Cutoff between historical and recent loads: the start of the run year.
RECENT_SINCE = datetime(RUN_YEAR, 1, 1, tzinfo=UTC)

# The year in which the exported silver table was built.
ARCHIVE_YEAR = 2024
