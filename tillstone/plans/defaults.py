"""Default parameters shared across jobs."""

from datetime import datetime

# Jobs never read the system clock, so reruns are deterministic. Scheduled runs pass their own timestamp.
AS_OF = datetime(2026, 6, 1, 12)
AS_OF_DATE = AS_OF.date()

RETENTION_DAYS = 90
SHARDS = 2
