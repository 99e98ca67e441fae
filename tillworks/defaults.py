"""Default dates shared by the jobs.

Jobs take their run date as a parameter and never from the system clock, so reruns are reproducible.
"""

from datetime import date, datetime

BUSINESS_DAY = date(2025, 2, 28)
BUSINESS_DAY_END = datetime(2025, 3, 1)
STATUS_FEED_START = datetime(2024, 9, 1)
STATUS_FEED_FIRST_DAY = STATUS_FEED_START.date()
SNAPSHOT_TIME = datetime(2025, 1, 15)
