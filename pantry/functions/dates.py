"""Date and time differences with the boundary-counting meaning used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1970-01-04 was a Sunday; weeks counted from it break at Sundays.
SUNDAY_EPOCH = "1970-01-04"


def sunday_week_index(d) -> Column:
    """Number of the Sunday-to-Saturday week holding date d."""
    return F.floor(F.datediff(d, F.lit(SUNDAY_EPOCH).cast("date")) / 7).cast("long")


EPOCH_NTZ = "1970-01-01 00:00:00"


def _minute_number(t) -> Column:
    seconds = F.timestamp_diff("SECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), t)
    return F.floor(seconds / 60).cast("long")


def minute_boundaries(start, end) -> Column:
    """Minute boundaries crossed from start to end: 10:00:50 to 10:02:10 is 2.

    Works on timestamp_ntz values directly, so the session time zone plays no part.
    """
    return _minute_number(end) - _minute_number(start)


def seconds_between(start, end) -> Column:
    """Whole seconds from start to end (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", start, end)
