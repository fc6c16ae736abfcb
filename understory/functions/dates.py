"""Date expressions evaluated in UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: str) -> Column:
    """Return the Monday that starts the UTC week of a timestamp."""
    day = utc_day(timestamp)
    return F.date_sub(day, F.weekday(day))
