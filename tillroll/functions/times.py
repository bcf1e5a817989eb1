"""Time-zone-free timestamp helpers.

All event and processing times are naive UTC (TIMESTAMP_NTZ). Literals and
arithmetic here never pass through the session time zone, so results are
the same whatever ``spark.sql.session.timeZone`` a cluster runs with.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def ntz(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal of a naive datetime."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def ntz_from_epoch_seconds(seconds: Column) -> Column:
    """TIMESTAMP_NTZ of seconds since 1970-01-01 00:00:00."""
    return F.timestamp_add("SECOND", seconds.cast("bigint"), F.lit(EPOCH).cast("timestamp_ntz"))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_since_epoch(ts: Column) -> Column:
    """Whole hours from 1970-01-01 00:00:00 to ``ts`` (an hour bucket)."""
    return F.timestamp_diff("HOUR", F.lit(EPOCH).cast("timestamp_ntz"), ts)
