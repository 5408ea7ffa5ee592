"""UTC calendar helpers for event times.

Event times are wall-clock UTC values. Dates, months and hours are taken from those
values directly, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour [h, h+1), keeping the column's timestamp type.

    A tumbling window is aligned to the epoch, so it does not depend on the session zone,
    unlike ``date_trunc``.
    """
    return F.window(ts, "1 hour").start


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, as a double with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1e6)
