"""Clock times reported as the number hhmm, where 2400 also means midnight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIDNIGHT = 2400

# Time-of-day buckets of the scheduled departure hour, in the order they are tested.
TIME_BUCKETS: tuple[tuple[int, int, str], ...] = (
    (0, 5, "Late Night/Early Morning"),
    (6, 11, "Morning"),
    (12, 16, "Afternoon"),
    (17, 20, "Evening"),
)
OTHER_BUCKET = "Night"


def fix_midnight(c: Column) -> Column:
    """2400 becomes 0; the flight date is not moved."""
    return F.when(c == MIDNIGHT, F.lit(0)).otherwise(c)


def clock_hour(c: Column) -> Column:
    """floor(hhmm / 100) as int; null stays null (floor, not truncation, for negative values)."""
    return F.floor(c / 100).cast("int")


def minute_of_day(c: Column) -> Column:
    """Minutes after midnight of an hhmm clock: hours * 60 + minutes."""
    return F.floor(c / 100) * 60 + F.pmod(c, F.lit(100))


def time_bucket(hour: Column) -> Column:
    """Label an hour: 0-5, 6-11, 12-16, 17-20 as named; any other value 'Night'; null stays null."""
    expr = None
    for low, high, label in TIME_BUCKETS:
        cond = hour.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(hour.isNotNull(), OTHER_BUCKET)


def time_block(hhmm: Column) -> Column:
    """Hourly block of a clock time: hours 0-5 (midnight included) share '0001-0559',
    later hours give 'HH00-HH59'; null stays null. Apply after the midnight fix."""
    h = clock_hour(fix_midnight(hhmm))
    return F.when(h.between(0, 5), F.lit("0001-0559")).when(
        h.isNotNull(), F.format_string("%02d00-%02d59", h, h)
    )
