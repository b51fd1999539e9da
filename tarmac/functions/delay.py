"""Derived delay and distance measures defined by the on-time reporting field dictionary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.clock import minute_of_day

LATE_MINUTES = 15
DELAY_GROUP_MIN, DELAY_GROUP_MAX = -2, 12
DISTANCE_BAND_MILES, DISTANCE_GROUP_MAX = 250, 11


def delay_indicator(minutes: Column, threshold: int = LATE_MINUTES) -> Column:
    """1 when minutes >= threshold (15 counts as late), 0 below, null when null."""
    return (minutes >= threshold).cast("int")


def signed_delay(scheduled: Column, actual: Column, late_minutes: Column) -> Column:
    """Actual minus scheduled minutes, negative when early.

    Late minutes above 0 are used as reported. Otherwise the flight left at or before its
    schedule, and the early minutes come from the two clocks, wrapping across midnight:
    -((scheduled - actual) mod 1440). Null when the minutes or either clock is null.
    """
    early = -F.pmod(minute_of_day(scheduled) - minute_of_day(actual), F.lit(1440))
    unknown = late_minutes.isNull() | scheduled.isNull() | actual.isNull()
    return (
        F.when(unknown, F.lit(None).cast("double"))
        .when(late_minutes > 0, late_minutes)
        .otherwise(early.cast("double"))
    )


def delay_group(signed_minutes: Column) -> Column:
    """15-minute band of a signed delay, floor(m / 15) clamped to -2..12; null stays null."""
    band = F.floor(signed_minutes / LATE_MINUTES)
    return F.when(
        signed_minutes.isNotNull(),
        F.least(F.lit(DELAY_GROUP_MAX), F.greatest(F.lit(DELAY_GROUP_MIN), band)).cast("int"),
    )


def distance_group(miles: Column) -> Column:
    """250-mile band 1..11 of a distance: 249 -> 1, 250 -> 2, 2500 and more -> 11; null stays null."""
    band = F.floor(miles / DISTANCE_BAND_MILES) + 1
    return F.when(miles.isNotNull(), F.least(F.lit(DISTANCE_GROUP_MAX), band).cast("int"))
