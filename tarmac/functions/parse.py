"""Conversions of landed text and numbers into typed values, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z, since $ also matches before a final line break.
# Flight dates are reported as 'M/D/YYYY h:mm:ss AM' with one- or two-digit month, day and hour.
FLIGHT_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} (AM|PM)\z"

# A plain decimal numeral: optional sign, digits with an optional fraction, no exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
INTEGER_PATTERN = r"^[+-]?\d+\z"
# Numerals a CSV reader accepts for a floating-point column, including an exponent.
FLOAT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


# Reporting files stamp every flight date at midnight in this exact clock text.
MIDNIGHT_CLOCK = "12:00:00 AM"


def parse_flight_date(c: Column) -> Column:
    """Parse the flight-date text to timestamp_ntz; anything else (wrong layout, impossible date,
    two-digit year, missing time, trailing text) becomes null.

    One regex checks the layout and try_to_date parses the calendar date (null for February 30).
    The usual midnight clock needs nothing more; any other clock is added as an interval. No
    session time zone is involved.
    """
    date_text = F.split_part(c, F.lit(" "), F.lit(1))
    clock_text = F.substring_index(c, " ", -2)
    day = F.try_to_date(date_text, "M/d/yyyy").cast("timestamp_ntz")
    return F.when(
        c.rlike(FLIGHT_DATE_PATTERN),
        F.when(clock_text == MIDNIGHT_CLOCK, day).otherwise(_add_clock(day, clock_text)),
    )


def _add_clock(day: Column, clock_text: Column) -> Column:
    """day + the 'h:mm:ss AM|PM' clock; null when the hour is not 1-12 or minutes/seconds exceed 59."""
    hms = F.split_part(clock_text, F.lit(" "), F.lit(1))
    hour12, minute, second = (F.split_part(hms, F.lit(":"), F.lit(i)).try_cast("int") for i in (1, 2, 3))
    pm = F.split_part(clock_text, F.lit(" "), F.lit(2)) == "PM"
    hour24 = F.when(pm, hour12 % 12 + 12).otherwise(hour12 % 12)
    valid = hour12.between(1, 12) & (minute < 60) & (second < 60)
    return F.when(valid, day + F.make_dt_interval(F.lit(0), hour24, minute, second.cast("decimal(18,6)")))


def flag_from_text(c: Column) -> Column:
    """A 0/1 flag reported as text: a plain decimal numeral is truncated toward zero
    ('1.00' -> 1, '0.7' -> 0, '1.9' -> 1); other text or null becomes 0."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double").try_cast("int")).otherwise(F.lit(0))


def not_nan(c: Column) -> Column:
    """NaN is a missing value in the source; keep it out of comparisons and averages."""
    return F.nanvl(c, F.lit(None).cast("double"))


def flag_from_number(c: Column) -> Column:
    """A 0/1 flag reported as a double: NaN becomes null, the rest becomes int."""
    return not_nan(c.cast("double")).try_cast("int")


def number_from_text(c: Column, spark_type: str) -> Column:
    """Parse numeric text for an int, bigint or double column; text that is not a number is null."""
    pattern = FLOAT_PATTERN if spark_type == "double" else INTEGER_PATTERN
    return F.when(c.rlike(pattern), c.try_cast(spark_type))
