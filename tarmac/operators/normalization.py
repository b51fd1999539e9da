"""Normalization: calendar parts, clock hours, time bucket and delay repair on cleaned flights.

Every step is a projection over cleaned rows, so normalization adds no shuffle; only the
opt-in midnight rollover, which can make two rows share a key, deduplicates again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import per_context
from tarmac.functions.clock import clock_hour, fix_midnight, time_bucket
from tarmac.operators.cleaning import keep_first_per_key
from tarmac.schema import CLOCK_COLUMNS, FLIGHT_COLUMNS, HOUR_COLUMNS, KEY, LANDING_ORDER, NORMALIZED_COLUMNS

DELAY_VALUES: tuple[str, ...] = ("dep_delay_new", "arr_delay_new", "dep_del15", "arr_del15")
FLAG_REPAIRS: tuple[tuple[str, str], ...] = (("dep_del15", "dep_delay_new"), ("arr_del15", "arr_delay_new"))


def date_parts(df: DataFrame, date_col: str = "fl_date") -> DataFrame:
    """Add year, quarter, month, day_of_week (Monday 1 .. Sunday 7) and day_of_month."""
    return df.withColumns(_date_part_columns(date_col))


@per_context
def _date_part_columns(date_col: str) -> dict[str, Column]:
    d = F.col(date_col)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "day_of_week": (F.weekday(d) + 1).cast("int"),
        "day_of_month": F.dayofmonth(d),
    }


def fix_midnight_clocks(df: DataFrame, clocks: tuple[str, ...] = CLOCK_COLUMNS) -> DataFrame:
    """2400 becomes 0 in the four clock columns; the date does not move."""
    return df.withColumns(_midnight_columns(tuple(clocks)))


@per_context
def _midnight_columns(clocks: tuple[str, ...]) -> dict[str, Column]:
    return {c: fix_midnight(F.col(c)) for c in clocks}


def extract_hours(df: DataFrame) -> DataFrame:
    """crs_dep_hour, crs_arr_hour, dep_hour, arr_hour = floor(clock / 100); null stays null."""
    return df.withColumns(_hour_columns())


@per_context
def _hour_columns() -> dict[str, Column]:
    return {h: clock_hour(F.col(c)) for h, c in HOUR_COLUMNS.items()}


def add_time_bucket(df: DataFrame, hour_col: str = "crs_dep_hour") -> DataFrame:
    return df.withColumns(_bucket_column(hour_col))


@per_context
def _bucket_column(hour_col: str) -> dict[str, Column]:
    return {"time_bucket": time_bucket(F.col(hour_col))}


def null_cancelled_delays(df: DataFrame) -> DataFrame:
    """Where cancelled = 1, the delay minutes and delay flags become null.
    Clock times and cause minutes are left as reported."""
    return df.withColumns(_cancelled_columns())


@per_context
def _cancelled_columns() -> dict[str, Column]:
    cancelled = F.col("cancelled") == 1
    return {c: F.when(~cancelled, F.col(c)) for c in DELAY_VALUES}


def repaired_flag(flag: Column, minutes: Column) -> Column:
    """A flag 1 under 15 minutes becomes 0, a flag 0 over 15 minutes becomes 1; exactly 15,
    a null flag or null minutes leave the flag unchanged."""
    return F.when((flag == 1) & (minutes < 15), F.lit(0)).when((flag == 0) & (minutes > 15), F.lit(1)).otherwise(flag)


def reconcile_delay_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(_repair_columns())


@per_context
def _repair_columns() -> dict[str, Column]:
    return {f: repaired_flag(F.col(f), F.col(m)) for f, m in FLAG_REPAIRS}


def normalize_rows(clean: DataFrame, repair_flags: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 43 normalized columns from cleaned flights, one row per cleaned row, after any
    `keep` columns. With `repair_flags` off, cancelled delays are nulled but the delay flags
    are left as reported."""
    out = (
        clean.transform(date_parts)
        .transform(fix_midnight_clocks)
        .transform(extract_hours)
        .transform(add_time_bucket)
        .transform(null_cancelled_delays)
    )
    if repair_flags:
        out = out.transform(reconcile_delay_flags)
    return out.select(*keep, *NORMALIZED_COLUMNS)


def roll_midnight_departures(df: DataFrame, anchor: str = "crs_dep_time") -> DataFrame:
    """Move fl_date one day later where the anchor clock reads 2400 (before the midnight fix)."""
    moved = F.col("fl_date") + F.expr("INTERVAL 1 DAY")
    return df.withColumn("fl_date", F.when(F.col(anchor) == 2400, moved).otherwise(F.col("fl_date")))


def normalize_with_rollover(conformed_first: DataFrame, anchor: str = "crs_dep_time") -> DataFrame:
    """Normalize with the opt-in rule that a departure scheduled at 2400 belongs to the next day.

    Input: cleaned rows that still carry the landing-order columns. After the date moves, a row
    can share its key with another; the one whose source line lands first is kept.
    """
    rolled = roll_midnight_departures(conformed_first, anchor)
    deduped = keep_first_per_key(rolled, KEY, LANDING_ORDER, FLIGHT_COLUMNS)
    return normalize_rows(deduped)
