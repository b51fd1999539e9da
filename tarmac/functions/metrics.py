"""The standard delay, punctuality and cancellation metrics as aggregate expressions.

Every report computes the same six metrics over its own groups:

- flights: all rows, cancelled and diverted included
- avg_dep_delay, avg_arr_delay: mean of the non-null late minutes (early flights count as 0)
- dep_delayed_pct: 100 * departures flagged late / departures with a flag
- on_time_pct: 100 * arrivals flagged on time / arrivals with a flag
- cancelled_pct: 100 * cancelled rows / flights

A zero denominator gives null. Nothing is rounded.

The metrics follow from ten counts and sums that add up over any groups, so stored summaries
hold those and give the metrics of whatever they are added up to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SUMMARY_COLUMNS: tuple[str, ...] = (
    "flights",
    "avg_dep_delay",
    "avg_arr_delay",
    "dep_delayed_pct",
    "on_time_pct",
    "cancelled_pct",
)


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as double; null when the denominator is 0 or null."""
    return F.try_divide(F.lit(100.0) * numerator, denominator)


def flights() -> Column:
    return F.count(F.lit(1)).alias("flights")


def on_time_pct() -> Column:
    return pct(F.count_if(F.col("arr_del15") == 0), F.count("arr_del15")).alias("on_time_pct")


def dep_delayed_pct() -> Column:
    return pct(F.count_if(F.col("dep_del15") == 1), F.count("dep_del15")).alias("dep_delayed_pct")


def cancelled_pct() -> Column:
    return pct(F.count_if(F.col("cancelled") == 1), F.count(F.lit(1))).alias("cancelled_pct")


def summary_metrics() -> list[Column]:
    """The six standard metrics, in output order."""
    return [
        flights(),
        F.avg("dep_delay_new").alias("avg_dep_delay"),
        F.avg("arr_delay_new").alias("avg_arr_delay"),
        dep_delayed_pct(),
        on_time_pct(),
        cancelled_pct(),
    ]


# Counts and sums of a group of flights, in stored order. Added up, they give the metrics.
ADDITIVE_COLUMNS: tuple[str, ...] = (
    "flights",
    "cancelled_flights",
    "dep_known",
    "dep_minutes",
    "arr_known",
    "arr_minutes",
    "dep_flagged",
    "dep_late",
    "arr_flagged",
    "arr_on_time",
)


def additive_values() -> dict[str, Column]:
    """What one normalized flight adds to each of the additive columns; never null."""

    def known(name: str) -> Column:
        return F.col(name).isNotNull().cast("bigint")

    def equal(name: str, value: int) -> Column:
        return F.coalesce(F.col(name) == value, F.lit(False)).cast("bigint")

    return {
        "flights": F.lit(1).cast("bigint"),
        "cancelled_flights": equal("cancelled", 1),
        "dep_known": known("dep_delay_new"),
        "dep_minutes": F.coalesce("dep_delay_new", F.lit(0.0)),
        "arr_known": known("arr_delay_new"),
        "arr_minutes": F.coalesce("arr_delay_new", F.lit(0.0)),
        "dep_flagged": known("dep_del15"),
        "dep_late": equal("dep_del15", 1),
        "arr_flagged": known("arr_del15"),
        "arr_on_time": equal("arr_del15", 0),
    }


def metrics_of_sums(total: Callable[[str], Column] = F.col) -> list[Column]:
    """The six standard metrics from the additive columns; `total` adds a column up, if that is
    still to be done."""
    return [
        total("flights").alias("flights"),
        F.try_divide(total("dep_minutes"), total("dep_known")).alias("avg_dep_delay"),
        F.try_divide(total("arr_minutes"), total("arr_known")).alias("avg_arr_delay"),
        pct(total("dep_late"), total("dep_flagged")).alias("dep_delayed_pct"),
        pct(total("arr_on_time"), total("arr_flagged")).alias("on_time_pct"),
        pct(total("cancelled_flights"), total("flights")).alias("cancelled_pct"),
    ]
