"""Percentiles and distinct counts over any run of months, from one stored summary per month.

A month of a route is summarized once, in sketches that merge: a quantile sketch of its arrival
delays and a distinct-count sketch of its flight numbers. Any window is the merger of its
months, so no question goes back to single flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.schema import ROUTE

#: Size of the quantile sketch; its ranks are off by about 0.3% of the flights, seldom more.
QUANTILE_SIZE = 1000
#: Size of the distinct-count sketch as a power of 2; its counts are off by about 1%.
DISTINCT_SIZE = 14

MONTHLY_TYPES = {"origin_airport_id": "bigint", "dest_airport_id": "bigint", "year": "int", "month": "int", "arrived": "bigint", "delays": "binary", "numbers": "binary"}


def monthly_delay_sketches(flights: DataFrame, value: str = "arr_delay_new") -> DataFrame:
    """Per route and month with a known `value`: flights with one (arrived), and the sketches of
    their values (delays) and of their carriers and flight numbers (numbers)."""
    number = F.concat_ws(" ", "op_unique_carrier", "op_carrier_fl_num")
    return flights.where(F.col(value).isNotNull()).groupBy(*ROUTE, "year", "month").agg(
        F.count("*").alias("arrived"), F.kll_sketch_agg_double(value, QUANTILE_SIZE).alias("delays"), F.hll_sketch_agg(number, DISTINCT_SIZE).alias("numbers")
    )


def trailing_route_delays(monthly: DataFrame, months: int = 12) -> DataFrame:
    """For every summarized route and month, over that month and the `months` - 1 before it:
    arrived (exact), p50, p90 and p99 of the delays, each one of them, and flight_numbers.

    Every summary goes to the later months it counts for, if the route has flights there.
    """
    if months < 1:
        raise ValueError("a window has at least one month")
    at = F.col("year") * 12 + F.col("month") - 1
    shown = monthly.select(*ROUTE, at.alias("at"))
    given = monthly.select(*ROUTE, "arrived", "delays", "numbers", F.explode(F.sequence(at, at + months - 1)).alias("at"))
    merged = given.join(shown, [*ROUTE, "at"], "left_semi").groupBy(*ROUTE, "at").agg(
        F.sum("arrived").alias("arrived"), F.kll_merge_agg_double("delays").alias("delays"), F.hll_union_agg("numbers").alias("numbers")
    )
    return merged.select(
        *ROUTE,
        F.floor(F.col("at") / 12).cast("int").alias("year"),
        (F.col("at") % 12 + 1).cast("int").alias("month"),
        "arrived",
        *(F.kll_sketch_get_quantile_double("delays", F.lit(q / 100)).alias(f"p{q}") for q in (50, 90, 99)),
        F.hll_sketch_estimate("numbers").alias("flight_numbers"),
    )
