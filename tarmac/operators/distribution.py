"""Delay distributions: exact and approximate percentiles, approximate distinct counts.

Exact percentiles never gather a route's rows in one place: flights are first counted per
(route, delay value), a partial aggregate bounded by the number of distinct delay values,
and the nearest-rank positions are then found with a running count over those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import clock_hour, fix_midnight
from tarmac.functions.parse import flag_from_text, not_nan
from tarmac.operators.cleaning import convert_key, keep_first_per_key
from tarmac.schema import KEY, LANDING_ORDER, ROUTE

PERCENTILES: tuple[int, ...] = (50, 90, 99)


def route_delay_percentiles(flights: DataFrame, value: str = "arr_delay_new") -> DataFrame:
    """Exact nearest-rank p50, p90, p99 of `value` per route: the value at 1-based position
    ceil(Q / 100 * n) of the route's n sorted non-null values, repeats counted."""
    counts = flights.filter(F.col(value).isNotNull()).groupBy(*ROUTE, value).agg(F.count(F.lit(1)).alias("k"))
    running = Window.partitionBy(*ROUTE).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_pos = counts.withColumns(
        {"cum": F.sum("k").over(running), "n": F.sum("k").over(Window.partitionBy(*ROUTE))}
    )
    # ceil(Q * n / 100) in integer arithmetic, so no rounding can move a rank.
    picks = [
        F.min(F.when(F.col("cum") >= F.floor((q * F.col("n") + 99) / 100), F.col(value))).alias(f"p{q}")
        for q in PERCENTILES
    ]
    return with_pos.groupBy(*ROUTE).agg(F.max("n").cast("bigint").alias("arrived"), *picks)


def approx_route_delay_percentiles(
    flights: DataFrame, value: str = "arr_delay_new", accuracy: int = 10_000
) -> DataFrame:
    """p50, p90, p99 of `value` per route from a mergeable quantile sketch (rank error about
    1 / accuracy of the route's count), with the exact count of values."""
    qs = F.percentile_approx(value, [q / 100 for q in PERCENTILES], accuracy)
    per = flights.groupBy(*ROUTE).agg(F.count(value).alias("arrived"), qs.alias("_q")).filter("arrived >= 1")
    return per.select(*ROUTE, "arrived", *[F.col("_q")[i].alias(f"p{q}") for i, q in enumerate(PERCENTILES)])


def approx_distinct_flight_numbers(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per carrier: exact rows and a HyperLogLog++ estimate (relative standard deviation
    `rsd`) of its distinct flight numbers."""
    return flights.groupBy("op_unique_carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct("op_carrier_fl_num", rsd).alias("distinct_flight_numbers"),
    )


def taxi_out_by_origin(raw: DataFrame) -> DataFrame:
    """Minutes from gate to take-off per departure airport and scheduled departure hour: flights
    with a value, their mean, and the smallest value that at least 90% of them don't exceed.

    Cancelled flights never took off and don't count. Landed lines carry the minutes, cleaned
    flights do not, so the first line of each flight is taken here. Flights are first counted
    per value, so a busy airport's flights never meet in one task.
    """
    lines = convert_key(raw.select(*LANDING_ORDER, *KEY, "crs_dep_time", "cancelled", "taxi_out"))
    flights = keep_first_per_key(lines, columns=["origin_airport_id", "crs_dep_time", "cancelled", "taxi_out"], require_key=True)
    hour = clock_hour(fix_midnight(F.col("crs_dep_time"))).alias("crs_dep_hour")
    flown = flights.where(flag_from_text(F.col("cancelled").cast("string")) != 1).select("origin_airport_id", hour, not_nan(F.col("taxi_out")).alias("taxi_out"))
    group = ["origin_airport_id", "crs_dep_hour"]
    counts = flown.where("taxi_out is not null").groupBy(*group, "taxi_out").agg(F.count(F.lit(1)).alias("k"))
    upto = F.sum("k").over(Window.partitionBy(*group).orderBy("taxi_out"))
    ranked = counts.withColumns({"upto": upto, "n": F.sum("k").over(Window.partitionBy(*group))})
    return ranked.groupBy(*group).agg(
        F.sum("k").alias("flights"),
        (F.sum(F.col("taxi_out") * F.col("k")) / F.sum("k")).alias("avg_taxi_out"),
        F.min(F.when(F.col("upto") * 10 >= F.col("n") * 9, F.col("taxi_out"))).alias("p90_taxi_out"),
    )
