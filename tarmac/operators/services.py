"""Which scheduled departure dependably arrives by a given hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.clock import minute_of_day
from tarmac.functions.metrics import pct
from tarmac.schema import ROUTE

SERVICE = (*ROUTE, "op_unique_carrier", "op_carrier_fl_num", "crs_dep_time", "crs_arr_time")


def latest_safe_departures(flights: DataFrame, min_flights: int = 30, min_pct: float = 90.0) -> DataFrame:
    """Per route and deadline, the full hours 1 to 24 of the departure day: the latest service with
    at least `min_flights` flights of which at least `min_pct` percent arrived in time.

    A service is one flight number at one pair of scheduled clocks. A flight arrives at its
    scheduled clock, on the next day if that is earlier than the departure's, plus its delay;
    without a known delay it meets no deadline. Of equally late services the most dependable one
    is taken, then the smallest carrier, flight number and arrival clock.
    """
    departure, arrival = minute_of_day(F.col("crs_dep_time")), minute_of_day(F.col("crs_arr_time"))
    arrives = arrival + F.when(arrival < departure, 1440).otherwise(0) + F.col("arr_delay_new")
    timed = flights.where("crs_dep_time is not null and crs_arr_time is not null")
    in_time = F.array(*(F.count_if(arrives <= 60 * hour) for hour in range(1, 25)))
    services = timed.groupBy(*SERVICE).agg(F.count("*").alias("flights"), in_time.alias("in_time")).where(F.col("flights") >= min_flights)
    met = services.select(*SERVICE, "flights", F.posexplode("in_time").alias("hour", "met"))
    safe = met.where(100 * F.col("met") >= min_pct * F.col("flights")).withColumns({"deadline_hour": F.col("hour") + 1, "met_pct": pct(F.col("met"), F.col("flights"))})
    best = F.min(F.struct(-F.col("crs_dep_time"), -F.col("met_pct"), "op_unique_carrier", "op_carrier_fl_num", "crs_arr_time", "crs_dep_time", "flights", "met_pct"))
    columns = ("op_unique_carrier", "op_carrier_fl_num", "crs_dep_time", "crs_arr_time", "flights", "met_pct")
    return safe.groupBy(*ROUTE, "deadline_hour").agg(best.alias("best")).select(*ROUTE, "deadline_hour", *(f"best.{c}" for c in columns))
