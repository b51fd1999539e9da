"""One-stop connections between flights of one carrier, and how often delays break them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.clock import minute_of_day
from tarmac.functions.metrics import pct

ITINERARY = ("op_unique_carrier", "origin_airport_id", "via_airport_id", "dest_airport_id")


def scheduled_minutes() -> tuple[Column, Column]:
    """Scheduled departure and arrival in minutes since 1970, by the clocks of the flight's day.
    An arrival clock earlier than the departure's is the next day's."""
    day = F.unix_date(F.to_date("fl_date")).cast("bigint") * 1440
    departure, arrival = minute_of_day(F.col("crs_dep_time")), minute_of_day(F.col("crs_arr_time"))
    return day + departure, day + arrival + F.when(arrival < departure, 1440).otherwise(0)


def missed_connections(flights: DataFrame, min_change: int = 30, max_change: int = 240) -> DataFrame:
    """Connections per carrier, first origin, airport of change and final destination.

    A connection is a flight into the airport of change and one on from there, not back, that is
    scheduled to leave `min_change` to `max_change` minutes after the first arrives. `flown` are
    those with a known arrival delay of the first and departure delay of the second flight;
    `missed` are those of them that delays leave less than `min_change` minutes. Flights without
    one of their scheduled clocks make no connection.

    Both sides meet on carrier, airport and a slot of time as long as the band of allowed changes,
    so an arrival looks at two slots and a busy hub is spread over all slots of all days.
    """
    if not 0 <= min_change <= max_change:
        raise ValueError("changes need 0 <= min_change <= max_change")
    width = max_change - min_change + 1
    departure, arrival = scheduled_minutes()
    timed = flights.where("crs_dep_time is not null and crs_arr_time is not null")
    key = ["op_unique_carrier", "via_airport_id", "slot"]
    first, last = (F.floor((F.col("arrives") + change) / width) for change in (min_change, max_change))
    inbound = timed.select(
        "op_unique_carrier", "origin_airport_id", F.col("dest_airport_id").alias("via_airport_id"), arrival.alias("arrives"), "arr_delay_new"
    ).withColumn("slot", F.explode(F.sequence(first, last)))
    outbound = timed.select(
        "op_unique_carrier", F.col("origin_airport_id").alias("via_airport_id"), "dest_airport_id", departure.alias("departs"), "dep_delay_new"
    ).withColumn("slot", F.floor(F.col("departs") / width))
    change = F.col("departs") - F.col("arrives")
    pairs = inbound.join(outbound, key).where(change.between(min_change, max_change) & (F.col("origin_airport_id") != F.col("dest_airport_id")))
    left = change + F.col("dep_delay_new") - F.col("arr_delay_new")
    counted = pairs.groupBy(*ITINERARY).agg(F.count("*").alias("connections"), F.count(left).alias("flown"), F.count_if(left < min_change).alias("missed"))
    return counted.withColumn("missed_pct", pct(F.col("missed"), F.col("flown")))
