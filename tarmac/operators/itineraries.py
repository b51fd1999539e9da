"""The most reliable way from one airport to every other, on the graph of routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.plans.workspace import settled
from tarmac.schema import ROUTE

#: Chances this close, as a share of the better one, count as equal.
EQUAL = 1e-9


def route_chances(flights: DataFrame) -> DataFrame:
    """Chance that a flight of each route arrives on time: (on time + 1) / (all flights + 2), so
    routes with few flights are neither certain nor hopeless."""
    on_time = F.count_if(F.col("arr_del15") == 0)
    return flights.groupBy(*ROUTE).agg(((on_time + 1) / (F.count("*") + 2)).alias("chance"))


def _best(ways: DataFrame) -> DataFrame:
    """One way per destination: the best chance, then the fewest legs, then the smallest airports."""
    top = F.max("chance").over(Window.partitionBy("dest_airport_id"))
    close = ways.withColumn("top", top).where(F.col("chance") >= F.col("top") * (1 - EQUAL))
    return close.groupBy("dest_airport_id").agg(F.min(F.struct("legs", "airports", "chance")).alias("way")).select("dest_airport_id", "way.*")


def most_reliable_itineraries(chances: DataFrame, origin: int) -> DataFrame:
    """Per airport that can be reached from `origin`: airports (in order, both ends included), legs,
    chance that all legs arrive on time, and direct_chance (null without a direct route).

    Each round lengthens the ways found last by one leg, all of them at once, and keeps the best
    way to each airport, until no way gets better. Only airports whose way changed are looked at
    again, and there are as many rounds as the longest best itinerary has legs.
    """
    legs = settled(chances.where("origin_airport_id <> dest_airport_id"))
    start = F.lit(origin).cast("bigint")
    direct = legs.where(F.col("origin_airport_id") == start)
    changed = best = settled(direct.select("dest_airport_id", F.lit(1).alias("legs"), F.array(start, "dest_airport_id").alias("airports"), "chance"))
    onward = legs.where(F.col("dest_airport_id") != start).withColumnsRenamed({"dest_airport_id": "next", "chance": "leg_chance"})
    while not changed.isEmpty():
        longer = changed.join(onward, F.col("dest_airport_id") == F.col("origin_airport_id")).select(
            F.col("next").alias("dest_airport_id"), (F.col("legs") + 1).alias("legs"), F.concat("airports", F.array("next")).alias("airports"), (F.col("chance") * F.col("leg_chance")).alias("chance")
        )
        found = settled(_best(best.unionByName(longer)))
        changed = found.join(best.select("dest_airport_id", F.col("airports").alias("before")), "dest_airport_id", "left").where(~F.col("airports").eqNullSafe(F.col("before"))).drop("before")
        best = found
    return best.join(direct.select("dest_airport_id", F.col("chance").alias("direct_chance")), "dest_airport_id", "left").select("dest_airport_id", "airports", "legs", "chance", "direct_chance")
