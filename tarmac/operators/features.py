"""Row-level derived features of normalized flights: delay indicators, signed delays, delay
groups, time blocks and distance bands, plus lookup decoding. All are projections or
broadcast joins against bounded lookups, so none of them shuffles the flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.clock import time_block
from tarmac.functions.delay import delay_group, delay_indicator, distance_group, signed_delay
from tarmac.schema import KEY
from tarmac.sources.lookups import decode


def with_delay_features(flights: DataFrame) -> DataFrame:
    """Add dep/arr late15 indicators, signed delays and 15-minute delay groups."""
    out = {}
    for side in ("dep", "arr"):
        minutes = F.col(f"{side}_delay_new")
        signed = signed_delay(F.col(f"crs_{side}_time"), F.col(f"{side}_time"), minutes)
        out[f"{side}_late15"] = delay_indicator(minutes)
        out[f"signed_{side}_delay"] = signed
        out[f"{side}_delay_group"] = delay_group(signed)
    return flights.withColumns(out)


def delay_features(flights: DataFrame) -> DataFrame:
    return with_delay_features(flights).select(
        *KEY,
        "dep_late15", "signed_dep_delay", "dep_delay_group",
        "arr_late15", "signed_arr_delay", "arr_delay_group",
    )


def time_blocks(flights: DataFrame) -> DataFrame:
    """Hourly departure and arrival blocks of the scheduled clocks."""
    return flights.select(
        *KEY,
        time_block(F.col("crs_dep_time")).alias("dep_time_blk"),
        time_block(F.col("crs_arr_time")).alias("arr_time_blk"),
    )


def distance_group_check(flights: DataFrame) -> DataFrame:
    """The 250-mile band recomputed from distance, against the reported band."""
    computed = distance_group(F.col("distance"))
    reported = F.col("distance_group")
    matches = F.when(computed.isNull() & reported.isNull(), F.lit(None).cast("boolean")).otherwise(
        computed.eqNullSafe(reported)
    )
    return flights.select(
        *KEY,
        "distance",
        reported.alias("reported_group"),
        computed.alias("computed_group"),
        matches.alias("matches"),
    )


# Coded flight columns and the lookup (in the combined code table) that describes each.
DECODES: tuple[tuple[str, str, str], ...] = (
    ("op_unique_carrier", "UNIQUE_CARRIERS", "carrier_name"),
    ("cancellation_code", "CANCELLATION", "cancellation_reason"),
    ("month", "MONTHS", "month_name"),
    ("quarter", "QUARTERS", "quarter_name"),
    ("day_of_week", "WEEKDAYS", "weekday_name"),
    ("distance_group", "DISTANCE_GROUP_250", "distance_band"),
    ("div_airport_landings", "DIVERSIONS", "diversion_desc"),
    ("origin_state_abr", "STATE_ABR_AVIATION", "origin_state_name"),
    ("dest_state_abr", "STATE_ABR_AVIATION", "dest_state_name"),
)


def decode_flights(flights: DataFrame, lookups: dict[str, DataFrame], airports: DataFrame) -> DataFrame:
    """Normalized flights with a readable description of every coded column and the airport
    names. `lookups` maps lookup name -> checked (code, description) frame; `airports` has one
    row per airport_id. Each join is a left broadcast join on a unique code, so no flight is
    dropped or repeated."""
    out = flights
    for column, lookup, name in DECODES:
        out = decode(out, lookups[lookup], column, name)
    for side in ("origin", "dest"):
        names = airports.select(
            F.col("airport_id").alias(f"_{side}_id"), F.col("airport_name").alias(f"{side}_airport_name")
        )
        out = out.join(names, F.col(f"{side}_airport_id") == F.col(f"_{side}_id"), "left").drop(f"_{side}_id")
    return out.select(
        *flights.columns, *[name for _, _, name in DECODES], "origin_airport_name", "dest_airport_name"
    )


# Coded columns checked for codes their lookup does not know.
COVERAGE: tuple[tuple[str, str], ...] = (
    ("op_unique_carrier", "UNIQUE_CARRIERS"),
    ("cancellation_code", "CANCELLATION"),
    ("origin_state_abr", "STATE_ABR_AVIATION"),
    ("dest_state_abr", "STATE_ABR_AVIATION"),
    ("distance_group", "DISTANCE_GROUP_250"),
    ("div_airport_landings", "DIVERSIONS"),
    ("day_of_week", "WEEKDAYS"),
    ("month", "MONTHS"),
)


def lookup_code_coverage(flights: DataFrame, code_tables: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes in the flight data that their lookup lacks, with the rows carrying each.

    The coded columns are unpivoted to (column_name, code), counted per distinct code first
    (a partial aggregate, so each code costs one row per task), and only then anti-joined
    with the known codes."""
    columns = [c for c, _ in COVERAGE] + ["origin_airport_id", "dest_airport_id"]
    pairs = ", ".join(f"'{c}', cast({c} as string)" for c in columns)
    long = flights.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, code)").filter("code is not null")
    counted = long.groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("rows"))
    mapping = F.create_map(*[x for c, lk in COVERAGE for x in (F.lit(c), F.lit(lk))])
    known_codes = code_tables.select(F.col("lookup"), F.col("code")).union(
        airports.select(F.lit("AIRPORT").alias("lookup"), F.col("airport_id").cast("string").alias("code"))
    ).distinct()
    with_lookup = counted.withColumn(
        "lookup",
        F.when(F.col("column_name").endswith("_airport_id"), F.lit("AIRPORT")).otherwise(F.element_at(mapping, F.col("column_name"))),
    )
    return with_lookup.join(known_codes, ["lookup", "code"], "left_anti").select("column_name", "code", "rows")
