"""Column lists, the flight key and the declared types of each stage.

A flight row is one scheduled leg. Its identity is the five-column key below; every
stage keeps the flight columns in the same order so stored tables line up.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "binary": BinaryType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
}

# The 33 flight columns in stored order, with their cleaned Spark types.
CLEAN_TYPES: dict[str, str] = {
    "fl_date": "timestamp_ntz",
    "op_unique_carrier": "string",
    "op_carrier_fl_num": "int",
    "origin_airport_id": "bigint",
    "origin_city_name": "string",
    "origin_state_abr": "string",
    "dest_airport_id": "bigint",
    "dest_city_name": "string",
    "dest_state_abr": "string",
    "crs_dep_time": "int",
    "dep_time": "int",
    "dep_delay_new": "double",
    "dep_del15": "int",
    "crs_arr_time": "int",
    "arr_time": "int",
    "arr_delay_new": "double",
    "arr_del15": "int",
    "cancelled": "int",
    "cancellation_code": "string",
    "diverted": "int",
    "distance": "double",
    "distance_group": "int",
    "carrier_delay": "double",
    "weather_delay": "double",
    "nas_delay": "double",
    "security_delay": "double",
    "late_aircraft_delay": "double",
    "div_airport_landings": "int",
    "div_reached_dest": "int",
    "div_arr_delay": "double",
    "div_distance": "double",
    "div1_airport": "string",
    "div2_airport": "string",
}
FLIGHT_COLUMNS: tuple[str, ...] = tuple(CLEAN_TYPES)

KEY: tuple[str, ...] = (
    "fl_date",
    "op_unique_carrier",
    "op_carrier_fl_num",
    "origin_airport_id",
    "dest_airport_id",
)
ROUTE: tuple[str, ...] = ("origin_airport_id", "dest_airport_id")
LEG: tuple[str, ...] = ("op_unique_carrier", "op_carrier_fl_num", "origin_airport_id", "dest_airport_id")

# Landing order: the first row of a key by these columns is the one cleaning keeps.
LANDING_ORDER: tuple[str, ...] = ("landed_at", "file_name", "line_no")

TEXT_COLUMNS: tuple[str, ...] = (
    "op_unique_carrier",
    "origin_state_abr",
    "dest_state_abr",
    "origin_city_name",
    "dest_city_name",
    "cancellation_code",
    "div1_airport",
    "div2_airport",
)
CODE_COLUMNS: tuple[str, ...] = (
    "op_unique_carrier",
    "origin_state_abr",
    "dest_state_abr",
    "cancellation_code",
    "div1_airport",
    "div2_airport",
)
CITY_COLUMNS: tuple[str, ...] = ("origin_city_name", "dest_city_name")
FLAG_TEXT_COLUMNS: tuple[str, ...] = ("cancelled", "diverted")
FLAG_NUMBER_COLUMNS: tuple[str, ...] = ("dep_del15", "arr_del15", "div_reached_dest")
CLOCK_COLUMNS: tuple[str, ...] = ("crs_dep_time", "crs_arr_time", "dep_time", "arr_time")
HOUR_COLUMNS: dict[str, str] = {
    "crs_dep_hour": "crs_dep_time",
    "crs_arr_hour": "crs_arr_time",
    "dep_hour": "dep_time",
    "arr_hour": "arr_time",
}
CAUSE_COLUMNS: dict[str, str] = {
    "carrier": "carrier_delay",
    "weather": "weather_delay",
    "nas": "nas_delay",
    "security": "security_delay",
    "late_aircraft": "late_aircraft_delay",
}

NORMALIZED_EXTRA_TYPES: dict[str, str] = {
    "year": "int",
    "quarter": "int",
    "month": "int",
    "day_of_week": "int",
    "day_of_month": "int",
    "crs_dep_hour": "int",
    "crs_arr_hour": "int",
    "dep_hour": "int",
    "arr_hour": "int",
    "time_bucket": "string",
}
NORMALIZED_TYPES: dict[str, str] = {**CLEAN_TYPES, **NORMALIZED_EXTRA_TYPES}
NORMALIZED_COLUMNS: tuple[str, ...] = tuple(NORMALIZED_TYPES)

# Landed raw lines as the reader returns them: the flight columns in their raw types plus the
# landing metadata and a few extra report columns that are not part of the flight record.
RAW_TYPES: dict[str, str] = {
    "file_name": "string",
    "line_no": "int",
    "landed_at": "timestamp",
    "fl_date": "string",
    "op_unique_carrier": "string",
    "op_carrier_fl_num": "int",
    "origin_airport_id": "bigint",
    "origin": "string",
    "origin_city_name": "string",
    "origin_state_abr": "string",
    "dest_airport_id": "bigint",
    "dest": "string",
    "dest_city_name": "string",
    "dest_state_abr": "string",
    "crs_dep_time": "int",
    "dep_time": "int",
    "dep_delay_new": "double",
    "dep_del15": "double",
    "taxi_out": "double",
    "wheels_off": "int",
    "crs_arr_time": "int",
    "arr_time": "int",
    "arr_delay_new": "double",
    "arr_del15": "double",
    "cancelled": "string",
    "cancellation_code": "string",
    "diverted": "string",
    "distance": "double",
    "distance_group": "int",
    "carrier_delay": "double",
    "weather_delay": "double",
    "nas_delay": "double",
    "security_delay": "double",
    "late_aircraft_delay": "double",
    "div_airport_landings": "int",
    "div_reached_dest": "double",
    "div_arr_delay": "double",
    "div_distance": "double",
    "div1_airport": "string",
    "div2_airport": "string",
}
RAW_COLUMNS: tuple[str, ...] = tuple(RAW_TYPES)


def struct_type(types: dict[str, str]) -> StructType:
    """A nullable StructType from a name -> DDL type mapping, in mapping order."""
    return StructType([StructField(n, _TYPES[t], True) for n, t in types.items()])


CLEAN_SCHEMA = struct_type(CLEAN_TYPES)
NORMALIZED_SCHEMA = struct_type(NORMALIZED_TYPES)
RAW_SCHEMA = struct_type(RAW_TYPES)
