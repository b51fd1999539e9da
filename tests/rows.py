"""Builders of small raw flight rows for tests."""

from __future__ import annotations

from datetime import datetime, timezone

from tarmac.schema import RAW_SCHEMA

BASE = {
    "file_name": "ontime_202401_p000_c00.csv",
    "line_no": 1,
    "landed_at": datetime(2024, 2, 5, tzinfo=timezone.utc),
    "fl_date": "1/5/2024 12:00:00 AM",
    "op_unique_carrier": "AA",
    "op_carrier_fl_num": 100,
    "origin_airport_id": 10001,
    "origin": "AAA",
    "origin_city_name": "Dallas, TX",
    "origin_state_abr": "TX",
    "dest_airport_id": 10002,
    "dest": "BBB",
    "dest_city_name": "Boise, ID",
    "dest_state_abr": "ID",
    "crs_dep_time": 900,
    "dep_time": 905,
    "dep_delay_new": 5.0,
    "dep_del15": 0.0,
    "taxi_out": 10.0,
    "wheels_off": 915,
    "crs_arr_time": 1100,
    "arr_time": 1102,
    "arr_delay_new": 2.0,
    "arr_del15": 0.0,
    "cancelled": "0.00",
    "cancellation_code": None,
    "diverted": "0.00",
    "distance": 500.0,
    "distance_group": 2,
    "carrier_delay": None,
    "weather_delay": None,
    "nas_delay": None,
    "security_delay": None,
    "late_aircraft_delay": None,
    "div_airport_landings": 0,
    "div_reached_dest": None,
    "div_arr_delay": None,
    "div_distance": None,
    "div1_airport": None,
    "div2_airport": None,
}


def raw_frame(spark, changes: list[dict]):
    """A raw ontime_rows frame: one row per dict of changes to BASE (line numbers default to position)."""
    rows = []
    for i, ch in enumerate(changes, start=1):
        r = dict(BASE, line_no=i)
        r.update(ch)
        rows.append(tuple(r[c] for c in RAW_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, RAW_SCHEMA)
