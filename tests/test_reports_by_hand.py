"""Reports on a few flights whose results are worked out by hand: ties, nulls, fallbacks, missing days."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tarmac.operators import analytics as an

COLUMNS = {
    "origin_airport_id": "long",
    "dest_airport_id": "long",
    "op_unique_carrier": "string",
    "fl_date": "timestamp_ntz",
    "time_bucket": "string",
    "cancelled": "int",
    "arr_delay_new": "double",
    "arr_del15": "int",
    "distance": "double",
    "carrier_delay": "double",
    "weather_delay": "double",
    "nas_delay": "double",
    "security_delay": "double",
    "late_aircraft_delay": "double",
}
USUAL = {
    "origin_airport_id": 1,
    "dest_airport_id": 2,
    "op_unique_carrier": "AA",
    "fl_date": datetime(2024, 1, 1),
    "time_bucket": "Morning",
    "cancelled": 0,
    "arr_delay_new": 0.0,
    "arr_del15": 0,
    "distance": 300.0,
}


@pytest.fixture()
def flights(spark):
    def build(*changes):
        rows = [tuple((USUAL | change).get(c) for c in COLUMNS) for change in changes]
        return spark.createDataFrame(rows, ", ".join(f"{c} {kind}" for c, kind in COLUMNS.items()))

    return build


def rows_of(frame, *columns):
    return sorted(tuple(row) for row in frame.select(*columns).collect())


def test_carriers_with_equal_shares_share_a_rank(flights):
    late = {"arr_del15": 1}
    ranked = an.carrier_ranking(flights({}, late, {"op_unique_carrier": "BB"}, {"op_unique_carrier": "BB"} | late, {"op_unique_carrier": "CC"} | late))
    assert rows_of(ranked, "op_unique_carrier", "on_time_pct", "best_rank", "worst_rank") == [("AA", 50.0, 1, 2), ("BB", 50.0, 1, 2), ("CC", 0.0, 3, 1)]


def test_a_rolling_week_counts_days_and_not_rows(flights):
    found = an.rolling_route_on_time(flights(*[{"fl_date": datetime(2024, 1, day), "arr_del15": late} for day, late in ((1, 0), (2, 1), (8, 0), (20, None))]))
    assert rows_of(found, "flight_day", "arrived_7d", "on_time_7d", "on_time_pct_7d") == [
        (date(2024, 1, 1), 1, 1, 100.0),
        (date(2024, 1, 2), 2, 1, 50.0),
        (date(2024, 1, 8), 2, 1, 50.0),
        (date(2024, 1, 20), 0, 0, None),
    ]


def test_a_group_with_few_arrivals_takes_the_likelihood_of_its_route(flights):
    found = an.delay_likelihood(flights({}, {"arr_del15": 1}, {"op_unique_carrier": "BB", "arr_del15": 1}, {"op_unique_carrier": "BB", "arr_del15": None}, {}), min_flights=2)
    assert rows_of(found, "op_unique_carrier", "sample", "route_sample", "likelihood", "source") == [("AA", 3, 4, 1 / 3, "group"), ("BB", 1, 4, 0.5, "route")]


def test_equally_bad_routes_come_by_airport(flights):
    found = an.worst_routes(flights(*[{"origin_airport_id": o, "dest_airport_id": d, "arr_delay_new": m} for o, d, m in ((3, 1, 9.0), (2, 5, 9.0), (2, 4, 9.0), (1, 1, 1.0))]), k=2, min_arrived=1)
    assert rows_of(found, "rank", "origin_airport_id", "dest_airport_id") == [(1, 2, 4), (2, 2, 5)]


def test_a_route_has_its_most_frequent_distance_and_the_smaller_of_two(spark, flights):
    airports = spark.createDataFrame([(1, "AAA", "Dallas, TX")], "airport_id long, airport_code string, city_name string")
    back = {"origin_airport_id": 2, "dest_airport_id": 1}
    found = an.route_directory(
        flights({}, {"op_unique_carrier": "BB"}, {"distance": 200.0}, {"distance": 200.0}, {"distance": None}, {"distance": None}, {"distance": None}, back | {"distance": None}), airports
    )
    assert rows_of(found, "origin_airport_id", "origin_code", "dest_code", "distance", "carriers", "flights") == [(1, "AAA", None, 200.0, 2, 7), (2, None, "AAA", None, 1, 1)]


def test_causes_leave_cancelled_flights_out_and_have_no_share_of_nothing(flights):
    late = {"carrier_delay": 30.0, "weather_delay": 10.0}
    found = an.delay_causes(flights(late, late | {"cancelled": 1}, {}))
    assert sorted(row.minutes for row in found.collect()) == [0.0, 0.0, 0.0, 10.0, 30.0]
    assert sorted(row.share_pct for row in found.collect()) == [0.0, 0.0, 0.0, 25.0, 75.0]
    assert {row.share_pct for row in an.delay_causes(flights({})).collect()} == {None}
