"""Streams over small landed files made up for the tests, and hand-worked taxi-out minutes."""

from __future__ import annotations

import shutil
from datetime import date

from rows import raw_frame
from tarmac.operators.distribution import taxi_out_by_origin
from tarmac.plans.jobs import in_flight_months


def test_months_between_two_flight_dates_are_not_read(spark):
    def flights(*days):
        return spark.createDataFrame([(d,) for d in days], "day string").selectExpr("cast(day as timestamp_ntz) as fl_date")

    stored = flights("2019-12-31", "2020-01-01", "2020-02-29 23:00:00", "2020-03-01", "2024-05-31", None)
    found = stored.where(in_flight_months(flights("2020-01-15", "2020-02-01", "2024-05-02", None))).collect()
    assert [str(r.fl_date.date()) for r in found] == ["2020-01-01", "2020-02-29", "2024-05-31"]
    assert stored.where(in_flight_months(flights(None))).count() == 0


def test_taxi_out_takes_each_flight_once(spark):
    """Two flights at 9, one of them landed again with other minutes; one at midnight; others without
    minutes, cancelled, or without a scheduled hour."""
    changes = [{"taxi_out": 10.0}, {"taxi_out": 90.0}]
    changes += [{"op_carrier_fl_num": k, **change} for k, change in enumerate((
        {"taxi_out": 20.0}, {"crs_dep_time": 2400, "taxi_out": 5.0}, {"taxi_out": None}, {"taxi_out": float("nan")},
        {"taxi_out": 70.0, "cancelled": "1.00"}, {"crs_dep_time": None, "taxi_out": 3.0},
    ))]
    found = {row[1]: tuple(row)[2:] for row in taxi_out_by_origin(raw_frame(spark, changes)).collect()}
    assert found == {0: (1, 5.0, 5.0), 9: (2, 15.0, 20.0), None: (1, 3.0, 3.0)}


def test_taxi_out_percentile_is_one_of_the_values(spark):
    changes = [{"op_carrier_fl_num": k, "taxi_out": float(k)} for k in range(1, 21)]
    (row,) = taxi_out_by_origin(raw_frame(spark, changes)).collect()
    assert (row.flights, row.avg_taxi_out, row.p90_taxi_out) == (20, 10.5, 18.0)
