"""CSV files that land in batches: three tables that a stop between any two writes leaves right."""

from __future__ import annotations

import csv
import os

import pytest
from rows import BASE

from tarmac.plans.jobs import clean_landed_csv

COLUMNS = [c for c in BASE if c not in ("file_name", "line_no", "landed_at")]


def land(folder, name, at, flights, columns=COLUMNS, **more):
    """A made-up file with its own columns besides, modified `at` seconds."""
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as out:
        writer = csv.writer(out)
        writer.writerow([*more, *columns])
        writer.writerows([*more.values(), *({**BASE, **flight}[c] for c in columns)] for flight in flights)
    os.utime(f"{folder}/{name}", (at, at))


def land_all(folder):
    """Flight 1 is reported by three files, flight 2 twice by one; one line lacks a flight number."""
    land(folder, "b.csv", 1000, [{"op_carrier_fl_num": 1}, {"op_carrier_fl_num": None}], note='said "no",\nthen left')
    land(folder, "a.csv", 2000, [{"op_carrier_fl_num": 1, "dep_delay_new": 70.0}, {"op_carrier_fl_num": 2}, {"op_carrier_fl_num": 2}], COLUMNS[::-1])
    land(folder, "c.csv", 3000, [{"op_carrier_fl_num": 1}, {"op_carrier_fl_num": 3, "fl_date": "2/1/2024 12:00:00 AM"}])


def test_a_missing_flight_column_leaves_the_stored_table(spark, scratch):
    land(f"{scratch}/good", "a.csv", 1000, [{}])
    clean_landed_csv(spark, f"{scratch}/good", f"{scratch}/cleaned")
    land(f"{scratch}/bad", "a.csv", 1000, [{}])
    land(f"{scratch}/bad", "b.csv", 1000, [{}], [c for c in COLUMNS if c != "diverted"])
    with pytest.raises(ValueError, match="b.csv lacks diverted"):
        clean_landed_csv(spark, f"{scratch}/bad", f"{scratch}/cleaned")
    assert spark.read.parquet(f"{scratch}/cleaned").count() == 1
