"""The landed-CSV reader on made-up files, and hand-worked cases of parsing, streaks and routes."""

from __future__ import annotations

import csv
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from rows import BASE

from tarmac.functions.parse import flag_from_text, parse_flight_date
from tarmac.operators.analytics import LEG, on_time_streaks
from tarmac.plans import reports
from tarmac.plans.jobs import clean_landed_csv


def write(folder, name, rows):
    with open(f"{folder}/{name}", "w", newline="") as out:
        csv.writer(out).writerows(rows)


def test_csv_folder_to_cleaned_table(spark, scratch):
    columns = [c for c in BASE if c not in ("file_name", "line_no", "landed_at")]
    line = ["" if BASE[c] is None else BASE[c] for c in columns]
    write(scratch, "one.csv", [columns, line, line])
    assert not any(clean_landed_csv(spark, f"{scratch}/one.csv", f"{scratch}/cleaned").values())
    (row,) = spark.read.parquet(f"{scratch}/cleaned").collect()
    assert (row.fl_date, row.origin_city_name) == (datetime(2024, 1, 5), "Dallas, Tx")


def test_final_line_break_is_trailing_text(spark):
    table = spark.createDataFrame([("1/5/2024 1:00:00 PM\n", "1.00\n")], "day string, flag string")
    assert tuple(table.select(parse_flight_date(F.col("day")), flag_from_text(F.col("flag"))).first()) == (None, 0)


def test_streaks_count_days_not_flights(spark):
    """Two flights on one day; a late day, then a missing day, break runs; one leg is never on time."""
    flown = [(1, 1, 0), (1, 1, 0), (1, 2, 0), (1, 2, 1), (1, 3, 0), (1, 4, 1), (1, 5, 0), (1, 7, 0), (1, 8, 0), (1, 9, 0), (2, 1, 1), (2, 2, None)]
    rows = [("AA", leg, 10, 20, datetime(2024, 1, day, i % 12), late) for i, (leg, day, late) in enumerate(flown)]
    flights = spark.createDataFrame(rows, "op_unique_carrier string, op_carrier_fl_num int, origin_airport_id long, dest_airport_id long, fl_date timestamp_ntz, arr_del15 int")
    found = sorted(tuple(r)[len(LEG) - 3 :] for r in on_time_streaks(flights).collect())
    assert found == [(1, 10, 20, 3, date(2024, 1, 1)), (2, 10, 20, 0, None)]


def test_a_route_needs_both_endpoints(spark, small_dir):
    with pytest.raises(ValueError, match="both"):
        reports.route_report(spark, small_dir, origin=10397)
    with pytest.raises(ValueError, match="both"):
        reports.route_report_by_codes(spark, small_dir, dest_code="ATL")
