"""Lookup reading and decoding, and the shape of the physical plans."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators.features import DECODES, decode_flights
from tarmac.plans import reports
from tarmac.plans.stages import normalized_flights
from tarmac.sources.lookups import DuplicateCodeError, checked_lookup, code_lookups, decode, scan_lookup_csv
from tarmac.sources.tables import airports, code_tables


def test_scan_lookup_csv_keeps_text(spark, scratch):
    path = os.path.join(scratch, "L_STATE_FIPS.csv")
    with open(path, "w", newline="") as f:
        f.write('"Code","Description"\r\n"01","Alabama"\r\n"72","Puerto Rico, Commonwealth"\r\n')
    rows = {r["code"]: r["description"] for r in scan_lookup_csv(spark, path).collect()}
    assert rows == {"01": "Alabama", "72": "Puerto Rico, Commonwealth"}


def test_code_tables_from_a_folder_of_lookup_files(spark, scratch):
    from tarmac.sources.lookups import code_tables_from_csv

    for name, body in {
        "L_WEEKDAYS.csv": '"Code","Description"\r\n"1","Monday"\r\n"9","Unknown"\r\n',
        "L_STATE_FIPS.csv": '"Code","Description"\r\n"01","Alabama"\r\n',
    }.items():
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write(body)
    got = {tuple(r) for r in code_tables_from_csv(spark, scratch).collect()}
    assert got == {("WEEKDAYS", "1", "Monday"), ("WEEKDAYS", "9", "Unknown"), ("STATE_FIPS", "01", "Alabama")}


def test_decode_keeps_unknown_and_null_codes(spark):
    flights = spark.createDataFrame([("A",), ("Z",), (None,)], "cancellation_code string")
    lookup = checked_lookup(spark.createDataFrame([("A", "Carrier"), ("A", "Carrier"), ("B", "Weather")], "code string, description string"))
    got = {tuple(r) for r in decode(flights, lookup, "cancellation_code", "reason").collect()}
    assert got == {("A", "Carrier"), ("Z", None), (None, None)}


def test_repeated_code_is_rejected(spark):
    lookup = spark.createDataFrame([("A", "Carrier"), ("A", "Crew")], "code string, description string")
    with pytest.raises(DuplicateCodeError):
        checked_lookup(lookup)


def test_decode_flights_keeps_row_count(spark, small_dir):
    flights = normalized_flights(spark, small_dir)
    lookups = code_lookups(code_tables(spark, small_dir), {lk for _, lk, _ in DECODES})
    decoded = decode_flights(flights, lookups, airports(spark, small_dir))
    assert decoded.count() == flights.count()
    assert len(decoded.columns) == 43 + 11
    weekday = decoded.filter(F.col("day_of_week") == 1).select("weekday_name").distinct().collect()
    assert [r[0] for r in weekday] == ["Monday"]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_python_in_any_report_plan(spark, small_dir):
    for name in ("route_report", "route_stats", "on_time_streaks", "delay_features", "lookup_code_coverage"):
        text = plan_text(getattr(reports, name)(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_explicit_route_is_pushed_to_the_scan(spark, small_dir):
    text = plan_text(reports.route_report(spark, small_dir, origin=13989, dest=10350))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert "EqualTo(origin_airport_id,13989)" in pushed[0] and "EqualTo(dest_airport_id,10350)" in pushed[0]


def test_reports_read_only_needed_columns(spark, small_dir):
    text = plan_text(reports.route_stats(spark, small_dir))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "origin_city_name" not in read and "div1_airport" not in read


def test_normalization_adds_no_shuffle(spark, small_dir):
    tree = plan_text(normalized_flights(spark, small_dir)).split("\n\n")[0]
    assert tree.count("Exchange") == 1


def test_decoding_joins_by_broadcast(spark, small_dir):
    lookups = code_lookups(code_tables(spark, small_dir), {lk for _, lk, _ in DECODES})
    decoded = decode_flights(normalized_flights(spark, small_dir), lookups, airports(spark, small_dir))
    tree = plan_text(decoded).split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == len(DECODES) + 2  # lookups, then both airport names
    assert tree.count("SortMergeJoin") == 0
