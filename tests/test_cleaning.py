"""Cleaning and the write gate on small hand-built raw rows."""

from datetime import datetime, timezone

import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators.cleaning import clean_rows, dealt_by_key, select_flight_columns
from tarmac.operators.normalization import normalize_rows, normalize_with_rollover
from tarmac.plans.jobs import clean_flights_job, strict_clean_rows
from tarmac.schema import CLEAN_SCHEMA, FLIGHT_COLUMNS, NORMALIZED_COLUMNS

from rows import raw_frame


def test_null_keys_dropped_and_first_row_kept(spark):
    raw = raw_frame(
        spark,
        [
            {"op_unique_carrier": None},
            {"op_unique_carrier": "NA", "op_carrier_fl_num": 2},
            {"fl_date": "2024-01-05", "op_carrier_fl_num": 3},
            {"op_carrier_fl_num": 7, "arr_delay_new": None},
            {"op_carrier_fl_num": 7, "arr_delay_new": 40.0},
            {"op_carrier_fl_num": 8, "op_unique_carrier": " aa "},
            {"op_carrier_fl_num": 8, "op_unique_carrier": "AA", "line_no": 0},
        ],
    )
    out = {r["op_carrier_fl_num"]: r for r in clean_rows(raw).collect()}
    assert set(out) == {2, 7, 8}
    assert out[2]["op_unique_carrier"] == "NA"
    assert out[7]["arr_delay_new"] is None
    # line 0 of the same file comes first in landing order
    assert out[8]["op_unique_carrier"] == "AA"


def test_keep_first_holds_across_partitions(spark):
    changes = [{"op_carrier_fl_num": 1, "dep_delay_new": float(i), "line_no": 1000 - i} for i in range(200)]
    raw = raw_frame(spark, changes).repartition(7)
    (row,) = clean_rows(raw).collect()
    assert row["dep_delay_new"] == 199.0


def test_earlier_landing_wins_over_file_name(spark):
    early = datetime(2024, 2, 1, tzinfo=timezone.utc)
    late = datetime(2024, 3, 1, tzinfo=timezone.utc)
    raw = raw_frame(
        spark,
        [
            {"file_name": "a_rev.csv", "landed_at": late, "dep_delay_new": 1.0},
            {"file_name": "z_c00.csv", "landed_at": early, "dep_delay_new": 2.0},
        ],
    )
    assert clean_rows(raw).first()["dep_delay_new"] == 2.0


def test_conversions(spark):
    raw = raw_frame(
        spark,
        [
            {"op_carrier_fl_num": 1, "cancelled": "1.00", "cancellation_code": " b ", "dep_del15": float("nan")},
            {"op_carrier_fl_num": 2, "cancelled": None, "diverted": "x", "origin_state_abr": "\ttx\t"},
            {"op_carrier_fl_num": 3, "cancelled": "0.7", "diverted": "1.9", "dest_state_abr": " NaN"},
            {"op_carrier_fl_num": 4, "cancellation_code": "   ", "div1_airport": "NAN", "origin_city_name": "dallas/fort worth, TX"},
        ],
    )
    out = {r["op_carrier_fl_num"]: r for r in clean_rows(raw).collect()}
    assert (out[1]["cancelled"], out[1]["cancellation_code"], out[1]["dep_del15"]) == (1, "B", None)
    assert (out[2]["cancelled"], out[2]["diverted"], out[2]["origin_state_abr"]) == (0, 0, "TX")
    assert (out[3]["cancelled"], out[3]["diverted"], out[3]["dest_state_abr"]) == (0, 1, "NAN")
    assert (out[4]["cancellation_code"], out[4]["div1_airport"], out[4]["origin_city_name"]) == ("", None, "Dallas/Fort Worth, Tx")
    assert out[1]["fl_date"] == datetime(2024, 1, 5)


def test_missing_column_is_an_error(spark):
    raw = raw_frame(spark, [{}]).drop("distance")
    with pytest.raises(ValueError, match="distance"):
        select_flight_columns(raw)


def test_header_only_input_gives_empty_valid_table(spark, scratch):
    raw = raw_frame(spark, [{}]).limit(0)
    target = os.path.join(scratch, "cleaned")
    assert not any(clean_flights_job(raw, target).values())
    stored = spark.read.schema(CLEAN_SCHEMA).parquet(target)
    assert stored.count() == 0 and stored.columns == list(FLIGHT_COLUMNS)


def test_normalization_rules(spark):
    raw = raw_frame(
        spark,
        [
            {"op_carrier_fl_num": 1, "fl_date": "1/1/2024 12:00:00 AM", "crs_dep_time": 2400, "dep_time": 2400},
            {"op_carrier_fl_num": 2, "fl_date": "1/7/2024 12:00:00 AM", "cancelled": "1.00", "dep_delay_new": 40.0,
             "dep_del15": 1.0, "carrier_delay": 40.0},
            {"op_carrier_fl_num": 3, "dep_delay_new": 14.0, "dep_del15": 1.0, "arr_delay_new": 16.0, "arr_del15": 0.0},
            {"op_carrier_fl_num": 4, "dep_delay_new": 15.0, "dep_del15": 0.0, "crs_dep_time": None},
        ],
    )
    n = normalize_rows(clean_rows(raw))
    assert n.columns == list(NORMALIZED_COLUMNS)
    out = {r["op_carrier_fl_num"]: r for r in n.collect()}
    assert (out[1]["day_of_week"], out[1]["crs_dep_time"], out[1]["crs_dep_hour"], out[1]["time_bucket"]) == (1, 0, 0, "Late Night/Early Morning")
    assert out[1]["fl_date"] == datetime(2024, 1, 1)
    assert out[2]["day_of_week"] == 7
    assert (out[2]["dep_delay_new"], out[2]["dep_del15"], out[2]["carrier_delay"]) == (None, None, 40.0)
    assert (out[3]["dep_del15"], out[3]["arr_del15"]) == (0, 1)
    assert (out[4]["dep_del15"], out[4]["time_bucket"]) == (0, None)


def test_midnight_rollover_moves_date_and_dedups(spark):
    raw = raw_frame(
        spark,
        [
            {"fl_date": "12/31/2023 12:00:00 AM", "crs_dep_time": 2400, "dep_delay_new": 1.0},
            {"fl_date": "1/1/2024 12:00:00 AM", "crs_dep_time": 10, "dep_delay_new": 2.0},
        ],
    )
    (row,) = normalize_with_rollover(clean_rows(raw, keep_order=True)).collect()
    assert (row["fl_date"], row["year"], row["dep_delay_new"], row["crs_dep_time"]) == (datetime(2024, 1, 1), 2024, 1.0, 0)


def test_few_lines_a_task_are_sorted_at_once(spark):
    """Tasks are not merged until each sorts a core's share of all lines in memory."""
    lines = dealt_by_key(raw_frame(spark, [{"op_carrier_fl_num": k} for k in range(50)]))
    assert lines.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_lines_are_not_sorted_before_they_are_dealt_by_key(spark):
    """A sort within each split of the input takes memory in proportion to the split."""
    raw = raw_frame(spark, [{}, {"op_carrier_fl_num": 1}])
    for rows in (clean_rows(raw), strict_clean_rows(raw)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "Sort" in plan and "Sort" not in plan.split("Exchange", 1)[1]
