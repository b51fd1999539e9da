"""Hand-worked metric cases and properties of cleaning."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.functions.text import title_case
from tarmac.operators import analytics as an
from tarmac.operators.cleaning import clean_rows
from tarmac.operators.normalization import normalize_rows
from tarmac.sources.tables import ontime_rows

from rows import raw_frame


def normalized(spark, changes):
    return normalize_rows(clean_rows(raw_frame(spark, changes)))


def test_on_time_rates_of_four_flights(spark):
    flights = normalized(
        spark,
        [
            {"op_carrier_fl_num": 1, "arr_delay_new": 0.0, "arr_del15": 0.0},
            {"op_carrier_fl_num": 2, "arr_delay_new": 3.0, "arr_del15": 0.0},
            {"op_carrier_fl_num": 3, "arr_delay_new": 30.0, "arr_del15": 1.0},
            {"op_carrier_fl_num": 4, "cancelled": "1.00", "arr_delay_new": None, "arr_del15": None},
        ],
    )
    (rate,) = an.on_time_rate(flights).collect()
    assert (rate["flights"], rate["arrived"], rate["on_time"]) == (4, 3, 2)
    assert round(rate["on_time_pct"], 2) == 66.67 and rate["on_time_pct_scheduled"] == 50.0
    (summary,) = an.delay_summary(flights).collect()
    assert summary["cancelled_pct"] == 25.0


def test_route_with_only_cancelled_flights(spark):
    flights = normalized(
        spark,
        [{"op_carrier_fl_num": i, "cancelled": "1.00", "arr_del15": None, "arr_delay_new": None} for i in range(3)],
    )
    (row,) = an.route_stats(flights).collect()
    assert row["flights"] == 3 and row["cancelled_pct"] == 100.0
    assert row["avg_dep_delay"] is None and row["avg_arr_delay"] is None
    assert row["on_time_pct"] is None and row["dep_delayed_pct"] is None


def test_cleaning_does_not_depend_on_partitioning(spark, small_dir):
    raw = ontime_rows(spark, small_dir)
    one = clean_rows(raw.coalesce(1))
    many = clean_rows(raw.repartition(13))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


LATIN = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZéÉüÜñÑçÇøØ"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=LATIN + " -/'.,0123456789", max_size=30), min_size=1, max_size=20))
def test_title_case_agrees_with_python_on_latin_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(title_case(F.col("t"))).collect()]
    assert got == [t.title() for t in texts]


def test_route_report_by_codes_equals_report_by_ids(spark, small_dir):
    from tarmac.plans import reports

    by_default = reports.route_report_by_codes(spark, small_dir)
    first = by_default.first()
    by_codes = reports.route_report_by_codes(spark, small_dir, f" {first['origin_code'].lower()} ", first["dest_code"])
    by_ids = reports.route_report(spark, small_dir, first["origin_airport_id"], first["dest_airport_id"])
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, by_codes.drop("origin_code", "dest_code").collect()), key=key) == sorted(
        map(tuple, by_ids.collect()), key=key
    )
    assert reports.route_report_by_codes(spark, small_dir, "zzz", "yyy").count() == 0


def test_grouping_and_ranking_options(spark, small_dir):
    from tarmac.plans.stages import normalized_flights

    flights = normalized_flights(spark, small_dir)
    by_origin = an.on_time_rate(flights, by=("origin_airport_id",))
    assert by_origin.columns[0] == "origin_airport_id"
    assert by_origin.agg(F.sum("flights")).first()[0] == flights.count()
    worst = an.carrier_ranking(flights, k=2, worst=True).collect()
    assert worst and all(r["worst_rank"] <= 2 for r in worst)
    hours = an.delay_by_time_of_day(flights, "hour")
    assert hours.columns[0] == "crs_dep_hour"
