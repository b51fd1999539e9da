"""Versions of revised flights, worked by hand."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F
from rows import raw_frame

from tarmac.operators.cleaning import clean_rows
from tarmac.operators.versions import carrier_figures_as_published, flight_versions, flights_as_of
from tarmac.schema import FLIGHT_COLUMNS


def landed(month, day=5, **changes):
    return {"landed_at": datetime(2024, month, day, tzinfo=timezone.utc), "file_name": f"{month:02}-{day:02}.csv", **changes}


def test_a_return_to_earlier_values_is_a_new_version(spark):
    """Arrival 2, then 2 again, 30, 30 in another case of the carrier, and 2 at last."""
    changes = [landed(2), landed(2), landed(3), landed(4, arr_delay_new=30.0), landed(5, arr_delay_new=30.0, op_unique_carrier=" aa"), landed(6)]
    found = flight_versions(raw_frame(spark, changes)).orderBy("version_no").collect()
    assert [(r.version_no, r.arr_delay_new, r.valid_from.month, r.valid_to and r.valid_to.month) for r in found] == [(1, 2.0, 2, 4), (2, 30.0, 4, 6), (3, 2.0, 6, None)]


def test_first_versions_are_the_cleaned_flights(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/ontime_rows.parquet")
    first = flight_versions(raw).where("version_no = 1").select(*FLIGHT_COLUMNS)
    assert first.exceptAll(clean_rows(raw)).count() == 0 == clean_rows(raw).exceptAll(first).count()


def test_figures_as_published_keep_past_reports(spark):
    """A flight revised in April from on time to late, a second one that lands in April, and one
    file that lands exactly on a report date."""
    first = [landed(2), landed(4, arr_delay_new=30.0, arr_del15=1.0), landed(4, op_carrier_fl_num=2)]
    last = landed(6, 1, op_carrier_fl_num=3)
    versions = flight_versions(raw_frame(spark, [*first, last]))
    found = sorted((r.as_of.astimezone(timezone.utc).month, r.flights, r.on_time_pct, r.revised_flights) for r in carrier_figures_as_published(versions).collect())
    assert found == [(3, 1, 100.0, 0), (4, 1, 100.0, 0), (5, 2, 50.0, 1), (6, 2, 50.0, 1), (7, 3, 100 * 2 / 3, 1)]
    known = flights_as_of(versions, F.lit(datetime(2024, 5, 1, tzinfo=timezone.utc)))
    assert sorted((r.op_carrier_fl_num, r.arr_delay_new) for r in known.collect()) == [(2, 2.0), (100, 30.0)]
