"""Reports from the stored normalized flights, and how often a query reads the raw lines."""

from __future__ import annotations

import contextlib
import io

import pytest
from compare import sorted_rows

from tarmac.plans import jobs, quality, reports
from tarmac.sources.tables import StoredFlights, ontime_rows


def plan_of(frame):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def stored(spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("stages")
    jobs.raw_to_normalized_job(spark, ontime_rows(spark, small_dir), f"{folder}/cleaned", f"{folder}/normalized", ("year", "month"))
    return StoredFlights(small_dir, f"{folder}/normalized")


@pytest.mark.parametrize(
    "report",
    [reports.route_report, reports.route_report_by_codes, reports.hub_hour_weekday_matrix, reports.carrier_ranking, reports.delay_by_weekday, reports.decoded_flights],
)
def test_a_report_from_stored_flights_equals_the_one_from_raw_lines(spark, small_dir, stored, report):
    from_stored, from_raw = report(spark, stored), report(spark, small_dir)
    assert from_stored.columns == from_raw.columns
    assert sorted_rows(from_stored.collect()) == sorted_rows(from_raw.collect())


def test_a_month_of_stored_flights_reads_one_folder_and_cleans_nothing(spark, stored):
    march = StoredFlights(stored.tables_dir, stored.normalized_path, "year = 2024 and month = 3")
    plan = plan_of(reports.route_stats(spark, march))
    assert "PartitionFilters: [isnotnull(year" in plan and "month" in plan.split("PartitionFilters")[1].split("\n")[0]
    assert "WindowGroupLimit" not in plan and "ontime_rows" not in plan
    days = {row.flight_day.strftime("%Y-%m") for row in reports.route_daily_metrics(spark, march).collect()}
    assert days == {"2024-03"}


@pytest.mark.parametrize(
    ("query", "reads"),
    [
        (reports.on_time_streaks, 1),
        (reports.route_directory, 1),
        (quality.airport_attribute_conflicts, 1),
        (quality.group_distinct_values, 1),
        (quality.flag_delay_bounds, 1),
        (quality.count_exact_duplicates, 1),
        (quality.quarantine_report, 2),  # the lines, and the first line of every key
    ],
)
def test_how_often_the_raw_lines_are_read(spark, small_dir, query, reads):
    plan = plan_of(query(spark, small_dir))
    assert sum("Location" in line and "ontime_rows" in line for line in plan.splitlines()) == reads
