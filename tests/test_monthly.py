"""Tables stored by flight month: merges and the route summary touch only months that change."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path

import pytest
from compare import sorted_rows

from tarmac.operators.analytics import route_report_from_summary
from tarmac.plans import jobs, reports


def files(path):
    return {str(f.relative_to(path)) for f in Path(path).rglob("*.parquet")}


def flight(month, number=100, **changes):
    return {"fl_date": f"{month}/5/2024 12:00:00 AM", "op_carrier_fl_num": number, **changes}


@pytest.mark.parametrize("cutoff", [datetime(2023, 1, 1, tzinfo=timezone.utc), datetime(2024, 2, 10, tzinfo=timezone.utc)])
def test_summary_is_the_same_for_any_cutoff_and_answers_route_reports(spark, small_dir, cutoff):
    summary = jobs.route_search_table(spark, small_dir, cutoff).cache()
    assert sorted_rows(summary.collect()) == sorted_rows(jobs.route_search_table(spark, small_dir).collect())
    busiest = reports.route_report(spark, small_dir).collect()
    assert sorted_rows(route_report_from_summary(summary).collect()) == sorted_rows(busiest)
    route = summary.where(summary.origin_airport_id != busiest[0].origin_airport_id).first()
    ends = route.origin_airport_id, route.dest_airport_id
    assert sorted_rows(route_report_from_summary(summary, *ends).collect()) == sorted_rows(reports.route_report(spark, small_dir, *ends).collect())


def test_rollover_deals_lines_once(spark, small_dir):
    plan = jobs.midnight_rollover(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
