"""Profiles and distribution reports against brute-force pandas versions."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarmac.operators.profiling import count_exact_duplicates
from tarmac.plans import jobs, quality, reports
from tarmac.plans.stages import cleaned_flights, normalized_flights
from tarmac.schema import FLIGHT_COLUMNS, KEY

from rows import raw_frame


@pytest.fixture(scope="module")
def raw_pd(small_dir):
    return pd.read_parquet(os.path.join(small_dir, "ontime_rows.parquet"))


def test_quarantine_accounts_for_every_raw_row(spark, small_dir, raw_pd):
    q = quality.quarantine_report(spark, small_dir).toPandas()
    kept = cleaned_flights(spark, small_dir).count()
    assert kept + q["rows"].sum() == len(raw_pd)
    dup_lines = len(raw_pd) - len(raw_pd.drop_duplicates(["file_name", "line_no"]))
    assert q.loc[q.reason == "duplicate_line", "rows"].sum() == dup_lines


def test_quarantine_reasons_on_built_rows(spark):
    raw = raw_frame(
        spark,
        [
            {"line_no": 1},
            {"line_no": 1},
            {"line_no": 2},
            {"line_no": 3, "op_unique_carrier": None, "op_carrier_fl_num": 9},
        ],
    )
    from tarmac.operators.profiling import quarantine

    got = sorted((r["line_no"], r["reason"], r["rows"]) for r in quarantine(raw).collect())
    assert got == [(1, "duplicate_line", 1), (2, "duplicate_key", 1), (3, "null_key", 1)]


def test_count_exact_duplicates(spark, small_dir, raw_pd):
    got = {r["scope"]: r["duplicate_rows"] for r in quality.count_exact_duplicates(spark, small_dir).collect()}
    flight = raw_pd[list(FLIGHT_COLUMNS)]
    assert got["flight_columns"] == int(flight.duplicated().sum())
    assert got["all_columns"] == int(raw_pd.duplicated().sum())


def test_table_shape_and_null_counts(spark, small_dir, raw_pd):
    shape = {r["stage"]: r for r in quality.table_shape(spark, small_dir).collect()}
    assert shape["raw"]["rows"] == len(raw_pd)
    assert (shape["clean"]["column_count"], shape["normalized"]["column_count"]) == (33, 43)
    nulls = quality.null_counts(spark, small_dir).toPandas()
    assert len(nulls) == 76
    raw_nulls = nulls[nulls.stage == "raw"].set_index("column_name")["nulls"]
    for c in FLIGHT_COLUMNS:
        assert raw_nulls[c] == raw_pd[c].isna().sum()


def test_route_percentiles_brute_force(spark, small_dir):
    got = {(r[0], r[1]): r for r in reports.route_delay_percentiles(spark, small_dir).collect()}
    n = normalized_flights(spark, small_dir).select("origin_airport_id", "dest_airport_id", "arr_delay_new").toPandas()
    n = n.dropna()
    for (o, d), g in n.groupby(["origin_airport_id", "dest_airport_id"]):
        v = np.sort(g["arr_delay_new"].to_numpy())
        for q, col in ((50, "p50"), (90, "p90"), (99, "p99")):
            assert got[(o, d)][col] == v[math.ceil(q * len(v) / 100) - 1]


def test_approximations_within_stated_error(spark, small_dir):
    n = normalized_flights(spark, small_dir).toPandas()
    approx = {(r[0], r[1]): r for r in reports.approx_route_delay_percentiles(spark, small_dir).collect()}
    for (o, d), g in n.dropna(subset=["arr_delay_new"]).groupby(["origin_airport_id", "dest_airport_id"]):
        v = g["arr_delay_new"].to_numpy()
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            est = approx[(o, d)][col]
            assert est in set(v)
            assert (v <= est).sum() >= (q - 0.01) * len(v)
            assert (v < est).sum() <= (q + 0.01) * len(v)
    distinct = {r[0]: r for r in reports.approx_distinct_flight_numbers(spark, small_dir).collect()}
    for carrier, g in n.groupby("op_unique_carrier"):
        exact = g["op_carrier_fl_num"].nunique()
        assert abs(distinct[carrier]["distinct_flight_numbers"] - exact) <= 0.05 * exact
        assert distinct[carrier]["flights"] == len(g)


def test_key_conflicts_and_duplicate_keys(spark, small_dir):
    conflicts = quality.key_conflicts(spark, small_dir).toPandas()
    assert (conflicts["versions"] >= 2).all() and (conflicts["rows"] >= conflicts["versions"]).all()
    dups = quality.duplicate_key_rows(spark, small_dir).toPandas()
    assert (dups["copies"] > 1).all()
    # every key with several distinct converted rows is a conflict
    assert len(dups) == len(conflicts)


def test_late_arrival_model_beats_constant(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    n = normalized_flights(spark, path)
    scored = reports.late_arrival_model(spark, path)
    test = n.filter("year = 2024 and arr_del15 is not null").select(*KEY, "arr_del15")
    p0 = n.filter("year = 2023 and arr_del15 is not null").agg(F.avg("arr_del15")).first()[0]
    joined = scored.join(test, list(KEY))
    assert joined.count() == test.count() == scored.count()
    mse, base = joined.agg(
        F.avg((F.col("p_late") - F.col("arr_del15")) ** 2), F.avg((F.lit(p0) - F.col("arr_del15")) ** 2)
    ).first()
    assert mse < base


def test_duplicates_are_counted_without_shuffling_wide_rows(spark):
    lines = [{}, {"line_no": 1}, {"div1_airport": "X"}, {"div2_airport": "X"}, {"div1_airport": "X", "line_no": 9}]
    found = count_exact_duplicates(raw_frame(spark, lines))
    assert {r.scope: r.duplicate_rows for r in found.collect()} == {"flight_columns": 2, "all_columns": 1}
    assert "hashpartitioning(file_name" not in found._jdf.queryExecution().executedPlan().toString()
