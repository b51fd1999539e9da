"""Effects on late arrivals against a plain least-squares fit over single flights."""

from __future__ import annotations

import random

import numpy as np

from tarmac.operators.factors import FACTORS, late_arrival_factors

FLIGHTS = "op_unique_carrier string, origin_airport_id long, dest_airport_id long, crs_dep_hour int, day_of_week int, fl_date timestamp_ntz, arr_del15 int"


def test_factors_equal_a_fit_over_single_flights(spark):
    rng = random.Random(2)
    months = [np.datetime64(f"2024-{m:02}-03", "us").item() for m in range(1, 5)]
    rows = [(c := rng.choice("ABC"), rng.randrange(4), rng.randrange(4), rng.choice([None, 5, 9]), rng.randint(1, 7), rng.choice(months), int(rng.random() < (0.6 if c == "A" else 0.2))) for _ in range(800)]
    found = {(r.factor, r.value): r for r in late_arrival_factors(spark.createDataFrame([*rows, (*rows[0][:6], None)], FLIGHTS), 20.0).collect()}

    texts = [[None if v is None else str(v)[:7] if k == 5 else str(v) for k, v in enumerate(r[:6])] for r in rows]
    values = sorted({(f, t[k]) for t in texts for k, f in enumerate(FACTORS)}, key=str)
    seen = np.array([[t[list(FACTORS).index(f)] == v for f, v in values] for t in texts], float)
    late = np.array([r[6] for r in rows], float)
    # The penalty as extra rows that want every effect to be zero.
    system = np.block([[seen, np.ones((len(rows), 1))], [np.sqrt(20) * np.eye(len(values)), np.zeros((len(values), 1))]])
    fit = np.linalg.lstsq(system, np.append(late, np.zeros(len(values))), rcond=None)[0]
    assert found.keys() == set(values)
    for k, (factor, value) in enumerate(values):
        changed = seen.copy()
        changed[:, [f == factor for f, _ in values]] = 0
        changed[:, k] = 1
        row = found[factor, value]
        assert row.flights == seen[:, k].sum() and np.isclose(row.late_pct, 100 * late[seen[:, k] == 1].mean())
        assert np.isclose(row.adjusted_late_pct, 100 * (changed @ fit[:-1] + fit[-1]).mean())
    assert late_arrival_factors(spark.createDataFrame([], FLIGHTS)).count() == 0
