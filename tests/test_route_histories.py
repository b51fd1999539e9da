"""Windows from monthly sketches, steady periods and reliable itineraries against plain versions."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tarmac.operators.itineraries import most_reliable_itineraries
from tarmac.operators.level_shifts import best_division, route_level_shifts
from tarmac.operators.trailing import monthly_delay_sketches, trailing_route_delays


@pytest.mark.parametrize("months", [1, 12, 30])
def test_windows_from_monthly_sketches(spark, months):
    """20,000 made-up arrivals on two routes, one of which pauses for a year."""
    rng = random.Random(months)
    rows = []
    for _ in range(20_000):
        dest, at = rng.choice([1, 1, 1, 2]), rng.randrange(36)
        if dest == 1 or not 6 <= at < 18:
            rows.append((9, dest, rng.choice("AB"), rng.randrange(300), 2022 + at // 12, at % 12 + 1, rng.choice([None, 0.0, float(rng.randrange(300)), rng.expovariate(0.01)])))
    flights = spark.createDataFrame(rows, "origin_airport_id long, dest_airport_id long, op_unique_carrier string, op_carrier_fl_num int, year int, month int, arr_delay_new double")
    found = trailing_route_delays(monthly_delay_sketches(flights), months).collect()
    assert {(r.dest_airport_id, r.year, r.month) for r in found} == {(r[1], r[4], r[5]) for r in rows if r[6] is not None} and len(found) == 60
    for row in found:
        at = row.year * 12 + row.month
        window = [r for r in rows if r[1] == row.dest_airport_id and at - months < r[4] * 12 + r[5] <= at and r[6] is not None]
        delays = sorted(r[6] for r in window)
        assert row.arrived == len(delays)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in delays
            assert sum(d <= value for d in delays) >= (q - 0.01) * len(delays) and sum(d < value for d in delays) <= (q + 0.01) * len(delays)
        numbers = len({r[2:4] for r in window})
        assert abs(row.flight_numbers - numbers) <= 0.05 * numbers


def divisions(days):
    for k in range(days):
        for cuts in itertools.combinations(range(1, days), k):
            yield [0, *cuts]


def test_best_division_equals_brute_force():
    rng = random.Random(1)
    for _ in range(150):
        days = rng.randint(1, 9)
        arrived = np.array([rng.randint(1, 9) for _ in range(days)])
        late = np.array([rng.randint(0, n) if rng.random() < 0.5 else 0 for n in arrived])

        def cost(starts):
            ends = [*starts[1:], days]
            parts = [(int(late[i:j].sum()), int(arrived[i:j].sum())) for i, j in zip(starts, ends)]
            return sum(a * (n - a) / n for a, n in parts) + 1.5 * (len(starts) - 1)

        least = min(map(cost, divisions(days)))
        want = min((s for s in divisions(days) if cost(s) <= least + 1e-9), key=lambda s: (len(s), s))
        assert best_division(arrived, late, 1.5) == want


def test_planted_shifts_are_found_to_the_day(spark):
    """Route 1 turns late for a month, route 2 is always late, route 3 never."""
    start = datetime(2024, 1, 1)
    rows = [(5, 1, start + timedelta(days=d), int(k < (8 if 60 <= d < 90 else 1))) for d in range(150) for k in range(10)]
    rows += [(5, route, start + timedelta(days=d), late) for d in range(50) for route, late in ((2, 1), (3, 0), (3, None))]
    flights = spark.createDataFrame(rows, "origin_airport_id long, dest_airport_id long, fl_date timestamp_ntz, arr_del15 int")
    found = sorted(tuple(r)[1:] for r in route_level_shifts(flights).collect())
    assert [r[:6] for r in found] == [
        (1, 1, date(2024, 1, 1), date(2024, 2, 29), 600, 60), (1, 2, date(2024, 3, 1), date(2024, 3, 30), 300, 240), (1, 3, date(2024, 3, 31), date(2024, 5, 29), 600, 60),
        (2, 1, date(2024, 1, 1), date(2024, 2, 19), 50, 50), (3, 1, date(2024, 1, 1), date(2024, 2, 19), 50, 0),
    ]
    assert [r[7] for r in found] == [None, 70.0, -70.0, None, None]


def test_itineraries_equal_brute_force(spark):
    """All simple ways through a made-up network of nine airports, with ties; one is out of reach."""
    rng = random.Random(8)
    chance = {(a, b): rng.choice([0.5, 0.25, 0.8, 0.9, 0.95]) for a in range(8) for b in range(8) if a != b and rng.random() < 0.35}
    chance |= {(8, 0): 0.9, (3, 3): 0.5}
    onward = defaultdict(list)
    for a, b in chance:
        onward[a].append(b)
    ways, open_ways = defaultdict(list), [[0]]
    while open_ways:
        way = open_ways.pop()
        for b in onward[way[-1]]:
            if b not in way:
                open_ways.append([*way, b])
                ways[b].append([*way, b])
    want = {}
    for b, found in ways.items():
        chances = {tuple(w): math.prod(chance[leg] for leg in zip(w, w[1:])) for w in found}
        top = max(chances.values())
        best = min((w for w, c in chances.items() if c >= top * (1 - 1e-9)), key=lambda w: (len(w), w))
        want[b] = (list(best), len(best) - 1, pytest.approx(chances[best]), chance.get((0, b)))
    legs = spark.createDataFrame([(*ends, c) for ends, c in chance.items()], "origin_airport_id long, dest_airport_id long, chance double")
    assert {r[0]: tuple(r)[1:] for r in most_reliable_itineraries(legs, 0).collect()} == want
    assert most_reliable_itineraries(legs, 77).count() == 0
