"""One-stop connections against a brute-force version."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tarmac.operators.connections import missed_connections

FLIGHTS = "fl_date timestamp_ntz, op_unique_carrier string, origin_airport_id long, dest_airport_id long, crs_dep_time int, crs_arr_time int, dep_delay_new double, arr_delay_new double"


def brute_force(flights, least, most):
    def at(day, clock):
        return day + timedelta(minutes=clock // 100 * 60 + clock % 100)

    found = defaultdict(lambda: [0, 0, 0])
    for day, carrier, origin, via, left, arrived, _, late in flights:
        for day2, carrier2, origin2, dest, left2, arrived2, late2, _ in flights:
            if None in (left, arrived, left2, arrived2) or (carrier, via) != (carrier2, origin2) or dest == origin:
                continue
            change = (at(day2, left2) - at(day, arrived)).total_seconds() / 60 - 1440 * (arrived < left)
            if least <= change <= most:
                counts = found[carrier, origin, via, dest]
                counts[0] += 1
                if late is not None and late2 is not None:
                    counts[1] += 1
                    counts[2] += change + late2 - late < least
    return {(*key, *counts, 100 * counts[2] / counts[1] if counts[1] else None) for key, counts in found.items()}


@pytest.mark.parametrize("least, most", [(30, 240), (0, 0), (45, 1500)])
def test_connections_equal_brute_force(spark, least, most):
    """Three days of made-up flights among four airports, one of them busy, many around midnight."""
    rng = random.Random(4)
    clocks = [0, 15, 130, 900, 1145, 2200, 2315, 2359, None]
    flights = [
        (datetime(2024, 2, 28) + timedelta(days=rng.randrange(3)), rng.choice("AAB"), rng.choice([1, 1, 1, 2, 3, 4]), rng.choice([1, 1, 2, 3, 4]),
         rng.choice(clocks), rng.choice(clocks), rng.choice([0.0, 20.0, 200.0, None]), rng.choice([0.0, 50.0, 200.0, None]))
        for _ in range(250)
    ]
    found = missed_connections(spark.createDataFrame(flights, FLIGHTS), least, most).collect()
    assert set(map(tuple, found)) == brute_force(flights, least, most) and len(found) == len(set(found))
