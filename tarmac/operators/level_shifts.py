"""Periods of steady punctuality in a route's history."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.schema import ROUTE

#: Divisions whose costs differ by less than this count as equal.
EQUAL = 1e-9
PERIODS = "origin_airport_id bigint, dest_airport_id bigint, period_no int, first_day date, last_day date, arrived bigint, late bigint, late_pct double, change double"


def best_division(arrived: np.ndarray, late: np.ndarray, penalty: float) -> list[int]:
    """First days of the periods that cost least. A period with n flights, a of them late, costs
    a * (n - a) / n, and each period after the first `penalty` more. Of equally good divisions the
    one with the fewest periods is taken, then the one whose first differing period starts earlier.

    Worked out from the last day back: the best division from a day on is one period up to some
    later day and the best division from there.
    """
    days = len(arrived)
    flights, delayed = np.append(0, np.cumsum(arrived)), np.append(0, np.cumsum(late))
    cost, periods, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    cost[days] = -penalty
    for day in range(days - 1, -1, -1):
        n, a = flights[day + 1 :] - flights[day], delayed[day + 1 :] - delayed[day]
        total = a * (n - a) / n + penalty + cost[day + 1 :]
        equal = np.flatnonzero(total <= total.min() + EQUAL)
        best = equal[np.argmin(periods[day + 1 + equal])]
        cost[day], periods[day], following[day] = total[best], periods[day + 1 + best] + 1, day + 1 + best
    starts, day = [], 0
    while day < days:
        starts.append(day)
        day = following[day]
    return starts


def route_level_shifts(flights: DataFrame, penalty: float = 2.0) -> DataFrame:
    """Each route's days with known arrivals, divided into consecutive periods so that lateness
    varies little within them: a row per period with its days, arrivals, late arrivals, late
    percentage and the change of that from the period before.

    Flights are counted per day first. A task then holds one route's days, whose number follows
    the calendar and not the traffic.
    """
    daily = flights.where("arr_del15 is not null").groupBy(*ROUTE, F.to_date("fl_date").alias("day")).agg(F.count("*").alias("arrived"), F.count_if(F.col("arr_del15") == 1).alias("late"))

    def divide(route: pa.Table) -> pa.Table:
        route = route.sort_by("day")
        arrived, late = (route[c].to_numpy() for c in ("arrived", "late"))
        starts = np.array(best_division(arrived, late, penalty))
        last = np.append(starts[1:], len(arrived)) - 1
        n, a = np.add.reduceat(arrived, starts), np.add.reduceat(late, starts)
        share = 100 * a / n
        return pa.table({
            **{c: route[c].take(pa.array(starts)) for c in ROUTE},
            "period_no": pa.array(np.arange(1, len(starts) + 1, dtype=np.int32)),
            "first_day": route["day"].take(pa.array(starts)), "last_day": route["day"].take(pa.array(last)),
            "arrived": n, "late": a, "late_pct": share, "change": pa.array([None, *np.diff(share)], pa.float64()),
        })

    return daily.groupBy(*ROUTE).applyInArrow(divide, PERIODS)
