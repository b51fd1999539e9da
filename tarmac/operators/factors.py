"""How much carrier, airports, hour, weekday and month each add to late arrivals."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTORS = {
    "carrier": "op_unique_carrier",
    "origin": "origin_airport_id",
    "dest": "dest_airport_id",
    "hour": "crs_dep_hour",
    "weekday": "day_of_week",
    "month": "date_format(fl_date, 'yyyy-MM')",
}
RESULT = "factor string, value string, flights bigint, late_pct double, adjusted_late_pct double"


def late_arrival_factors(flights: DataFrame, penalty: float = 20.0) -> DataFrame:
    """Per factor and value: flights with a known arrival flag, the percentage of them that was
    late, and the percentage to expect if all flights had this value and kept their other factors.

    A flight's chance of being late is modelled as a base plus an effect per factor. Base and
    effects minimize the squared errors plus `penalty` times the squared effects, which pulls
    values with few flights towards the average. All that the minimum depends on is how often two
    values meet and how often flights with a value are late. Spark counts that; the driver solves
    one equation per value, and there are as many as carriers, airports, hours and months.
    """
    known = flights.where("arr_del15 is not null")
    alike = known.groupBy(*(F.expr(e).cast("string").alias(f) for f, e in FACTORS.items())).agg(F.count("*").alias("n"), F.sum("arr_del15").alias("late"))
    values = F.array(*(F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in FACTORS))
    one = alike.select("n", "late", values.alias("values"), F.explode(values).alias("one"))
    met = one.select("n", "late", "one", F.explode("values").alias("other")).where("one.factor <= other.factor")
    counts = met.groupBy("one", "other").agg(F.sum("n").alias("n"), F.sum("late").alias("late")).collect()

    place = {tuple(row.one): k for k, row in enumerate(r for r in counts if r.one == r.other)}
    together, late = np.zeros((len(place), len(place))), np.zeros(len(place))
    for row in counts:
        a, b = place[tuple(row.one)], place[tuple(row.other)]
        together[a, b] = together[b, a] = row.n
        if a == b:
            late[a] = row.late
    if not place:
        return flights.sparkSession.createDataFrame([], RESULT)
    n = together.diagonal().copy()
    total = n[[k for (factor, _), k in place.items() if factor == "carrier"]].sum()
    # The last unknown is the base, which every flight has and no penalty touches.
    system = np.block([[together + penalty * np.eye(len(n)), n[:, None]], [n[None], np.array([[total]])]])
    *effects, base = np.linalg.solve(system, np.append(late, late.sum() / len(FACTORS)))
    effects = np.array(effects)
    average = {factor: sum(n[k] * effects[k] for (f, _), k in place.items() if f == factor) / total for factor in FACTORS}
    rows = [
        (factor, value, int(n[k]), float(100 * late[k] / n[k]), float(100 * (base + effects[k] + sum(average.values()) - average[factor])))
        for (factor, value), k in place.items()
    ]
    return flights.sparkSession.createDataFrame(rows, RESULT)
