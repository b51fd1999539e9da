"""Delay, punctuality and cancellation reports over normalized flights.

Each report is a grouped aggregation of the standard metrics (`tarmac.functions.metrics`),
so Spark pre-aggregates on the map side and shuffles at most one row per group and task:
a hub airport or a dominant carrier never lands whole in one task. Rankings, shares and
rolling windows then run over the small aggregated result, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.metrics import SUMMARY_COLUMNS, additive_values, cancelled_pct, metrics_of_sums, on_time_pct, pct, summary_metrics
from tarmac.schema import CAUSE_COLUMNS, LEG, ROUTE


def delay_summary(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The six standard metrics per group of `by` (one row over all flights when empty)."""
    return flights.groupBy(*by).agg(*summary_metrics())


def _ranked(col: str, partition: Sequence[str] = (), descending: bool = True) -> Column:
    """1 + number of rows in the partition with a strictly better value; null for a null value
    (nulls sort last, so they never count against others)."""
    order = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    return F.when(F.col(col).isNotNull(), F.rank().over(w))


def on_time_rate(flights: DataFrame, by: Sequence[str] = ("op_unique_carrier",)) -> DataFrame:
    """Per group of `by` (default carrier): on-time arrivals over flights that arrived and over
    all scheduled flights."""
    return (
        flights.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count("arr_del15").alias("arrived"),
            F.count_if(F.col("arr_del15") == 0).alias("on_time"),
        )
        .withColumns(
            {
                "on_time_pct": pct(F.col("on_time"), F.col("arrived")),
                "on_time_pct_scheduled": pct(F.col("on_time"), F.col("flights")),
            }
        )
    )


# Cancellation reason codes and the cause each stands for.
CANCELLATION_CAUSES: dict[str, str] = {
    "A": "carrier_cause",
    "B": "weather_cause",
    "C": "nas_cause",
    "D": "security_cause",
}


def cancellation_rate(flights: DataFrame, by: Sequence[str] = ("op_unique_carrier",)) -> DataFrame:
    """Per group of `by` (default carrier): cancelled share and cancellations by reason code;
    unknown, blank and null codes are 'other'."""
    cancelled = F.col("cancelled") == 1
    code = F.col("cancellation_code")
    by_cause = [F.count_if(cancelled & (code == k)).alias(v) for k, v in CANCELLATION_CAUSES.items()]
    other = F.count_if(cancelled & (code.isNull() | ~code.isin(*CANCELLATION_CAUSES))).alias("other_cause")
    return (
        flights.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(cancelled).alias("cancelled"), *by_cause, other)
        .withColumn("cancelled_pct", pct(F.col("cancelled"), F.col("flights")))
        .select(*by, "flights", "cancelled", "cancelled_pct", *CANCELLATION_CAUSES.values(), "other_cause")
    )


def carrier_ranking(
    flights: DataFrame, min_flights: int = 1, k: int | None = None, worst: bool = False
) -> DataFrame:
    """Carriers ranked by on-time arrival percentage, best and worst first; ties share a rank.
    With `k`, only the k best (or, with `worst`, the k worst) carriers by rank are kept."""
    per = (
        flights.groupBy("op_unique_carrier")
        .agg(F.count(F.lit(1)).alias("flights"), on_time_pct(), F.avg("arr_delay_new").alias("avg_arr_delay"))
        .filter(F.col("flights") >= min_flights)
        .withColumns({"best_rank": _ranked("on_time_pct"), "worst_rank": _ranked("on_time_pct", descending=False)})
    )
    if k is not None:
        per = per.filter(F.col("worst_rank" if worst else "best_rank") <= k)
    return per


def route_stats(flights: DataFrame, min_flights: int = 1) -> DataFrame:
    """The standard metrics for every directed route with at least `min_flights` rows."""
    return delay_summary(flights, ROUTE).filter(F.col("flights") >= min_flights)


def route_history(flights: DataFrame, origin: int | None = None, dest: int | None = None) -> DataFrame:
    """Monthly metrics per route, optionally for one route only."""
    if origin is not None:
        flights = flights.filter(F.col("origin_airport_id") == origin)
    if dest is not None:
        flights = flights.filter(F.col("dest_airport_id") == dest)
    return delay_summary(flights, (*ROUTE, "year", "month"))


def seasonal_trends(flights: DataFrame) -> DataFrame:
    """Metrics by quarter and month pooled across years, with quarter subtotals and a total."""
    g = F.col("_g")
    level = F.when(g == 0, "month").when(g == 1, "quarter").otherwise("all")
    return (
        flights.rollup("quarter", "month")
        .agg(*summary_metrics(), F.grouping_id().alias("_g"))
        .select(level.alias("level"), "quarter", "month", *SUMMARY_COLUMNS)
    )


def delay_by_time_of_day(flights: DataFrame, grain: str = "bucket") -> DataFrame:
    """The standard metrics by scheduled departure time bucket (`grain`='bucket') or hour ('hour')."""
    return delay_summary(flights, ("time_bucket",) if grain == "bucket" else ("crs_dep_hour",))


def delay_causes(flights: DataFrame) -> DataFrame:
    """Late minutes and share of each of the five causes, cancelled flights excluded."""
    flown = flights.filter(F.col("cancelled") == 0)
    aggs = []
    for cause, col in CAUSE_COLUMNS.items():
        aggs += [
            F.coalesce(F.sum(col), F.lit(0.0)).alias(f"{cause}_minutes"),
            F.count_if(F.col(col) > 0).alias(f"{cause}_flights"),
        ]
    totals = flown.agg(*aggs)
    pairs = ", ".join(f"'{c}', {c}_minutes, {c}_flights" for c in CAUSE_COLUMNS)
    long = totals.selectExpr(f"stack({len(CAUSE_COLUMNS)}, {pairs}) as (cause, minutes, flights_with_cause)")
    total = F.sum("minutes").over(Window.partitionBy())
    return long.select(
        "cause",
        F.col("minutes").cast("double").alias("minutes"),
        F.when(total != 0, pct(F.col("minutes"), total)).alias("share_pct"),
        F.col("flights_with_cause").cast("bigint").alias("flights_with_cause"),
    )


def delay_causes_by_time_bucket(flights: DataFrame) -> DataFrame:
    """Late minutes and within-bucket share of each cause, per departure time bucket."""
    flown = flights.filter(F.col("cancelled") == 0)
    per = flown.groupBy("time_bucket").agg(
        *[F.coalesce(F.sum(col), F.lit(0.0)).alias(cause) for cause, col in CAUSE_COLUMNS.items()]
    )
    pairs = ", ".join(f"'{c}', {c}" for c in CAUSE_COLUMNS)
    long = per.selectExpr("time_bucket", f"stack({len(CAUSE_COLUMNS)}, {pairs}) as (cause, minutes)")
    bucket_total = F.sum("minutes").over(Window.partitionBy("time_bucket"))
    return long.select(
        "time_bucket",
        "cause",
        F.col("minutes").cast("double").alias("minutes"),
        F.when(bucket_total != 0, pct(F.col("minutes"), bucket_total)).alias("share_pct"),
    )


def carrier_delay_cause_mix(flights: DataFrame) -> DataFrame:
    """Per carrier and month, late minutes of each of the five causes and their share of the
    carrier-month's cause minutes (flown flights only): carrier-caused lateness against
    weather, air traffic, security and late-arriving aircraft."""
    flown = flights.filter(F.col("cancelled") == 0)
    per = flown.groupBy("op_unique_carrier", "year", "month").agg(
        *[F.coalesce(F.sum(col), F.lit(0.0)).alias(cause) for cause, col in CAUSE_COLUMNS.items()]
    )
    pairs = ", ".join(f"'{c}', {c}" for c in CAUSE_COLUMNS)
    long = per.selectExpr("op_unique_carrier", "year", "month", f"stack({len(CAUSE_COLUMNS)}, {pairs}) as (cause, minutes)")
    total = F.sum("minutes").over(Window.partitionBy("op_unique_carrier", "year", "month"))
    return long.select(
        "op_unique_carrier",
        "year",
        "month",
        "cause",
        F.col("minutes").cast("double").alias("minutes"),
        F.when(total != 0, pct(F.col("minutes"), total)).alias("share_pct"),
    )


def diversion_summary(flights: DataFrame, by: Sequence[str] = ("op_unique_carrier",)) -> DataFrame:
    """Per group of `by` (default carrier): diversion rate, share of diversions reaching the
    destination, and mean diversion delay and distance over diverted flights."""
    diverted = F.col("diverted") == 1
    return (
        flights.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(diverted).alias("diverted"),
            F.count_if(diverted & (F.col("div_reached_dest") == 1)).alias("reached"),
            F.avg(F.when(diverted, F.col("div_arr_delay"))).alias("avg_div_arr_delay"),
            F.avg(F.when(diverted, F.col("div_distance"))).alias("avg_div_distance"),
        )
        .withColumns(
            {
                "diverted_pct": pct(F.col("diverted"), F.col("flights")),
                "reached_pct": pct(F.col("reached"), F.col("diverted")),
            }
        )
        .select(
            *by, "flights", "diverted", "diverted_pct", "reached", "reached_pct",
            "avg_div_arr_delay", "avg_div_distance",
        )
    )


def delay_likelihood(flights: DataFrame, min_flights: int = 30) -> DataFrame:
    """Historical chance of a late arrival per route, carrier and time bucket; groups with
    fewer than `min_flights` arrivals fall back to their route's share."""
    arrived = flights.filter(F.col("arr_del15").isNotNull())
    groups = arrived.groupBy(*ROUTE, "op_unique_carrier", "time_bucket").agg(
        F.count(F.lit(1)).alias("sample"), F.count_if(F.col("arr_del15") == 1).alias("_late")
    )
    route = Window.partitionBy(*ROUTE)
    with_route = groups.withColumns(
        {"route_sample": F.sum("sample").over(route), "_route_late": F.sum("_late").over(route)}
    )
    use_group = F.col("sample") >= min_flights
    return with_route.select(
        *ROUTE,
        "op_unique_carrier",
        "time_bucket",
        "sample",
        F.col("route_sample").cast("bigint").alias("route_sample"),
        F.when(use_group, F.col("_late") / F.col("sample"))
        .otherwise(F.col("_route_late") / F.col("route_sample"))
        .alias("likelihood"),
        F.when(use_group, "group").otherwise("route").alias("source"),
    )


def carrier_monthly_scorecard(flights: DataFrame) -> DataFrame:
    """Per carrier and month: flights, on-time and cancelled shares, mean arrival delay, and the
    carrier's on-time rank among carriers in that month."""
    return (
        flights.groupBy("op_unique_carrier", "year", "month")
        .agg(F.count(F.lit(1)).alias("flights"), on_time_pct(), F.avg("arr_delay_new").alias("avg_arr_delay"), cancelled_pct())
        .withColumn("month_rank", _ranked("on_time_pct", ("year", "month")))
    )


def airport_performance(flights: DataFrame, airports: DataFrame, side: str) -> DataFrame:
    """Metrics per departure (`side`='origin') or arrival ('dest') airport, with code and name."""
    col = f"{side}_airport_id"
    per = delay_summary(flights, (col,))
    names = airports.select(F.col("airport_id").alias(col), "airport_code", "airport_name")
    return per.join(names, col, "left").select(col, "airport_code", "airport_name", *SUMMARY_COLUMNS)


def state_performance(flights: DataFrame, states: DataFrame) -> DataFrame:
    """Metrics per origin state as cleaned, with the state's name from the lookup."""
    per = delay_summary(flights, ("origin_state_abr",))
    names = states.select(F.col("code").alias("_code"), F.col("description").alias("state_name"))
    return per.join(names, per["origin_state_abr"] == names["_code"], "left").select(
        "origin_state_abr", "state_name", *SUMMARY_COLUMNS
    )


def busiest(flights: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The one value of `cols` with the most rows (ties: smallest values), as a one-row frame."""
    return flights.groupBy(*cols).count().orderBy(F.desc("count"), *[F.asc(c) for c in cols]).limit(1).drop("count")


def hub_hour_weekday_matrix(flights: DataFrame, airport_id: int | None = None) -> DataFrame:
    """Departure delays at one airport (default: the busiest origin) by weekday and hour."""
    if airport_id is None:
        hub = F.broadcast(busiest(flights, ("origin_airport_id",)))
        at_hub = flights.join(hub, "origin_airport_id", "left_semi")
    else:
        at_hub = flights.filter(F.col("origin_airport_id") == airport_id)
    return hub_breakdown(at_hub)


def hub_breakdown(at_hub: DataFrame) -> DataFrame:
    """Flights, mean departure delay and late-departure share by weekday and scheduled hour."""
    return at_hub.groupBy("origin_airport_id", "day_of_week", "crs_dep_hour").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("dep_delay_new").alias("avg_dep_delay"),
        pct(F.count_if(F.col("dep_del15") == 1), F.count("dep_del15")).alias("dep_delayed_pct"),
    )


def worst_routes(flights: DataFrame, k: int = 10, min_arrived: int = 100) -> DataFrame:
    """The k routes with the highest mean arrival delay among routes with enough arrivals."""
    per = (
        flights.groupBy(*ROUTE)
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count("arr_delay_new").alias("arrived"),
            F.avg("arr_delay_new").alias("avg_arr_delay"),
            on_time_pct(),
        )
        .filter(F.col("arrived") >= min_arrived)
    )
    order = [F.desc("avg_arr_delay"), F.asc("origin_airport_id"), F.asc("dest_airport_id")]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        *ROUTE, "flights", "arrived", "avg_arr_delay", "on_time_pct",
    )


def route_carrier_ranking(flights: DataFrame) -> DataFrame:
    """Carriers on each route ranked by on-time arrival percentage."""
    return (
        flights.groupBy(*ROUTE, "op_unique_carrier")
        .agg(F.count(F.lit(1)).alias("flights"), on_time_pct())
        .withColumn("route_rank", _ranked("on_time_pct", ROUTE))
    )


def described_summary(flights: DataFrame, group: Column, name: str, lookup: DataFrame) -> DataFrame:
    """Standard metrics per value of a derived group column, with its lookup description."""
    per = flights.groupBy(group.alias(name)).agg(*summary_metrics())
    desc = lookup.select(F.col("code").alias("_code"), "description")
    return per.join(desc, per[name].cast("string") == desc["_code"], "left").select(
        name, "description", *SUMMARY_COLUMNS
    )


def cancellation_by_month_reason(flights: DataFrame, reasons: DataFrame) -> DataFrame:
    """Each month's cancellations by reason code, with descriptions and within-month shares."""
    per = flights.filter(F.col("cancelled") == 1).groupBy("year", "month", "cancellation_code").agg(
        F.count(F.lit(1)).alias("cancelled")
    )
    month_total = F.sum("cancelled").over(Window.partitionBy("year", "month"))
    desc = reasons.select(F.col("code").alias("_code"), F.col("description").alias("reason"))
    return (
        per.withColumn("share_pct", pct(F.col("cancelled"), month_total))
        .join(desc, per["cancellation_code"] == desc["_code"], "left")
        .select("year", "month", "cancellation_code", "reason", "cancelled", "share_pct")
    )


def daily_network_summary(flights: DataFrame) -> DataFrame:
    return delay_summary(flights.withColumn("flight_day", F.to_date("fl_date")), ("flight_day",))


def rolling_route_on_time(flights: DataFrame, days: int = 7) -> DataFrame:
    """Per route and flight day, on-time share over that day and the `days - 1` days before."""
    daily = flights.groupBy(*ROUTE, F.to_date("fl_date").alias("flight_day")).agg(
        F.count("arr_del15").alias("arrived"), F.count_if(F.col("arr_del15") == 0).alias("on_time")
    )
    w = Window.partitionBy(*ROUTE).orderBy(F.unix_date("flight_day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        *ROUTE,
        "flight_day",
        F.sum("arrived").over(w).cast("bigint").alias("arrived_7d"),
        F.sum("on_time").over(w).cast("bigint").alias("on_time_7d"),
    ).withColumn("on_time_pct_7d", pct(F.col("on_time_7d"), F.col("arrived_7d")))


def year_over_year_route(flights: DataFrame, year: int = 2024, prior: int = 2023) -> DataFrame:
    """Each route's on-time percentage in a calendar month of `year` against the same month of `prior`."""
    def stats(y: int) -> list[Column]:
        in_year = F.col("year") == y
        return [
            F.count_if(in_year).alias(f"flights_{y}"),
            pct(F.count_if(in_year & (F.col("arr_del15") == 0)), F.count_if(in_year & F.col("arr_del15").isNotNull())).alias(
                f"on_time_pct_{y}"
            ),
        ]

    per = flights.filter(F.col("year").isin(prior, year)).groupBy(*ROUTE, "month").agg(*stats(prior), *stats(year))
    return per.select(
        *ROUTE,
        "month",
        f"flights_{prior}",
        f"flights_{year}",
        f"on_time_pct_{prior}",
        f"on_time_pct_{year}",
        (F.col(f"on_time_pct_{year}") - F.col(f"on_time_pct_{prior}")).alias("change_pct"),
    )


def carrier_airport_share(flights: DataFrame) -> DataFrame:
    """Each carrier's share of the departures at each airport."""
    per = flights.groupBy("origin_airport_id", "op_unique_carrier").agg(F.count(F.lit(1)).alias("flights"))
    return per.withColumn("share_pct", pct(F.col("flights"), F.sum("flights").over(Window.partitionBy("origin_airport_id"))))


def on_time_streaks(flights: DataFrame) -> DataFrame:
    """Per scheduled leg, the longest run of consecutive calendar days arriving on time.

    A day is good when any flight of the leg arrived on time that day. The day number minus
    the good days so far is constant along a run of good days and grows at every other day.
    """
    days = flights.groupBy(*LEG, F.unix_date(F.to_date("fl_date")).alias("d")).agg(
        F.max(F.when(F.col("arr_del15") == 0, 1).otherwise(0)).alias("good")
    )
    so_far = Window.partitionBy(*LEG).orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (
        days.withColumn("_run", F.col("d") - F.sum("good").over(so_far))
        .groupBy(*LEG, "_run")
        .agg(F.sum("good").alias("length"), F.min(F.when(F.col("good") == 1, F.col("d"))).alias("start"))
    )
    best = runs.groupBy(*LEG).agg(F.max(F.struct(F.col("length"), (-F.col("start")).alias("neg_start"))).alias("b"))
    return best.select(
        *LEG,
        F.col("b.length").cast("int").alias("longest_streak"),
        F.date_from_unix_date(-F.col("b.neg_start")).alias("streak_start"),
    )


def best_by_route(flights: DataFrame, dim: str, min_arrived: int = 20) -> DataFrame:
    """For each route, the value of `dim` with the best on-time record among values with at
    least `min_arrived` arrivals; ties go to the smallest value."""
    per = (
        flights.filter(F.col(dim).isNotNull())
        .groupBy(*ROUTE, dim)
        .agg(F.count("arr_del15").alias("arrived"), on_time_pct())
        .filter(F.col("arrived") >= min_arrived)
    )
    w = Window.partitionBy(*ROUTE).orderBy(F.desc("on_time_pct"), F.asc(dim))
    return per.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(*ROUTE, dim, "arrived", "on_time_pct")


def flight_number_reliability(flights: DataFrame) -> DataFrame:
    return delay_summary(flights, LEG)


def diversion_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Airports flights were diverted to, with counts and the airport's id and name."""
    per = flights.filter(F.col("div1_airport").isNotNull()).groupBy("div1_airport").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("diverted") == 1).alias("diverted_rows")
    )
    names = airports.select(F.col("airport_code").alias("div1_airport"), "airport_id", "airport_name")
    return per.join(names, "div1_airport", "left").select("div1_airport", "rows", "diverted_rows", "airport_id", "airport_name")


# Diversion landings code meaning the flight returned to its origin (a code, not a count).
RETURNED_TO_ORIGIN = 9


def return_to_origin_rate(flights: DataFrame) -> DataFrame:
    return (
        flights.groupBy("origin_airport_id")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("div_airport_landings") == RETURNED_TO_ORIGIN).alias("returned"),
        )
        .withColumn("returned_pct", pct(F.col("returned"), F.col("flights")))
    )


def route_directory(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """All directed routes flown, with airport codes and cities, the usual distance and carriers."""
    counts = flights.groupBy(*ROUTE, "distance", "op_unique_carrier").agg(F.count(F.lit(1)).alias("n"))
    at_distance = F.sum("n").over(Window.partitionBy(*ROUTE, "distance"))
    often = F.max(F.when(F.col("distance").isNotNull(), F.struct("at_distance", (-F.col("distance")).alias("neg_distance"))))
    per = counts.withColumn("at_distance", at_distance).groupBy(*ROUTE).agg(
        (-often["neg_distance"]).alias("distance"), F.count_distinct("op_unique_carrier").alias("carriers"), F.sum("n").alias("flights")
    )
    o = airports.select(F.col("airport_id").alias("origin_airport_id"), F.col("airport_code").alias("origin_code"), F.col("city_name").alias("origin_city"))
    d = airports.select(F.col("airport_id").alias("dest_airport_id"), F.col("airport_code").alias("dest_code"), F.col("city_name").alias("dest_city"))
    return (
        per.join(o, "origin_airport_id", "left")
        .join(d, "dest_airport_id", "left")
        .select(*ROUTE, "origin_code", "origin_city", "dest_code", "dest_city", "distance", "carriers", "flights")
    )


def month_weekday_matrix(flights: DataFrame) -> DataFrame:
    """On-time performance by month and weekday with row, column and grand totals."""
    g = F.col("_g")
    level = F.when(g == 0, "cell").when(g == 1, "month").when(g == 2, "weekday").otherwise("all")
    return (
        flights.cube("month", "day_of_week")
        .agg(F.count(F.lit(1)).alias("flights"), on_time_pct(), F.grouping_id().alias("_g"))
        .select(level.alias("level"), "month", "day_of_week", "flights", "on_time_pct")
    )


def carrier_route_cube(flights: DataFrame) -> DataFrame:
    """Metrics by carrier and route, by carrier, by route and overall, in one pass."""
    cols = ["op_unique_carrier", *ROUTE]
    g = F.col("_g")
    # grouping_id bits: carrier 4, origin 2, dest 1 (set when the column is aggregated away).
    level = F.when(g == 0, "carrier_route").when(g == 3, "carrier").when(g == 4, "route").otherwise("all")
    sets = [cols, ["op_unique_carrier"], list(ROUTE), []]
    return (
        flights.groupingSets(sets, *cols)
        .agg(*summary_metrics(), F.grouping_id().alias("_g"))
        .select(level.alias("level"), *cols, *SUMMARY_COLUMNS)
    )


def check_endpoints(origin: int | str | None, dest: int | str | None) -> None:
    """A route needs both of its endpoints; neither stands for the default route."""
    if (origin is None) != (dest is None):
        raise ValueError("give both the origin and the destination of a route, or neither")


ROUTE_SUMMARY_KEY: tuple[str, ...] = (*ROUTE, "op_unique_carrier", "year", "month", "day_of_week", "time_bucket")


def summarize_routes(flights: DataFrame) -> DataFrame:
    """Counts and sums per route, carrier, month, weekday and time bucket. Added up over any of
    these, they give the standard metrics of the rest."""
    return flights.groupBy(*ROUTE_SUMMARY_KEY).agg(*(F.sum(value).alias(name) for name, value in additive_values().items()))


def route_report_from_summary(summary: DataFrame, origin: int | None = None, dest: int | None = None) -> DataFrame:
    """The route report from summarized routes (default: the busiest route)."""
    check_endpoints(origin, dest)
    if origin is None:
        flown = summary.groupBy(*ROUTE).agg(F.sum("flights").alias("flights"))
        route = F.broadcast(flown.orderBy(F.desc("flights"), *ROUTE).limit(1).select(*ROUTE))
        rows = summary.join(route, list(ROUTE), "left_semi")
    else:
        rows = summary.where((F.col("origin_airport_id") == origin) & (F.col("dest_airport_id") == dest))
    return route_breakdown(rows, metrics_of_sums(F.sum))


def route_breakdown(rows: DataFrame, metrics: Sequence[Column] | None = None) -> DataFrame:
    """The route report's rows for flights of one route: 'all', then by carrier, time bucket
    and weekday, from one grouping-sets aggregation (a single scan of the route)."""
    dims = ["op_unique_carrier", "time_bucket", "day_of_week"]
    g = F.col("_g")
    # grouping_id bits (the route is in every set): carrier 4, time bucket 2, weekday 1.
    dimension = F.when(g == 7, "all").when(g == 3, "carrier").when(g == 5, "time_bucket").otherwise("day_of_week")
    value = (
        F.when(g == 3, F.col("op_unique_carrier"))
        .when(g == 5, F.col("time_bucket"))
        .when(g == 6, F.col("day_of_week").cast("string"))
    )
    sets = [list(ROUTE), [*ROUTE, "op_unique_carrier"], [*ROUTE, "time_bucket"], [*ROUTE, "day_of_week"]]
    return (
        rows.groupingSets(sets, *ROUTE, *dims)
        .agg(*(metrics or summary_metrics()), F.grouping_id().alias("_g"))
        .select(*ROUTE, dimension.alias("dimension"), value.alias("value"), *SUMMARY_COLUMNS)
    )


def airport_codes(airports: DataFrame) -> DataFrame:
    """(airport_id, code) with codes upper-cased and trimmed, as travellers type them."""
    return airports.select("airport_id", F.upper(F.trim("airport_code")).alias("code"))


def airport_with_code(airports: DataFrame, code: str, id_column: str) -> DataFrame:
    """The id (as `id_column`) of the airport with `code`, case and outer spaces ignored."""
    return airport_codes(airports).filter(F.col("code") == code.strip().upper()).select(F.col("airport_id").alias(id_column))


def with_route_codes(report: DataFrame, airports: DataFrame) -> DataFrame:
    """A route report with the origin and destination codes in front."""
    codes = airport_codes(airports)
    o_names = codes.select(F.col("airport_id").alias("origin_airport_id"), F.col("code").alias("origin_code"))
    d_names = codes.select(F.col("airport_id").alias("dest_airport_id"), F.col("code").alias("dest_code"))
    return report.join(o_names, "origin_airport_id", "left").join(d_names, "dest_airport_id", "left").select(
        "origin_code", "dest_code", *ROUTE, "dimension", "value", *SUMMARY_COLUMNS
    )
