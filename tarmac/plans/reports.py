"""Reports over the normalized flights of a tables folder.

Every function takes the Spark session and the folder holding `ontime_rows`, `airports` and
`code_tables`, and returns a lazy DataFrame; parameters have the documented defaults. Given
`tarmac.sources.tables.StoredFlights` in place of the folder, a report starts from the stored
normalized flights (only `taxi_out_by_origin`, whose column is not part of them, reads raw lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import time_block
from tarmac.functions.delay import distance_group
from tarmac.functions.metrics import SUMMARY_COLUMNS, pct
from tarmac.operators import analytics as an
from tarmac.operators import connections as conn
from tarmac.operators import distribution as dist
from tarmac.operators import factors
from tarmac.operators import features as ft
from tarmac.operators import itineraries, level_shifts
from tarmac.operators import model as mdl
from tarmac.operators import services
from tarmac.plans.stages import normalized_flights, normalized_flights_where
from tarmac.schema import ROUTE
from tarmac.sources.lookups import checked_airports, checked_lookup, code_lookups, lookup_from_code_tables
from tarmac.sources.tables import airports, code_tables, ontime_rows


def _lookup(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return checked_lookup(lookup_from_code_tables(code_tables(spark, tables_dir), name))


def delay_summary(spark: SparkSession, tables_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    """The standard delay, punctuality and cancellation metrics over all flights (or per `by`)."""
    return an.delay_summary(normalized_flights(spark, tables_dir), by)


def on_time_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's on-time arrival share, of arrived and of scheduled flights."""
    return an.on_time_rate(normalized_flights(spark, tables_dir))


def cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's cancelled share and cancellations by reason code."""
    return an.cancellation_rate(normalized_flights(spark, tables_dir))


def delay_by_time_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per scheduled-departure time bucket (a null bucket is its own row)."""
    return an.delay_by_time_of_day(normalized_flights(spark, tables_dir), "bucket")


def delay_by_departure_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per scheduled departure hour."""
    return an.delay_by_time_of_day(normalized_flights(spark, tables_dir), "hour")


def delay_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per day of week, with weekday names from the WEEKDAYS lookup."""
    per = an.delay_summary(normalized_flights(spark, tables_dir), ("day_of_week",))
    names = _lookup(spark, tables_dir, "WEEKDAYS").select(F.col("code").alias("_code"), F.col("description").alias("weekday_name"))
    return per.join(names, per["day_of_week"].cast("string") == names["_code"], "left").select(
        "day_of_week", "weekday_name", *SUMMARY_COLUMNS
    )


def carrier_ranking(
    spark: SparkSession, tables_dir: str, min_flights: int = 1, k: int | None = None, worst: bool = False
) -> DataFrame:
    """Carriers ranked best to worst by on-time arrival percentage."""
    return an.carrier_ranking(normalized_flights(spark, tables_dir), min_flights, k, worst)


def route_stats(spark: SparkSession, tables_dir: str, min_flights: int = 1) -> DataFrame:
    """Metrics for every directed route."""
    return an.route_stats(normalized_flights(spark, tables_dir), min_flights)


def route_history(spark: SparkSession, tables_dir: str, origin: int | None = None, dest: int | None = None) -> DataFrame:
    """Monthly metrics per route."""
    return an.route_history(normalized_flights(spark, tables_dir), origin, dest)


def seasonal_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics by quarter and month pooled across years, with subtotals."""
    return an.seasonal_trends(normalized_flights(spark, tables_dir))


def delay_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late minutes and share of the five delay causes, cancelled flights excluded."""
    return an.delay_causes(normalized_flights(spark, tables_dir))


def delay_causes_by_time_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late minutes by cause within each departure time bucket."""
    return an.delay_causes_by_time_bucket(normalized_flights(spark, tables_dir))


def carrier_delay_cause_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's monthly split of late minutes across the five delay causes."""
    return an.carrier_delay_cause_mix(normalized_flights(spark, tables_dir))


def diversion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier diversion rate, reach share, mean diversion delay and distance."""
    return an.diversion_summary(normalized_flights(spark, tables_dir))


def delay_likelihood(spark: SparkSession, tables_dir: str, min_flights: int = 30) -> DataFrame:
    """Late-arrival likelihood per route, carrier and time bucket with a route fallback."""
    return an.delay_likelihood(normalized_flights(spark, tables_dir), min_flights)


def carrier_monthly_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly carrier scores with a within-month on-time rank."""
    return an.carrier_monthly_scorecard(normalized_flights(spark, tables_dir))


def origin_airport_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per departure airport, with code and name."""
    return an.airport_performance(normalized_flights(spark, tables_dir), checked_airports(airports(spark, tables_dir)), "origin")


def dest_airport_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per arrival airport, with code and name."""
    return an.airport_performance(normalized_flights(spark, tables_dir), checked_airports(airports(spark, tables_dir)), "dest")


def state_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per origin state, with the state name from STATE_ABR_AVIATION."""
    return an.state_performance(normalized_flights(spark, tables_dir), _lookup(spark, tables_dir, "STATE_ABR_AVIATION"))


def hub_hour_weekday_matrix(spark: SparkSession, tables_dir: str, airport_id: int | None = None) -> DataFrame:
    """Departure delays by weekday and scheduled hour at one airport (default: busiest origin).

    The busiest origin is counted over the cleaned key columns only; then just that airport's
    raw lines are cleaned in full (the origin is part of the flight key)."""
    if airport_id is not None:
        return an.hub_hour_weekday_matrix(normalized_flights(spark, tables_dir), airport_id)
    hub = an.busiest(normalized_flights(spark, tables_dir), ("origin_airport_id",))
    return an.hub_breakdown(normalized_flights_where(spark, tables_dir, hub, ("origin_airport_id",)))


def worst_routes(spark: SparkSession, tables_dir: str, k: int = 10, min_arrived: int = 100) -> DataFrame:
    """The k routes with the highest mean arrival delay."""
    return an.worst_routes(normalized_flights(spark, tables_dir), k, min_arrived)


def route_carrier_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers on each route ranked by on-time arrival percentage."""
    return an.route_carrier_ranking(normalized_flights(spark, tables_dir))


def delay_group_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per carrier in each 15-minute arrival delay group, with group descriptions."""
    flights = ft.with_delay_features(normalized_flights(spark, tables_dir))
    per = flights.groupBy("op_unique_carrier", "arr_delay_group").agg(F.count(F.lit(1)).alias("rows"))
    carrier_total = F.sum("rows").over(Window.partitionBy("op_unique_carrier"))
    groups = _lookup(spark, tables_dir, "ONTIME_DELAY_GROUPS").select(F.col("code").alias("_code"), "description")
    return (
        per.withColumn("share_pct", pct(F.col("rows"), carrier_total))
        .join(groups, per["arr_delay_group"].cast("string") == groups["_code"], "left")
        .select("op_unique_carrier", "arr_delay_group", "description", "rows", "share_pct")
    )


def time_block_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per scheduled departure time block, with block descriptions."""
    return an.described_summary(
        normalized_flights(spark, tables_dir), time_block(F.col("crs_dep_time")), "dep_time_blk",
        _lookup(spark, tables_dir, "DEPARRBLK"),
    )


def distance_band_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per recomputed 250-mile distance band, with band descriptions."""
    return an.described_summary(
        normalized_flights(spark, tables_dir), distance_group(F.col("distance")), "computed_group",
        _lookup(spark, tables_dir, "DISTANCE_GROUP_250"),
    )


def cancellation_by_month_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's cancellations by reason, with reason descriptions and shares."""
    return an.cancellation_by_month_reason(normalized_flights(spark, tables_dir), _lookup(spark, tables_dir, "CANCELLATION"))


def daily_network_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network-wide metrics per flight day."""
    return an.daily_network_summary(normalized_flights(spark, tables_dir))


def rolling_route_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each route's on-time share over a trailing seven-day window."""
    return an.rolling_route_on_time(normalized_flights(spark, tables_dir))


def year_over_year_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route on-time share per calendar month, 2024 against 2023."""
    return an.year_over_year_route(normalized_flights(spark, tables_dir))


def carrier_airport_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's share of departures at each airport."""
    return an.carrier_airport_share(normalized_flights(spark, tables_dir))


def on_time_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive on-time days per scheduled leg."""
    return an.on_time_streaks(normalized_flights(spark, tables_dir))


def best_time_bucket_by_route(spark: SparkSession, tables_dir: str, min_arrived: int = 20) -> DataFrame:
    """Per route, the departure time bucket with the best on-time record."""
    return an.best_by_route(normalized_flights(spark, tables_dir), "time_bucket", min_arrived)


def best_weekday_by_route(spark: SparkSession, tables_dir: str, min_arrived: int = 20) -> DataFrame:
    """Per route, the weekday with the best on-time record."""
    return an.best_by_route(normalized_flights(spark, tables_dir), "day_of_week", min_arrived)


def flight_number_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per bookable flight: carrier, flight number and route."""
    return an.flight_number_reliability(normalized_flights(spark, tables_dir))


def diversion_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports flights were diverted to, with counts and names."""
    return an.diversion_airports(normalized_flights(spark, tables_dir), checked_airports(airports(spark, tables_dir)))


def return_to_origin_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per departure airport, how often flights returned to the origin."""
    return an.return_to_origin_rate(normalized_flights(spark, tables_dir))


def route_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory of directed routes with airport codes, cities, distance and carrier counts."""
    return an.route_directory(normalized_flights(spark, tables_dir), checked_airports(airports(spark, tables_dir)))


def month_weekday_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time performance by month and weekday with totals."""
    return an.month_weekday_matrix(normalized_flights(spark, tables_dir))


def carrier_route_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics by carrier and route, carrier, route and overall."""
    return an.carrier_route_cube(normalized_flights(spark, tables_dir))


def route_report(spark: SparkSession, tables_dir: str, origin: int | None = None, dest: int | None = None) -> DataFrame:
    """One route's metrics overall, by carrier, time bucket and weekday (default: busiest route).

    An explicit route is pushed down to the Parquet scan. The default route is counted over
    the cleaned key columns only; then just that route's raw lines are cleaned in full (the
    route is part of the flight key), so the wide cleaning shuffle carries one route."""
    an.check_endpoints(origin, dest)
    if origin is not None:
        on_route = (F.col("origin_airport_id") == origin) & (F.col("dest_airport_id") == dest)
        return an.route_breakdown(normalized_flights(spark, tables_dir).filter(on_route))
    top = an.busiest(normalized_flights(spark, tables_dir), ROUTE)
    return an.route_breakdown(normalized_flights_where(spark, tables_dir, top, ROUTE))


def route_report_by_codes(
    spark: SparkSession, tables_dir: str, origin_code: str | None = None, dest_code: str | None = None
) -> DataFrame:
    """The route report for airport codes such as 'ORD' and 'LGA' (default: busiest route).
    The codes are resolved to ids first, so only that route's raw lines are cleaned."""
    an.check_endpoints(origin_code, dest_code)
    dim = checked_airports(airports(spark, tables_dir))
    if origin_code is None:
        return an.with_route_codes(route_report(spark, tables_dir), dim)
    flights = normalized_flights_where(
        spark,
        tables_dir,
        an.airport_with_code(dim, origin_code, "origin_airport_id"),
        ("origin_airport_id",),
        (an.airport_with_code(dim, dest_code, "dest_airport_id"), ("dest_airport_id",)),
    )
    return an.with_route_codes(an.route_breakdown(flights), dim)


def delay_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight: late15 indicators, signed delays and delay groups."""
    return ft.delay_features(normalized_flights(spark, tables_dir))


def time_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight: scheduled departure and arrival time blocks."""
    return ft.time_blocks(normalized_flights(spark, tables_dir))


def distance_group_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight: recomputed distance band against the reported one."""
    return ft.distance_group_check(normalized_flights(spark, tables_dir))


def lookup_code_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes in the flights that their lookup does not know."""
    return ft.lookup_code_coverage(normalized_flights(spark, tables_dir), code_tables(spark, tables_dir), airports(spark, tables_dir))


def decoded_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized flights with descriptions of every coded column (lazy, not stored)."""
    lookups = code_lookups(code_tables(spark, tables_dir), {lk for _, lk, _ in ft.DECODES})
    return ft.decode_flights(normalized_flights(spark, tables_dir), lookups, checked_airports(airports(spark, tables_dir)))


def route_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile arrival delay per route."""
    return dist.route_delay_percentiles(normalized_flights(spark, tables_dir))


def approx_route_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile arrival delay per route."""
    return dist.approx_route_delay_percentiles(normalized_flights(spark, tables_dir))


def approx_distinct_flight_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct flight numbers per carrier."""
    return dist.approx_distinct_flight_numbers(normalized_flights(spark, tables_dir))


def taxi_out_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and 90th percentile taxi-out minutes per departure airport and hour."""
    return dist.taxi_out_by_origin(ontime_rows(spark, tables_dir))


def missed_connections(spark: SparkSession, tables_dir: str, min_change: int = 30, max_change: int = 240) -> DataFrame:
    """How often delays break a one-stop connection of one carrier, per origin, change and destination."""
    return conn.missed_connections(normalized_flights(spark, tables_dir), min_change, max_change)


def latest_safe_departures(spark: SparkSession, tables_dir: str, min_flights: int = 30, min_pct: float = 90.0) -> DataFrame:
    """The latest dependable flight of each route for travellers who must arrive by a given hour."""
    return services.latest_safe_departures(normalized_flights(spark, tables_dir), min_flights, min_pct)


def late_arrival_factors(spark: SparkSession, tables_dir: str, penalty: float = 20.0) -> DataFrame:
    """What carrier, airports, hour, weekday and month each add to late arrivals."""
    return factors.late_arrival_factors(normalized_flights(spark, tables_dir), penalty)


def route_level_shifts(spark: SparkSession, tables_dir: str, penalty: float = 2.0) -> DataFrame:
    """Each route's history divided into periods of steady punctuality."""
    return level_shifts.route_level_shifts(normalized_flights(spark, tables_dir), penalty)


def most_reliable_itineraries(spark: SparkSession, tables_dir: str, origin: int | None = None) -> DataFrame:
    """The most reliable way from one airport (default: the busiest) to every other."""
    flights = normalized_flights(spark, tables_dir)
    if origin is None:
        busiest = an.busiest(flights, ("origin_airport_id",)).first()
        origin = busiest[0] if busiest else -1
    return itineraries.most_reliable_itineraries(itineraries.route_chances(flights), origin)


def late_arrival_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-arrival probability of every 2024 flight from a model learned on 2023 flights."""
    return mdl.late_arrival_model(normalized_flights(spark, tables_dir))


def route_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the live per-route daily metrics: the six metrics per route and flight day."""
    flights = normalized_flights(spark, tables_dir).withColumn("flight_day", F.to_date("fl_date"))
    return an.delay_summary(flights, ("origin_airport_id", "dest_airport_id", "flight_day"))


def carrier_daily_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the live per-carrier daily on-time share."""
    flights = normalized_flights(spark, tables_dir)
    return (
        flights.groupBy("op_unique_carrier", F.to_date("fl_date").alias("flight_day"))
        .agg(F.count("arr_del15").alias("arrived"), F.count_if(F.col("arr_del15") == 0).alias("on_time"))
        .withColumn("on_time_pct", pct(F.col("on_time"), F.col("arrived")))
    )
