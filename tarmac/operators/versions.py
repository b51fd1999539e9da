"""Every reported version of each flight, and reports as they stood on past dates.

Later files revise flights that earlier ones reported. Cleaning keeps the first report; the
version table keeps each different one with the time it was current, so any past figure can be
computed again after revisions have landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.metrics import additive_values, metrics_of_sums
from tarmac.operators.cleaning import convert_key, convert_rest, drop_null_keys, select_flight_columns
from tarmac.operators.normalization import normalize_rows
from tarmac.schema import FLIGHT_COLUMNS, KEY, LANDING_ORDER

REPORTED = tuple(c for c in FLIGHT_COLUMNS if c not in KEY)
VERSION_COLUMNS = (*FLIGHT_COLUMNS, "version_no", "valid_from", "valid_to")


def flight_versions(raw: DataFrame) -> DataFrame:
    """One row per version: the 33 flight columns, version_no from 1, valid_from (when its file
    landed) and valid_to (when the next version's did, null for the current one).

    A line opens a version if it is the first of its flight in landing order or differs from the
    line before it, nulls being equal. So repeated lines and unchanged reports add nothing, and a
    return to earlier values is a new version. The first versions are the cleaned flights.
    """
    lines = drop_null_keys(convert_key(select_flight_columns(raw, keep=LANDING_ORDER)))
    landed = Window.partitionBy(*KEY).orderBy(*LANDING_ORDER)
    values = F.struct(*REPORTED)
    changed = convert_rest(lines).withColumn("same", values.eqNullSafe(F.lag(values).over(landed))).where("not same")
    return changed.withColumns({
        "version_no": F.row_number().over(landed),
        "valid_from": F.col("landed_at"),
        "valid_to": F.lead("landed_at").over(landed),
    }).select(*VERSION_COLUMNS)


def flights_as_of(versions: DataFrame, time: Column) -> DataFrame:
    """The flights known before `time`, each in the version that was current then."""
    return versions.where((F.col("valid_from") < time) & (F.col("valid_to").isNull() | (F.col("valid_to") >= time)))


def _next_report(time: Column) -> Column:
    """Report dates are numbered by month; this is the first one after `time`, in UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))
    return F.year(day) * 12 + F.month(day)


def carrier_figures_as_published(versions: DataFrame) -> DataFrame:
    """Each carrier's monthly metrics as they stood at 00:00 UTC on the first day of every month
    since its flights were first reported, with the flights that had been revised by then.

    A version adds to the figures from the report date after it lands and is taken off on the one
    after it is replaced. Both changes are summed per month first, so a flight is counted twice
    at most, however many reports it appears in.
    """
    values = {**additive_values(), "revised_flights": (F.col("version_no") > 1).cast("bigint")}
    flights = normalize_rows(versions, keep=VERSION_COLUMNS[-3:])
    start, end = _next_report(F.col("valid_from")), _next_report(F.col("valid_to"))
    changes = F.array_compact(F.array(F.struct(start.alias("report"), F.lit(1).alias("sign")), F.when(end.isNotNull(), F.struct(end.alias("report"), F.lit(-1).alias("sign")))))
    group = ["op_unique_carrier", "year", "month"]
    signed = flights.where(end.isNull() | (start < end)).select(*group, F.explode(changes).alias("change"), *(v.alias(name) for name, v in values.items()))
    monthly = signed.groupBy(*group, "change.report").agg(*(F.sum(F.col(name) * F.col("change.sign")).alias(name) for name in values))
    # The last report date is the same for all carriers, so it is looked up once.
    last = versions.agg(F.max(_next_report(F.col("valid_from")))).first()[0] or 0
    before = Window.partitionBy(*group).orderBy("report")
    until = F.coalesce(F.lead("report").over(before) - 1, F.lit(last))
    summed = monthly.select(*group, "report", until.alias("until"), *(F.sum(name).over(before).alias(name) for name in values))
    standing = summed.where("flights > 0").withColumn("report", F.explode(F.sequence("report", "until")))
    first_day = F.make_date(F.floor(F.col("report") / 12).cast("int"), F.pmod("report", F.lit(12)) + 1, F.lit(1))
    as_of = F.timestamp_seconds(F.unix_date(first_day).cast("bigint") * 86400)
    return standing.select(as_of.alias("as_of"), *group, *metrics_of_sums(), "revised_flights")
