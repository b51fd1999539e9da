"""Profiles and data-quality reports over raw, cleaned and normalized flights.

Each profile is one aggregation (unpivoted with `stack` when it reports per column), so a
profile costs one scan; duplicate and conflict reports group by the line or the flight key,
which Spark pre-aggregates on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.parse import parse_flight_date
from tarmac.operators.cleaning import conform, convert_key, drop_exact_duplicates, key_is_complete, keep_first_per_key
from tarmac.operators.normalization import repaired_flag
from tarmac.schema import FLIGHT_COLUMNS, HOUR_COLUMNS, KEY, LANDING_ORDER, RAW_COLUMNS


def _unpivot(df: DataFrame, ids: Sequence[str], pairs: Sequence[tuple[str, Column]], names: tuple[str, str]) -> DataFrame:
    """Rows of (ids..., name, value) from one wide row per id combination."""
    wide = df.select(*ids, *[v.alias(f"_v{i}") for i, (_, v) in enumerate(pairs)])
    stack = ", ".join(f"'{n}', _v{i}" for i, (n, _) in enumerate(pairs))
    return wide.selectExpr(*ids, f"stack({len(pairs)}, {stack}) as ({names[0]}, {names[1]})")


def table_shape(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row count, column count and comma-joined column names of each (stage, frame)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("stage"),
            "rows",
            F.lit(len(df.columns)).alias("column_count"),
            F.lit(",".join(c.lower() for c in df.columns)).alias("column_names"),
        )
        for name, df in stages
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Nulls per column of each (stage, frame); an empty string or 'nan' text is not null."""
    parts = []
    for name, df in stages:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = _unpivot(counts, [], [(c, F.col(c)) for c in df.columns], ("column_name", "nulls"))
        parts.append(long.select(F.lit(name).alias("stage"), "column_name", F.col("nulls").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value of `column`, the value written as text."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(column).alias("column_name"), "value", "rows")
    )


DISTINCT_COLUMNS: tuple[str, ...] = (
    "cancelled",
    "diverted",
    "op_unique_carrier",
    "origin_state_abr",
    "dest_state_abr",
    "cancellation_code",
    "div1_airport",
    "div2_airport",
)


def distinct_values(df: DataFrame, columns: Sequence[str] = DISTINCT_COLUMNS) -> DataFrame:
    """Distinct values of each column as text, a null being a value of its own."""
    long = _unpivot(df, [], [(c, F.col(c).cast("string")) for c in columns], ("column_name", "value"))
    return long.distinct()


def group_distinct_values(df: DataFrame, stages: Sequence[tuple[str, str]], key: str = "cancelled", value: str = "dep_del15") -> DataFrame:
    """Distinct (key, value) pairs per stage; a null value is kept, a null key is left out.
    `stages` names the column that holds each stage's value."""
    long = _unpivot(df.filter(F.col(key).isNotNull()), [key], [(stage, F.col(c)) for stage, c in stages], ("stage", value))
    return long.select("stage", key, value).distinct()


def _fingerprint(columns: Sequence[str]) -> Column:
    """Two 64-bit hashes of a row. Hashing passes over nulls, so their places are hashed as well."""
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns))
    return F.struct(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(F.lit("second"), *columns, nulls).alias("b"))


def count_exact_duplicates(raw: DataFrame) -> DataFrame:
    """Rows repeating an earlier row (three equal rows count 2), over the 33 flight columns
    and over whole lines; nulls compare equal, text compares exactly.

    Rows are compared by 128-bit fingerprints, so that no wide row is shuffled.
    """
    prints = raw.select(_fingerprint(FLIGHT_COLUMNS).alias("flight"), _fingerprint(raw.columns).alias("line"))
    lines = prints.groupBy("flight", "line").agg(F.count(F.lit(1)).alias("_copies"))
    flights = lines.groupBy("flight").agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("lines"))
    repeats = [("flight_columns", F.sum(F.col("rows") - 1)), ("all_columns", F.sum(F.col("rows") - F.col("lines")))]
    return _unpivot(flights.agg(*[F.coalesce(n, F.lit(0)).alias(scope) for scope, n in repeats]), [], [(scope, F.col(scope)) for scope, _ in repeats], ("scope", "duplicate_rows"))


def duplicate_key_rows(raw: DataFrame) -> DataFrame:
    """Flight keys still held by more than one row after conversion, null-key removal and
    exact-duplicate removal; copies = those rows."""
    rows = drop_exact_duplicates(conform(raw).filter(key_is_complete()))
    return rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def column_ranges(clean: DataFrame, normalized: DataFrame) -> DataFrame:
    """Min and max of the four clock hours before the midnight fix (2400 still present) and after."""
    def ranges(stage: str, hours: dict[str, Column]) -> DataFrame:
        aggs = [x for h, e in hours.items() for x in (F.min(e).alias(f"{h}_min"), F.max(e).alias(f"{h}_max"))]
        wide = clean.agg(*aggs) if stage == "before_fix" else normalized.agg(*aggs)
        stack = ", ".join(f"'{h}', {h}_min, {h}_max" for h in hours)
        return wide.selectExpr(f"'{stage}' as stage", f"stack({len(hours)}, {stack}) as (column_name, min_value, max_value)")

    before = ranges("before_fix", {h: F.floor(F.col(c) / 100).cast("int") for h, c in HOUR_COLUMNS.items()})
    after = ranges("after_fix", {h: F.col(h) for h in HOUR_COLUMNS})
    return before.unionByName(after).select("stage", "column_name", F.col("min_value").cast("int"), F.col("max_value").cast("int"))


def flag_delay_bounds(unrepaired: DataFrame) -> DataFrame:
    """Before and after the repair of the delay flags, per direction: smallest minutes flagged
    late and largest minutes flagged on time. Takes normalized flights with flags as reported."""
    bounds, rows = [], []
    for stage in ("before_repair", "after_repair"):
        for d in ("dep", "arr"):
            flag, minutes, n = F.col(f"{d}_del15"), F.col(f"{d}_delay_new"), len(rows)
            if stage == "after_repair":
                flag = repaired_flag(flag, minutes)
            bounds += [F.min(F.when(flag == 1, minutes)).alias(f"late{n}"), F.max(F.when(flag == 0, minutes)).alias(f"on_time{n}")]
            rows.append(f"'{stage}', '{d}', late{n}, on_time{n}")
    return unrepaired.agg(*bounds).selectExpr(f"stack({len(rows)}, {', '.join(rows)}) as (stage, direction, min_late_minutes, max_on_time_minutes)")


def hour_24_rows(clean: DataFrame) -> DataFrame:
    """Cleaned flights whose actual departure or arrival clock reads hour 24 (before the fix)."""
    dep_hour = F.floor(F.col("dep_time") / 100).cast("int")
    arr_hour = F.floor(F.col("arr_time") / 100).cast("int")
    return clean.select(*KEY, "dep_time", "arr_time", dep_hour.alias("dep_hour"), arr_hour.alias("arr_hour")).filter(
        (F.col("dep_hour") == 24) | (F.col("arr_hour") == 24)
    )


def preview_rows(raw: DataFrame, n: int = 50, columns: Sequence[str] | None = None) -> DataFrame:
    """The first n raw lines in landing order, unchanged (a top-n, not a full sort); all raw
    columns, or just `columns`."""
    keep = list(columns) if columns is not None else [c for c in RAW_COLUMNS if c in raw.columns]
    return raw.orderBy(*LANDING_ORDER).limit(n).select(*keep)


def date_parse_failures(raw: DataFrame) -> DataFrame:
    """Distinct non-null flight-date texts that the date rule cannot parse, with their rows."""
    return (
        raw.filter(F.col("fl_date").isNotNull() & parse_flight_date(F.col("fl_date")).isNull())
        .groupBy(F.col("fl_date").alias("fl_date_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def landing_file_stats(raw: DataFrame) -> DataFrame:
    """Per landed file: landing time, rows, distinct lines, flight date range, unparseable dates
    and rows cleaning cannot use because a key column is null."""
    keyed = convert_key(raw.select(*LANDING_ORDER, *KEY, F.col("fl_date").alias("_date_text")))
    day = F.to_date("fl_date")
    return keyed.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.min(day).alias("min_flight_date"),
        F.max(day).alias("max_flight_date"),
        F.count_if(F.col("_date_text").isNotNull() & F.col("fl_date").isNull()).alias("bad_dates"),
        F.count_if(~key_is_complete()).alias("null_key_rows"),
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def late_landings(raw: DataFrame, threshold_days: int = 60) -> DataFrame:
    """Per flight month: rows, rows landing more than `threshold_days` after the flight date,
    their share and the largest lag in days."""
    dated = raw.select(parse_flight_date(F.col("fl_date")).alias("d"), "landed_at").filter(F.col("d").isNotNull())
    lag = F.datediff(utc_date(F.col("landed_at")), F.to_date("d"))
    return (
        dated.select(F.year("d").alias("year"), F.month("d").alias("month"), lag.alias("lag"))
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") > threshold_days).alias("late_rows"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
        .withColumn("late_pct", F.try_divide(F.lit(100.0) * F.col("late_rows"), F.col("rows")))
        .select("year", "month", "rows", "late_rows", "late_pct", "max_lag_days")
    )


def key_conflicts(raw: DataFrame) -> DataFrame:
    """Flight keys whose rows disagree in some other flight column (later revisions)."""
    rows = conform(raw).filter(key_is_complete())
    per = rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[c for c in FLIGHT_COLUMNS if c not in KEY])).alias("versions"),
        F.min_by("file_name", F.struct(*LANDING_ORDER)).alias("first_file_name"),
    )
    return per.filter(F.col("versions") >= 2)


def case_only_key_conflicts(raw: DataFrame) -> DataFrame:
    """Standardized flight keys reached from two or more distinct raw key texts (carrier case,
    padded dates...), with the number of raw spellings and rows."""
    keyed = convert_key(
        raw.select(*KEY, F.col("fl_date").alias("_raw_date"), F.col("op_unique_carrier").alias("_raw_carrier"))
    ).filter(key_is_complete())
    raw_key = F.struct("_raw_date", "_raw_carrier", "op_carrier_fl_num", "origin_airport_id", "dest_airport_id")
    return (
        keyed.groupBy(*KEY)
        .agg(F.count_distinct(raw_key).alias("raw_variants"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("raw_variants") >= 2)
    )


def flag_inconsistencies(clean: DataFrame) -> DataFrame:
    """Delay flags that disagree with the minutes, by direction and kind, flown flights only."""
    flown = clean.filter(F.col("cancelled") == 0)
    pairs = []
    for d in ("dep", "arr"):
        flag, m = F.col(f"{d}_del15"), F.col(f"{d}_delay_new")
        pairs += [
            ((d, "flag1_under15"), F.count_if((flag == 1) & (m < 15))),
            ((d, "flag0_over15"), F.count_if((flag == 0) & (m > 15))),
            ((d, "flag0_at15"), F.count_if((flag == 0) & (m == 15))),
        ]
    wide = flown.agg(*[c.alias(f"_c{i}") for i, (_, c) in enumerate(pairs)])
    stack = ", ".join(f"'{d}', '{k}', _c{i}" for i, ((d, k), _) in enumerate(pairs))
    return wide.selectExpr(f"stack({len(pairs)}, {stack}) as (direction, kind, rows)").select(
        "direction", "kind", F.col("rows").cast("bigint")
    )


def cancelled_with_delays(clean: DataFrame) -> DataFrame:
    """Per carrier with cancellations: cancelled flights that still carry delay values."""
    cancelled = clean.filter(F.col("cancelled") == 1)
    any_delay = (
        F.col("dep_delay_new").isNotNull()
        | F.col("arr_delay_new").isNotNull()
        | F.col("dep_del15").isNotNull()
        | F.col("arr_del15").isNotNull()
    )
    return cancelled.groupBy("op_unique_carrier").agg(
        F.count(F.lit(1)).alias("cancelled"),
        F.count("dep_delay_new").alias("with_dep_delay"),
        F.count("dep_del15").alias("with_dep_flag"),
        F.count_if(any_delay).alias("with_any_delay"),
    )


def airport_attribute_conflicts(clean: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airport id seen on either side of a flight: mentions, distinct city and state
    spellings, sides whose city differs from the dimension (ignoring case), and whether the
    dimension knows the id. Sides are counted per (id, city, state) before joining the
    dimension, so the join sees one row per spelling, not per flight."""
    ends = [
        F.struct(F.col(f"{end}_airport_id").alias("airport_id"), F.col(f"{end}_city_name").alias("city"), F.col(f"{end}_state_abr").alias("state"))
        for end in ("origin", "dest")
    ]
    sides = clean.select(F.inline(F.array(*ends))).filter(F.col("airport_id").isNotNull())
    spellings = sides.groupBy("airport_id", "city", "state").agg(F.count(F.lit(1)).alias("n"))
    dim = airports.select("airport_id", F.col("city_name").alias("dim_city"), F.lit(True).alias("known"))
    joined = spellings.join(dim, "airport_id", "left")
    mismatch = F.col("city").isNotNull() & (F.col("known").isNull() | (F.lower("city") != F.lower("dim_city")))
    return joined.groupBy("airport_id").agg(
        F.sum("n").cast("bigint").alias("mentions"),
        F.count_distinct("city").alias("city_variants"),
        F.count_distinct("state").alias("state_variants"),
        F.coalesce(F.sum(F.when(mismatch, F.col("n"))), F.lit(0)).cast("bigint").alias("city_mismatches"),
        F.coalesce(F.max("known"), F.lit(False)).alias("in_dimension"),
    )


# Quarantine reasons, in the order a line's fate is decided.
DUPLICATE_LINE, NULL_KEY, DUPLICATE_KEY = "duplicate_line", "null_key", "duplicate_key"


def quarantine(raw: DataFrame) -> DataFrame:
    """Every raw row cleaning drops, as (file_name, line_no, reason, rows)."""
    return dropped_rows(line_fates(convert_key(raw.select(*LANDING_ORDER, *KEY))))


def line_fates(keyed: DataFrame, stored_keys: DataFrame | None = None, stored_file: str | None = None) -> DataFrame:
    """One row per landed line with its flight key, the `reason` it is dropped for (null: it is kept)
    and how many `copies` of it there are. `keyed` holds the landing order and the typed key.

    Copies of one landed line collapse to the line (one copy takes its fate, the others are
    'duplicate_line'); a line is 'null_key' when a standardized key column is null, else
    'duplicate_key' when an earlier line (or `stored_keys`, keys already stored) holds its key.
    Winners come from the group-limited keep-first, joined back on the line id, which is
    unique, so no hot flight key is ever gathered in one task. Where a landed file may be stored
    more than once, `stored_file` names the column that tells its copies apart, and a line counts
    as often as the copy with most of it holds it.
    """
    line, rest = ("file_name", "line_no"), [F.any_value(c).alias(c) for c in ("landed_at", *KEY)]
    stored = (stored_file,) if stored_file else ()
    lines = keyed.groupBy(*line, *stored).agg(F.count(F.lit(1)).alias("copies"), *rest)
    if stored:
        lines = lines.groupBy(*line).agg(F.max("copies").alias("copies"), *rest)
    complete = lines.filter(key_is_complete())
    if stored_keys is not None:
        complete = complete.join(stored_keys.select(*KEY), list(KEY), "left_anti")
    winners = keep_first_per_key(complete, columns=["file_name", "line_no"]).withColumn("_kept", F.lit(True))
    reason = F.when(~key_is_complete(), F.lit(NULL_KEY)).when(F.col("_kept").isNull(), F.lit(DUPLICATE_KEY))
    return lines.join(winners, ["file_name", "line_no"], "left").select(*line, *KEY, "copies", reason.alias("reason"))


def dropped_rows(fates: DataFrame) -> DataFrame:
    """The quarantine's (file_name, line_no, reason, rows) of lines with known fates."""
    entries = F.array(
        F.struct("reason", F.lit(1).cast("bigint").alias("rows")),
        F.struct(F.lit(DUPLICATE_LINE).alias("reason"), (F.col("copies") - 1).alias("rows")),
    )
    return fates.select("file_name", "line_no", F.inline(entries)).filter("reason is not null and rows > 0")
