"""Cleaning: landed raw lines -> one typed, standardized row per flight key.

The steps are plain DataFrame -> DataFrame functions. Conversion and standardization are a
single projection; the only shuffle is the keep-first aggregation on the flight key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import per_context
from tarmac.functions.parse import flag_from_number, flag_from_text, not_nan, parse_flight_date
from tarmac.functions.text import standardize_city, standardize_code
from tarmac.schema import (
    CITY_COLUMNS,
    CLEAN_TYPES,
    CODE_COLUMNS,
    FLAG_NUMBER_COLUMNS,
    FLAG_TEXT_COLUMNS,
    FLIGHT_COLUMNS,
    KEY,
    LANDING_ORDER,
)


def select_flight_columns(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Keep the 33 flight columns by name, in stored order, after any `keep` columns.

    Raises ValueError naming the missing columns if the input lacks any of them.
    """
    missing = [c for c in FLIGHT_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks flight columns: {', '.join(missing)}")
    return df.select(*keep, *FLIGHT_COLUMNS)


KEY_TEXT_COLUMNS: tuple[str, ...] = ("op_unique_carrier",)


def convert_key(df: DataFrame) -> DataFrame:
    """Type and standardize only the five key columns (date parsed, carrier standardized).

    Cleaning deduplicates on the standardized key, so only these must be computed before the
    shuffle; every other column is converted row by row after it, on the surviving rows.
    """
    return df.withColumns(_key_columns())


@per_context
def _key_columns() -> dict[str, Column]:
    return {
            "fl_date": parse_flight_date(F.col("fl_date").cast("string")),
            "op_unique_carrier": standardize_code(F.col("op_unique_carrier").cast("string")),
            "op_carrier_fl_num": F.col("op_carrier_fl_num").cast(CLEAN_TYPES["op_carrier_fl_num"]),
            "origin_airport_id": F.col("origin_airport_id").cast(CLEAN_TYPES["origin_airport_id"]),
            "dest_airport_id": F.col("dest_airport_id").cast(CLEAN_TYPES["dest_airport_id"]),
        }


def convert_types(df: DataFrame) -> DataFrame:
    """Type the flags and cast every other non-key flight column to its stored type.

    cancelled, diverted: a decimal numeral truncated toward zero, other text or null 0.
    dep_del15, arr_del15, div_reached_dest: int, NaN null. NaN in other doubles becomes null.
    """
    return df.withColumns(_type_columns(tuple(df.columns)))


@per_context
def _type_columns(present: tuple[str, ...]) -> dict[str, Column]:
    out: dict[str, Column] = {}
    for c in FLAG_TEXT_COLUMNS:
        out[c] = flag_from_text(F.col(c).cast("string"))
    for c in FLAG_NUMBER_COLUMNS:
        out[c] = flag_from_number(F.col(c))
    for c, t in CLEAN_TYPES.items():
        if c in out or c in KEY or c not in present:
            continue
        out[c] = not_nan(F.col(c).cast("double")) if t == "double" else F.col(c).cast(t)
    return out


def standardize_strings(df: DataFrame, skip: Iterable[str] = KEY_TEXT_COLUMNS) -> DataFrame:
    """Strip outer white space, null exact 'nan'/'NAN', upper-case the code columns and
    title-case the city names; an all-blank value stays ''. Absent and `skip` columns are left."""
    return df.withColumns(_text_columns(tuple(df.columns), tuple(skip)))


@per_context
def _text_columns(present: tuple[str, ...], skip: tuple[str, ...]) -> dict[str, Column]:
    out: dict[str, Column] = {}
    for c in CODE_COLUMNS:
        if c in present and c not in skip:
            out[c] = standardize_code(F.col(c).cast("string"))
    for c in CITY_COLUMNS:
        if c in present and c not in skip:
            out[c] = standardize_city(F.col(c).cast("string"))
    return out


def convert_rest(df: DataFrame) -> DataFrame:
    """Every conversion and standardization of the non-key flight columns."""
    return standardize_strings(convert_types(df))


def conform(raw: DataFrame) -> DataFrame:
    """Flight columns converted and standardized, with the landing-order columns kept in front.
    No row is dropped."""
    return convert_rest(convert_key(select_flight_columns(raw, keep=LANDING_ORDER)))


def key_is_complete(key: Iterable[str] = KEY) -> Column:
    cond = None
    for c in key:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def drop_null_keys(df: DataFrame, key: Iterable[str] = KEY) -> DataFrame:
    """Drop a row if any key column is null."""
    return df.filter(key_is_complete(key))


def drop_exact_duplicates(df: DataFrame, columns: Iterable[str] = FLIGHT_COLUMNS) -> DataFrame:
    """One row per distinct combination of `columns` (nulls compare equal). Spark deduplicates
    with a partial aggregate, so many copies of one row cost one row per map task."""
    return df.select(*columns).distinct()


def dealt_by_key(df: DataFrame, key: Iterable[str] = KEY) -> DataFrame:
    """The rows with all of a key in one task, ready for `keep_first_per_key`.

    Rows that are not dealt yet are sorted twice by Spark, first within each split of the input,
    which takes memory in proportion to the split. Few flights are reported more than once, so
    that sort would save next to nothing.

    The number of tasks is given, since Spark would otherwise merge them by their compressed size
    until there is one per core, and each would sort many times as much in memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


def keep_first_per_key(
    df: DataFrame,
    key: Iterable[str] = KEY,
    order: Iterable[str] = LANDING_ORDER,
    columns: Iterable[str] | None = FLIGHT_COLUMNS,
    require_key: bool = False,
) -> DataFrame:
    """Keep, for each key, the whole row that comes first by `order`; return `columns`
    (all input columns when None). With `require_key`, keys with a null column are dropped.

    Deal the rows by key first (`dealt_by_key`) unless most rows share theirs with others. Unused columns are pruned through the window.
    Rows that tie on `order` are copies of one landed line, so which of them wins is immaterial.
    """
    key, order = list(key), list(order)
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
    keep = F.col("_rank") <= 1
    if require_key:
        # Rows with a null key column only rank among themselves, so dropping them after the
        # window keeps the same rows. Folding the test into one expression over _rank keeps
        # Spark from pushing it under the projection that parses the key (which would parse
        # every date twice); the plain `_rank <= 1` conjunct still enables the group limit.
        keep = keep & (F.coalesce(F.when(key_is_complete(key), F.col("_rank")), F.lit(0)) == 1)
    out = ranked.filter(keep).drop("_rank")
    return out if columns is None else out.select(*columns)


def clean_rows(raw: DataFrame, keep_order: bool = False) -> DataFrame:
    """The cleaned flights: drop rows with a null key and keep the first row per key, with
    every column converted and standardized. With `keep_order`, the landing-order columns
    stay in front of the 33 flight columns.

    Only the key is standardized before the shuffle; the rest is converted row by row on the
    surviving rows, and only for the columns a report actually reads.
    """
    # Lines that lack a part of the key are dropped in any case; here they would share a task.
    lines = select_flight_columns(raw, keep=LANDING_ORDER).where(key_is_complete())
    keyed = dealt_by_key(convert_key(lines))
    columns = [*LANDING_ORDER, *FLIGHT_COLUMNS] if keep_order else FLIGHT_COLUMNS
    return convert_rest(keep_first_per_key(keyed, columns=columns, require_key=True))
