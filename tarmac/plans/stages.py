"""The flight stages every report starts from, built lazily from the landed raw lines.

`cleaned_flights` and `normalized_flights` are single Spark plans (one shuffle, for the
keep-first aggregation); a report adds its own aggregation on top. Given `StoredFlights`, the
normalized stage is read from where it was stored and takes no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.cleaning import clean_rows
from tarmac.operators.normalization import normalize_rows
from tarmac.schema import NORMALIZED_COLUMNS
from tarmac.sources.tables import StoredFlights, ontime_rows


def cleaned_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed, standardized row per flight key (33 columns), from the folder's raw lines."""
    return clean_rows(ontime_rows(spark, tables_dir))


def normalized_flights(spark: SparkSession, tables_dir: str | StoredFlights) -> DataFrame:
    """The cleaned flights with calendar parts, clock hours, time bucket and delay repair (43 columns)."""
    if isinstance(tables_dir, StoredFlights):
        return spark.read.parquet(tables_dir.normalized_path).where(tables_dir.only).select(*NORMALIZED_COLUMNS)
    return normalize_rows(cleaned_flights(spark, tables_dir))


def normalized_flights_where(
    spark: SparkSession, tables_dir: str | StoredFlights, keys: DataFrame, on: Sequence[str], *more: tuple[DataFrame, Sequence[str]]
) -> DataFrame:
    """Normalized flights of the raw lines whose `on` columns match a row of the small `keys`
    frame (broadcast; callers pass frames of proven small size, such as one chosen route);
    `more` adds further (keys, on) filters.

    Every `on` column must be part of the flight key and unchanged by cleaning (the airport
    ids): lines then only compete with lines of the same value, so cleaning the selected lines
    gives exactly the selected cleaned rows, and only they take the cleaning shuffle.
    """
    stored = isinstance(tables_dir, StoredFlights)
    rows = normalized_flights(spark, tables_dir) if stored else ontime_rows(spark, tables_dir)
    for k, cols in ((keys, on), *more):
        rows = rows.join(F.broadcast(k), list(cols), "left_semi")
    return rows.select(*NORMALIZED_COLUMNS) if stored else normalize_rows(clean_rows(rows))
