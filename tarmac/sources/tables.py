"""Readers for the stored tables a deployment keeps in one folder.

A tables folder holds `ontime_rows` (landed raw flight lines), `airports` (the airport
dimension) and `code_tables` (code/description lookups), each as Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class StoredFlights:
    """A tables folder together with its stored normalized flights.

    Reports take it in place of the folder and then read the stored rows instead of cleaning
    the raw lines again. `only` is a condition on them, such as "year = 2024 and month = 3":
    of a table stored by year and month, just those folders are read.
    """

    tables_dir: str
    normalized_path: str
    only: str = "true"


def table_path(tables_dir: str | StoredFlights, name: str) -> str:
    folder = tables_dir.tables_dir if isinstance(tables_dir, StoredFlights) else tables_dir
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str | StoredFlights, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def ontime_rows(spark: SparkSession, tables_dir: str | StoredFlights) -> DataFrame:
    """Landed raw flight lines: one row per data line of a landed file, with its landing metadata."""
    return read_table(spark, tables_dir, "ontime_rows")


def airports(spark: SparkSession, tables_dir: str | StoredFlights) -> DataFrame:
    return read_table(spark, tables_dir, "airports")


def code_tables(spark: SparkSession, tables_dir: str | StoredFlights) -> DataFrame:
    return read_table(spark, tables_dir, "code_tables")
