"""Data-quality profiles of a tables folder: raw lines, cleaned and normalized stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import profiling as pf
from tarmac.operators.cleaning import conform
from tarmac.operators.normalization import normalize_rows
from tarmac.operators.validation import validation_report as _validation_report
from tarmac.plans.stages import cleaned_flights, normalized_flights
from tarmac.schema import FLIGHT_COLUMNS
from tarmac.sources.lookups import checked_airports
from tarmac.sources.tables import airports, ontime_rows


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, column count and column names of the raw, cleaned and normalized stages."""
    raw = ontime_rows(spark, tables_dir).select(*FLIGHT_COLUMNS)
    return pf.table_shape(
        [("raw", raw), ("clean", cleaned_flights(spark, tables_dir)), ("normalized", normalized_flights(spark, tables_dir))]
    )


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per flight column of the raw and normalized stages."""
    raw = ontime_rows(spark, tables_dir).select(*FLIGHT_COLUMNS)
    return pf.null_counts([("raw", raw), ("normalized", normalized_flights(spark, tables_dir))])


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of raw diversion landings codes and of normalized time buckets."""
    return pf.value_counts(ontime_rows(spark, tables_dir), "div_airport_landings").unionByName(
        pf.value_counts(normalized_flights(spark, tables_dir), "time_bucket")
    )


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of the flags and code columns of the cleaned table."""
    return pf.distinct_values(cleaned_flights(spark, tables_dir))


def group_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay flags seen with each cancelled value, before and after normalization."""
    reported = cleaned_flights(spark, tables_dir).withColumn("reported", F.col("dep_del15"))
    return pf.group_distinct_values(normalize_rows(reported, keep=("reported",)), [("clean", "reported"), ("normalized", "dep_del15")])


def count_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows repeating an earlier row, over flight columns and over whole lines."""
    return pf.count_exact_duplicates(ontime_rows(spark, tables_dir))


def duplicate_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by more than one distinct converted row."""
    return pf.duplicate_key_rows(ontime_rows(spark, tables_dir))


def column_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock hour ranges before and after the midnight fix."""
    return pf.column_ranges(cleaned_flights(spark, tables_dir), normalized_flights(spark, tables_dir))


def flag_delay_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest late-flagged and largest on-time-flagged minutes, before and after flag repair."""
    return pf.flag_delay_bounds(normalize_rows(cleaned_flights(spark, tables_dir), repair_flags=False))


def hour_24_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned flights whose actual clock reads hour 24."""
    return pf.hour_24_rows(cleaned_flights(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The first n landed raw lines in landing order."""
    return pf.preview_rows(ontime_rows(spark, tables_dir), n)


def date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flight-date texts the date rule rejects, with their counts."""
    return pf.date_parse_failures(ontime_rows(spark, tables_dir))


def landing_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, repeats, date range and unusable rows."""
    return pf.landing_file_stats(ontime_rows(spark, tables_dir))


def late_landings(spark: SparkSession, tables_dir: str, threshold_days: int = 60) -> DataFrame:
    """Per flight month, rows landing long after the flight."""
    return pf.late_landings(ontime_rows(spark, tables_dir), threshold_days)


def key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight keys reported with different values."""
    return pf.key_conflicts(ontime_rows(spark, tables_dir))


def case_only_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight keys reached from several raw spellings."""
    return pf.case_only_key_conflicts(ontime_rows(spark, tables_dir))


def flag_inconsistencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay flags disagreeing with the minutes, before repair."""
    return pf.flag_inconsistencies(cleaned_flights(spark, tables_dir))


def cancelled_with_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled flights still carrying delay values, per carrier."""
    return pf.cancelled_with_delays(cleaned_flights(spark, tables_dir))


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaning check's violations over every converted raw row, before any row is dropped."""
    return _validation_report(conform(ontime_rows(spark, tables_dir)).select(*FLIGHT_COLUMNS))


def airport_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and state spellings per airport against the airport dimension."""
    return pf.airport_attribute_conflicts(cleaned_flights(spark, tables_dir), checked_airports(airports(spark, tables_dir)))


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines cleaning drops, with the reason (lazy; `jobs.quarantine_job` stores it)."""
    return pf.quarantine(ontime_rows(spark, tables_dir))
