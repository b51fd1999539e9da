"""Jobs that store tables: cleaning behind the validation gate, normalization, the one-pass
raw-to-normalized job, decoding, merging late files, and the quarantine of dropped lines.

Jobs take their input and output paths as arguments. A gated job persists the rows it is
about to write, runs the one-aggregation gate over them and writes only if every check
holds, so nothing reaches the output path when a check fails and the rows are computed once.
The `(spark, tables_dir)` functions at the end run a job into a fresh folder under the
session's checkpoint directory and return the stored table.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import features as ft
from tarmac.operators import profiling as pf
from tarmac.operators.cleaning import clean_rows, convert_key, convert_rest, dealt_by_key, keep_first_per_key, key_is_complete, select_flight_columns
from tarmac.operators.normalization import normalize_rows, normalize_with_rollover
from tarmac.operators.trailing import MONTHLY_TYPES, monthly_delay_sketches, trailing_route_delays
from tarmac.operators.validation import require_valid, validation_report
from tarmac.operators.versions import carrier_figures_as_published as figures_as_published, flight_versions
from tarmac.plans.monthly import merge_new_rows, read_by_month, read_route_summary, refresh_route_summary, write_by_month
from tarmac.plans.workspace import run_dir
from tarmac.schema import CLEAN_SCHEMA, FLIGHT_COLUMNS, KEY, LANDING_ORDER, NORMALIZED_COLUMNS, ROUTE
from tarmac.sources.landing_csv import scan_landing_csv
from tarmac.sources.lookups import checked_airports, code_lookups
from tarmac.sources.tables import airports, code_tables, ontime_rows


def write_validated(rows: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> dict[str, int]:
    """Validate `rows` and write them to `path` only if every check holds.

    The rows are persisted (memory, spilling to disk) so the gate and the write share one
    computation; a lost executor's blocks are recomputed from lineage. Raises ValidationError
    with the violation counts, having written nothing, when a check fails.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        violations = require_valid(rows)
        writer = rows.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return violations
    finally:
        rows.unpersist()


def strict_clean_rows(raw: DataFrame) -> DataFrame:
    """Cleaning in the original script order: drop rows with a null raw key column, keep the
    first row per raw key (which also removes exact copies), and only then convert and
    standardize, dropping nothing more. A re-spelt carrier or an unparseable date survives."""
    rows = select_flight_columns(raw, keep=LANDING_ORDER)
    first = keep_first_per_key(dealt_by_key(rows.filter(key_is_complete())), columns=FLIGHT_COLUMNS)
    return convert_rest(convert_key(first))


def clean_flights_job(raw: DataFrame, output_path: str, strict: bool = False) -> dict[str, int]:
    """Clean landed raw lines and overwrite the cleaned Parquet table at `output_path`,
    behind the validation gate. With `strict`, the original script order is used."""
    rows = strict_clean_rows(raw) if strict else clean_rows(raw)
    return write_validated(rows, output_path)


def clean_landed_csv(spark: SparkSession, csv_path: str, output_path: str, multi_line: bool = False) -> dict[str, int]:
    """From a folder of landed CSV files to the validated cleaned table at `output_path`.

    Files may order their columns differently and have others besides. A file's modification time
    counts as its landing time. If a file lacks a flight column or a check fails, an error is
    raised and the stored table stays as it was.
    """
    raw = scan_landing_csv(spark, csv_path, multi_line=multi_line, with_landing_time=True, required=FLIGHT_COLUMNS)
    return clean_flights_job(raw, output_path)


def _write(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite `path`; with `partition_by`, rows are first dealt by ranges of the partition columns
    and the flight key, so a task writes into one partition or a few neighbouring ones."""
    if partition_by:
        df = df.repartitionByRange(*partition_by, *KEY).write.mode("overwrite").partitionBy(*partition_by)
    else:
        df = df.write.mode("overwrite")
    df.parquet(path)


def normalize_flights_job(
    spark: SparkSession, cleaned_path: str, output_path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Read the stored cleaned table, normalize it and overwrite the normalized table
    (optionally partitioned, e.g. by year and month for date pruning). Returns the stored rows."""
    cleaned = spark.read.schema(CLEAN_SCHEMA).parquet(cleaned_path)
    _write(normalize_rows(cleaned), output_path, partition_by)
    return spark.read.parquet(output_path).select(*NORMALIZED_COLUMNS)


def raw_to_normalized_job(
    spark: SparkSession, raw: DataFrame, cleaned_path: str, normalized_path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Clean, validate and store, then normalize and store: both stages in one job, from one
    computation of the cleaned rows (persisted across the gate and both writes). A failed
    gate raises before either table is written."""
    rows = clean_rows(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        require_valid(rows)
        rows.write.mode("overwrite").parquet(cleaned_path)
        _write(normalize_rows(rows), normalized_path, partition_by)
    finally:
        rows.unpersist()
    return spark.read.parquet(normalized_path).select(*NORMALIZED_COLUMNS)


def in_flight_months(rows: DataFrame) -> Column:
    """Whether fl_date lies in a month that `rows` has flights in. The ranges reach the scan, so
    one very old flight date does not cause the months in between to be read."""
    months = rows.where("fl_date is not null").select(F.trunc("fl_date", "month"), F.last_day("fl_date")).distinct().collect()
    spans: list[list[date]] = []
    for start, end in sorted(map(tuple, months)):
        if spans and start - spans[-1][1] == timedelta(days=1):
            spans[-1][1] = end
        else:
            spans.append([start, end])
    inside = F.lit(False)
    for start, end in spans:
        # Literals as text cast to timestamp_ntz: no time zone touches the bounds.
        low, high = (F.lit(text).cast("timestamp_ntz") for text in (f"{start} 00:00:00", f"{end} 23:59:59.999999"))
        inside = inside | F.col("fl_date").between(low, high)
    return inside


def quarantine_job(raw: DataFrame, output_path: str) -> None:
    """Write every dropped raw line with its reason to the quarantine table."""
    pf.quarantine(raw).write.mode("overwrite").parquet(output_path)


def version_history_job(spark: SparkSession, raw: DataFrame, output_path: str) -> DataFrame:
    """Write every reported version of each flight to the version table and return the stored rows."""
    flight_versions(raw).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


# The (spark, tables_dir) forms: each run writes under a fresh folder of the checkpoint dir.

def clean_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the folder's raw lines into the validated, stored cleaned table."""
    out = run_dir(spark, "cleaned")
    clean_flights_job(ontime_rows(spark, tables_dir), out)
    return spark.read.schema(CLEAN_SCHEMA).parquet(out)


def clean_flights_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation gate's report on cleaning in the original script order (no table is
    written; `clean_flights_job(strict=True)` raises on the same violations)."""
    return validation_report(strict_clean_rows(ontime_rows(spark, tables_dir)))


def normalize_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the cleaned table, then normalize the stored table into the normalized table."""
    base = run_dir(spark, "normalize")
    clean_flights_job(ontime_rows(spark, tables_dir), f"{base}/cleaned")
    return normalize_flights_job(spark, f"{base}/cleaned", f"{base}/normalized")


def raw_to_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed raw lines to both stored stages in one job; returns the normalized rows."""
    base = run_dir(spark, "raw_to_normalized")
    return raw_to_normalized_job(spark, ontime_rows(spark, tables_dir), f"{base}/cleaned", f"{base}/normalized")


def decode_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store normalized flights with readable descriptions of every coded column."""
    from tarmac.plans.stages import normalized_flights

    lookups = code_lookups(code_tables(spark, tables_dir), {lk for _, lk, _ in ft.DECODES})
    decoded = ft.decode_flights(normalized_flights(spark, tables_dir), lookups, checked_airports(airports(spark, tables_dir)))
    out = run_dir(spark, "decoded")
    decoded.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def midnight_rollover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized flights where a departure scheduled at 2400 moves to the next day."""
    # Dealt by all of the key but the date, lines stay where they are when a date moves.
    leg = [c for c in KEY if c != "fl_date"]
    dealt = convert_key(ontime_rows(spark, tables_dir).select(*LANDING_ORDER, *FLIGHT_COLUMNS)).where(key_is_complete(leg)).repartition(*leg)
    first = convert_rest(keep_first_per_key(dealt, columns=[*LANDING_ORDER, *FLIGHT_COLUMNS], require_key=True))
    return normalize_with_rollover(first)


# Files landed at or after this instant are merged into the table built from earlier files.
DEFAULT_CUTOFF = datetime(2024, 7, 1, tzinfo=timezone.utc)


def merge_landed_files(spark: SparkSession, tables_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build the cleaned table, stored by month, from files landed before `cutoff`, then merge the
    later files."""
    stored = run_dir(spark, "merged")
    for landed in _before_and_after(ontime_rows(spark, tables_dir), cutoff):
        merge_new_rows(spark, stored, landed)
    return read_by_month(spark, stored).select(*FLIGHT_COLUMNS)


def route_search_table(spark: SparkSession, tables_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The summary behind a route search: counts and sums per route, carrier, month, weekday and
    time bucket. Built with the normalized table from files landed before `cutoff`, then brought
    up to date with the later files, month by month."""
    base = run_dir(spark, "route_search")
    for landed in _before_and_after(ontime_rows(spark, tables_dir), cutoff):
        merge_new_rows(spark, f"{base}/normalized", landed, normalized=True)
        refresh_route_summary(spark, f"{base}/normalized", f"{base}/summary")
    return read_route_summary(spark, f"{base}/summary")


def _before_and_after(raw: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    return raw.filter(F.col("landed_at") < F.lit(cutoff)), raw.filter(F.col("landed_at") >= F.lit(cutoff))


def raw_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and return every raw line cleaning drops, with the reason."""
    out = run_dir(spark, "quarantine")
    quarantine_job(ontime_rows(spark, tables_dir), out)
    return spark.read.parquet(out)


def flight_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and return every reported version of each flight with the time it was current."""
    return version_history_job(spark, ontime_rows(spark, tables_dir), run_dir(spark, "versions"))


def carrier_figures_as_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the version table and report each carrier's monthly figures on every past report date."""
    return figures_as_published(flight_version_history(spark, tables_dir))


def trailing_year_route_delays(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Store one summary per route and month, and report typical and worst arrival delays over each
    month and the `months` - 1 before it from the stored summaries."""
    stored = run_dir(spark, "route_delays")
    flights = normalize_rows(clean_rows(ontime_rows(spark, tables_dir)))
    write_by_month(monthly_delay_sketches(flights), stored, "overwrite", ROUTE)
    return trailing_route_delays(read_by_month(spark, stored, MONTHLY_TYPES), months)
