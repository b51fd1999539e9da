"""Code/description lookups and the airport dimension, read and checked before joining.

Lookups carry no join hints: Spark broadcasts one that its size in bytes allows and shuffles
a larger one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DuplicateCodeError(ValueError):
    """A lookup repeats a code with different descriptions."""


def scan_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a 'Code,Description' CSV lookup: codes stay text (leading zeros kept), quoted
    descriptions may contain commas, CRLF line ends are accepted."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .schema("code string, description string")
        .csv(path)
    )


def code_tables_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The combined (lookup, code, description) table from a folder of `L_<NAME>.csv` lookup
    files, each lookup named after its file (L_WEEKDAYS.csv gives WEEKDAYS). One scan of the
    folder; codes stay text."""
    rows = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .schema("code string, description string")
        .csv(f"{folder.rstrip('/')}/L_*.csv")
    )
    name = F.regexp_extract(F.col("_metadata.file_name"), r"^L_(.+)\.csv$", 1)
    return rows.select(name.alias("lookup"), "code", "description")


def lookup_from_code_tables(code_tables: DataFrame, name: str) -> DataFrame:
    """The (code, description) rows of one named lookup in the combined code table."""
    return code_tables.filter(F.col("lookup") == name).select("code", "description")


def checked_lookup(lookup: DataFrame) -> DataFrame:
    """Drop exact copies and reject a code that still repeats. One small aggregation is run."""
    lookup = lookup.select("code", "description").distinct()
    stats = lookup.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("code").alias("codes")).first()
    if stats["rows"] != stats["codes"]:
        raise DuplicateCodeError(f"lookup repeats {stats['rows'] - stats['codes']} code(s) with different descriptions")
    return lookup


def code_lookups(code_tables: DataFrame, names: Iterable[str]) -> dict[str, DataFrame]:
    """Several checked lookups from the combined code table with a single small aggregation."""
    names = list(names)
    dedup = code_tables.filter(F.col("lookup").isin(*names)).select("lookup", "code", "description").distinct()
    stats = {
        r["lookup"]: (r["rows"], r["codes"])
        for r in dedup.groupBy("lookup")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("code").alias("codes"))
        .collect()
    }
    out = {}
    for name in names:
        rows, codes = stats.get(name, (0, 0))
        if rows != codes:
            raise DuplicateCodeError(f"lookup {name} repeats {rows - codes} code(s) with different descriptions")
        out[name] = dedup.filter(F.col("lookup") == name).select("code", "description")
    return out


def decode(
    df: DataFrame, lookup: DataFrame, on: str, name: str, code_expr=None
) -> DataFrame:
    """Add `name` = description of column `on`, matched as text with integers written plainly.
    Null and unknown codes keep their rows with a null description; no row is repeated
    because the lookup's codes are unique."""
    code = (code_expr if code_expr is not None else F.col(on)).cast("string")
    lk = lookup.select(F.col("code").alias(f"_{name}_code"), F.col("description").alias(name))
    return df.join(lk, code == F.col(f"_{name}_code"), "left").drop(f"_{name}_code")


def checked_airports(airports: DataFrame) -> DataFrame:
    """The airport dimension with one row per airport_id (exact copies dropped; of rows that
    disagree, the smallest is kept)."""
    cols = [c for c in airports.columns if c != "airport_id"]
    return airports.groupBy("airport_id").agg(F.min(F.struct(*cols)).alias("a")).select("airport_id", "a.*")
