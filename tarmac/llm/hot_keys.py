"""Joins and running sums that stay spread over the tasks when one key holds much of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A key with more than one row in COMMON is joined by broadcast. There are fewer such keys than
#: this, however many rows there are.
COMMON = 1000


def join_lookup(rows: DataFrame, lookup: DataFrame, key: list[str], uses: str, total: int) -> DataFrame:
    """Inner join with a lookup that has one row per key. Its column `uses`, which is not part of
    the result, says how many of all `total` rows have that key."""
    common = F.broadcast(lookup.where(F.col(uses) * COMMON > total).drop(uses))
    rare = lookup.where(F.col(uses) * COMMON <= total).drop(uses)
    found = rows.join(common, key)
    return found.unionByName(rows.join(common.select(*key), key, "left_anti").join(rare, key).select(*found.columns))


def running_sums(rows: DataFrame, group: list[str], block: Column, order: str, sums: dict[str, Column]) -> DataFrame:
    """Adds running sums within each group, in ascending order of `block` and then of `order`.

    Sums run within the blocks of a group, and every block starts from the sum of those before
    it. So a task holds a block, or one row for each block of a group, but never a whole group.
    """
    rows = rows.withColumns({"block": block, **sums})
    within = Window.partitionBy(*group, "block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*group, "block").agg(*(F.sum(name).alias(name) for name in sums))
    starts = totals.select(*group, "block", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in sums))
    joined = rows.withColumns({name: F.sum(name).over(within) for name in sums}).join(starts, [*group, "block"])
    return joined.withColumns({name: F.col(name) + F.col(f"{name}_before") for name in sums}).drop("block", *(f"{name}_before" for name in sums))
