"""Positions in a linked list that is too long for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import settled

#: A list of up to this many items is walked by one task.
SHORT = 10_000


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions in the one list that the rows (item, next, steps) form."""
    after = {}
    for batch in batches:
        after |= {item: (following, steps) for item, following, steps in zip(*(column.to_pylist() for column in batch.columns), strict=True)}
    heads = after.keys() - {following for following, _ in after.values()}
    for item in heads:
        items, positions, position = [], [], 0
        while item is not None:
            items.append(item)
            positions.append(position)
            item, steps = after[item]
            position += steps
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(positions, pa.int64())], ["item", "position"])


def positions(links: DataFrame, short: int = SHORT) -> DataFrame:
    """Position, from 0, of every item of a list given as rows of item and next (null at the end).

    Every round flips a coin for each item. An item that shows tails behind one that shows heads
    leaves the list, and the item before it remembers how far away it was. About a quarter
    leaves each time, so all rounds together handle a few times the list. What is left is walked
    by one task, and then the items come back in reverse order of leaving.
    """
    left = links.select("item", "next", F.lit(1).cast("long").alias("steps"))
    rounds = []
    while left.count() > short:
        heads = F.xxhash64("item", F.lit(f"round {len(rounds)}")) % 2 == 0
        before = left.where(heads).select(F.col("item").alias("by"), F.col("next").alias("item"), F.col("steps").alias("distance"))
        both = settled(before.join(left.where(~heads), "item", "full_outer"))
        # Of a row, `by` is the item that stays, or null if only the one with tails is there.
        leaves = F.col("by").isNotNull() & F.col("steps").isNotNull()
        rounds.append(both.where(leaves).select("item", "by", "distance"))
        left = both.select(
            F.coalesce("by", "item").alias("item"),
            F.when(F.col("steps").isNull(), F.col("item")).otherwise(F.col("next")).alias("next"),
            (F.coalesce("distance", F.lit(0)) + F.coalesce("steps", F.lit(0))).alias("steps"),
        )
    found = left.repartition(1).mapInArrow(_walk, "item long, position long")
    tasks = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for gone in reversed(rounds):
        # Every union adds the partitions of one more round; brought back to one set of them, the
        # tasks of all rounds together grow with the number of rounds, not with its square.
        found = settled(found.coalesce(tasks))
        back = gone.join(found.withColumnRenamed("item", "by"), "by").select("item", (F.col("position") + F.col("distance")).alias("position"))
        found = found.unionByName(back)
    return found.coalesce(tasks)
