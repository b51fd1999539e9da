"""Connected components of graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import settled


#: A graph of up to this many links, 16 bytes each, is solved by one task.
SMALL = 1 << 20
RESULT = "node long, component long"


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smallest node that links (low, high) lead to from each node."""
    parts = [np.stack([column.to_numpy() for column in batch.columns]) for batch in batches if len(batch)]
    if not parts:
        return
    nodes, ends = np.unique(np.concatenate(parts, 1), return_inverse=True)
    low, high = ends.reshape(2, -1)
    least = np.arange(len(nodes))
    while True:
        # Both ends take the smaller mark, for themselves and for the node that marked them.
        mark = np.minimum(least[low], least[high])
        after = least.copy()
        for end in (least[low], least[high], low, high):
            np.minimum.at(after, end, mark)
        after = after[after]
        if np.array_equal(after, least):
            break
        least = after
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[least])], ["node", "component"])


def connected_components(links: DataFrame, small: int = SMALL) -> DataFrame:
    """Component of every node of the links (columns a and b): node and component, its smallest node.

    A small graph goes to one task. In a larger one every round points a node's larger neighbours,
    then its smaller ones, to the smallest node around it, until each component is a star around
    its smallest node. The number of rounds grows with the logarithm of the size of a component.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    edges = settled(links.where("a <> b").select(low, high).distinct())
    if edges.count() <= small:
        return edges.repartition(1).mapInArrow(_solve, RESULT)
    before = None
    while True:
        count = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)")).alias("all")).first()
        if count == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = count
        both = edges.select(F.col("low").alias("node"), F.col("high").alias("near")).unionByName(edges.select(F.col("high").alias("node"), F.col("low").alias("near")))
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        large = both.where("near > node").join(least, "node").select(F.col("least").alias("low"), F.col("near").alias("high")).distinct()
        # Now each node's smaller neighbours and the node itself move to the smallest of them.
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select("high", "low", "least")
        edges = settled(small.select(F.col("least").alias("low"), "high").unionByName(small.select(F.col("least").alias("low"), F.col("low").alias("high"))).where("low < high").distinct())
