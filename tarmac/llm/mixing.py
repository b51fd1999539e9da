"""Mixing sources to target weights, by whole documents, without sorting them.

Each source gets a target number of words from its weight. A source whose target exceeds its
size is repeated whole as often as it fits; what remains is a budget that part of its
documents must fill. Documents carry a fixed pseudo-random draw, and the budget is turned
into a threshold on that draw: a histogram sums words by source and leading bits of the
draw, the bucket in which the running sum crosses the budget is split by the next bits, and
so on. Documents below the threshold are taken by a plain filter. A few more documents of
falling size close the gap that is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import settled

#: Bits of the draw that one histogram resolves, and the number of histograms.
LEVEL_BITS, LEVELS = 13, 3
#: Parts that a source's documents are dealt to, so that no source sits in one task.
SALTS = 64


def n_words(text: Column) -> Column:
    """Runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Adds `target` to a table of (source, source_size).

    Sources in order of their names, null last, take the weights in turn. All targets
    together equal all sizes together. A target stops at `max_repeats` times its source's
    size, and the others share the excess by weight.
    """
    every = Window.partitionBy()
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((order - 1) % len(weights) + 1).cast("int")))
    # A common rate times the weight gives the target unless the limit is lower. In order of
    # the rate at which sources reach their limits, the first one that the rest's rate does
    # not push over its limit fixes the common rate.
    full = F.col("source_size") * max_repeats
    reached = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rated = (
        weighed.withColumn("full_at", full / F.col("weight"))
        .withColumn("rate", (F.sum("source_size").over(every) - F.coalesce(F.sum(full).over(reached), F.lit(0))) / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(reached), F.lit(0.0))))
        .withColumn("common", F.min(F.when(F.col("rate") <= F.col("full_at"), F.struct("full_at", "rate"))).over(every)["rate"])
    )
    target = F.least(F.col("common") * F.col("weight"), full.cast("double"))
    return rated.select("source", "source_size", F.coalesce(target, full.cast("double")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words), source_size, target (words, its source's), copies
    and taken (copies times size). The same rows always give the same mix. Null text has size
    0; documents of size 0 are never taken. A null source is a source of its own. Rows with
    the same doc_id are taken together. Only doc_id, source and text are read; an empty table
    gives no rows.
    """
    draw = F.xxhash64("doc_id").bitwiseAND((1 << LEVEL_BITS * LEVELS) - 1)
    sized = settled(docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), draw.alias("draw")))
    salted = sized.withColumn("salt", F.col("draw") % SALTS)

    def with_source(per_source: DataFrame, how: str = "inner") -> DataFrame:
        dealt = per_source.withColumnRenamed("source", "of").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        return salted.join(dealt, F.col("source").eqNullSafe(F.col("of")) & (F.col("salt") == F.col("part")), how).drop("of", "part")

    first = LEVEL_BITS * (LEVELS - 1)
    counted = sized.groupBy("source", F.shiftright("draw", first).alias("bucket")).agg(F.sum("size").alias("words"))
    targets = source_targets(counted.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    targets = settled(targets.withColumn("repeats", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)).withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size")))

    running = Window.partitionBy("source").orderBy("bucket")

    def crossing(histogram: DataFrame) -> DataFrame:
        """The bucket of each source in which the running sum passes the budget."""
        before = F.col("upto") - F.col("words")
        return (
            histogram.withColumn("upto", F.sum("words").over(running))
            .where((before <= F.col("budget")) & (F.col("upto") > F.col("budget")))
            .select("source", "repeats", F.col("bucket").alias("edge"), (F.col("budget") - before).alias("budget"))
        )

    budgets = targets.select(F.col("source").alias("of"), "budget", "repeats")
    edges = crossing(counted.join(budgets, F.col("source").eqNullSafe(F.col("of"))))
    for level in range(LEVELS - 2, -1, -1):
        inside = with_source(edges).where(F.shiftright("draw", LEVEL_BITS * (level + 1)) == F.col("edge"))
        edges = crossing(inside.groupBy("source", "repeats", "budget", F.shiftright("draw", LEVEL_BITS * level).alias("bucket")).agg(F.sum("size").alias("words")))
    edges = settled(edges)

    # What is still missing is less than the next document. Of each class of sizes one document
    # can be taken once more, and they fill the gap from the largest down.
    below = F.col("draw") < F.col("edge")
    spare = F.col("repeats") + below.cast("int") < max_repeats
    fitting = with_source(edges).where(spare & (F.col("size") > 0) & (F.col("size") <= F.col("budget")))
    closest = fitting.groupBy("source", "budget", F.floor(F.log2("size") * 2).alias("class")).agg(F.min(F.struct(below.alias("again"), "draw", "size", "doc_id")).alias("best"))
    largest_first = F.reverse(F.array_sort(F.collect_list(F.struct("best.size", "best.doc_id"))))
    nothing = F.struct(F.col("budget").alias("open"), F.expr("array()").cast(closest.select(F.array("best.doc_id")).dtypes[0][1]).alias("ids"))
    filled = F.aggregate("sizes", nothing, lambda done, next: F.when(next["size"] <= done["open"], F.struct((done["open"] - next["size"]).alias("open"), F.array_append(done["ids"], next["doc_id"]).alias("ids"))).otherwise(done))
    fits = closest.groupBy("source", "budget").agg(largest_first.alias("sizes")).select("source", filled["ids"].alias("more"))
    limits = (
        targets.drop("budget").join(edges.select(F.col("source").alias("a"), "edge"), F.col("source").eqNullSafe(F.col("a")), "left")
        .join(fits.select(F.col("source").alias("b"), "more"), F.col("source").eqNullSafe(F.col("b")), "left")
        .drop("a", "b")
    )
    once_more = F.coalesce((F.col("draw") < F.col("edge")).cast("int"), F.lit(0)) + F.coalesce(F.array_contains("more", F.col("doc_id")).cast("int"), F.lit(0))
    copies = F.when(F.col("size") > 0, F.col("repeats") + once_more).otherwise(0).cast("int")
    return with_source(settled(limits)).withColumn("copies", copies).select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
