"""The trie of conversations: which share their first turns, and what sharing saves.

A node is a sequence of turns that at least one conversation starts with. Figures of whole
subtrees come from an Euler tour: every node is entered and left once, the tour of these arcs
is a linked list whose positions are found in rounds over all items, and a subtree's sum is
the difference of two prefix sums, where the tour leaves its top and where it entered.

Sequences are compared by 128-bit sums of hashes, one hash per turn and place, which add up in
blocks; so even a very long conversation is spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.hot_keys import join_lookup, running_sums
from tarmac.llm.list_ranking import positions
from tarmac.llm.storage import settled

#: Rows of one conversation, children of one node, or ids in one piece of text.
BLOCK = 512
ROOT = "root"


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, place (from 1), hash_a and hash_b of role and text, and n_chars of the text.

    Turns are ordered by turn, null first, then by role and text. Null role or text is empty.
    Rows without a conv_id are left out.
    """
    order = ["conv_id", "turn", "role", "text"]
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    hashes = [F.xxhash64("role", "text").alias("hash_a"), F.xxhash64(F.lit("second"), "role", "text").alias("hash_b")]
    placed = turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", F.monotonically_increasing_id().alias("at"), *hashes, F.length("text").alias("n_chars"))
    # The upper bits of `at` number the ranges.
    return running_sums(settled(placed), ["conv_id"], F.shiftright("at", 33), "at", {"place": F.lit(1)}).drop("at")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's node and parent: hashes of all turns up to it, with and without itself."""
    mixed = {"a": F.xxhash64("place", "hash_a", "hash_b"), "b": F.xxhash64("hash_b", "hash_a", "place")}
    halves = {f"{name}_{half}": part for name, h in mixed.items() for half, part in (("low", h.bitwiseAND(0xFFFFFFFF)), ("high", F.shiftrightunsigned(h, 32)))}
    own = turns.withColumns({f"own_{name}": half for name, half in halves.items()})
    summed = running_sums(own, ["conv_id"], F.floor(F.col("place") / BLOCK), "place", {name: F.col(f"own_{name}") for name in halves})
    parent = F.md5(F.concat_ws(" ", F.col("place") - 1, *(F.col(name) - F.col(f"own_{name}") for name in halves)))
    return summed.select(
        "conv_id", F.col("place").alias("depth"), "n_chars",
        F.md5(F.concat_ws(" ", "place", *halves)).alias("node"),
        F.when(F.col("place") > 1, parent).otherwise(ROOT).alias("parent"),
    )


def _hash_of_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending conv_ids of every node: node, ends_sha256.

    Ids are joined in blocks; only the hashing itself, which is a sequence by nature, runs
    through all blocks of a node in one task, holding one at a time.
    """
    blocks = ends.groupBy("node", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids"), strict=True):
                if node == now:
                    state.update(b",")
                else:
                    if state:
                        done.append((now, state.hexdigest()))
                    now, state = node, hashlib.sha256()
                state.update(ids.as_py().encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.string()), "ends_sha256": pa.array([h for _, h in done], pa.string())})
        if state:
            yield pa.RecordBatch.from_pydict({"node": [now], "ends_sha256": [state.hexdigest()]})

    return blocks.repartition("node").sortWithinPartitions("node", "block").mapInArrow(digest, "node string, ends_sha256 string")


def _tour(nodes: DataFrame) -> DataFrame:
    """The Euler tour as a linked list: item and next. Node k is entered by item 2k and left by 2k + 1.

    Children follow each other in blocks, since one node can have very many.
    """
    family = ["up", "block"]
    children = nodes.where("up is not null").withColumn("block", F.pmod(F.xxhash64("id"), F.ceil(F.col("siblings") / BLOCK)))
    blocks = Window.partitionBy("up").orderBy("block")
    firsts = children.groupBy(*family).agg(F.min("id").alias("first")).select(*family, "first", F.lead("first").over(blocks).alias("later"), (F.row_number().over(blocks) == 1).alias("leads"))
    linked = children.withColumn("following", F.lead("id").over(Window.partitionBy(*family).orderBy("id"))).join(firsts, family)
    sibling = F.coalesce("following", "later")

    def item(node: str, leaving: int) -> Column:
        return F.col(node) * 2 + leaving

    def link(start: Column, end: Column) -> Column:
        return F.struct(start.alias("item"), end.alias("next"))

    turn_back = F.when(F.col("n_children") == 0, link(item("id", 0), item("id", 1)))
    leave = link(item("id", 1), F.coalesce(sibling * 2, item("up", 1)))
    enter = F.when(F.col("leads") & (F.col("id") == F.col("first")), link(item("up", 0), item("id", 0)))
    top = nodes.where("up is null").select(F.explode(F.array_compact(F.array(turn_back, link(item("id", 1), F.lit(None).cast("long"))))).alias("arc"))
    return linked.select(F.explode(F.array_compact(F.array(turn_back, leave, enter))).alias("arc")).unionByName(top).select("arc.*")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per different sequence of first turns, the empty one included.

    `turns` has conv_id, place (1, 2, ... within each conversation), hash_a, hash_b and n_chars,
    as `numbered_turns` gives them; `conversations` has a row per conv_id, also for those without
    turns. Returns conv_id (the smallest that starts so), depth, parent_conv_id (that of the
    sequence without its last turn), n_convs, n_children, n_leaves (sequences in the subtree that
    nothing continues), saved_tokens (code points that need not be stored again if every sequence
    in the subtree is stored once) and ends_sha256 (of the comma-joined ascending conv_ids that
    end here). Without conversations there are no rows.
    """
    everyone = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    prefixes = settled(_prefixes(turns))
    root = everyone.select(F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).alias("n_chars"), "conv_id", "n_convs")
    nodes = prefixes.groupBy("node", "parent", "depth", "n_chars").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).unionByName(root)
    n_children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = settled(nodes.join(n_children, "node", "left").fillna(0, ["n_children"]).withColumn("id", F.monotonically_increasing_id()))

    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("id").alias("up"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"), F.col("n_children").alias("uses"))
    known = join_lookup(nodes, parents, ["parent"], "uses", nodes.count())
    nodes = settled(known.unionByName(nodes.where("parent is null"), allowMissingColumns=True))

    tour = settled(_tour(nodes))
    place = positions(tour).groupBy(F.shiftright("item", 1).alias("id")).agg(F.min("position").alias("entered"), F.max("position").alias("left"))
    leaf, saved = F.when(F.col("n_children") == 0, 1).otherwise(0), (F.col("n_convs") - 1) * F.col("n_chars")
    arcs = nodes.join(place, "id").select("id", F.explode(F.array(
        F.struct(F.col("entered").alias("position"), leaf.cast("long").alias("leaf"), saved.alias("saved")),
        F.struct(F.col("left").alias("position"), F.lit(0).cast("long").alias("leaf"), F.lit(0).cast("long").alias("saved")),
    )).alias("arc")).select("id", "arc.*")
    # A stretch of the tour for every task.
    stretch = tour.count() / int(tour.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    summed = running_sums(arcs.withColumnsRenamed({"leaf": "own_leaf", "saved": "own_saved"}), [], F.floor(F.col("position") / max(stretch, 1.0)), "position", {"leaf": F.col("own_leaf"), "saved": F.col("own_saved")})
    # What was summed up to leaving less what was summed before entering.
    subtree = summed.groupBy("id").agg(*((F.max(name) - F.min(name) + F.max(f"own_{name}")).alias(total) for name, total in (("leaf", "n_leaves"), ("saved", "saved_tokens"))))

    last = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = conversations.select("conv_id").join(last, "conv_id", "left").fillna(ROOT, ["node"])
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.join(subtree, "id").join(_hash_of_ids(ends), "node", "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
