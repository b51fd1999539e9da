"""Exact top-k search by inner product that scores blocks of vectors in order of promise.

Similar vectors are put side by side and cut into blocks. A block keeps the smallest and the
largest value of every component, which bound the score of any vector in it. Each group of
queries first scores the blocks with the highest bounds; the k-th best score found there is a
floor, and of the other blocks only those whose bound reaches it are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import settled

#: Vectors in a block, queries in a group, groups of like vectors, and blocks scored first.
BLOCK, GROUP, CLUSTERS, FIRST = 1024, 512, 32, 3


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and floor(scale * x) of every component x; vectors with a null or non-finite part are left out."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("whole"))


def centres(vectors: DataFrame, sample: int = 4000) -> np.ndarray:
    """Middles of groups of like vectors, from at most `sample` vectors; they only affect speed."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    found = np.array([row.whole for row in rows], float).reshape(len(rows), -1)
    middles = found[:CLUSTERS]
    for _ in range(8):
        nearest = (found @ middles.T - (middles**2).sum(1) / 2).argmax(1)
        middles = np.stack([found[nearest == k].mean(0) if (nearest == k).any() else middles[k] for k in range(len(middles))])
    return middles


def blocked(vectors: DataFrame, middles: np.ndarray, size: int, parts: int) -> DataFrame:
    """Like vectors together in rows of at most `size`: block, ids, whole (matrix), low and high."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("whole").flatten().to_numpy().reshape(len(batch), -1)
            best = (values @ middles.T - (middles**2).sum(1) / 2).argmax(1) if len(batch) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([v.tobytes() for v in values.astype("<i4")], pa.binary()), pa.array(best, pa.int32())], ["vec_id", "whole", "cluster"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, bytes]] = []
        now = None

        def block() -> pa.RecordBatch:
            matrix = np.stack([np.frombuffer(v, "<i4") for _, v in held])
            ids = np.array([i for i, _ in held], "<i8")
            return pa.RecordBatch.from_pydict({"block": [int(ids[0])], "ids": [ids.tobytes()], "whole": [matrix.tobytes()], "low": [matrix.min(0).tobytes()], "high": [matrix.max(0).tobytes()]})

        for batch in batches:
            for vec_id, whole, cluster in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "whole", "cluster")), strict=True):
                if held and (cluster != now or len(held) == size):
                    yield block()
                    held = []
                now = cluster
                held.append((vec_id, whole))
        if held:
            yield block()

    placed = vectors.mapInArrow(nearest, "vec_id long, whole binary, cluster int")
    # A cluster is cut by its number of vectors, so that like vectors never fill one task and
    # blocks are full whatever the number of tasks.
    pieces = 1 + vectors.count() // (64 * size)
    dealt = placed.repartition(parts, "cluster", F.pmod(F.xxhash64("vec_id"), F.lit(pieces))).sortWithinPartitions("cluster", "vec_id")
    return dealt.mapInArrow(cut, "block long, ids binary, whole binary, low binary, high binary")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores of each row, ties to smaller ids; scores are whole numbers."""
    order = np.argsort(ids, kind="stable")
    kept = min(k, scores.shape[1])
    # A rank that is unique: score first, then the smaller id.
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))[::-1]
    ranked = scores * len(ids) + place
    return np.argpartition(-ranked, kept - 1, axis=1)[:, :kept]


def search(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The k highest inner products of each query vector with all other vectors.

    Scores are exact whole numbers over components floor(scale * x). Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id, and fewer than k rows come back
    where there are fewer vectors. Vectors that are null or hold a null or non-finite component
    take no part. vec_id must be unique; other columns than vec_id and embedding are not read.
    """
    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    whole = settled(whole_vectors(vectors, scale))
    middles = centres(whole)
    schema = "query_id long, vec_id long, score long"
    if not len(middles):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    shared = settled(blocked(whole, middles, BLOCK, parts))
    groups = settled(blocked(whole.where(is_query), middles, GROUP, parts)).select(F.col("block").alias("group"), F.col("ids").alias("q_ids"), F.col("whole").alias("queries"))

    # Every group of queries meets the bounds of every block: two rows of bounds per block, and
    # both sides are dealt to the same parts, each block to one of them.
    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    bounds = shared.select("block", "low", "high", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int").alias("part"))
    width = 4 * middles.shape[1]

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = []
            for queries, low, high in zip(*(batch.column(c).to_pylist() for c in ("queries", "low", "high")), strict=True):
                q = np.frombuffer(queries, "<i4").reshape(-1, width // 4).astype(float)
                tops.append((np.maximum(q, 0) @ np.frombuffer(high, "<i4") + np.minimum(q, 0) @ np.frombuffer(low, "<i4")).astype("<i8"))
            yield pa.RecordBatch.from_arrays([batch.column("group"), batch.column("block"), pa.array([t.tobytes() for t in tops], pa.binary()), pa.array([float(t.mean()) for t in tops], pa.float64())], ["group", "block", "tops", "promise"])

    met = groups.select("group", "queries", part).join(bounds, "part").select("group", "block", "queries", "low", "high")
    order = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("promise"), "block"))
    ordered = settled(met.mapInArrow(bound, "group long, block long, tops binary, promise double").withColumn("turn", order))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, queries, ids, matrix, floor in zip(*(batch.column(c).to_pylist() for c in ("q_ids", "queries", "ids", "whole", "floor")), strict=True):
                q_ids, ids = np.frombuffer(q_ids, "<i8"), np.frombuffer(ids, "<i8")
                # Products of small whole numbers are exact in double precision.
                scores = (np.frombuffer(queries, "<i4").reshape(-1, width // 4).astype(float) @ np.frombuffer(matrix, "<i4").reshape(-1, width // 4).astype(float).T).astype(np.int64)
                top = _best(np.where(q_ids[:, None] == ids[None], -(2**40), scores), ids, k)
                found = np.take_along_axis(scores, top, 1)
                kept = (ids[top] != q_ids[:, None]) & (found >= (np.frombuffer(floor, "<i8")[:, None] if floor else -(2**40)))
                rows = np.nonzero(kept)
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[rows[0]]), pa.array(ids[top][rows]), pa.array(found[rows])], ["query_id", "vec_id", "score"])

    def scored(pairs: DataFrame) -> DataFrame:
        return pairs.join(groups, "group").join(shared.select("block", "ids", "whole"), "block").select("q_ids", "queries", "ids", "whole", "floor").mapInArrow(score, schema)

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    first = settled(scored(ordered.where(F.col("turn") <= FIRST).withColumn("floor", F.lit(None).cast("binary"))))
    floors = first.withColumn("rank", rank).where(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keeps the pairs of a group and a block in which some query's bound reaches its floor."""
        for batch in batches:
            kept, floors = [], []
            for k, (q_ids, tops, known, floor) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("q_ids", "tops", "known", "floors")), strict=True)):
                q_ids = np.frombuffer(q_ids, "<i8")
                least = np.full(len(q_ids), -(2**40), "<i8")
                if known:
                    order = np.argsort(q_ids)
                    least[order[np.searchsorted(q_ids, known, sorter=order)]] = floor
                if (np.frombuffer(tops, "<i8") >= least).any():
                    kept.append(k)
                    floors.append(least.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("group").take(pa.array(kept, pa.int64())), batch.column("block").take(pa.array(kept, pa.int64())), pa.array(floors, pa.binary())], ["group", "block", "floor"])

    members = groups.select("group", "q_ids")
    known = _members(members).join(floors, "query_id").groupBy("group").agg(F.collect_list("query_id").alias("known"), F.collect_list("floor").alias("floors"))
    rest = ordered.where(F.col("turn") > FIRST).join(members.join(known, "group", "left"), "group")
    left = rest.select("group", "block", "tops", "q_ids", "known", "floors").mapInArrow(reach, "group long, block long, floor binary")
    every = first.unionByName(scored(left))
    return every.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _members(groups: DataFrame) -> DataFrame:
    """One row per query of each group."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, ids in zip(batch.column("group").to_pylist(), batch.column("q_ids").to_pylist(), strict=True):
                ids = np.frombuffer(ids, "<i8")
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), group)), pa.array(ids)], ["group", "query_id"])

    return groups.mapInArrow(spread, "group long, query_id long")
