"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Two sets of shingles that are alike enough share shingles among their rarest ones, the
prefix. So every set is indexed under the shingles of its prefix, and only sets that meet
there are compared. A shingle that many documents hold would bring together too many: such
shingles are dealt to a few classes, the prefix is extended by one shingle per class, and the
set is indexed under pairs of shingles of one class, at least one of which alike sets share.
Sets too small to be sure of such a pair are indexed under their frequent shingles as well.

Sets that meet are first compared to one of them, and what that links is one component. Then
each set is compared to the most promising one that it meets in another component, which
joins nearly all that belongs together. Only sets that meet and still lie in different
components are compared pair by pair, so large groups of near copies cost little and no link
between components is missed. A bitmap of each set gives a bound on what two sets can share,
and only pairs within it have their sets compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.records import PACKED, dealt, regrouped
from tarmac.llm.storage import settled
from tarmac.llm.text_arrays import LOWER, mixed, shingle_hash, spans, utf8, word_hash, words

#: Words in a shingle; cells that shingles are counted in, by hash, to tell how rare they are
#: (a fixed size: counts only order the shingles, and any order gives the same result);
#: classes of frequent shingles; and bits in a set's bitmap.
WORDS, CELLS, CLASSES, BITS = 5, 1 << 23, 8, 1024


def _shingles(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row range, shingle hashes and their rows (from the range's start), for parts of a batch."""
    data, offsets = utf8(column)
    for i, j in spans(offsets, max_rows=1 << 16):
        part, ends = LOWER[data[offsets[i] : offsets[j]]], offsets[i : j + 1] - offsets[i]
        starts, stops, before = words(part, ends)
        found, first = shingle_hash(word_hash(part, starts, stops), before, WORDS)
        yield i, j, found, np.repeat(np.arange(j - i, dtype=np.uint16), np.diff(first))


def _distinct(found: np.ndarray, row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles in order of the key, which equal shingles share."""
    order = np.argsort(key)
    order = order[np.argsort(row[order], kind="stable")]
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], row[new]


def _prints(found: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each row's set of shingles and a hash of the whole set, in any order."""
    size = np.bincount(row, minlength=rows)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(found, 9))])
    ends = np.cumsum(size)
    return size, mixed(total[ends] - total[ends - size] + size.astype(np.uint64)).view(np.int64)


def shingle_sets(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Every document's set (doc_id, n_shingles, node), and a byte per cell: how often shingles fall into it."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = ["doc_id", "n_shingles", "node", "cells"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.uint16)
        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for i, j, found, row in _shingles(batch.column("text")):
                found, row = _distinct(found, row, found)
                size, node = _prints(found, row, j - i)
                at, count = np.unique((found >> np.uint64(41)).astype(np.int32), return_counts=True)
                cells[at] = np.minimum(cells[at].astype(np.int64) + count, 65535)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[i:j], pa.array(size.astype(np.int64)), pa.array(node), pa.nulls(j - i, pa.binary())], schema)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, id_type), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([zlib.compress(cells.tobytes(), 1)], pa.binary())], schema)

    rows = settled(docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, n_shingles long, node long, cells binary"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for part in batch.column("cells"):
                part = zlib.decompress(part.as_py())
                total += np.frombuffer(part, np.uint16 if len(part) == 2 * CELLS else np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())], ["cells"])

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column("cells"):
                yield pa.RecordBatch.from_arrays([pa.array([_rarity(np.frombuffer(zlib.decompress(part.as_py()), np.int64)).tobytes()])], ["cells"])

    # Sums of sums, a few tables at a time; the last one has a fixed size.
    cells = rows.where("cells is not null").select("cells")
    for parts in (64, 8, 1):
        cells = cells.repartition(parts).mapInArrow(add, "cells binary")
    return rows.where("cells is null").drop("cells"), np.frombuffer(cells.mapInArrow(shorten, "cells binary").first().cells, np.uint8)


def _rarity(counts: np.ndarray | float) -> np.ndarray:
    """Counts on a scale of eight steps per doubling, in one byte."""
    return np.minimum(np.log2(1 + np.asarray(counts, np.float32)) * 8, 255).astype(np.uint8)


def _signatures(found: np.ndarray, row: np.ndarray, frequent: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """What each set is indexed under, with its row. Shingles come rarest first within a row."""
    first = np.cumsum(size) - size
    place = np.arange(len(found)) - first[row]
    common = -(-size * percent // 100)  # shingles that an alike set shares at least
    prefix = size - common + 1
    few = common <= CLASSES
    alone = (place < prefix[row]) & (~frequent | few[row])
    keys, rows = [found[alone]], [row[alone]]
    ends_frequent = np.zeros(len(size), bool)
    filled = size > 0
    ends_frequent[filled] = frequent[(first + prefix - 1)[filled]]
    # Small sets need pairs too: a larger one that shares more shingles than there are classes has no other key for them.
    for k in np.flatnonzero(ends_frequent & (size > CLASSES)):
        mine = slice(first[k], first[k] + min(size[k], prefix[k] + CLASSES))
        often = found[mine][frequent[mine]]
        for one in range(CLASSES):
            same = often[often % np.uint64(CLASSES) == one]
            a, b = np.triu_indices(len(same), 1)
            keys.append(mixed(same[a] * np.uint64(31) + same[b], 11))
            rows.append(np.full(len(a), k, row.dtype))
    return np.concatenate(keys), np.concatenate(rows)


def meetings(docs: DataFrame, rarity: np.ndarray, often: int, percent: int) -> DataFrame:
    """Sets that share a signature with one of like size: key, node, size, and the key's first set (hub, hub_size)."""
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(rarity)
    record = np.dtype([("key", "<i8"), ("node", "<i8"), ("size", "<i4")])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def deal() -> pa.RecordBatch:
            rows = np.concatenate(held)
            held.clear()
            return dealt(rows, rows["key"], buckets)

        for batch in batches:
            for i, j, found, row in _shingles(batch.column("text")):
                rare = shared.value[(found >> np.uint64(41)).astype(np.int64)]
                found, row = _distinct(found, row, rare.astype(np.uint64) << np.uint64(56) | found >> np.uint64(8))
                size, node = _prints(found, row, j - i)
                key, of = _signatures(found, row, shared.value[(found >> np.uint64(41)).astype(np.int64)] >= often, size, percent)
                order = np.argsort(of, kind="stable")  # a set's rows side by side take less room
                rows = np.empty(len(key), record)
                rows["key"], rows["node"], rows["size"] = (key >> np.uint64(8))[order], node[of][order], size[of][order]
                held.append(rows)
                if sum(map(len, held)) > 1 << 20:
                    yield deal()
        if held:
            yield deal()

    def meet(rows: np.ndarray) -> pa.Table:
        rows = rows[np.lexsort((rows["node"], rows["size"], rows["key"]))]
        same = rows["key"][1:] == rows["key"][:-1]
        copy = np.append(False, same & (rows["node"][1:] == rows["node"][:-1]))  # copies of a set count once
        rows = rows[~copy]
        near = (rows["key"][1:] == rows["key"][:-1]) & (rows["size"][:-1].astype(np.int64) * 100 >= rows["size"][1:].astype(np.int64) * percent)
        rows = rows[np.append(near, False) | np.append(False, near)]
        rows = rows[np.lexsort((rows["node"], rows["key"]))]
        starts = np.flatnonzero(np.append(True, rows["key"][1:] != rows["key"][:-1])) if len(rows) else np.zeros(0, np.int64)
        hub = rows[np.repeat(starts, np.diff(np.append(starts, len(rows))))]
        return pa.table({"key": rows["key"], "node": rows["node"], "size": rows["size"], "hub": hub["node"], "hub_size": hub["size"]})

    return regrouped(docs.select("text").mapInArrow(index, PACKED), record, meet, "key long, node long, size int, hub long, hub_size int")


def parity(shingles: np.ndarray) -> bytes:
    """A bitmap in which every shingle of the set flips one bit.

    Bits in which two bitmaps differ come from shingles that only one of the sets holds.
    """
    return np.packbits(np.bincount((mixed(shingles, 13) % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1).tobytes()


def most_alike(size: np.ndarray, other: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """The percentage up to which sets of two sizes that differ in `apart` bits at least can be alike."""
    total = size.astype(np.int64) + other
    most = (total - apart) // 2  # shingles in common
    return most * 100 / (total - most)


def sets_of(docs: DataFrame, owners: DataFrame, form: Callable[[np.ndarray], bytes]) -> DataFrame:
    """Shingles, as `form` writes them, of one document for each node of `owners` (node, doc_id).

    A bitmap of fixed size over hashed ids lets a scan of all documents skip the others, so no
    text is shuffled; the join then drops those that only share a bit. Repeated rows count once.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 26)) + 1
    kinds = docs.schema["doc_id"].dataType.simpleString()
    rows = owners.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    bits = np.zeros((1 << 11, 1 << 12), np.uint8)  # at most 2048 rows of 4 KB
    for row in rows:
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits.ravel())

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("bit").to_numpy() - 1
            batch = batch.filter(pa.array(shared.value[at >> 3] >> (at & 7) & 1 == 1))
            for i, j, shingles, row in _shingles(batch.column("text")):
                shingles, row = _distinct(shingles, row, shingles)
                cuts = np.searchsorted(row, np.arange(j - i + 1))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[i:j], pa.array([form(shingles[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())], ["doc_id", "shingles"])

    found = docs.select("doc_id", "text", bit.alias("bit")).mapInArrow(collect, f"doc_id {kinds}, shingles binary")
    return found.dropDuplicates(["doc_id"]).join(owners, "doc_id").select("node", "shingles")


def alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose sets share at least `percent` of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for k, (a, b) in enumerate(zip(batch.column("left_set"), batch.column("right_set"), strict=True)):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                if both * 100 >= percent * (len(a) + len(b) - both):
                    kept.append(k)
            yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))

    left, right = (sets.select(F.col("node").alias(n), F.col("shingles").alias(s)) for n, s in (("a", "left_set"), ("b", "right_set")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left_set", "right_set").mapInArrow(compare, "a long, b long")


def possible(pairs: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b, their sizes and bitmaps) that the bound leaves."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(len(batch), -1) for c in ("a_bits", "b_bits"))
            kept = most_alike(batch.column("a_size").to_numpy(), batch.column("b_size").to_numpy(), np.bitwise_count(left ^ right).sum(1, dtype=np.int64)) >= percent
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    return pairs.select("a", "b", "a_size", "b_size", "a_bits", "b_bits").mapInArrow(bound, "a long, b long")


def across(rows: DataFrame, percent: int, best: bool) -> DataFrame:
    """Pairs of sets under one key that lie in different components and that the bound leaves.

    With `best`, each set forms only the pair that can be most alike. `rows` has key, node, size,
    component and bits.
    """
    parts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(table: pa.Table) -> pa.Table:
        key, node, size, component = (table.column(c).to_numpy() for c in ("key", "node", "size", "component"))
        bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(len(key), -1)
        order = np.lexsort((size, key))
        key, node, size, component, bits = key[order], node[order], size[order].astype(np.int64), component[order], bits[order]
        ends = np.searchsorted(key, key, "right")
        found = []
        closest, partner = np.zeros(len(key)), np.arange(len(key))
        for k in range(len(key)):
            others = slice(k + 1, ends[k])
            near = np.flatnonzero((component[others] != component[k]) & (size[k] * 100 >= size[others] * percent)) + k + 1
            if len(near):
                like = most_alike(size[k], size[near], np.bitwise_count(bits[near] ^ bits[k]).sum(1, dtype=np.int64))
                near, like = near[like >= percent], like[like >= percent]
                if not best:
                    found.append(np.stack([np.minimum(node[k], node[near]), np.maximum(node[k], node[near])]))
                elif len(near):
                    closer = like > closest[near]
                    closest[near[closer]], partner[near[closer]] = like[closer], k
                    if like.max() > closest[k]:
                        closest[k], partner[k] = like.max(), near[like.argmax()]
        if best:
            ends = np.stack([node, node[partner]])[:, closest > 0]
            found.append(np.stack([ends.min(0), ends.max(0)]))
        pairs = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *found], 1), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return rows.groupBy(F.pmod(F.xxhash64("key"), F.lit(parts))).applyInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, percent: int = 80, often: int = 500) -> DataFrame:
    """Component of every document under links of at least `percent` Jaccard similarity.

    A document's set holds its distinct runs of five words, with A-Z in lower case; a shorter
    text is one run. Returns doc_id, n_shingles and component_id: the smallest doc_id that
    links lead to. Null and empty texts have no shingles and form components of their own.
    Sets are compared by 64-bit hashes. Shingles count as frequent from about `often` documents
    on, which changes the work but not the result. Only doc_id (not null; rows that repeat
    it must repeat the text) and text are read; an empty table gives no rows.
    """
    found, rarity = shingle_sets(docs)
    total = found.agg(F.sum("n_shingles")).first()[0] or 0
    met = settled(meetings(docs, rarity, int(_rarity(max(often, 20 * total / CELLS))), percent))

    # One document stands for all with the same set.
    owners = settled(found.join(met.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")))
    bits = settled(sets_of(docs, owners, parity)).withColumnRenamed("shingles", "bits")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = settled(pairs)
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        return settled(alike(pairs, settled(sets_of(docs, owners.join(nodes, "node", "left_semi"), np.ndarray.tobytes)), percent))

    fits = F.least("size", "hub_size") * 100 >= F.greatest("size", "hub_size") * percent
    to_hub = met.where((F.col("node") != F.col("hub")) & fits).select(F.col("hub").alias("a"), F.col("node").alias("b"), F.col("hub_size").alias("a_size"), F.col("size").alias("b_size")).distinct()
    for side in ("a", "b"):
        to_hub = to_hub.join(bits.select(F.col("node").alias(side), F.col("bits").alias(f"{side}_bits")), side)
    links = linked(possible(to_hub, percent))

    for best in (True, False):
        groups = settled(connected_components(links))
        placed = settled(met.join(groups, "node", "left").select("key", "node", "size", F.coalesce("component", "node").alias("component")))
        members = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("all"))
        open_keys = members.where("low < high").groupBy("n", "all").agg(F.min("key").alias("key"))  # keys with the same sets give the same pairs
        rest = across(placed.join(open_keys.select("key"), "key", "left_semi").join(bits, "node"), percent, best)
        links = links.unionByName(linked(rest))
    groups = connected_components(links)

    own = found.join(groups, "node", "left").withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    first = own.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return own.join(first, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
