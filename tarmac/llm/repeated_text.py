"""Removing passages that earlier documents hold, at any position, by bytes.

Any window of bytes has an anchor: the short gram in it with the smallest hash. Equal windows
have equal anchors, so only text around anchors that several documents share can be repeated.
That text is brought together by anchor. A copy of a whole stretch is settled by comparing
hashes; stretches that differ somewhere go through a suffix array, whose maximal repeats with
all their occurrences say which part of each is found in an earlier document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.records import PACKED, dealt, redealt, regrouped
from tarmac.llm.storage import settled
from tarmac.llm.suffix_array import Suffixes, maximal_repeats
from tarmac.llm.text_arrays import BYTE_VALUE, spans, utf8, window_hash, word_hash

#: Bytes in a repeated passage, at least; bytes in a gram; and grams in a window.
LEAST, GRAM = 50, 16
GRAMS = LEAST - GRAM + 1
#: Longest stretch of windows that share an anchor.
STRETCH = LEAST + GRAMS - 1

_SEEN = np.dtype([("anchor", "<u8"), ("doc", "<i8")])
_TEXT = np.dtype([("anchor", "<u8"), ("text_hash", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("length", "<i8"), ("text", "u1", STRETCH)])
_SPAN = np.dtype([("doc", "<i8"), ("start", "<i8"), ("end", "<i8")])


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor's hash, row, first byte and end."""
    empty = np.zeros(0, np.int64)
    if len(data) < LEAST:
        return empty.astype(np.uint64), empty, empty, empty
    grams = window_hash(BYTE_VALUE[data], GRAM)
    place = np.uint64((1 << 28) - 1)
    least = grams & ~place | np.arange(len(grams), dtype=np.uint64)
    have = 1
    while have * 2 <= GRAMS:  # smallest of 1, 2, 4 ... grams from each position on
        least = np.minimum(least[:-have], least[have:])
        have *= 2
    least = np.minimum(least[: len(data) - LEAST + 1], least[GRAMS - have :])
    anchor = (least & place).astype(np.int64)
    fits = np.zeros(len(data) + 1, np.int64)  # windows may not leave their row
    sizes = np.diff(offsets)
    long = sizes >= LEAST
    np.add.at(fits, offsets[:-1][long], 1)
    np.add.at(fits, offsets[1:][long] - LEAST + 1, -1)
    inside = np.cumsum(fits)[: len(anchor)] > 0
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    new[offsets[:-1][long]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchor)) - 1
    first, last = first[inside[first]], last[inside[first]]
    return grams[anchor[first]], np.searchsorted(offsets, first, "right") - 1, first, last + LEAST


def _by_document(rows: np.ndarray, values: Callable[[np.ndarray], bytes]) -> pa.Table:
    rows = rows[np.argsort(rows["doc"], kind="stable")]
    cuts = np.flatnonzero(np.concatenate([[True], rows["doc"][1:] != rows["doc"][:-1], [True]]))
    return pa.table({"of": rows["doc"][cuts[:-1]], "held": pa.array([values(rows[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())})


def shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """For each doc_id (of) the hashes of its anchors that others hold too (held)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            ids, found = batch.column("doc_id").to_numpy(zero_copy_only=False), []
            for i, j in spans(offsets):
                anchor, row, _, _ = stretches(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                rows = np.empty(len(anchor), _SEEN)
                rows["anchor"], rows["doc"] = anchor >> np.uint64(20), ids[i:j][row]
                found.append(rows)
            if found:
                rows = np.concatenate(found)
                yield dealt(rows, rows["anchor"], buckets)

    def share(rows: np.ndarray) -> np.ndarray:
        rows = rows[np.argsort(rows["anchor"])]
        starts = np.flatnonzero(np.concatenate([[True], rows["anchor"][1:] != rows["anchor"][:-1]]))
        several = np.minimum.reduceat(rows["doc"], starts) < np.maximum.reduceat(rows["doc"], starts)
        return rows[np.repeat(several, np.diff(np.append(starts, len(rows))))]

    shared = redealt(docs.mapInArrow(find, PACKED), _SEEN, share, "doc", buckets // 4)
    return regrouped(shared, _SEEN, lambda rows: _by_document(rows, lambda own: np.unique(own["anchor"]).tobytes()), "of long, held binary")


def _earlier(rows: np.ndarray) -> np.ndarray:
    """Spans of the stretches that an earlier document holds. All rows of an anchor are here."""
    order = np.lexsort((rows["doc"], rows["text_hash"]))
    rows = rows[order]
    new = np.concatenate([[True], rows["text_hash"][1:] != rows["text_hash"][:-1]])
    text = np.cumsum(new) - 1
    first = rows[new]  # of each different text, the earliest document
    low, high = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
    _, of, many = np.unique(first["anchor"], return_inverse=True, return_counts=True)
    differ = np.flatnonzero(many[of] > 1)
    for part in _whole_anchors(first["anchor"], differ, 20000):
        suffixes = Suffixes(first["text"][part], first["length"][part], LEAST)
        repeats = np.array(maximal_repeats(suffixes, LEAST), np.int64).reshape(-1, 3)
        if not len(repeats):
            continue
        count = repeats[:, 2] - repeats[:, 1]
        ends = np.cumsum(count)
        at = np.arange(ends[-1]) - np.repeat(ends - count - repeats[:, 1], count)
        holder, start, length = part[suffixes.text[at]], suffixes.start[at], np.repeat(repeats[:, 0], count)
        doc = first["doc"][holder]
        repeated = doc > np.repeat(np.minimum.reduceat(doc, ends - count), count)
        holder, start, end = holder[repeated], start[repeated], (start + length)[repeated]
        empty = np.unique(holder)
        low[empty] = STRETCH
        np.minimum.at(low, holder, start)
        np.maximum.at(high, holder, end)
    copy = rows["doc"] > first["doc"][text]
    out = np.empty(len(rows), _SPAN)
    out["doc"] = rows["doc"]
    out["start"] = rows["start"] + np.where(copy, 0, low[text])
    out["end"] = rows["start"] + np.where(copy, rows["length"], high[text])
    return out[out["end"] > out["start"]]


def _whole_anchors(anchors: np.ndarray, picked: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Parts of about `size` picked rows that keep the rows of an anchor together."""
    picked = picked[np.argsort(anchors[picked], kind="stable")]
    starts = np.flatnonzero(np.concatenate([[True], anchors[picked][1:] != anchors[picked][:-1]])) if len(picked) else picked
    at = 0
    while at < len(picked):
        k = np.searchsorted(starts, at + size)
        end = int(starts[k]) if k < len(starts) else len(picked)
        yield picked[at:end]
        at = end


def merged(spans_of: np.ndarray) -> np.ndarray:
    """Overlapping and touching spans as one; rows of start and end in ascending order."""
    ordered = spans_of[np.argsort(spans_of[:, 0], kind="stable")]
    reach = np.maximum.accumulate(ordered[:, 1])
    new = np.concatenate([[True], ordered[1:, 0] > reach[:-1]])
    return np.stack([ordered[new, 0], reach[np.append(np.flatnonzero(new)[1:], len(ordered)) - 1]], 1)


def drop_repeated_text(docs: DataFrame) -> DataFrame:
    """Removes every byte that lies in a 50-byte string which also starts in an earlier document.

    Documents are ordered by doc_id, a unique whole number; texts are UTF-8 bytes as they came,
    so what is removed from one document does not change another. Returns doc_id, n_bytes,
    n_removed, n_spans (longest removed runs), spans (their starts and ends as 64-bit integers)
    and kept (the remaining bytes). Null text is empty. Only doc_id and text are read; an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * parts
    own = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    # Of equal texts only the earliest is searched, under a hash of the text; the others are removed whole.
    prints = settled(own.select("doc_id", F.octet_length("text").alias("size"), F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")).where(f"size >= {LEAST}"))
    texts = settled(prints.groupBy("size", "a", "b").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    copies = prints.join(texts.where("n > 1"), ["size", "a", "b"]).where("doc_id > first").select(F.col("doc_id").alias("of"), F.lit(None).cast("binary").alias("held"), F.lit(True).alias("copy"))
    shared = shared_anchors(own.select(F.xxhash64("text").alias("doc_id"), "text"), buckets)
    anchors = settled(shared.join(texts.select("a", "first"), F.col("of") == F.col("a")).select(F.col("first").alias("of"), "held"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("held").is_valid())
            data, offsets = utf8(batch.column("text"))
            ids, held = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("held")
            for i, j in spans(offsets):
                part = data[offsets[i] : offsets[j]]
                anchor, row, start, end = stretches(part, offsets[i : j + 1] - offsets[i])
                short, cuts = anchor >> np.uint64(20), np.searchsorted(row, np.arange(j - i + 1))
                known = np.zeros(len(anchor), bool)
                for k in range(j - i):
                    known[cuts[k] : cuts[k + 1]] = np.isin(short[cuts[k] : cuts[k + 1]], np.frombuffer(held[i + k].as_py(), np.uint64))
                row, start, end = row[known], start[known], end[known]
                if not len(row):
                    continue
                rows = np.zeros(len(row), _TEXT)
                rows["anchor"], rows["text_hash"], rows["doc"] = short[known], word_hash(part, start, end), ids[i:j][row]
                rows["start"], rows["length"] = start - (offsets[i:j] - offsets[i])[row], end - start
                reach = np.arange(STRETCH)
                rows["text"] = np.where(reach < (end - start)[:, None], np.append(part, np.zeros(STRETCH, np.uint8))[start[:, None] + reach], 0)
                # The earliest document of each text carries it; the others need its hash alone.
                order = np.lexsort((rows["doc"], rows["text_hash"]))
                again = np.append(False, rows["text_hash"][order][1:] == rows["text_hash"][order][:-1])
                rows["text"][order[again]] = 0
                yield dealt(rows, rows["anchor"], buckets)

    def join_spans(rows: np.ndarray) -> pa.Table:
        return _by_document(rows, lambda mine: merged(np.stack([mine["start"], mine["end"]], 1)).tobytes())

    # Both joins read the same exchange of documents.
    near = own.join(anchors, own["doc_id"] == anchors["of"], "left").select("doc_id", "text", "held").mapInArrow(gather, PACKED)
    found = regrouped(redealt(near, _TEXT, _earlier, "doc", parts), _SPAN, join_spans, "of long, held binary").withColumn("copy", F.lit(False)).unionByName(copies)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            removed, count, gone, kept = [], [], [], []
            for k, (runs, copy) in enumerate(zip(batch.column("held").to_pylist(), batch.column("copy").to_pylist(), strict=True)):
                text = data[offsets[k] : offsets[k + 1]]
                runs = np.array([[0, len(text)]]) if copy else np.frombuffer(runs or b"", np.int64).reshape(-1, 2)
                removed.append(int((runs[:, 1] - runs[:, 0]).sum()))
                count.append(len(runs))
                gone.append(runs.tobytes())
                edges = [0, *runs.ravel().tolist(), len(text)]
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(count, pa.int64()), pa.array(gone, pa.binary()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "spans", "kept"])

    return own.join(found, own["doc_id"] == found["of"], "left").select("doc_id", "text", "held", "copy").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, spans binary, kept binary")
