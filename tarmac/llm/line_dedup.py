"""Dropping lines that many documents repeat, with a store of line hashes that grows by batch.

The store keeps runs of line hashes, each sorted and dealt out by hash. A new batch of
documents is sorted the same way and anti-joined with the runs by merging: hashes that no run
holds become the batch's own run, the others are tallied. When several runs of one level have
gathered, they are merged into one run of the next level, so a new batch never meets many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import settled
from tarmac.llm.text_arrays import LOWER, SPACE, spans, utf8, word_hash

_CONTINUES = (np.arange(256) & 0xC0) == 0x80  # bytes that do not begin a code point


def line_table(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, hash and length in code points of every line's key, and the number of lines before each row.

    A key is the line without outer white space, A-Z in lower case. Start and end are those of
    the whole line. A row without text is one empty line.
    """
    breaks = np.flatnonzero(data == 10)
    rows = len(offsets) - 1
    before = np.searchsorted(breaks, offsets) + np.arange(rows + 1)
    starts, ends = np.empty(before[-1], np.int64), np.empty(before[-1], np.int64)
    of = np.searchsorted(offsets[1:], breaks, "right") if len(breaks) else breaks
    at = np.arange(len(breaks)) + of
    ends[at], starts[at + 1] = breaks, breaks + 1
    starts[before[:-1]], ends[before[1:] - 1] = offsets[:-1], offsets[1:]
    # The first and last byte of a line that is not white space, from running positions.
    index = np.arange(len(data))
    following = np.minimum.accumulate(np.where(SPACE[data], len(data), index)[::-1])[::-1]
    latest = np.maximum.accumulate(np.where(SPACE[data], -1, index))
    first = np.minimum(np.append(following, len(data))[starts], ends)
    last = np.maximum(np.concatenate([[-1], latest])[ends] + 1, first)
    points = np.concatenate([[0], np.cumsum(~_CONTINUES[data])])
    return starts, ends, word_hash(LOWER[data], first, last).view(np.int64), points[last] - points[first], before


class LineRuns:
    """Levelled sorted runs of line hashes: for each hash, the document that keeps the line."""

    def __init__(self, fan_in: int = 3):
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = [[]]
        self.repeats: list[DataFrame] = []

    def add(self, lines: DataFrame) -> None:
        """Takes a batch of (key, doc_id) without repeats, of later documents before earlier ones."""
        batch = settled(lines.groupBy("key").agg(F.max("doc_id").alias("keeper"), F.count("*").alias("docs")).sortWithinPartitions("key"))
        fresh = batch
        for run in (run for level in self.levels for run in level):
            fresh = fresh.join(run.select("key").hint("merge"), "key", "left_anti")
        fresh = settled(fresh)
        self.repeats.append(batch.join(fresh.select("key").hint("merge"), "key", "left_anti").select("key", "docs"))
        self.levels[0].append(fresh)
        self._compact()

    def _compact(self) -> None:
        for k, level in enumerate(self.levels):
            if len(level) < self.fan_in:
                continue
            merged = level[0]
            for run in level[1:]:
                merged = merged.unionByName(run)
            if k + 1 == len(self.levels):
                self.levels.append([])
            self.levels[k + 1].append(settled(merged.repartition("key").sortWithinPartitions("key")))
            level.clear()

    def common(self, min_docs: int) -> DataFrame:
        """Hashes found in at least `min_docs` documents, and the document that keeps the line."""
        more = self.repeats[0]
        for tally in self.repeats[1:]:
            more = more.unionByName(tally)
        more = more.groupBy("key").agg(F.sum("docs").alias("more"))
        found = None
        for run in (run for level in self.levels for run in level):
            total = F.col("docs") + F.coalesce("more", F.lit(0))
            part = run.join(more, "key", "left").where(total >= min_docs).select("key", "keeper")
            found = part if found is None else found.unionByName(part)
        return found


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 3) -> DataFrame:
    """Drops lines whose key is found in at least `min_docs` documents, except in the last of them.

    Lines end at a line feed. A line's key is the line without white space at either end, A-Z
    in lower case; keys of fewer than `min_chars` code points are never dropped. The largest
    doc_id that holds a key keeps all its lines. Returns the columns of `docs` with the other
    lines as text, plus n_lines (before) and n_dropped; columns of those two names are replaced.
    Null text is one empty line and stays null. Documents enter the store in `batches` by
    doc_id, latest first. Rows that repeat a doc_id count as one document, rows without one
    lose nothing. Keys are compared by 64-bit hashes.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for i, j in spans(offsets):
                _, _, key, length, before = line_table(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                row = np.repeat(np.arange(i, j), np.diff(before))
                long = length >= min_chars
                yield pa.RecordBatch.from_arrays([pa.array(key[long]), batch.column("doc_id").take(pa.array(row[long]))], ["key", "doc_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    cuts = docs.agg(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)])).first()[0] or []
    number = F.lit(0)
    for cut in cuts:
        number = number + (F.col("doc_id") <= cut).cast("int")
    lines = settled(docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(keys, f"key long, doc_id {kind}").distinct().withColumn("batch", number))
    runs = LineRuns()
    for k in range(batches):
        runs.add(lines.where(F.col("batch") == k).select("key", "doc_id"))
    common = settled(runs.common(min_docs))
    drops = lines.join(common, "key").where("doc_id <> keeper").groupBy("doc_id").agg(F.collect_list("key").alias("drop_keys"))

    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped", "drop_keys")]
    result = docs.select(*kept).withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, gone = batch.column("text"), batch.column("drop_keys")
            data, offsets = utf8(column)
            texts, total, dropped = [], [], []
            for i, j in spans(offsets):
                part = data[offsets[i] : offsets[j]]
                starts, ends, key, length, before = line_table(part, offsets[i : j + 1] - offsets[i])
                total.append(np.diff(before))
                for k in range(i, j):
                    if not gone[k].is_valid:
                        texts.append(column[k].as_py())
                        dropped.append(0)
                        continue
                    mine = slice(before[k - i], before[k - i + 1])
                    stays = (length[mine] < min_chars) | ~np.isin(key[mine], gone[k].values.to_numpy())
                    raw = [part[a:b].tobytes() for a, b in zip(starts[mine][stays], ends[mine][stays], strict=True)]
                    texts.append(b"\n".join(raw).decode())
                    dropped.append(int((~stays).sum()))
            made = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(np.concatenate([np.zeros(0, np.int64), *total])), "n_dropped": pa.array(dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([made[f.name] if f.name in made else batch.column(f.name) for f in result], result.names)

    return docs.select(*kept).join(drops, "doc_id", "left").mapInArrow(drop, result)
