"""Millions of small records through a shuffle as a few packed binary values.

Tasks sort their records into buckets and send one compressed value per bucket; the records of
a bucket then meet in one group. Buckets outnumber tasks, so a group stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

PACKED = "bucket long, rows binary"


def pack(rows: np.ndarray) -> bytes:
    """Records of a structured array, column by column, which compresses better than row by row."""
    return zstandard.ZstdCompressor(level=1).compress(b"".join(np.ascontiguousarray(rows[name]).tobytes() for name in rows.dtype.names))


def unpack(value: bytes, kind: np.dtype) -> np.ndarray:
    data = zstandard.ZstdDecompressor().decompress(value)
    rows = np.empty(len(data) // kind.itemsize, kind)
    at = 0
    for name in kind.names:
        size = kind[name].itemsize * len(rows)
        rows[name] = np.frombuffer(data, kind[name].base, offset=at, count=size // kind[name].base.itemsize).reshape(rows[name].shape)
        at += size
    return rows


def dealt(rows: np.ndarray, by: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row for each bucket that has records; their order within a bucket stays."""
    bucket = (by.astype(np.uint64) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket, kind="stable")
    at = np.flatnonzero(np.bincount(bucket, minlength=buckets))
    cuts = np.searchsorted(bucket[order], np.append(at, buckets))
    return pa.RecordBatch.from_arrays([pa.array(at), pa.array([pack(rows[order[a:b]]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())], ["bucket", "rows"])


def regrouped(packed: DataFrame, kind: np.dtype, make: Callable[[np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Applies `make` to all records of each bucket."""

    def one(table: pa.Table) -> pa.Table:
        return make(np.concatenate([unpack(part.as_py(), kind) for part in table.column("rows")]))

    return packed.groupBy("bucket").applyInArrow(one, schema)


def redealt(packed: DataFrame, kind: np.dtype, make: Callable[[np.ndarray], np.ndarray], by: str, buckets: int) -> DataFrame:
    """Applies `make` to all records of each bucket and deals the records it returns by their field `by`.

    A task deals what all its buckets gave at once, so the packed values grow with the number of
    tasks, not with that of old buckets times new ones.
    """

    def all_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = chain.from_iterable(zip(batch.column("bucket").to_pylist(), batch.column("rows"), strict=True) for batch in batches)
        held: list[np.ndarray] = []
        for _, parts in groupby(values, lambda value: value[0]):
            held.append(make(np.concatenate([unpack(part.as_py(), kind) for _, part in parts])))
            if sum(map(len, held)) > 1 << 21:
                rows = np.concatenate(held)
                held.clear()
                yield dealt(rows, rows[by], buckets)
        if held:
            rows = np.concatenate(held)
            yield dealt(rows, rows[by], buckets)

    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(all_of, PACKED)
