"""Numpy views of Arrow text columns: bytes, words and rolling hashes over whole batches.

A text column arrives in a task as one Arrow buffer of UTF-8 bytes with offsets. These
helpers work on that buffer directly, so hashing every word or n-gram of a batch costs a few
numpy passes and no Python loop over rows. `spans` cuts a batch into runs of rows of a few
megabytes, which bounds memory whatever the batch holds; one very long text forms a run of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space and the control characters tab to carriage return: what separates words.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

#: A-Z to a-z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MIX = np.uint64(0x9E3779B97F4A7C15)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a text column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[ends[0] : ends[-1]], ends - ends[0]


def spans(offsets: np.ndarray, max_bytes: int = 2 << 20, max_rows: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges [i, j) that hold about `max_bytes` bytes each, one row at least."""
    i, rows = 0, len(offsets) - 1
    while i < rows:
        j = int(np.searchsorted(offsets, offsets[i] + max_bytes, "right")) - 1
        j = min(max(j, i + 1), i + max_rows, rows)
        yield i, j
        i = j


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit value."""
    x = x + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A fixed random 64-bit value for each byte.
BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64))


def window_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` 64-bit values, by position of its first value.

    Runs of doubling length are combined, so the cost is about log2(width) passes. For text,
    pass BYTE_VALUE[data].
    """
    if len(values) < width:
        return np.zeros(0, np.uint64)
    power, have, out, done = values, 1, None, 0
    base = 0x9E3779B97F4A7C15 | 1
    while True:
        if width & have:
            if out is None:
                out = power
            else:
                n = len(values) - done - have + 1
                out = out[:n] * np.uint64(pow(base, have, 2**64)) + power[done : done + n]
            done += have
        if done == width:
            return mixed(out[: len(values) - width + 1])
        n = len(power) - have
        power = power[:n] * np.uint64(pow(base, have, 2**64)) + power[have:]
        have *= 2


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of the rows, and the number of words before each row.

    A word is a longest run of bytes other than space and tab to carriage return.
    """
    inside = ~SPACE[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[1:-1] = inside[1:] != inside[:-1]
    if len(data):
        edges[0], edges[-1] = inside[0], inside[-1]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    touching = np.unique(cuts[inside[cuts] & inside[cuts - 1]])  # a word ends and another begins
    at = np.flatnonzero(edges)
    if len(touching):
        at = np.sort(np.concatenate([at, touching, touching]))
    starts, ends = at[::2], at[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


def word_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Sum of byte values times powers of an odd base, read off one running sum; dividing by
    # the power at the word's start (a product with the inverse power) makes it position-free.
    size = len(data)
    base, inverse = 0xD1342543DE82EF95, pow(0xD1342543DE82EF95, -1, 2**64)
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * _powers(base, size), out=total[1:])
    return mixed((total[ends] - total[starts]) * _powers(inverse, size)[starts] + (ends - starts).astype(np.uint64) * _MIX)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_hash(word: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `width` words within a row, and the number of runs before each row.

    A row with fewer words gives one run of all its words; a row without words gives none.
    """
    counts = np.diff(before)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    total = int(first[-1])
    if not total:
        return np.zeros(0, np.uint64), first
    at = np.arange(total) - np.repeat(first[:-1], runs) + np.repeat(before[:-1], runs)
    padded = np.concatenate([word, np.zeros(width, np.uint64)])
    left = np.repeat(np.minimum(counts, width), runs)
    out = np.zeros(total, np.uint64)
    for k in range(width):
        out = out * np.uint64(0xD1342543DE82EF95) + np.where(k < left, padded[at + k], np.uint64(0))
    return mixed(out, 7), first


def presence(data: np.ndarray, offsets: np.ndarray, cells: int, longest: int = 3) -> np.ndarray:
    """Rows by cells, 1 where a row holds an n-gram of 1 to `longest` bytes that hashes to the cell."""
    rows = len(offsets) - 1
    seen = np.zeros(rows * cells, np.uint8)
    row = np.repeat(np.arange(rows, dtype=np.int64) * cells, np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    value = np.zeros(len(data), np.uint32)
    shift = np.uint32(32 - (cells - 1).bit_length())
    for n in range(1, longest + 1):
        value = value[: len(data) - n + 1] * np.uint32(257) + data[n - 1 :] + np.uint32(1)
        cell = (value * np.uint32(2654435769)) >> shift
        whole = left[: len(value)] >= n
        seen[(row[: len(value)] + cell)[whole]] = 1
    return seen.reshape(rows, cells)
