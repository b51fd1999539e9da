"""Maximal repeats of a set of short texts, from an enhanced suffix array in numpy."""

from __future__ import annotations

import numpy as np

from tarmac.llm.text_arrays import BYTE_VALUE, window_hash

_SYMBOLS = 7  # nine-bit symbols in a 64-bit key


class Suffixes:
    """Sorted suffixes of several texts with the length of the prefix that neighbours share.

    `texts` holds one text per row, padded to the same width, of the given lengths. Only
    suffixes whose first `least` bytes occur more than once take part, since no other can begin
    with a repeat. Hashes find them, and a hash that two different beginnings share only lets a
    suffix too many in; the sorting itself goes by the bytes.
    """

    def __init__(self, texts: np.ndarray, lengths: np.ndarray, least: int):
        count, width = texts.shape
        text, start = np.nonzero(np.arange(width) <= lengths[:, None] - least)
        heads = window_hash(BYTE_VALUE[texts.ravel()], least)[text * width + start]
        order = np.argsort(heads)
        same = heads[order[1:]] == heads[order[:-1]]
        again = np.sort(order[np.append(False, same) | np.append(same, False)]) if len(order) else order
        text, start = text[again], start[again]

        inside = np.arange(width) < lengths[:, None]
        symbols = np.zeros((count, width + 1), np.uint16)  # 0 ends a text
        symbols[:, :width][inside] = texts[inside].astype(np.uint16) + np.uint16(1)
        flat = np.concatenate([symbols.ravel(), np.zeros(width + 2 * _SYMBOLS, np.uint16)])
        at = text * (width + 1) + start
        keys = []
        for first in range(0, width, _SYMBOLS):
            key = np.zeros(len(at), np.uint64)
            for k in range(first, first + _SYMBOLS):
                key = key << np.uint64(9) | flat[at + k]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        self.text, self.start, at = text[order], start[order], at[order]
        self.before = np.where(self.start > 0, flat[np.maximum(at - 1, 0)].astype(np.int64), -1)
        # Length that each suffix shares with the one before it: whole keys first, then symbols.
        shared = np.zeros(max(len(at) - 1, 0), np.int64)
        equal = np.ones(len(shared), bool)
        for key in keys:
            equal &= key[order[1:]] == key[order[:-1]]
            shared += _SYMBOLS * equal
        for _ in range(_SYMBOLS - 1):
            shared += flat[at[:-1] + shared] == flat[at[1:] + shared]
        rest = lengths[self.text] - self.start
        self.shared = np.minimum(shared, np.minimum(rest[:-1], rest[1:]))


def maximal_repeats(suffixes: Suffixes, least: int) -> list[tuple[int, int, int]]:
    """Repeats that cannot be made longer on either side without losing an occurrence.

    Returns length, first and end of the range of suffixes that begin with the repeat. The scan
    keeps the open intervals of the common-prefix tree on a stack. An interval whose suffixes
    all follow the same byte is part of a longer repeat and is left out.
    """
    found: list[tuple[int, int, int]] = []
    shared = suffixes.shared
    long = shared >= least
    # Runs of neighbours that share enough; between them the stack is empty.
    edges = np.flatnonzero(np.diff(np.concatenate([[0], long.astype(np.int8), [0]])))
    before = suffixes.before
    for low, high in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        depths, lefts = shared[low:high].tolist(), before[low : high + 1].tolist()
        stack: list[list[int]] = []  # length, first suffix, byte before all of them (-1: several)
        for k, depth in enumerate([*depths, 0]):
            first, left = k, lefts[k]
            while stack and stack[-1][0] > depth:
                length, first, own = stack.pop()
                left = own if own == left else -1
                if left == -1:
                    found.append((length, low + first, low + k + 1))
            if depth >= least:
                if stack and stack[-1][0] == depth:
                    stack[-1][2] = left if left == stack[-1][2] else -1
                else:
                    stack.append([depth, first, left])
    return found
