"""Cutting stock by column generation: how to fill bins of one size from a length histogram.

A pattern says how many items of each length class share a bin. A linear program over
patterns covers the demand with the fewest bins; a knapsack over the program's dual prices
finds the next pattern worth adding, until none is. The work depends on the number of length
classes alone, never on the number of items.
"""

from __future__ import annotations

import numpy as np


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of sizes within the capacity that has the highest total price."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    ups = np.searchsorted(sizes, np.arange(capacity + 1), "right")  # sizes ascend
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if ups[room]:
            tried = value[room - sizes[: ups[room]]] + prices[: ups[room]]
            top = int(tried.argmax())
            if tried[top] > value[room] + 1e-12:
                value[room], choice[room] = tried[top], top
    counts, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(value[capacity]), counts


def fractional_cover(sizes: np.ndarray, demand: np.ndarray, capacity: int, max_columns: int = 3000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each, fractions allowed, to cover the demand."""
    patterns = np.diag(capacity // sizes).astype(np.int64)  # one length per bin to start from
    inverse = np.diag(1.0 / np.diag(patterns))
    amounts = inverse @ demand
    for _ in range(max_columns):
        worth, column = best_pattern(inverse.sum(0), sizes, capacity)  # each bin costs 1
        if worth <= 1 + 1e-7:
            break
        direction = inverse @ column
        ratio = np.where(direction > 1e-10, amounts / np.where(direction > 1e-10, direction, 1), np.inf)
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        amounts = np.maximum(amounts - step * direction, 0)
        amounts[leaves] = step
        row = inverse[leaves] / direction[leaves]
        inverse -= np.outer(direction, row)
        inverse[leaves] = row
        patterns[leaves] = column
    return patterns, amounts


def bin_patterns(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns {size: items} with whole numbers of bins that hold exactly the demand {size: items}.

    Whole parts of the linear program's amounts come first; the few items that rounding leaves
    over are filled into further bins, largest first.
    """
    demand = {size: n for size, n in sorted(demand.items()) if n}
    if not demand:
        return []
    sizes, left = np.array(list(demand)), np.array(list(demand.values()), np.int64)
    patterns, amounts = fractional_cover(sizes, left.astype(float), capacity)
    found: list[tuple[dict[int, int], int]] = []
    for pattern, amount in zip(patterns, np.floor(amounts + 1e-6).astype(np.int64), strict=True):
        held = pattern > 0
        times = min(int(amount), int((left[held] // pattern[held]).min())) if held.any() else 0
        if times:
            left -= times * pattern
            found.append(({int(s): int(n) for s, n in zip(sizes[held], pattern[held], strict=True)}, times))
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        held = pattern > 0
        times = int((left[held] // pattern[held]).min())
        left -= times * pattern
        found.append(({int(s): int(n) for s, n in zip(sizes[held], pattern[held], strict=True)}, times))
    return found
