"""Text quality from weak labels: several heuristics vote, and a model weighs their votes.

Heuristics label texts good or bad or abstain. Expectation-maximisation over the counts of all
vote combinations estimates how often each heuristic votes which way on good and on bad texts,
without any true label. The resulting probabilities label a bounded sample that trains a linear
scorer over hashed text features, and the scorer rates every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text_arrays import mixed, shingle_hash, spans, utf8, word_hash, words

#: What is measured of a text, each with the highest value that counts as good and the lowest
#: that counts as bad; values between give no vote. All are shares of words or letters.
HEURISTICS = {
    "symbol_endings": (0.02, 0.20),  # words that end in two or more symbols
    "capitals": (0.15, 0.45),  # capital letters among letters a to z
    "stuttering": (0.02, 0.15),  # words equal to the one before
    "wordless": (0.05, 0.25),  # words without any letter
    "repeated_runs": (0.30, 0.70),  # runs of four words seen earlier in the text
    "symbols": (0.06, 0.15),  # characters that are neither letters, digits nor space
}
#: Hash cells for word endings, and steps that each measured share is cut into.
CELLS, STEPS = 1 << 10, 12

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_PLAIN = _LETTER.copy()
_PLAIN[48:58] = _PLAIN[[32, 9, 10, 11, 12, 13]] = True


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The heuristics' shares of each row, and each row's hashed features."""
    rows = len(offsets) - 1
    starts, ends, before = words(data, offsets)
    counts = np.diff(before)
    row = np.repeat(np.arange(rows), counts)
    per_word = lambda flags: np.bincount(row, flags, rows) / np.maximum(counts, 1)
    upto = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    per_row = lambda total: total[offsets[1:]] - total[offsets[:-1]]

    hashed = word_hash(data, starts, ends)
    symbol = ~_PLAIN[data]
    letters = upto(_LETTER[data])
    ending = symbol[ends - 1] & (ends - starts > 1) & symbol[np.maximum(ends - 2, 0)] if len(ends) else np.zeros(0)
    again = np.zeros(len(hashed))
    again[1:] = (hashed[1:] == hashed[:-1]) & (row[1:] == row[:-1])
    capitals, small = upto((data >= 65) & (data < 91)), upto((data >= 97) & (data < 123))
    runs, first = shingle_hash(hashed, before, 4)
    run_row = np.repeat(np.arange(rows), np.diff(first))
    distinct = np.unique(runs ^ mixed(run_row.astype(np.uint64)), return_index=True)[1]
    n_runs = np.maximum(np.diff(first), 1)
    shares = np.stack([
        per_word(ending), per_row(capitals) / np.maximum(per_row(capitals) + per_row(small), 1), per_word(again),
        per_word(letters[ends] == letters[starts]), 1 - np.bincount(run_row[distinct], minlength=rows) / n_runs * (np.diff(first) > 0) - (np.diff(first) == 0),
        per_row(upto(symbol)) / np.maximum(np.diff(offsets), 1),
    ], 1).clip(0, 1)

    tail = np.zeros(len(starts), np.uint64)
    for k in range(1, 4):
        tail = tail * np.uint64(257) + np.where(ends - k >= starts, data[np.maximum(ends - k, 0)], 0).astype(np.uint64) if len(ends) else tail
    cells = np.bincount(row * CELLS + (mixed(tail) % np.uint64(CELLS)).astype(np.int64), minlength=rows * CELLS).reshape(rows, CELLS)
    features = np.sqrt(cells / (counts[:, None] + 10))  # a few words say little
    step = np.minimum((np.sqrt(shares) * STEPS).astype(int), STEPS - 1)
    return shares, np.concatenate([features, np.eye(STEPS)[step].reshape(rows, -1), np.ones((rows, 1))], 1).astype(np.float32)


def votes(shares: np.ndarray) -> np.ndarray:
    """One number per row that holds every heuristic's vote: 0 none, 1 good, 2 bad."""
    good, bad = np.array(list(HEURISTICS.values())).T
    each = np.where(shares <= good, 1, np.where(shares >= bad, 2, 0))
    return each @ 3 ** np.arange(len(HEURISTICS))


def weigh_votes(counts: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """Probability of a good text for each combination of votes, from how often each occurs."""
    combos = np.array(sorted(counts))
    n = np.array([counts[c] for c in combos], float)
    each = combos[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    seen = np.eye(3)[each]  # combination, heuristic, vote
    good = np.where((each == 2).any(1), 0.1, 0.9)  # to start, any bad vote makes a text suspect
    for _ in range(rounds):
        share = (n * good).sum() / n.sum()
        # A vote's rate in either class, with a few made-up texts that vote as their class says.
        on_good = (np.einsum("c,chv->hv", n * good, seen) + [1, 3, 0.1]) / ((n * good).sum() + 4.1)
        on_bad = (np.einsum("c,chv->hv", n * (1 - good), seen) + [1, 1, 1]) / ((n * (1 - good)).sum() + 3)
        log = np.log(np.clip(share, 1e-6, 1 - 1e-6)) - np.log(np.clip(1 - share, 1e-6, 1)) + (seen * np.log(on_good / on_bad)).sum((1, 2))
        good = 1 / (1 + np.exp(-np.clip(log, -30, 30)))
    return dict(zip(combos.tolist(), good.tolist(), strict=True))


def fit_scorer(features: np.ndarray, good: np.ndarray, penalty: float = 0.3) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton steps."""
    features = features.astype(float)
    weights = np.zeros(features.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - good) + penalty * weights
        curve = (features * (p * (1 - p) + 1e-4)[:, None]).T @ features + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def train(docs: DataFrame, sample: int = 4000) -> np.ndarray:
    """Fits the scorer: votes are counted over all texts, features taken from about `sample`."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for i, j in spans(offsets, max_rows=1000):
                yield pa.RecordBatch.from_arrays([pa.array(votes(measure(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])[0]))], ["votes"])

    counted = docs.select("text").mapInArrow(vote, "votes long").groupBy("votes").count().collect()  # at most 3 to the number of heuristics
    counts = {row.votes: row["count"] for row in counted}
    if not counts:
        return np.zeros(CELLS + len(HEURISTICS) * STEPS + 1)
    labels = weigh_votes(counts)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for i, j in spans(offsets, max_rows=1000):
                shares, features = measure(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                yield pa.RecordBatch.from_arrays([pa.array(votes(shares)), pa.array([row.tobytes() for row in features.astype(np.float16)], pa.binary())], ["votes", "features"])

    share = min(1.0, sample / sum(counts.values()))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = sorted((row.votes, bytes(row.features)) for row in drawn.select("text").mapInArrow(featurize, "votes long, features binary").collect())
    if not rows:
        return np.zeros(CELLS + len(HEURISTICS) * STEPS + 1)
    return fit_scorer(np.stack([np.frombuffer(f, np.float16) for _, f in rows]), np.array([labels[v] for v, _ in rows]))


def score_quality(docs: DataFrame, weights: np.ndarray, least: float = 0.5) -> DataFrame:
    """Rates every whole text; adds quality (0 to 1) and keep (quality is at least `least`).

    All columns of `docs` are returned; columns of those two names are replaced. Null and empty
    texts have no sign of junk and are rated like any other text. An empty table gives no rows.
    """

    kept = [c for c in docs.columns if c.lower() not in ("quality", "keep")]
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            parts = [measure(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])[1] @ shared.value for i, j in spans(offsets, max_rows=1000)]
            score = 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *parts]), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array(score >= least)], [*batch.schema.names, "quality", "keep"])

    source = docs.select(*kept)
    return source.mapInArrow(rate, source.withColumns({"quality": F.lit(0.0), "keep": F.lit(True)}).schema)
