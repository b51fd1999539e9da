"""Language identification with a string kernel.

Two texts are as similar as the n-grams of one to three bytes that both hold, relative to how
many each holds. A bounded sample of labelled texts trains one ridge regression per language
in the space that a few landmark texts span (the Nystroem approximation); a text is then
scored by its similarity to the landmarks, in matrix products over batches of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.text_arrays import LOWER, presence, spans, utf8

#: Hash cells for n-grams.
CELLS = 1 << 13


def _presence_rows(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    data, offsets = utf8(column)
    for i, j in spans(offsets, max_rows=256):
        yield i, j, presence(LOWER[data[offsets[i] : offsets[j]]], offsets[i : j + 1] - offsets[i], CELLS)


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared n-grams over the geometric mean of both texts' n-grams."""
    a, b = a.astype(np.float32), b.astype(np.float32)
    size = np.sqrt(np.maximum(a.sum(1), 1))[:, None] * np.sqrt(np.maximum(b.sum(1), 1))[None]
    return a @ b.T / size


class LanguageModel(NamedTuple):
    """Landmark texts and a weight for each landmark and language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, seen: np.ndarray) -> np.ndarray:
        """Rows by languages; about 1 for the language of a text, 0 for others."""
        return np.clip(kernel(seen, self.landmarks) @ self.weights, 0, 1)


def train(docs: DataFrame, per_language: int = 400, landmarks: int = 128, ridge: float = 0.1) -> LanguageModel:
    """Fits a model to labelled texts (columns doc_id, text and lang).

    Of each language, at most `per_language` texts are used, whole, in an order fixed by a
    hash of their ids. Rows with null text or null lang are not used.
    """
    known = docs.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("doc_id").alias("draw"))
    sample = known.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))).where(F.col("n") <= per_language)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, seen in _presence_rows(batch.column("text")):
                bits = pa.array([row.tobytes() for row in np.packbits(seen, 1)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("lang")[i:j], batch.column("draw")[i:j], bits], ["lang", "draw", "seen"])

    rows = sorted(sample.select("lang", "text", "draw").mapInArrow(pack, "lang string, draw long, seen binary").collect(), key=lambda r: (r.draw, r.lang, bytes(r.seen)))
    languages = sorted({row.lang for row in rows})
    if not rows:
        return LanguageModel([], np.zeros((0, CELLS), np.uint8), np.zeros((0, 0), np.float32))
    seen = np.unpackbits(np.stack([np.frombuffer(row.seen, np.uint8) for row in rows]), 1)
    truth = np.array([[row.lang == x for x in languages] for row in rows], float)
    marks = seen[:landmarks]
    values, vectors = np.linalg.eigh(kernel(marks, marks).astype(float))
    kept = values > 1e-6 * values[-1]
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel(seen, marks) @ to_features
    balance = (1 / truth.sum(0))[truth.argmax(1)][:, None] * len(rows) / len(languages)  # languages count alike
    fit = np.linalg.solve(features.T @ (balance * features) + ridge * np.eye(features.shape[1]), features.T @ (balance * truth))
    return LanguageModel(languages, marks, (to_features @ fit).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predicts the language of every whole text, from the text alone.

    Returns doc_id, lang_pred and score (0 to 1). A text that is null or has no letter, and any
    text if the model has learned no language, is `und` with score 0. Other columns are not
    read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            letters = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool)
            best, score = np.full(len(batch), len(model.languages)), np.zeros(len(batch))
            for i, j, seen in _presence_rows(batch.column("text")) if model.languages else ():
                scores = model.scores(seen)
                best[i:j] = np.where(letters[i:j], scores.argmax(1), best[i:j])
                score[i:j] = np.where(letters[i:j], scores.max(1), 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
