"""Whitening of embeddings: uncorrelated components of unit variance.

Many rows can hold the same vector. Each different vector is kept once, with the number of
its rows; mean and covariance come from these vectors, weighted by that number or by one.
Tasks multiply their centred vectors into one small matrix each, Spark adds the matrices up,
and the covariance's eigenvectors are the components. Every different vector is whitened once
and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.hot_keys import join_lookup
from tarmac.llm.storage import settled

#: Whole numbers from here on have no exact double.
LARGEST = 2.0**52
#: Eigenvalues below this share of the largest are zero but for rounding.
FLAT = 1e-13


def whole_vectors(vectors: DataFrame, scale: int, offset: int) -> DataFrame:
    """vec_id, x = floor(scale * component) + offset, and a 128-bit hash of x in two columns."""
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) * scale < LARGEST, F.lit(False)))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + offset)
    rows = vectors.where(F.col("embedding").isNotNull() & usable).select("vec_id", x.alias("x"))
    return rows.withColumns({"hash_a": F.xxhash64("x"), "hash_b": F.xxhash64(F.lit("second"), "x")})


def added(vectors: DataFrame, dims: int, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of `part(vectors, weights)` over all rows of the columns (vector, weight).

    A task adds up its own batches, so a few numbers per task are shuffled and the driver gets
    as many as one vector, or one matrix of vectors' width, has.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims), batch.column(1).to_numpy())
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.mapInArrow(partial, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sorted(sums.collect())])


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, offset: int = 0, by_count: bool = False) -> DataFrame:
    """Projects every vector onto the strongest components of all vectors, each with variance 1.

    `vectors` has vec_id and embedding. Components c enter as x = floor(scale * c) + offset.
    Each different x counts once in mean and covariance, or with `by_count` as often as rows
    hold it. Returns a row per usable row: vec_id, n (total weight), deviation (squared distance
    of n * x from the sum of all x, exact; null if it needs more than 64 bits), whitened (a value
    per component, strongest first), explained (each component's share of the variance) and
    identity_error (how far the covariance of `whitened` is from the identity).

    Left out are vectors that are null, empty, of another length than most, or that hold a
    component that is null, not finite or 2^52 / scale or larger. Directions without variance are
    no components, so `whitened` can be shorter than asked, or empty if all vectors are equal.
    Rows that repeat a vec_id stay apart. An empty table gives no rows.
    """
    rows = whole_vectors(vectors, scale, offset)
    weight = F.col("rows") if by_count else F.lit(1).cast("long")
    each = settled(rows.groupBy("hash_a", "hash_b").agg(F.first("x").alias("x"), F.count("*").alias("rows"))).withColumn("weight", weight)
    lengths = each.where(F.size("x") > 0).groupBy(F.size("x").alias("dims")).agg(F.sum("rows").alias("rows"), F.sum("weight").alias("n"), F.max(F.greatest(F.array_max("x"), -F.array_min("x"))).alias("largest"))
    usual = lengths.orderBy(F.desc("rows"), F.desc("dims")).first()
    result = "hash_a long, hash_b long, rows long, weight long, deviation long, whitened array<double>"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")
    each, dims, n = each.where(F.size("x") == usual.dims), usual.dims, usual.n
    fit = each.select("x", "weight")
    # Python's own integers take over where n * x could outgrow 64 bits.
    whole = np.int64 if n * (usual.largest + 1) < 2**61 else object
    sums = added(fit, dims, lambda x, w: (x * w[:, None]).sum(0), "long").astype(whole)

    def centred(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """n * x - sums, exact, and x minus the mean."""
        exact = x.astype(whole) * n - sums
        return exact, (exact / n).astype(float)

    def products(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        c = centred(x)[1]
        return (c * w[:, None]).T @ c

    covariance = added(fit, dims, products, "double").reshape(dims, dims) / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    strongest = [k for k in np.argsort(-values)[:components] if values[k] > FLAT * values.max()]
    basis = directions[:, strongest] / np.sqrt(values[strongest])
    basis = basis * np.where(np.take_along_axis(basis, np.abs(basis).argmax(0)[None], 0) < 0, -1, 1) if strongest else basis

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact, c = centred(batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims))
            if len(c) and n * n * float((c * c).sum(1).max()) > 2**61:
                exact = exact.astype(object)
            deviation = pa.array([int(d) if d < 2**63 else None for d in (exact * exact).sum(1)], pa.int64())
            ends = pa.array(np.arange(len(c) + 1, dtype=np.int32) * len(strongest))
            whitened = pa.ListArray.from_arrays(ends, pa.array((c @ basis).ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("hash_a", "hash_b", "rows", "weight")), deviation, whitened], ["hash_a", "hash_b", "rows", "weight", "deviation", "whitened"])

    done = settled(each.mapInArrow(project, result))
    error = 0.0
    if strongest:
        fit = done.select("whitened", "weight")
        middle = added(fit, len(strongest), lambda z, w: (z * w[:, None]).sum(0), "double") / n
        spread = added(fit, len(strongest), lambda z, w: ((z - middle) * w[:, None]).T @ (z - middle), "double") / n
        error = float(np.abs(spread.reshape(len(strongest), -1) - np.eye(len(strongest))).max())

    key = ["hash_a", "hash_b"]
    total = done.agg(F.sum("rows")).first()[0]
    back = join_lookup(rows.select("vec_id", *key), done.select(*key, "deviation", "whitened", "rows"), key, "rows", total)
    shares = F.array(*(F.lit(float(v)) for v in values[strongest] / np.trace(covariance))).cast("array<double>")
    return back.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(error).alias("identity_error"))
