"""Document fingerprints that follow edit distance: order MinHash.

A text's k-mers are numbered by occurrence, so repeated ones stay apart. Each of several hash
orders selects the few smallest k-mers, puts them back into text order and hashes the tuple.
Two texts agree on a tuple only if they share those k-mers in the same order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text_arrays import mixed, window_hash

#: Code points in a k-mer, k-mers in a tuple, tuples in a fingerprint.
KMER, TUPLE, ORDERS = 8, 2, 24
_FACTORS = mixed(np.arange(1, ORDERS + 1, dtype=np.uint64), 3) | np.uint64(1)


def fingerprint(text: str) -> np.ndarray:
    """The hashed tuples of a text; equal texts have equal ones, also the empty text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(codes):
        return np.zeros(ORDERS, np.uint32)
    grams = window_hash(mixed(codes), min(KMER, len(codes)))
    # Equal k-mers side by side, in text order: 40 bits of hash, then the position.
    if len(grams) < 1 << 24:
        ordered = np.sort(grams >> np.uint64(24) << np.uint64(24) | np.arange(len(grams), dtype=np.uint64))
        gram, at = ordered >> np.uint64(24), ordered & np.uint64((1 << 24) - 1)
    else:
        at = np.argsort(grams >> np.uint64(24), kind="stable")
        gram = grams[at] >> np.uint64(24)
    index = np.arange(len(gram))
    first = np.maximum.accumulate(np.where(np.concatenate([[True], gram[1:] != gram[:-1]]), index, 0))
    numbered = mixed(gram + mixed((index - first).astype(np.uint64), 5))
    out = np.zeros(ORDERS, np.uint64)
    step = max(1, (1 << 18) // len(gram))  # orders at a time, for bounded memory
    for k in range(0, ORDERS, step):
        ranks = numbered[None] * _FACTORS[k : k + step, None]
        rows, picked = np.arange(len(ranks)), []
        for _ in range(min(TUPLE, len(gram))):
            picked.append(ranks.argmin(1))
            ranks[rows, picked[-1]] = np.uint64(2**64 - 1)
        chosen = np.stack(picked, 1)
        chosen = np.take_along_axis(chosen, at[chosen].argsort(1), 1)
        for column in chosen.T:
            out[k : k + step] = mixed(out[k : k + step] * np.uint64(31) + numbered[column])
    return (out >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common k-mers in common order, 0 to 1."""
    return float((a == b).mean() ** (1 / TUPLE))


def as_text(value: np.ndarray) -> str:
    return value.astype(">u4").tobytes().hex()


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the start of the following text."""
    tail = len(text) // 4
    return text[: len(text) - tail] + following[:tail]


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints every whole text and the same text with its end replaced.

    The replacement comes from the next document in ascending order of doc_id; after the last
    comes the first. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next: likeness to the edited text and to the next document. Null text
    counts as empty and a null doc_id as the smallest. Rows with equal doc_id follow each other
    in order of their text. Other columns are not read; an empty table gives no rows.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    found = docs.agg(F.min(place).alias("least"), F.percentile_approx(place, [k / parts for k in range(1, parts)], 20 * parts).alias("cuts")).first()
    # Each range of ids starts at an id that exists. That document also goes to the range
    # before, where the last document needs it as its next.
    starts = np.unique([found.least or 0, *(found.cuts or ())])

    @F.pandas_udf("long")
    def range_of(place: pd.Series) -> pd.Series:
        at = np.searchsorted(starts, place.to_numpy(), "right") - 1
        return pd.Series(at * 2 + (starts[at] == place.to_numpy()))

    own = F.struct(F.shiftright("code", 1).alias("range"), F.lit(0).alias("guest"))
    before = F.struct(F.pmod(F.shiftright("code", 1) - 1, F.lit(len(starts))).alias("range"), F.lit(1).alias("guest"))
    dealt = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place")).withColumn("code", range_of("place"))
    dealt = dealt.withColumn("to", F.explode(F.when(F.col("code") % 2 == 1, F.array(own, before)).otherwise(F.array(own))))
    dealt = dealt.select("doc_id", "text", "place", "to.range", "to.guest")
    ordered = dealt.repartition(parts, "range").sortWithinPartitions("range", "guest", "place", "text")
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, where, guest in zip(*(batch.column(c) for c in ("doc_id", "text", "range", "guest")), strict=True):
                text, where, guest = text.as_py(), where.as_py(), guest.as_py()
                if last and last[2] == where and last[3] and guest:  # another copy of the same first id
                    continue
                own = fingerprint(text)
                if last and last[2] == where:
                    changed = edited(last[1], text)
                    other = fingerprint(changed)
                    rows.append((last[0], len(last[1]), hashlib.sha256(changed.encode()).hexdigest(), as_text(last[4]), as_text(other), likeness(last[4], other), likeness(last[4], own)))
                last = (doc_id.as_py(), text, where, guest, own)
            if rows:
                types = [batch.schema.field("doc_id").type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return ordered.mapInArrow(compare, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
