"""Packing tokenized documents into training sequences of one length with little padding.

Documents are tokenized once and cut at whole sequence lengths; what remains of each is a
shorter piece. The histogram of piece lengths, which has a fixed number of classes, goes to a
cutting-stock program that says which lengths share a sequence and how often. Pieces are then
ranked within their length class, and a piece's rank tells its sequence.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.cutting_stock import bin_patterns
from tarmac.llm.storage import settled

#: How the byte-level vocabulary splits text before merging bytes, with possessive runs.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: Stands for one token of its own, the one after the vocabulary, wherever a text holds it.
END_OF_TEXT = "<|endoftext|>"
#: White space as SPLIT has it, in runs so long that matching `\s+(?!\S)` could run out of stack.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_RUN = re.compile(rf"(?<![{_WHITE}])[{_WHITE}]{{100000,}}+")
#: Lengths are counted in steps of this many tokens; a piece wastes less than one step.
STEP = 8


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def _parts(text: str) -> Iterator[str]:
    """The text cut where SPLIT cuts it anyway: before the last character of a long white run that a word follows."""
    at = 0
    if len(text) > 100000:
        for run in _LONG_RUN.finditer(text):
            if run.end() < len(text):
                yield text[at : run.end() - 1]
                at = run.end() - 1
    yield text[at:]


def token_ids(encoding: tiktoken.Encoding, text: str) -> array:
    """Ids of the text's tokens."""
    ids = array("I")
    for k, between in enumerate(text.split(END_OF_TEXT)):
        if k:
            ids.append(encoding.n_vocab)
        for part in _parts(between):
            ids.extend(encoding.encode_ordinary(part))
    return ids


def token_pieces(docs: DataFrame, ranks_file: str, length: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Tokenizes every text, ends it with `end_id` and cuts it into pieces of at most `length`.

    The vocabulary is read here and sent to the tasks, so executors need no copy of the file.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", id_type), *(T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32", "doc_tokens"))])
    if keep_ids:
        schema.add("ids", T.BinaryType())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                row, start, size, check, total, held = [], array("q"), array("q"), array("q"), array("q"), []
                for k, text in enumerate(part.column(1)):
                    ids = token_ids(encoding, text.as_py() or "")
                    ids.append(end_id)
                    data = memoryview(ids).cast("B")
                    for at in range(0, len(ids), length):
                        piece = data[at * 4 : (at + length) * 4]
                        row.append(k)
                        start.append(at)
                        size.append(len(piece) // 4)
                        check.append(zlib.crc32(piece))
                        total.append(len(ids))
                        if keep_ids:
                            held.append(bytes(piece))
                columns = [part.column(0).take(pa.array(row, pa.int64())), *(pa.array(np.frombuffer(x, np.int64)) for x in (start, size, check, total))]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(held, pa.binary())] * keep_ids, schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, ranks_file: str, length: int = 2048, end_id: int = 1, keep_ids: bool = True) -> DataFrame:
    """Lays the tokens of all documents into sequences of at most `length` tokens.

    `ranks_file` holds a byte-level vocabulary, one base64 token and its rank per line.
    Returns a row per piece of a document: doc_id, start (tokens of the document before it),
    length, ids_crc32 (of the ids as little-endian 32-bit integers), doc_tokens, sequence_id,
    offset (in the sequence, without gaps from 0) and, with `keep_ids`, ids (the same bytes).
    Null text is empty and gives the end id alone. Repeated rows are packed once each. Only
    doc_id and text are read; an empty table gives no rows.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = settled(token_pieces(docs, ranks_file, length, end_id, keep_ids)).withColumns({
        "class": F.ceil(F.col("length") / STEP).cast("int"),
        "part": F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)).cast("int"),
    })
    # The rank of a piece in its class is its rank in one of many parts plus the parts before.
    counts = settled(pieces.groupBy("class", "part").count())
    before = F.sum("count").over(Window.partitionBy("class").orderBy("part")) - F.col("count")
    histogram = {row["class"]: row["n"] for row in counts.groupBy("class").agg(F.sum("count").alias("n")).collect()}  # at most length / STEP rows

    places: dict[int, list[tuple[int, int, int]]] = {size: [] for size in histogram}
    first = 0
    for pattern, times in bin_patterns(histogram, length // STEP):
        for size, each in pattern.items():
            places[size].append((times, each, first))
        first += times
    lookup = {size: (np.cumsum([0] + [t * e for t, e, _ in runs]), np.array([e for _, e, _ in runs]), np.array([f for _, _, f in runs])) for size, runs in places.items()}

    @F.pandas_udf("long")
    def sequence_of(size: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.zeros(len(size), np.int64)
        for one in size.unique():
            mine = (size == one).to_numpy()
            upto, each, start = lookup[one]
            at = rank[mine].to_numpy()
            run = np.searchsorted(upto, at, "right") - 1
            out[mine] = start[run] + (at - upto[run]) // each[run]
        return pd.Series(out)

    rank = F.row_number().over(Window.partitionBy("class", "part").orderBy("doc_id", "start")) - 1 + F.col("before")
    ranked = pieces.join(counts.select("class", "part", before.alias("before")), ["class", "part"]).withColumn("rank", rank)
    within = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank")
    placed = ranked.withColumn("sequence_id", sequence_of("class", "rank")).withColumn("offset", F.sum("length").over(within) - F.col("length"))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * keep_ids)
