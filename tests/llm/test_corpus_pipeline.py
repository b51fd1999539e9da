"""The stages from raw documents to packed sequences, and operators on empty tables."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
import pytest
from made_texts import DOCUMENTS, words

from tarmac.llm import line_dedup, mixing, near_duplicates, order_minhash, packing, repeated_text
from tarmac.llm.queries import vocabulary_file


def test_stages_keep_the_columns_of_documents(spark, small_dir, scratch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        assert docs.columns == columns
        stage(spark, docs, small_dir).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        left.append(docs.count())
    assert left[0] > left[1] >= left[2] >= left[3] > 0
    assert docs.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 2048


def test_repeated_and_missing_ids(spark, small_dir):
    """Every group of near duplicates leaves one row, and the mix takes each row, not pairs of rows."""
    rng = random.Random(9)
    text = [" ".join(words(rng, 40)) for _ in range(7)]
    rows = [(1, text[0])] * 30 + [(2, text[0]), (3, text[1]), (3, text[2]), (None, text[2]), (None, text[3]), (None, text[3]), (None, text[4])]
    docs = spark.createDataFrame([(i, "a", "en", t) for i, t in rows], DOCUMENTS).repartition(3)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, small_dir)
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(1, text[0]), (3, text[1]), (3, text[2]), (None, text[3]), (None, text[4])])
    # A single source is taken whole, once.
    assert Counter((r.doc_id, r.text) for r in corpus_pipeline.mix_sources(spark, docs, small_dir).collect()) == Counter(rows)


@pytest.mark.parametrize(
    "operator",
    [
        mixing.mix_sources,
        line_dedup.drop_common_lines,
        near_duplicates.near_duplicate_groups,
        repeated_text.drop_repeated_text,
        order_minhash.fingerprint_edits,
        lambda docs: packing.pack_documents(docs, vocabulary_file()),
    ],
)
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], DOCUMENTS)).count() == 0
