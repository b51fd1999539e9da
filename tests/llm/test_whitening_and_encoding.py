"""Whitened vectors against numpy, and merge-type encoding against the sentencepiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from made_texts import documents, words

from tarmac.llm.merge_encoding import encode_texts
from tarmac.llm.whitening import whiten

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
VECTORS = "vec_id long, embedding array<double>, weight string"


def vectors(spark, rows):
    """A vectors table with a column whose name the operator also uses."""
    return spark.createDataFrame([(i, v, "clashing") for i, v in rows], VECTORS).repartition(3)


@pytest.mark.parametrize("by_count", [False, True])
def test_whitened_vectors_equal_numpy(spark, by_count):
    rng = np.random.default_rng(1)
    made = (rng.normal(size=(60, 4)) * [9, 5, 2, 1] + 3).tolist()
    rows = list(enumerate(made + [made[0]] * 40))
    found = whiten(vectors(spark, rows), components=3, offset=500, by_count=by_count).collect()
    x = np.floor(np.array([v for _, v in rows]) * 64).astype(int) + 500
    fit = x if by_count else np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(0)) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert sorted(r.vec_id for r in found) == list(range(100))
    for row in found:
        assert np.allclose(np.abs(row.whitened), np.abs(want[row.vec_id]), atol=1e-9)
        assert (row.n, row.deviation) == (len(fit), int(((len(fit) * x[row.vec_id] - fit.sum(0)) ** 2).sum()))
    assert np.allclose(found[0].explained, values[::-1][:3] / values.sum()) and found[0].identity_error < 1e-9


def test_odd_vectors(spark):
    odd = [(1, None), (2, []), (3, [1.0]), (4, [1.0, None]), (5, [1.0, float("nan")]), (6, [float("inf"), 1.0]), (7, [1e300, 1.0])]
    usable = [(10, [1.0, 2.0]), (11, [2.0, 1.0]), (11, [2.0, 1.0]), (None, [5.0, 5.0])]
    found = whiten(vectors(spark, odd + usable)).collect()
    assert sorted((r.vec_id or 0) for r in found) == [0, 10, 11, 11]
    assert {(r.n, len(r.whitened)) for r in found} == {(3, 2)}
    assert whiten(vectors(spark, odd[:2])).count() == 0 == whiten(vectors(spark, [])).count()
    (alone,) = whiten(vectors(spark, usable[:1])).collect()
    assert (alone.deviation, alone.whitened, alone.explained) == (0, [], [])


def test_deviations_beyond_64_bits(spark):
    far = 2.0**50
    found = {r.vec_id: r.deviation for r in whiten(vectors(spark, [(1, [far]), (2, [-far]), (3, [1.0])]), scale=1).collect()}
    assert found == {1: None, 2: None, 3: 4}


def test_encoding_equals_the_library(spark):
    rng = random.Random(3)
    odd = [None, "", " ", "   two  spaces ", "▁", "<s> </s> <0x0A> <unk>", "\n\t\r\x00", "ﬁ Å Å é 🤖 漢字", "a" * 5000, "the" * 3000, " " * 5000]
    mixed = ["".join(rng.choices("aabbththeerrin  \n▁éß🤖<>/0x", k=rng.randint(1, 80))) for _ in range(300)]
    texts = odd + mixed + [" ".join(words(rng, 20000, "etaoinshr"))]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = encode_texts(documents(spark, texts), MODEL).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "")
        assert (row.ids, row.decoded, row.agrees) == (ids, library.decode(ids), True)


def test_encoding_of_repeated_rows_and_empty_tables(spark):
    twice = documents(spark, ["one two"]).unionAll(documents(spark, ["one two"]))
    assert len({tuple(r.ids) for r in encode_texts(twice, MODEL).collect()}) == 1 and encode_texts(twice, MODEL).count() == 2
    assert encode_texts(twice.where("false"), MODEL).count() == 0
