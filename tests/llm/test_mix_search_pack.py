"""Source mixing, vector search, packing and edit fingerprints on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from made_texts import documents, words
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.mixing import mix_sources
from tarmac.llm.order_minhash import fingerprint_edits
from tarmac.llm.packing import pack_documents
from tarmac.llm.queries import vocabulary_file
from tarmac.llm.top_k import search


def shared_out(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Targets by repeated sharing: whoever would pass three times their size stops there."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target = {}
    while True:
        free = [s for s in order if s not in target]
        rest = sum(sizes.values()) - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            return target | share
        target |= {s: 3 * sizes[s] for s in over}


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    texts = [None, "", " \t "] + [" ".join(words(rng, rng.randint(1, 30))) for _ in range(400)]
    sources = ["news", "web", "web", "web", "books", None, "web", "forum"]
    docs = documents(spark, texts, sources).withColumn("taken", F.lit("clashing")).withColumn("size", F.lit(-1))
    mixed = mix_sources(docs)
    plan = mixed._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    rows = mixed.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").split()) and r.taken == r.copies * r["size"] <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    targets = shared_out(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, targets[r.source], rel_tol=1e-9)
    assert all(abs(taken[s] - targets[s]) <= 30 for s in sizes)
    assert sorted(map(str, mix_sources(docs.repartition(5)).collect())) == sorted(map(str, rows))


def test_search_matches_brute_force(spark):
    """Ties, equal vectors, vectors of zeros and vectors that take no part."""
    rng = np.random.default_rng(5)
    vectors = [[float(np.float32(x)) for x in v] for v in np.round(rng.normal(size=(300, 16)), 1)]
    vectors[40:60] = [vectors[40]] * 20
    vectors[70] = [0.0] * 16
    vectors[80], vectors[81], vectors[100] = None, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").withColumn("score", F.lit("clashing"))
    whole = {i: np.floor(64 * np.array(v, float)).astype(int) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all()}
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, search(table, F.col("vec_id") % 20 == 0).collect())) == expected
    few = search(table.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2


def test_packed_pieces_hold_every_token_once(spark):
    rng = random.Random(6)
    texts = [None, "", "a", "\n\n  tabs\t\r\n", "\U0001f600 é́ \x00", "word " * 9000] + [" ".join(words(rng, rng.randint(1, 900), string)) for string in ("abc", "0123 .", "éß日本") for _ in range(15)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(documents(spark, texts), vocabulary_file()).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32
        of_doc[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        parts = sorted(of_doc[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in of_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert sum(p.length for p in parts) <= 2048
    tokens = sum(p.length for p in pieces)
    assert len(of_sequence) <= 1.1 * tokens / 2048 + 2


def test_marks_and_long_white_runs_get_the_vocabulary_ids(spark):
    """Made-up texts with the end-of-text mark inside, and with very long runs of white space."""
    mark = "<|endoftext|>"
    texts = [mark, f"a {mark} b", f"one  {mark}{mark}\n two", "<|endoftext|", f"x{' ' * 1_000_000}word", f"{' ' * 100_000}\n7 {mark}", "\n" * 1_000_000 + "end" + "\u3000\t" * 60_000 + "!"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    of_doc = defaultdict(list)
    for p in pack_documents(documents(spark, texts), vocabulary_file()).collect():
        of_doc[p.doc_id].append(p)
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(p.ids for p in sorted(of_doc[i], key=lambda p: p.start)), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_fingerprints_follow_edits(spark):
    rng = random.Random(7)
    texts = [None, "", "a", "short", "\U0001f600" * 30] + [" ".join(words(rng, 150, string)) for string in ("abcdefgh", "ijklmnop") * 10]
    texts += texts[5:6] + [" ".join(words(rng, 20000))]
    found = sorted(fingerprint_edits(documents(spark, texts)).collect(), key=lambda r: r.doc_id)
    for i, r in enumerate(found):
        text, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        end = len(text) // 4
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - end] + following[:end]).encode()).hexdigest()
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        if i >= 5:
            assert r.near_edited > 0.3 > r.near_next
    assert found[5].fingerprint == found[25].fingerprint != found[6].fingerprint
    assert found[0].fingerprint == found[1].fingerprint
