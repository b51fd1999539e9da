"""Line, near-duplicate and repeated-passage removal against brute-force versions."""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict

import pytest
from made_texts import documents, words

from tarmac.llm.components import connected_components
from tarmac.llm.line_dedup import drop_common_lines
from tarmac.llm.near_duplicates import near_duplicate_groups
from tarmac.llm.repeated_text import drop_repeated_text

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ODD = [None, "", " ", "\n", "\n\n", "one", "One", "one two three four", "é \x1c\x85 ü", "\U0001f600" * 60]


def lines_left(texts):
    def key(line):
        return line.strip(WHITE).translate(LOWER)

    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    last = {k: max(ids) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= 5}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if last.get(key(line), i) == i]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


def test_common_lines_match_brute_force(spark):
    rng = random.Random(1)
    pool = [" ".join(words(rng, n)) for n in (3, 8, 9, 10, 12, 20)] + ["x" * 39, "x" * 40, "é" * 40]
    forms = [str.upper, str.title, lambda s: f"\t {s}\r", str]
    texts = ODD + ["\n".join(rng.choice(forms)(rng.choice(pool)) if rng.random() < 0.5 else " ".join(words(rng, 9)) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    found = drop_common_lines(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in found) == list(lines_left(texts))
    assert sum(r.n_dropped for r in found) > 20


def components(texts):
    sets = []
    for text in texts:
        run = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(run[i : i + 5]) for i in range(max(1, len(run) - 4))} if run else set())
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return [(i, len(s), top(i)) for i, s in enumerate(sets)]


def test_near_duplicate_groups_match_brute_force(spark):
    """Chains of small edits, exact copies, pairs close to the threshold and a very common passage."""
    rng = random.Random(2)
    common = words(rng, 40)
    texts = list(ODD)
    for size in (6, 9, 12, 30, 60, 200):
        text = words(rng, size)
        for _ in range(12):
            texts.append(" ".join(text))
            for _ in range(rng.randint(0, 1 + size // 40)):
                text[rng.randrange(len(text))] = rng.choice(text)
    texts += [" ".join(common + words(rng, rng.randint(0, 12))) for _ in range(40)]
    texts += [texts[20].upper()] * 20
    expected = components(texts)
    found = sorted(tuple(r) for r in near_duplicate_groups(documents(spark, texts)).select("doc_id", "n_shingles", "component_id").collect())
    assert found == expected
    assert len({c for _, _, c in expected}) < len(texts) - 40


def test_short_texts_with_frequent_shingles_match_brute_force(spark):
    """Texts of 1 to 20 shingles that differ by words at either end, with nearly all shingles frequent."""
    rng = random.Random(8)
    texts = []
    for size in range(5, 25):
        text = words(rng, size)
        for more in (0, 1, 2, 3):
            texts += [" ".join(text + words(rng, more)), " ".join(words(rng, more) + text)] * 2
    expected = components(texts)
    found = near_duplicate_groups(documents(spark, texts), often=3).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect())) == expected


def bytes_left(texts):
    data = [(text or "").encode() for text in texts]
    first = {}
    for i, text in enumerate(data):
        for at in range(len(text) - 49):
            first.setdefault(text[at : at + 50], i)
    for i, text in enumerate(data):
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < i:
                gone[at : at + 50] = b"\1" * 50
        spans = sum(1 for at, g in enumerate(gone) if g and (at == 0 or not gone[at - 1]))
        yield i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)


def test_repeated_text_matches_brute_force(spark):
    """Passages of 49 bytes stay and of 50 go; copies overlap, and long runs of one byte repeat."""
    rng = random.Random(3)
    pool = ["".join(rng.choices("abcde é", k=k)) for k in (47, 49, 50, 51, 90, 400)] + ["a" * 49, "a" * 50, "ab" * 300]
    texts = ODD + ["".join(rng.choice(pool) if rng.random() < 0.3 else " ".join(words(rng, 8)) for _ in range(rng.randint(1, 8))) for _ in range(70)]
    texts += [texts[30]] * 8 + ["\U0001f600" * 60]
    found = drop_repeated_text(documents(spark, texts)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == list(bytes_left(texts))
    assert sum(r.n_removed > 0 for r in found) > 20


@pytest.mark.parametrize("small", [0, 1 << 20])
def test_components_of_small_and_large_graphs(spark, small):
    """A long chain in random order, a ring, and links of a node to itself."""
    rng = random.Random(6)
    names = rng.sample(range(10**6), 400)
    links = [*zip(names[:300], names[1:300]), *zip(names[300:], [*names[301:], names[300]]), (5, 5)]
    rng.shuffle(links)
    table = spark.createDataFrame([pair if rng.random() < 0.5 else pair[::-1] for pair in links], "a long, b long").repartition(3)
    want = {n: min(names[:300]) for n in names[:300]} | {n: min(names[300:]) for n in names[300:]}
    assert {r.node: r.component for r in connected_components(table, small).collect()} == want
    assert connected_components(table.where("false"), small).count() == 0
