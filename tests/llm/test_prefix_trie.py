"""Tries of made-up conversations against a brute-force version, and positions in long lists."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tarmac.llm.list_ranking import positions
from tarmac.llm.prefix_trie import numbered_turns, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def trie(spark, turns, without_turns=()):
    table = spark.createDataFrame([(*turn, "clashing") for turn in turns], TURNS).repartition(3)
    everyone = table.select("conv_id").where("conv_id is not null").unionAll(spark.createDataFrame([(c,) for c in without_turns], "conv_id long")).distinct()
    return sorted(map(tuple, prefix_trie(numbered_turns(table), everyone).collect()))


def expected(turns, without_turns=()):
    chats = defaultdict(list, {c: [] for c in without_turns})
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            chats[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(chat)) for c, chat in sorted(chats.items())}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(m[:-1] == n for m in members if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in ids if paths[c] == node)
        rows.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def test_trie_equals_brute_force(spark):
    """Chats made up for the test: few different turns, so that many begin alike; one is long."""
    rng = random.Random(5)
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["hello", "é", ""])) for c in range(0, 120, 3) for t in range(rng.randint(1, 5))]
    turns += [(7, t, "user", "hello") for t in range(1200)] + [(8, None, "user", "first"), (8, 3, "a", "x"), (8, 3, "a", "x"), (8, 3, "a", None), (None, 1, "user", "lost")]
    short = [t for t in turns if t[0] != 7 or t[1] < 40]
    assert trie(spark, short, [500, 501]) == expected(short, [500, 501])
    deep = trie(spark, turns)
    assert max(deep, key=lambda row: row[1])[:5] == (7, 1200, 7, 1, 0)


def test_tries_without_turns(spark):
    nothing = hashlib.sha256(b"4,5").hexdigest()
    assert trie(spark, [], [5, 4]) == [(4, 0, None, 2, 0, 1, 0, nothing)]
    assert trie(spark, []) == []


def test_positions_in_a_list_found_in_rounds(spark):
    order = list(range(2000))
    random.Random(2).shuffle(order)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "item long, next long").repartition(4)
    assert {r.item: r.position for r in positions(links, short=100).collect()} == {item: k for k, item in enumerate(order)}
    assert positions(links.where("false")).count() == 0


def test_positions_of_many_rounds_stay_in_one_set_of_partitions(spark):
    links = spark.range(3000).selectExpr("id as item", "if(id < 2999, id + 1, null) as next")
    found = positions(links, short=200)
    assert found.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert found.where("item = position").count() == 3000
