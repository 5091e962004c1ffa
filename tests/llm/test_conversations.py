"""The tree of conversations against a plain count of all beginnings; the turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from payscope.llm import conversations
from payscope.llm.conversations import DoubleArray, prefix_tree

COLUMNS = "conv_id long, turn int, role string, text string, depth string"


def expected(lines: dict[int, list[tuple]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, line in lines.items():
        for d in range(len(line) + 1):
            members[tuple(line[:d])].append(conv)
        ends[tuple(line)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        found = [below(c) for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(f[0] for f in found) or 1, own + sum(f[1] for f in found)

    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]),
                   *below(node), hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                  for node, m in members.items())


def found(nodes) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in nodes.collect())


@pytest.mark.parametrize("shard", [1_000_000, 40, 3])
def test_counts_of_every_beginning(spark, monkeypatch, shard):
    monkeypatch.setattr(conversations, "SHARD_TURNS", shard)
    monkeypatch.setattr(conversations, "PIECE_IDS", 3)
    rng = random.Random(shard)
    lines = {c: [("user", rng.choice(["hi", "hé", ""]))] + [(rng.choice("ab"), rng.choice(["x", "yy", "é"]))
             for _ in range(rng.randint(0, 5))] for c in range(150)}
    lines |= {c: [("user", "hi"), ("a", "same")] for c in range(200, 230)}  # one conversation many times
    lines |= {300: [], 301: [], 302: [("u", str(i)) for i in range(300)]}
    rows = [(c, t or None, r or None, x or None, "clash") for c, line in lines.items()
            for t, (r, x) in enumerate(line)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "a", "b", "")], COLUMNS)
    ids = spark.createDataFrame([(c,) for c in lines], "conv_id long")
    assert found(prefix_tree(turns, ids)) == expected(lines)


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert prefix_tree(none).count() == 0
    only_ids = prefix_tree(none, spark.createDataFrame([(4,), (2,), (2,)], "conv_id long"))
    assert found(only_ids) == expected({2: [], 4: []})


def test_double_array_finds_exactly_its_children():
    rng = np.random.default_rng(1)
    children = {(0, t): i + 1 for i, t in enumerate(range(0, 300, 3))}
    while len(children) < 900:
        children.setdefault((int(rng.integers(0, len(children))), int(rng.integers(0, 400))), len(children) + 1)
    parent, label = np.array(list(children)).T
    tree = DoubleArray(parent, label)
    every = np.arange(400)
    for node in range(len(parent) + 1):
        step = tree.step(np.full(400, tree.place[node]), every).tolist()
        assert step == [tree.place[children[node, t]] if (node, t) in children else -1 for t in range(400)]
