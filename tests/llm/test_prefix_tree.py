"""The tree of conversations against plain Python, over conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from intervallake.llm import prefix_tree
from intervallake.llm.queries import listed_digests


def made_up_conversations():
    """Short and long conversations with common beginnings, many equal ones, and some without turns."""
    draw = random.Random(11)
    told = {}
    for i in range(300):
        turns = [(draw.choice(["user", "assistant"]), draw.choice(["yes", "no", "é"])) for _ in range(draw.randrange(7))]
        told[i] = turns
    for i in range(300, 420):
        told[i] = [("user", "the same"), ("assistant", "as ever")]
    long = [("user", f"turn {i}") for i in range(90)]
    told |= {500: long, 501: long[:64], 502: long[:63] + [("user", "other")], 503: long + [("", "")], 504: long[:17]}
    return told


def plain_tree(told):
    sizes = lambda node: len(node[-1][1].encode()) if node else 0
    members = {}
    for i, turns in told.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    below = {}
    for node in sorted(members, key=len, reverse=True):
        inner = [below[c] for c in children.get(node, [])]
        below[node] = (sum(n for n, _ in inner) or 1, sum(s for _, s in inner) + (len(members[node]) - 1) * sizes(node))
    return sorted((len(node), min(ids), min(members[node[:-1]]) if node else None, len(ids), len(children.get(node, [])),
                   *below[node], hashlib.sha256(",".join(map(str, sorted(
                       i for i in ids if len(told[i]) == len(node)))).encode()).hexdigest())
                  for node, ids in members.items())


@pytest.mark.parametrize("per_tree", [100_000, 150, 20])
def test_nodes_of_all_first_turns(spark, monkeypatch, per_tree):
    monkeypatch.setattr(prefix_tree, "ENDED_AT_ONCE", 30)
    told = made_up_conversations()
    rows = [(i, at if at else None, role or None, text or None, "own") for i, turns in told.items()
            for at, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "nobody's", "own")],
                                  "conv_id long, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(i,) for i in told] * 2, "conv_id long")
    nodes, ends = prefix_tree.prefix_tree(turns, ids, per_tree=per_tree)
    nodes = nodes.join(listed_digests(ends), "node", "left")
    empty = hashlib.sha256(b"").hexdigest()
    got = [(r.depth, r.least, r.parent_least, r.n_convs, r.n_children, r.n_leaves, r.saved, r.digest or empty)
           for r in nodes.collect()]
    assert sorted(got) == plain_tree(told)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    nodes, ends = prefix_tree.prefix_tree(turns)
    assert nodes.count() == 0 and ends.count() == 0


def test_two_fattest_number():
    for above in range(40):
        for depth in range(above + 1, 80):
            fattest = max(range(above + 1, depth + 1), key=lambda n: n & -n)
            assert prefix_tree.two_fattest(above, depth) == fattest
