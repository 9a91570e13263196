"""Shared beginnings of conversations against a plain trie."""

import random
from hashlib import sha256

import numpy as np
import pytest

from starmart.llm import prefixes


def plain_nodes(convs):
    """``convs`` maps an id to its (role, text) turns."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, ids in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        leaf = lambda n: not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids),
                    sum(len(m) == len(node) + 1 and m[:len(node)] == node for m in members), sum(map(leaf, subtree)),
                    sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in subtree if n), sha256(ends.encode()).hexdigest()))
    return sorted(out)


@pytest.fixture(scope="module")
def chats():
    """Made-up chats: a few words, so that beginnings repeat; a long one, and one that many repeat."""
    draw = random.Random(2)
    turn = lambda: (draw.choice(["user", "bot"]), draw.choice(["", "yes", "no no", "a b c"]))
    convs = {c: [turn() for _ in range(draw.randint(1, 5))] for c in range(40)}
    convs |= {c: convs[3] + [turn()] for c in range(2000, 2030)} | {99: [turn() for _ in range(60)]}
    return convs | {c: convs[99][:50] for c in (7000, 8000, 9001)}


@pytest.mark.parametrize("most", [100_000, 9])
def test_nodes_equal_a_plain_trie(spark, chats, most):
    rows = [(c, i, *turn) for c, turns in chats.items() for i, turn in enumerate(turns)]
    rows = [(c, i or None, r, t or None) for c, i, r, t in rows] + [(None, 1, "user", "no id")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(6)
    more = spark.createDataFrame([(5,), (700,), (None,)], "conv_id long")
    got = prefixes.shared_prefixes(df, more, most).collect()
    assert sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in got) == plain_nodes(chats | {700: []})


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefixes.shared_prefixes(none).collect() == []


def test_sums_of_a_random_forest():
    draw = np.random.default_rng(0)
    up = np.array([-1, -1, *[draw.integers(-1, i) if i % 7 else i - 1 for i in range(2, 400)]])
    depth, weight, values = np.zeros(400, int), np.ones(400, int), draw.integers(0, 9, (400, 2))
    sums = values.copy()
    for i in range(400):
        depth[i] = depth[up[i]] + 1 if up[i] >= 0 else 0
    for i in range(399, -1, -1):
        if up[i] >= 0:
            weight[up[i]] += weight[i]
            sums[up[i]] += sums[i]
    assert (prefixes.subtree_sums(up, depth, weight, values) == sums).all()
