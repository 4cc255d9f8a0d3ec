"""The trie against one that is built from plain dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from pointflow.llm import prefix_trie


def plain_trie(convs):
    """``convs``: id to list of (role, text)."""
    members = defaultdict(set)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard", [1, 3, 4096])
def test_trie_equals_plain_dictionaries(spark, shard):
    # Invented conversations: many repeated ones and short alphabets, so that beginnings are shared.
    rng = random.Random(shard)
    choice = [("user", "a"), ("user", "é"), ("assistant", "a"), ("", ""), ("user", "long text")]
    convs = {c: [rng.choice(choice[: rng.randint(1, 5)]) for _ in range(rng.randint(0, 5))] for c in rng.sample(range(2000), 110)}
    convs |= {5000 + i: [choice[0]] * 4 for i in range(40)}
    convs[6000] = [choice[1]] * 300
    null = lambda x: x if x or rng.random() < 0.5 else None
    rows = [(c, n if n else None, null(r), null(t), "x") for c, turns in convs.items() for n, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    result = prefix_trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in convs], "conv_id long"), shard).collect()
    order = lambda rows: sorted(rows, key=lambda r: tuple(map(str, r)))
    assert order(map(tuple, result)) == order(plain_trie(convs))


def test_no_conversation_gives_no_row(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_null_ids_and_repeated_turns(spark):
    rows = [(None, 1, "user", "x"), (4, 1, "user", "x"), (4, 1, "user", "x")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in found) == [(0, -(2**63), 2), (1, -(2**63), 2), (2, 4, 1)]
