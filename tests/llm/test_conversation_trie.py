"""The prefix trie against one built in memory. All turns are made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

from motorlot.llm.conversation_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string, n_convs string"


def _trie(spark, turns, without_turns=()):
    frame = spark.createDataFrame([(*t, "", "", "") for t in turns], SCHEMA)
    return build_trie(frame, spark.createDataFrame([(c,) for c in without_turns], "conv_id long"))


def _expected(conversations: dict[int, tuple]) -> list[tuple]:
    members, ends = {}, Counter()
    for conv_id, turns in sorted(conversations.items()):
        ends[turns] += 1
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv_id)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p in sorted(members, key=len, reverse=True):
        leaves[p] += not children[p]
        saved[p] += (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        if p:
            leaves[p[:-1]] += leaves[p]
            saved[p[:-1]] += saved[p]
    parent = lambda p: members[p[:-1]][0] if p else -1
    return sorted((m[0], len(p), parent(p), len(m), children[p], leaves[p], saved[p]) for p, m in members.items())


def _found(trie) -> list[tuple]:
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.nodes.select(*columns).collect())


def test_trie_matches_brute_force(spark):
    rng, conversations = random.Random(1), {}
    for k in range(60):
        conversations[k] = tuple((rng.choice(["user", ""]), rng.choice(["é", "b", ""])) for _ in range(rng.randrange(12)))
    # Two long conversations that part late, so that sums cross several bands.
    shared = tuple(("user", str(k)) for k in range(150))
    conversations |= {100: shared, 101: shared[:140] + (("user", "other"),) * 30, 102: shared}
    turns = [(c, t, role or None, text or None) for c, seq in conversations.items() for t, (role, text) in enumerate(seq)]
    rng.shuffle(turns)
    trie = _trie(spark, turns, [c for c, seq in conversations.items() if not seq])
    assert _found(trie) == _expected(conversations)
    ends = Counter(r.node for r in trie.ends.collect())
    assert sorted(ends.values()) == sorted(Counter(conversations.values()).values())


def test_odd_turns(spark):
    # A null turn comes first, repeated rows count, and rows without an id don't.
    turns = [(1, 5, "a", "x"), (1, None, "a", "y"), (2, 0, "a", "y"), (2, 9, "a", "x"), (3, 1, "a", "x"), (3, 1, "a", "x"), (None, 0, "a", "x")]
    y, x = ("a", "y"), ("a", "x")
    assert _found(_trie(spark, turns)) == _expected({1: (y, x), 2: (y, x), 3: (x, x)})
    assert _found(_trie(spark, [], [7])) == [(7, 0, -1, 1, 0, 1, 0)]
    assert _found(_trie(spark, [])) == []
