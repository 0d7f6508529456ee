"""The trie over conversations against one built in dictionaries."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from stagecraft.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def _conversations():
    """Made-up turns: common starts, copies, one long conversation, nulls."""
    rng = random.Random(4)
    talks = {c: [("user", f"hello {rng.randint(0, 1)}"), *((rng.choice("ab"), rng.choice(["x y", "z"])) for _ in range(rng.randint(0, 5)))] for c in range(60)}
    talks |= {c: [("user", "copied text"), ("assistant", "again")] for c in range(100, 130)}
    talks[200] = [("user", f"turn {i}") for i in range(70)]
    talks[201] = talks[200][:40] + [("user", "other")]
    talks[202] = [(None, None), ("user", None)]
    talks[-5] = [("", ""), ("user", "")]
    return talks


def _expected(talks):
    talks = {c: [(role or "", text or "") for role, text in turns] for c, turns in talks.items()}
    members, children, sums = defaultdict(list), Counter(), defaultdict(lambda: [0, 0])
    for c in sorted(talks):
        for depth in range(len(talks[c]) + 1):
            members[tuple(talks[c][:depth])].append(c)
    for start in members:
        if start:
            children[start[:-1]] += 1
    for start, ids in members.items():
        saved = (len(ids) - 1) * len(start[-1][1].split()) if start else 0
        for depth in range(len(start) + 1):
            sums[start[:depth]][0] += start not in children
            sums[start[:depth]][1] += saved
    for start, ids in members.items():
        ends = ",".join(str(c) for c in ids if len(talks[c]) == len(start))
        parent = members[start[:-1]][0] if start else None
        yield (ids[0], len(start), parent, len(ids), children[start], *sums[start], hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("order", [1, -1])
def test_trie_equals_brute_force(spark, order):
    talks = _conversations()
    rows = [(c, i or None, role, text, "d", 1) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows[::order], SCHEMA)
    ids = spark.createDataFrame([(300,), (7,), (None,)], "conv_id long")
    found = [tuple(r) for r in prefix_trie(turns, ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == set(_expected(talks | {300: []}))


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_and_equally_numbered_turns_are_turns_of_their_own(spark):
    rows = [(c, 1, "user", text, "d", 1) for c, texts in ((1, "aab"), (2, "baa")) for text in texts]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).orderBy("depth").collect()
    assert [(r.depth, r.n_convs) for r in found] == [(0, 2), (1, 2), (2, 2), (3, 2)]
