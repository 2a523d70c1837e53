"""The trie of shared beginnings against a trie of dictionaries, with and without a useful sketch."""

from __future__ import annotations

import hashlib
import random

import pytest

from trailmark.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, prefix string"


def plain_trie(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    inner = {n[:-1] for n in members if n}
    nodes = set()
    for node, convs in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        children = [n for n in subtree if len(n) == len(node) + 1]
        leaves = [n for n in subtree if n not in inner]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        nodes.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


def made_up_chats() -> dict[int, list[tuple[str, str]]]:
    """Chats that begin alike, whole copies, one that is another's beginning, one without turns and a long one."""
    rng = random.Random(2)
    chats = {i: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "né?", ""])) for _ in range(rng.randint(0, 6))] for i in range(70)}
    alone = {i: [("user", f"only {i}")] + [("user", str(j)) for j in range(i % 4)] for i in range(100, 130)}
    copies = {i: [("user", "again"), ("assistant", "and again")] for i in range(200, 230)}
    return chats | alone | copies | {-5: [("user", "again")], 300: [("user", f"{i}") for i in range(500)], 301: []}


@pytest.mark.parametrize("slots", [1 << 24, 1])
def test_nodes_equal_a_plain_trie(spark, slots):
    chats = made_up_chats()
    rows = [(c, t if t else None, role, text or None, 1, "x") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats] * 2, "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(7), ids, slots)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(chats)


def test_one_conversation_none_and_odd_rows(spark):
    rows = [(4, 1, None, None, None, None), (4, 1, None, None, None, None), (4, None, "user", "first", None, None), (None, 1, "user", "lost", None, None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in prefix_trie(turns, turns).collect()}
    assert got == plain_trie({4: [("user", "first"), ("", ""), ("", "")]})
    assert prefix_trie(turns.limit(0), turns.limit(0)).count() == 0
