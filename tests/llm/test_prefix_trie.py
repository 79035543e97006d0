"""The prefix tree against a plain dictionary of all beginnings. All conversations are made up."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

from examlake.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, key int"


def tree(conversations):
    """Nodes of a {conversation: [(role, text), ...]} dictionary."""
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, through in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(through) - 1) * len(node[-1][1].encode()) if node else 0
    rows = set()
    for node, through in members.items():
        ends = ",".join(str(i) for i in sorted(through) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(through), len(node), parent, len(through), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def rows_of(conversations):
    return [(i, at, role, text, "extra", 1) for i, turns in conversations.items() for at, (role, text) in enumerate(turns)]


def test_tree_matches_all_beginnings(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE", 50)  # lists of ids put together from several pieces
    common = [("user", f"shared {i}") for i in range(11)]
    conversations = {}
    for i in range(1, 400):
        kept = common[: i * 7 % 12]
        conversations[i] = kept + [("assistant", f"é answer {i % 9}"), ("user", str(i))][: i % 3]
    conversations |= {1000 + i: common for i in range(300)} | {2000: common + common * 30, 0: []}
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(5)
    names = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefix_trie.prefix_tree(turns, names).collect()
    expected = tree(conversations)
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_tree_of_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (2, 0, "user", "first"), (2, 1, "", ""), (3, 5, "user", "first"), (3, 5, "user", "first"), (None, 0, "user", "x"), (4, 0, "user", "long " * 200_000)]
    found = prefix_trie.prefix_tree(spark.createDataFrame([(*row, "extra", 1) for row in rows], SCHEMA)).collect()
    first, empty = ("user", "first"), ("", "")
    assert {tuple(row) for row in found} == tree({1: [first, empty], 2: [first, empty], 3: [first, first], 4: [("user", "long " * 200_000)]})


def test_tree_of_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_tree(nothing).count() == 0
    only = prefix_trie.prefix_tree(nothing, spark.createDataFrame([(5,), (9,), (None,)], "conv_id long")).collect()
    assert {tuple(row) for row in only} == tree({5: [], 9: []})
