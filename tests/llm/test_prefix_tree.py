"""Subtree totals and prefix trees against plain Python, on trees and chats made up for the tests."""

import hashlib
from collections import Counter

import numpy as np

from tickwise.llm import prefix_tree
from tickwise.llm.tree_totals import subtree_totals


def test_subtree_totals(spark):
    """A random tree, a chain, a star, a comb and a lone node, as one forest."""
    rng, parents = np.random.default_rng(5), []
    for tree in ([int(rng.integers(0, i)) for i in range(1, 400)], range(300), [0] * 300,
                 [i - 1 if i % 2 else max(0, i - 2) for i in range(1, 200)], []):
        first = len(parents)
        parents += [None] + [first + i for i in tree]
    totals, depth = [[1, i * i] for i in range(len(parents))], []
    for parent in parents:
        depth.append(0 if parent is None else depth[parent] + 1)
    for i in reversed(range(len(parents))):
        if parents[i] is not None:
            totals[parents[i]] = [a + b for a, b in zip(totals[parents[i]], totals[i])]
    children = Counter(parents)
    rows = [(i, parent, depth[i], children[i], 1, i * i) for i, parent in enumerate(parents)]
    nodes = spark.createDataFrame(rows, "node long, parent long, depth int, children long, n long, square long")
    assert {row.node: [row.n, row.square] for row in subtree_totals(nodes, ["n", "square"]).collect()} == dict(enumerate(totals))
    assert subtree_totals(nodes.limit(0), ["n"]).count() == 0


def tree_of(conversations: dict[int, list[tuple]]) -> dict[tuple, tuple]:
    """All nodes by (conv_id, depth), from every conversation's every prefix."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        turns = [(role or "", text or "") for role, text in turns]
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = {}
    for path, convs in members.items():
        below = [other for other in members if other[:len(path)] == path]
        children = [other for other in below if len(other) == len(path) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[:len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        out[min(convs), len(path)] = (min(members[path[:-1]]) if path else None, len(convs), len(children), len(leaves), saved,
                                      hashlib.sha256(ends.encode()).hexdigest())
    return out


def check(spark, conversations, ids=None):
    rows = [(conv, turn, role, text, "x") for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(4)
    found = {(row.conv_id, row.depth): tuple(row)[2:] for row in prefix_tree.conversation_tree(turns, ids).collect()}
    assert found == tree_of(conversations)


def test_tree_of_made_up_chats(spark):
    rng = np.random.default_rng(3)
    chats = {int(c): [("user" if t % 2 == 0 else None, "hello ü🙂"[:int(rng.integers(1, 4))] if t else "common") for t in range(int(rng.integers(1, 6)))]
             for c in rng.permutation(60)}
    chats[500] = [("user", f"long {t}") for t in range(90)]
    chats[501] = chats[500][:40] + [("user", None)]
    check(spark, chats)


def test_copies_turnless_chats_and_hot_first_turn(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "MANY_CHILDREN", 5)
    chats = {c: [("user", "same"), ("bot", f"own {c}")] for c in range(40)} | {c: [("user", "copy")] for c in range(40, 60)} | {7000: []}
    check(spark, chats, spark.createDataFrame([(c,) for c in chats], "conv_id long"))


def test_null_turns_come_first_and_ties_do_not_depend_on_row_order(spark):
    rows = [(1, None, "user", "first"), (1, 1, "user", "b"), (1, 1, "user", "a"), (2, 0, "user", "first"), (2, 1, "user", "a"), (None, 1, "user", "x")]
    for seed in (1, 2):
        order = np.random.default_rng(seed).permutation(len(rows))
        turns = spark.createDataFrame([rows[i] for i in order], "conv_id long, turn long, role string, text string")
        found = {(row.conv_id, row.depth): row.n_convs for row in prefix_tree.conversation_tree(turns).collect()}
        assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (1, 3): 1}
    assert prefix_tree.conversation_tree(turns.limit(0)).count() == 0
