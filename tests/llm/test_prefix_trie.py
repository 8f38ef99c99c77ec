"""The conversation trie against a plain one, on small made-up conversations."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from polarity.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, saved_tokens string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {
        (
            own[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(own),
            children[node],
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
        for node, own in members.items()
    }


def rows_of(conversations):
    return [
        (conv_id, at, role, text, "x", "y")
        for conv_id, turns in conversations.items()
        for at, (role, text) in enumerate(turns)
    ]


def test_trie_equals_a_plain_one(spark):
    talk = [("user", "hi"), ("assistant", "naïve 🙂"), ("user", "")]
    conversations = {
        7: talk,
        3: talk,
        -2: talk[:2],
        5: [*talk, ("user", "word " * 3000)],
        9: [("assistant", "hi")],
        **{conv_id: [talk[0], ("assistant", str(conv_id % 4))] for conv_id in range(20, 60)},
    }
    turns = spark.createDataFrame(rows_of(conversations), TURNS).repartition(5)
    result = prefix_trie.conversation_trie(turns)
    assert result.columns == prefix_trie.RESULT
    rows = result.collect()
    assert len(rows) == len(set(rows))
    assert set(map(tuple, rows)) == plain_trie(conversations)


def test_long_conversations_are_summed_in_pieces(spark):
    """Two conversations of several pieces that part late, in many tasks and shards."""
    common = [("user", str(at % 7)) for at in range(2 * prefix_trie.PIECE + 100)]
    conversations = {
        1: [*common, *[("user", "a")] * prefix_trie.PIECE],
        2: [*common, ("user", "b")],
        3: common[:1500],
        4: [("user", "0"), ("user", "x")],
    }
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = prefix_trie.conversation_trie(spark.createDataFrame(rows_of(conversations), TURNS)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = {(row.conv_id, row.depth): row for row in rows}
    assert len(rows) == len(found) == len(common) + 1 + prefix_trie.PIECE + 1 + 1
    root = found[1, 0]
    assert (root.n_convs, root.n_children, root.n_leaves) == (4, 1, 3)
    assert root.saved_tokens == 3 + 2 * 1499 + (len(common) - 1500)
    assert found[1, len(common)].n_leaves == 2 and found[1, len(common)].saved_tokens == 1


def test_odd_turns(spark):
    rows = [
        (1, None, None, "first", "x", "y"),
        (1, 0, "user", None, "x", "y"),
        (1, 0, "user", None, "x", "y"),
        (2, 5, "", "first", "x", "y"),
        (2, 6, "user", "", "x", "y"),
        (None, 0, "user", "lost", "x", "y"),
    ]
    named = spark.createDataFrame([(1,), (4,), (4,), (None,)], "conv_id long")
    turns = prefix_trie.digest_turns(spark.createDataFrame(rows, TURNS))
    found = set(map(tuple, prefix_trie.trie_nodes(turns, named).collect()))
    assert found == plain_trie({1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first"), ("user", "")], 4: []})


def test_no_conversations(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_slots_are_minimal_and_verified(size):
    digests = np.random.default_rng(size).integers(0, 1 << 63, (size + 3, 2)).astype(np.uint64)
    table = prefix_trie.SlotTable(digests[:size])
    assert sorted(table.slots(digests[:size])) == list(range(size))
    if size:
        assert (table.slots(digests[size:]) == -1).all()
