"""The trie of conversation prefixes against sets of members gathered in plain Python."""

import hashlib
import random

import numpy as np
import pytest

from flightlens.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, node int, depth int, size string"


def expected(conversations):
    """One row per distinct beginning of conversations {id: [(role, text), ...]}."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    out = set()
    for node, ids in members.items():
        inside = [x for x in members if x[: len(node)] == node]
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(x) == len(node) + 1 for x in inside),
                 sum(not any(y[:-1] == x for y in members if y) for x in inside),
                 sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in inside if x), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", 20)
    monkeypatch.setattr(prefix_trie, "CHUNK_IDS", 7)


def test_nodes_equal_sets_of_members(spark, small_shards):
    rng = random.Random(11)  # made-up chat turns
    turn = lambda: (rng.choice(["user", "bot", ""]), rng.choice(["hi", "yes", "é", "", "a longer text"]))
    conversations = {i: [turn() for _ in range(rng.randint(0, 5))] for i in rng.sample(range(-50, 900), 120)}
    conversations |= {1000 + i: [("user", "same"), ("bot", "reply")] for i in range(60)}
    conversations[2000] = [("user", "long")] * 90
    rows = [(i, k if k else None, r or None, t or None, 1, 2, "x") for i, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(3), spark.createDataFrame([(i, 1) for i in conversations], "conv_id long, turn int")).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected(conversations)


def test_repeated_rows_are_repeated_turns_and_tables_may_be_empty(spark):
    rows = [(1, 1, "user", "a"), (1, 1, "user", "a"), (1, None, "user", "b"), (2, 5, "user", "b")]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert set(map(tuple, got)) == expected({1: [("user", "b"), ("user", "a"), ("user", "a")], 2: [("user", "b")]})
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_slots_are_minimal_and_refuse_other_keys():
    keys = np.random.default_rng(4).integers(0, 2**63, (5000, 2), dtype=np.uint64)
    keys[:100, 0] = keys[0, 0]
    slots = prefix_trie.Slots(keys)
    assert sorted(slots(keys)) == list(range(5000))
    with pytest.raises(KeyError):
        slots(keys[:1] + np.uint64(1))
