"""The prefix trie of conversations against a brute-force version, on turns made up for these tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from wardflow.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, size long, shard int, path string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _brute_force(conversations):
    """Nodes of the trie of {conv_id: [(role, text), ...]} by looking at every beginning of every conversation."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves),
                    saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def _nodes(frame):
    return sorted((tuple(row[c] for c in COLUMNS) for row in frame.collect()), key=repr)


def _table(spark, conversations):
    rows = [(conv_id, turn, role, text, 7, 7, "x") for conv_id, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def conversations():
    """Many copies, long common beginnings, conversations that end inside others, odd texts and negative ids."""
    draw = random.Random(5)
    out = {}
    for conv_id in range(-3, 220):
        length = draw.choice([1, 2, 3, 5])
        out[conv_id] = [(draw.choice(["user", "bot"]), draw.choice(["", "a", "éé", "long text " * 5])) for _ in range(length)]
    for conv_id in range(300, 420):
        out[conv_id] = [("user", "hello"), ("bot", "hi")]
    out[500] = [("user", "hello"), ("bot", "hi")] + [("user", str(i)) for i in range(60)]
    out[501] = out[500][:50] + [("user", "x" * 100_000)]
    return out


def test_trie_equals_brute_force(spark, conversations, monkeypatch):
    expected = _brute_force(conversations)
    table = _table(spark, conversations)
    assert _nodes(prefix_trie.prefix_trie(prefix_trie.conversation_paths(table))) == expected
    # More shards than copies of the hot conversation, so that equal conversations lie in several shards.
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", 20)
    monkeypatch.setattr(prefix_trie, "IDS_PER_ROW", 3)
    assert _nodes(prefix_trie.prefix_trie(prefix_trie.conversation_paths(table))) == expected


def test_nulls_ties_and_conversations_without_turns(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (2, 0, "", "first"), (2, 1, "user", ""),
            (None, 0, "user", "lost")]
    table = spark.createDataFrame([(*r, 0, 0, "") for r in rows], SCHEMA)
    paths = prefix_trie.conversation_paths(table)
    paths = paths.union(spark.range(3, 4).select("id", F.slice(F.lit(None).cast(paths.schema["steps"].dataType), 1, 1)))
    assert _nodes(prefix_trie.prefix_trie(paths)) == _brute_force(
        {1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first"), ("user", "")], 3: []})


def test_no_conversations_give_no_nodes(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert _nodes(prefix_trie.prefix_trie(prefix_trie.conversation_paths(table))) == []
