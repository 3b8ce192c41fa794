"""The trie of conversations against a plain dictionary of prefixes, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from quarry.llm.prefix_trie import build_trie, encode_turns

SCHEMA = "conv_id long, turn int, role string, text string, digest int, size string"


def plain_trie(conversations):
    """Rows of the trie of ``{id: [(role, text), ...]}``, straight from the definitions."""
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for prefix, members in nodes.items():
        below = [p for p in nodes if p[: len(prefix)] == prefix]
        inner = {p[:-1] for p in nodes if p}
        ends = sorted(c for c in members if len(conversations[c]) == len(prefix))
        rows.add(
            (
                min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else None, len(members),
                sum(len(p) == len(prefix) + 1 for p in below), sum(p not in inner for p in below),
                sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return rows


def made_up():
    draw = random.Random(4)
    found = {}
    for c in range(150):
        turns = [("user", f"é{draw.randrange(3)}"), *[(f"r{draw.randrange(2)}", f"t{draw.randrange(2)}") for _ in range(draw.randrange(6))]]
        found[c * 3] = turns
    long = [("user", f"turn {i}") for i in range(120)]
    return found | {1001: long, 1002: long[:100], 1003: [*long[:110], ("user", "else")], 1004: long, 9: found[6], 2000: [("", "")]}


@pytest.mark.parametrize("shard_turns", [40, 300, 200_000])
def test_equals_a_plain_trie(spark, shard_turns):
    conversations = made_up()
    rows = [(c, i, r or None, t or None, 1, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    encoded = encode_turns(spark.createDataFrame(rows, SCHEMA).repartition(4))
    found = [tuple(r) for r in build_trie(encoded, shard_turns).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(conversations)


def test_order_of_turns_and_rows_without_an_id(spark):
    rows = [(1, 2, "b", "y"), (1, None, "z", "z"), (1, 2, "a", "z"), (1, 2, "a", "z"), (None, 1, "a", "b"), (2, 5, "z", "z")]
    docs = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    want = plain_trie({1: [("z", "z"), ("a", "z"), ("a", "z"), ("b", "y")], 2: [("z", "z")]})
    assert {tuple(r) for r in build_trie(encode_turns(docs)).collect()} == want


def test_conversations_without_turns(spark):
    empty = spark.createDataFrame([(7, []), (3, [])], "conv_id long, turns array<struct<turn_id long, size long>>")
    assert {tuple(r) for r in build_trie(empty).collect()} == plain_trie({7: [], 3: []})
    assert build_trie(empty.limit(0)).count() == 0
