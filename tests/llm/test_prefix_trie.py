"""The trie of conversation openings against a dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from cyclestar.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string"


def brute_force(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = []
    for prefix, who in members.items():
        below = [other for other in members if other[:len(prefix)] == prefix]
        children = [other for other in below if len(other) == len(prefix) + 1]
        leaves = [other for other in below if not any(o[:len(other)] == other and len(o) > len(other) for o in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(str(c) for c in sorted(who) if len(conversations[c]) == len(prefix))
        out.append((min(who), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(who), len(children),
                    len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda row: row[:2])


def found(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=lambda row: row[:2])


@pytest.mark.parametrize("block", [3, 7, 1 << 14])
def test_equals_all_prefixes(spark, block):
    rng = random.Random(block)
    # Made-up turns: few different ones, so that openings repeat, end early and branch often.
    words = [("user", "hi"), ("assistant", "hé 😀"), ("user", ""), ("", "hi")]
    conversations = {i: [rng.choice(words) for _ in range(rng.choice([0, 1, 2, 3, 6]))] for i in range(-5, 120)}
    conversations |= {i: [words[0], words[1]] for i in range(200, 260)}
    conversations[300] = [words[0]] * 40
    conversations[301] = [words[0]] * 39 + [words[1]]
    rows = [(i, turns, "x") for i, turns in conversations.items()]
    rng.shuffle(rows)
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA), block)) == brute_force(conversations)


def test_nulls_and_empty_tables(spark):
    rows = [(1, None, "x"), (2, [(None, None)], "x"), (3, [("", "")], "x"), (None, [("user", "hi")], "x")]
    expected = brute_force({1: [], 2: [("", "")], 3: [("", "")]})
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == expected
    assert found(prefix_trie(spark.createDataFrame([], SCHEMA))) == []
