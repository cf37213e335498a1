"""Mixing sources: targets against repeated sharing, whole copies near the targets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cyclestar.llm.mixing import cycled_weights, mixed_documents, plan_mix

SCHEMA = "doc_id long, text string, source string, copies string"


def shared_again(sizes: dict, weights: dict, total: float, most: int) -> dict:
    """Share by weight, stop at the limits, share what is beyond among the others, and so on."""
    target = dict.fromkeys(sizes, 0.0)
    rest = total
    while rest > 1e-9:
        open_ = [s for s in sizes if target[s] < most * sizes[s] - 1e-9]
        if not open_:
            break
        weight = sum(weights[s] for s in open_)
        given = {s: min(rest * weights[s] / weight, most * sizes[s] - target[s]) for s in open_}
        for s in open_:
            target[s] += given[s]
        rest -= sum(given.values())
    return target


def test_targets_and_copies(spark):
    rng = random.Random(5)
    counts = {"a": 400, "b": 30, "é": 200, "c": 60, None: 50, "empty": 3}
    rows = []
    for source, count in counts.items():
        for _ in range(count):
            words = 0 if source == "empty" else rng.choice([1, 5, 20, 80])
            rows.append((len(rows), " ".join(["w"] * words) or None, source, "x"))
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = cycled_weights(docs, (5, 2, 1))
    order = sorted([s for s in counts if s is not None]) + [None]
    assert {row.source: row.weight for row in weights.collect()} == {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    plan = plan_mix(docs, weights)
    got = plan.collect()
    assert sorted(row.doc_id for row in got) == list(range(len(rows)))
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in got:
        assert row["size"] == len((rows[row.doc_id][1] or "").split())
        assert 0 <= row.copies <= 2
        sizes[row.source] += row["size"]
        taken[row.source] += row.copies * row["size"]
    target = shared_again(sizes, {row.source: row.weight for row in weights.collect()}, 1.5 * sum(sizes.values()), 2)
    for row in got:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(target[row.source])
    for source in counts:
        assert abs(taken[source] - target[source]) <= 80
    again = plan_mix(docs.repartition(5), weights)
    assert sorted(again.collect(), key=lambda row: row.doc_id) == sorted(got, key=lambda row: row.doc_id)
    mix = mixed_documents(docs, plan)
    assert mix.columns == docs.columns
    assert mix.count() == sum(row.copies for row in got)


def test_no_words_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, None, "x"), (2, " \n", "a", "x")], SCHEMA)
    plan = plan_mix(docs, cycled_weights(docs, (5, 2, 1))).collect()
    assert [(row.doc_id, row.target, row.copies) for row in sorted(plan)] == [(1, 0.0, 0), (2, 0.0, 0)]
    empty = spark.createDataFrame([], SCHEMA)
    assert plan_mix(empty, cycled_weights(empty, (1,))).collect() == []


def test_sources_without_a_weight_are_left_out(spark):
    docs = spark.createDataFrame([(1, "a b", "x", ""), (2, "a b", "y", "")], SCHEMA)
    plan = plan_mix(docs, spark.createDataFrame([("x", 3)], "source string, weight int"), share=0.5)
    assert {row.doc_id: row.target for row in plan.collect()} == {1: 2.0, 2: 0.0}
