"""Mixing: quotas, overlapping sources, repetition only where needed, and reruns."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from offerlake.llm.mixing import mix_sources, quotas, route


def test_quotas_share_what_small_sources_cannot_take():
    got = quotas({"a": 10, "b": 100, None: 890}, {"a": 2, "b": 1, None: 1}, 1000, 3)
    assert got == {"a": 30.0, "b": 300.0, None: 670.0}


def test_route_repeats_as_little_as_any_routing():
    patterns = {("a",): 3, ("a", "b"): 4, ("b",): 1}
    wanted = {"a": 6, "b": 5}
    taken = route(patterns, wanted, 3)
    assert sum(taken.values()) == 11

    def cost(t, size):
        return sum(i // size for i in range(t))

    def feasible(t):  # words of the shared pattern may go to either source
        shared = t["a", "b"]
        return t["a",] <= 6 and t["b",] <= 5 and max(0, 6 - t["a",]) + max(0, 5 - t["b",]) == shared

    best = min(sum(cost(n, patterns[p]) for p, n in zip(patterns, c))
               for c in itertools.product(range(10), range(13), range(4)) if feasible(dict(zip(patterns, c))))
    assert sum(cost(taken[p], patterns[p]) for p in patterns) == best


def test_mix_meets_targets_and_agrees_on_reruns(spark):
    rows = [(i, [["a"], ["a", "b"], ["b"], [None], [], None][i % 6], 1 + i % 40) for i in range(3000)]
    rows += [(5000, ["a"], None), (5001, ["a"], 0), (None, ["b"], 7), (7, ["a", "b"], 8)]
    df = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    weights = {"a": 5, "b": 1, None: 6}
    copies, figures = mix_sources(df, weights)
    got = copies.collect()
    assert len(got) == len(rows) and all(0 <= r["copies"] <= 3 for r in got)
    assert all(r["copies"] == 0 for r in got if r["pattern"] == "[]" or not r["size"])
    alone = sum(r["copies"] * r["size"] for r in got if r["pattern"] == "[null]")
    assert abs(alone - figures[None][1]) <= 40
    total = sum(r["copies"] * r["size"] for r in got)
    assert abs(total - sum(t for _, t in figures.values())) <= 40 * len(figures) * 2
    again = mix_sources(df.repartition(7, F.rand(3)), weights)[0]
    assert sorted(map(str, again.collect())) == sorted(map(str, got))


def test_too_many_patterns_and_empty_table(spark):
    df = spark.createDataFrame([(1, ["a"], 1), (2, ["b"], 1)], "doc_id long, sources array<string>, size long")
    with pytest.raises(ValueError):
        mix_sources(df, {"a": 1, "b": 1}, max_patterns=1)
    assert mix_sources(df.limit(0), {})[0].count() == 0


def test_many_overlapping_patterns_fill_every_quota():
    rng = random.Random(5)
    patterns = {tuple(sorted(rng.sample(range(20), rng.randint(1, 8)))): rng.randint(0, 1000) for _ in range(20_000)}
    wanted = dict.fromkeys(range(20), sum(patterns.values()) // 20)
    taken = route(patterns, wanted, 3)
    assert sum(taken.values()) == sum(wanted.values())
    assert all(0 <= taken[p] <= size for p, size in patterns.items())
