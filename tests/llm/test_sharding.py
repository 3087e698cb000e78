"""Shards: balance, stability when one is added, and gapless slots."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from offerlake.llm.sharding import assign_shards, jump_shard
from tests.llm.samples import SCHEMA, documents


def test_one_more_shard_takes_rows_only_into_itself(spark):
    for n in (1, 5, 16, 64, 300):
        rows = spark.range(4000).select(
            jump_shard(F.xxhash64("id"), n).alias("a"), jump_shard(F.xxhash64("id"), n + 1).alias("b")).collect()
        moved = [r for r in rows if r["a"] != r["b"]]
        assert all(r["b"] == n for r in moved)
        assert abs(len(moved) - 4000 / (n + 1)) < 6 * (4000 / (n + 1)) ** 0.5
        assert {r["a"] for r in rows} <= set(range(n))


def test_slots_are_gapless_with_odd_rows(spark):
    rows = documents(n=300)
    got = assign_shards(spark.createDataFrame(rows, SCHEMA), 4, block_rows=10).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(spark.createDataFrame([], SCHEMA), 4).count() == 0
