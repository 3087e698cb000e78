"""Placing rows into shards with jump consistent hashing.

A row's key alone decides its shard for any number of shards; there is no table of
ring positions. When a shard is added, only the rows that belong into it move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Jumps that cover practically every key when there are many shards (about ln(shards) are needed).
_USUAL_JUMPS = 64


def _next_jump(key: Column, at: Column) -> Column:
    """The shard count from which a row now in shard ``at`` moves on."""
    draw = F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1
    return F.floor((at + 1) * F.lit(float(1 << 31)) / draw).cast("long")


def _jump(key: Column, state: Column, shards: int, steps: Column) -> Column:
    return F.aggregate(steps, state, lambda s, _: F.when(s["next"] >= shards, s).otherwise(
        F.struct(s["next"].alias("at"), _next_jump(key, s["next"]).alias("next"))))


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of a long ``key`` among ``shards``, from 0. Each jump leads to a higher shard,
    so ``shards`` jumps always suffice; the few rows that need more than usual go on."""
    zero = F.lit(0).cast("long")
    state = _jump(key, F.struct(zero.alias("at"), _next_jump(key, zero).alias("next")), shards,
                  F.sequence(F.lit(1), F.lit(min(shards, _USUAL_JUMPS))))
    if shards > _USUAL_JUMPS:
        rest = F.when(state["next"] < shards, F.sequence(F.lit(1), F.lit(shards))).otherwise(
            F.array().cast("array<int>"))
        state = _jump(key, state, shards, rest)
    return state["at"].cast("int")


def stable_key(id_col: str, text_col: str) -> Column:
    """The id decides; rows without an id go by their text."""
    return F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  block_rows: int = 1 << 18) -> DataFrame:
    """Adds shard, grown_shard (with one shard more) and slot to ``docs``.

    ``slot`` numbers the rows of a shard from 0 without gaps. Shards are numbered in hashed
    blocks of about ``block_rows`` rows, shifted by the sizes of the blocks before, so
    no task sorts a whole shard. Rows with a null id are placed by their text; repeated
    rows share a shard and take a slot each. Columns of ``docs`` that have the names of
    added ones are replaced.
    """
    blocks = docs.count() // (shards * block_rows) + 1
    key = stable_key(id_col, text_col)
    placed = docs.drop("shard", "grown_shard", "slot", "_key", "_block", "_before").withColumn("_key", key).withColumns({
        "shard": jump_shard(F.col("_key"), shards), "grown_shard": jump_shard(F.col("_key"), shards + 1),
        "_block": F.pmod(F.xxhash64("_key", F.lit(1)), F.lit(blocks)),
    })
    sizes = placed.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    nth = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_key", id_col))
    return placed.withColumn("slot", nth.cast("long") - 1).join(offsets, ["shard", "_block"]).withColumn(
        "slot", F.col("slot") + F.col("_before")).drop("_key", "_block", "_before")
