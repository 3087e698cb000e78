"""Connected components of a graph given as an edge table.

Alternates two steps until nothing changes. In the first, every node links its larger
neighbours to the smallest node it knows; in the second, it links itself and its
smaller neighbours to the smallest of them. Both keep the components as they are and
shrink the distances, so that long chains collapse to stars in a number of rounds that
grows with the logarithm of their length. There is no cap on rounds.

A hub may hold a large share of all edges: its minimum is found by a partial
aggregation, and minima and edges are both read from storage before they are joined,
so that Spark can split the hub's partition. Every step is written to shared storage,
which keeps plans short however many rounds it takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.storage import stored


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")).alias("h")
    ).first()
    return row["n"], row["h"]


def _link_larger(edges: DataFrame, rows: int) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "components", 2 * rows)
    return both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _link_smaller(edges: DataFrame, rows: int) -> DataFrame:
    least = stored(edges.groupBy("u").agg(F.min("v").alias("m")), "components", rows)
    moved = edges.join(least, "u").where(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))


def component_labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the smallest node of its component) for every node that
    an edge (``a``, ``b``) ties to a smaller one. The smallest nodes themselves, and
    nodes without edges, have no row; edges with a null end or equal ends are ignored."""
    stars = stored(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "components",
    )
    before = None
    while before != (now := _fingerprint(stars)):
        before = now
        if now[0] == 0:
            break
        # Neither step makes more edges than there were.
        stars = stored(_link_larger(stars, now[0]).distinct(), "components", now[0])
        stars = stored(_link_smaller(stars, now[0]).distinct(), "components", now[0])
    return stars.select(F.col("u").alias("node"), F.col("v").alias("label"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``label``, the smallest node of its component, for each ``node`` of ``nodes``."""
    return nodes.join(component_labels(edges), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label")
    )
