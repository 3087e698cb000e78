"""Near-copies of offer descriptions under different ids, found exactly.

A description becomes the set of its word 3-shingles, kept as 64-bit hashes. Identical
sets are collapsed first. The shingles of each set are ordered from the rarest to the most
common one overall. Two sets with a high Jaccard index must meet early in this order: what
follows the first shingle they share has to be long enough for the overlap that
the index asks for. So only the rarest shingles of each set are joined, by short rows of
shingle, place and size, and wording that many offers share brings no sets together.
Every candidate pair is then verified on the whole sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.storage import stored

SHINGLE = 3
# Keeps rounding from dropping a pair at the threshold.
_MARGIN = 1e-6


def words_of(description) -> "F.Column":
    """Maximal runs of letters or digits of the lower-cased text."""
    return F.filter(F.split(F.lower(description), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(words) -> "F.Column":
    """Distinct runs of three consecutive words; ``words`` must be a column reference,
    since the lambda below reads it once per position."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1)))
    grams = F.transform(starts, lambda i: F.array_join(F.slice(words, i, SHINGLE), " "))
    return F.when(F.size(words) >= SHINGLE, F.array_distinct(grams))


def _rarest_first(sets: DataFrame, threshold: float) -> DataFrame:
    """shingle, set, size and place (from 0) of the shingles at which a set can first meet one that is alike."""
    held = sets.select("set", F.size("sh").alias("size"), F.explode("sh").alias("shingle"))
    counts = stored(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")), "near_copies")
    ranked = held.join(counts, "shingle").groupBy("set", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("ranked"))
    early = F.slice("ranked", 1, F.floor((1 - threshold) * F.col("size") + _MARGIN).cast("int") + 1)
    return ranked.select("set", "size", F.posexplode(early).alias("place", "s")).select("s.shingle", "set", "size", "place")


def near_duplicate_pairs(units: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs (id_a < id_b, similarity) of ids with descriptions at Jaccard >= threshold.

    ``units`` has offer_id and description.
    """
    worded = units.select("offer_id", words_of(F.col("description")).alias("words")).where(F.size("words") >= SHINGLE)
    hashed = worded.select("offer_id", F.array_sort(F.transform(shingles(F.col("words")), lambda s: F.xxhash64(s))).alias("sh"))
    keyed = stored(hashed.withColumn("key", F.md5(F.array_join("sh", ","))), "near_copies")
    sets = stored(keyed.groupBy("key").agg(F.first("sh").alias("sh")).withColumn("set", F.monotonically_increasing_id()), "near_copies")
    ids = keyed.select("key", "offer_id").distinct().join(sets.select("key", "set"), "key")

    early = stored(_rarest_first(sets, threshold), "near_copies")
    a, b = (early.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("set", "size", "place")]) for side in "ab")
    left = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    enough = left * (1 + threshold) + _MARGIN >= threshold * (F.col("size_a") + F.col("size_b"))
    candidates = a.join(b, "shingle").where((F.col("set_a") < F.col("set_b")) & enough).select(
        F.col("set_a").alias("a"), F.col("set_b").alias("b")).distinct()

    sa = sets.select(F.col("set").alias("a"), F.col("sh").alias("sa"))
    sb = sets.select(F.col("set").alias("b"), F.col("sh").alias("sb"))
    scored = stored(candidates, "near_copies").join(sa, "a").join(sb, "b").select(
        "a", "b",
        (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("similarity"),
    ).where(F.col("similarity") >= threshold)

    ia = ids.select(F.col("set").alias("a"), F.col("offer_id").alias("ida"))
    ib = ids.select(F.col("set").alias("b"), F.col("offer_id").alias("idb"))
    across = scored.join(ia, "a").join(ib, "b").select("ida", "idb", "similarity")
    same = ia.join(ib, F.col("a") == F.col("b")).select("ida", "idb", F.lit(1.0).alias("similarity"))
    pairs = across.unionByName(same).where(F.col("ida") != F.col("idb"))
    ordered = pairs.select(
        F.least("ida", "idb").alias("id_a"), F.greatest("ida", "idb").alias("id_b"), "similarity"
    )
    return ordered.groupBy("id_a", "id_b").agg(F.max("similarity").cast("double").alias("similarity"))
