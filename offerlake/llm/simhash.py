"""Near-duplicate documents by SimHash, compared exactly.

A fingerprint has 64 bits; each is the majority vote of the hashes of the document's word
runs. Equal fingerprints are collapsed, and the rest are compared in tiles. A tile
holds fingerprints with the same number of set bits. Numbers that lie further apart
than the radius rule out all pairs of two tiles, which are then never brought together.
Within a pair of tiles, the set bits of the lower half narrow the search once more.

A task returns a tree for each group it finds, not its pairs, so that thousands of
near-copies cost thousands of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.text import ascii_lower, version, words
from offerlake.llm.tiles import Forest
from offerlake.operators.components import component_labels
from offerlake.storage import stored

# Fingerprints in a tile, and cells compared at once.
TILE = 1 << 15
_CELLS = 1 << 18


def majority(hashes: pa.Array) -> pa.Array:
    """For each list of 64-bit hashes, the bits set in more than half of them."""
    lists = hashes.fill_null([]) if hashes.null_count else hashes
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    values = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).to_numpy(zero_copy_only=False).view(np.uint64)
    sizes = np.diff(offsets)
    full = sizes > 0
    starts = (offsets[:-1] - offsets[0])[full]
    out = np.zeros(len(sizes), dtype=np.uint64)
    if len(starts):
        votes = np.zeros(len(starts), dtype=np.uint64)
        for bit in np.arange(64, dtype=np.uint64):
            counts = np.add.reduceat((values >> bit) & np.uint64(1), starts)
            votes |= (counts * np.uint64(2) > sizes[full].astype(np.uint64)).astype(np.uint64) << bit
        out[full] = votes
    return pa.array(out.view(np.int64))


def fingerprint(tokens: str, shingle: int) -> Column:
    """Fingerprint of a column of words: 0 if there are none; fewer than ``shingle`` words are
    one run. ``tokens`` must name a column, as it is read for every position."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - shingle + 1, F.lit(1)))
    runs = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(tokens, i, shingle), " ")))
    vote = F.arrow_udf(majority, "long")
    return vote(F.when(F.size(tokens) > 0, runs).otherwise(F.array().cast("array<long>")))


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of two tiles that differ in at most ``radius`` bits. All fingerprints of a
    tile have the same number of set bits."""
    if not len(a) or not len(b):
        return
    more = int(np.bitwise_count(b[0])) - int(np.bitwise_count(a[0]))
    low = np.uint64(0xFFFFFFFF)
    low_a, low_b = np.bitwise_count(a & low).astype(int), np.bitwise_count(b & low).astype(int)
    order_a, order_b = np.argsort(low_a, kind="stable"), np.argsort(low_b, kind="stable")
    sorted_low, sorted_b = low_b[order_b], b[order_b]
    for n in np.unique(low_a):
        rows = order_a[np.searchsorted(low_a[order_a], n):np.searchsorted(low_a[order_a], n, "right")]
        # The halves differ by x and more - x bits at least, which together may not exceed the radius.
        first = np.searchsorted(sorted_low, n - (radius - more) // 2)
        last = np.searchsorted(sorted_low, n + (radius + more) // 2, "right")
        if first == last:
            continue
        step = max(1, _CELLS // (last - first))
        for i in range(0, len(rows), step):
            part = rows[i:i + step]
            x, y = np.nonzero(np.bitwise_count(a[part, None] ^ sorted_b[None, first:last]) <= radius)
            if len(x):
                yield part[x], order_b[first + y]


def _tile_links(radius: int):
    def links(pair: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        sides = [np.flatnonzero(rows["tile"].to_numpy() == t) for t in pair]
        forest = Forest(len(rows))
        for x, y in close_pairs(prints[sides[0]], prints[sides[1]], radius):
            forest.link(sides[0][x], sides[1][y])
        tied = forest.label != np.arange(len(rows))
        nodes = rows["node"].to_numpy()
        return pd.DataFrame({"a": nodes[tied], "b": nodes[forest.label[tied]]})

    return links


def link_fingerprints(prints: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Edges (a, b) that connect all nodes whose fingerprints differ in ``radius`` bits or
    fewer, possibly through others. ``prints`` has distinct fingerprints and a long node each."""
    counted = prints.withColumn("ones", F.bit_count("fingerprint"))
    sizes = {r["ones"]: r["count"] for r in counted.groupBy("ones").count().collect()}  # 65 rows at most
    tiles = F.array(*[F.lit(-(-sizes.get(n, 0) // tile)) for n in range(65)])
    own = F.pmod(F.xxhash64("fingerprint"), F.greatest(F.get(tiles, F.col("ones")), F.lit(1))) * 65 + F.col("ones")
    near = F.sequence(F.greatest(F.col("ones") - radius, F.lit(0)), F.least(F.col("ones") + radius, F.lit(64)))
    others = F.flatten(F.transform(near, lambda n: F.when(F.get(tiles, n) > 0, F.transform(
        F.sequence(F.lit(0), F.get(tiles, n) - 1), lambda i: (i * 65 + n).cast("long"))).otherwise(
            F.array().cast("array<long>"))))
    spread = counted.select("node", "fingerprint", own.alias("tile"), others.alias("others")).select(
        "node", "fingerprint", "tile", F.explode("others").alias("other"))
    paired = spread.withColumn("first", F.least("tile", "other")).withColumn("second", F.greatest("tile", "other"))
    return paired.groupBy("first", "second").applyInPandas(_tile_links(radius), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked by ``radius`` or fewer differing bits,
    directly or through others.

    Returns ``id_col``, version (hash of the text), fingerprint and component_id, the smallest id
    of the group, for each row of ``docs``. ids are integers. Texts without words, null
    included, have fingerprint 0 and are linked like any other. Rows that share an id are
    one document, and their texts are linked through it. A row without an id takes the group
    of its fingerprint, and links nothing if no row with an id has that fingerprint. Other
    columns are ignored.
    """
    text = F.coalesce(text_col, F.lit(""))
    tokens = docs.select(F.col(id_col).cast("long").alias("id"), version(text).alias("version"),
                         words(ascii_lower(text)).alias("tokens"))
    prints = stored(tokens.select("id", "version", fingerprint("tokens", shingle).alias("fingerprint")), "fingerprints")
    rows = prints.count()
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "fingerprints", rows)
    links = link_fingerprints(nodes.where(F.col("node").isNotNull()), radius)
    shared = prints.join(nodes, "fingerprint").where(F.col("id") != F.col("node"))
    repeated = prints.groupBy("id").agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most")).where(
        F.col("least") != F.col("most")).select("id")
    through = shared.join(repeated, "id").select(F.col("id").alias("a"), F.col("node").alias("b"))
    labels = component_labels(links.unionByName(through)).withColumnRenamed("node", "tied")
    groups = stored(nodes.join(labels, F.col("node") == F.col("tied"), "left").select(
        "fingerprint", F.coalesce("label", "node").alias("component_id")), "fingerprints", rows)
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_col), "version", "fingerprint", "component_id")
