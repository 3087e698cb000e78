"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes if it points closely enough to it. Directions
are built from two codebooks, one for each half of the dimensions, so that the few
that a vector passes are listed from sorted half scores instead of being tried one by one.
Vectors that pass a common filter are compared exactly.

A filter that many vectors pass is cut into blocks that are compared pair by pair in
separate tasks. A task returns link counts and a tree per group, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.tiles import Forest
from offerlake.operators.components import component_labels
from offerlake.storage import stored

# Code words per half; a filter is a pair of them.
WORDS = 512
# Filters of each rotation that a random vector passes on average, and the number of rotations.
# At cosine 0.93, two vectors share one with a probability of 0.9987.
FILTERS = 15
ROTATIONS = 4
# Less similar vectors would share a filter less often.
LEAST_THRESHOLD = 0.93
BLOCK = 2048
_LEAST_DIMS = 16
# Numbers in the vectors of one comparison task.
_TASK = 1 << 21
_KEY = ["label", "h1", "h2"]


@lru_cache
def codebooks(dims: int, rotation: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Code words for each half of the rotated dimensions, in the original ones, and the least
    score that passes."""
    rng = np.random.default_rng([dims, rotation])
    axes, cut = np.linalg.qr(rng.standard_normal((dims, dims)))[0], dims - dims // 2
    books = []
    for half in (axes[:, :cut], axes[:, cut:]):
        words = rng.standard_normal((WORDS, half.shape[1]))
        books.append(words / np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1e-12) @ half.T)
    x = rng.standard_normal((64, dims))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    scores = np.concatenate([(a[:, None] + b).ravel()[::4] for a, b in zip(x @ books[0].T, x @ books[1].T)])
    rank = max(1, int(len(scores) * FILTERS / WORDS**2))
    return *books, float(np.partition(scores, -rank)[-rank])


def passed_filters(x: np.ndarray) -> list[np.ndarray]:
    """Sorted numbers of all filters that each unit vector passes. The best words of the first
    half are tried in turn, each with the best of the second, until no pair can pass. Vectors too
    short for that share one filter, which compares them all."""
    if x.shape[1] < _LEAST_DIMS:
        return [np.zeros(1, int)] * len(x)
    rows, codes = [np.zeros(0, int)], [np.zeros(0, int)]
    for rotation in range(ROTATIONS):
        one, two, least = codebooks(x.shape[1], rotation)
        first, second = x @ one.T, x @ two.T
        order_1, order_2 = np.argsort(-first, axis=1), np.argsort(-second, axis=1)
        first, second = np.take_along_axis(first, order_1, 1), np.take_along_axis(second, order_2, 1)
        for rank in range(WORDS):
            enough = first[:, rank, None] + second >= least
            if not enough[:, 0].any():
                break
            row, at = np.nonzero(enough)
            rows.append(row)
            codes.append((rotation * WORDS + order_1[row, rank]) * WORDS + order_2[row, at])
    row, code = np.concatenate(rows), np.concatenate(codes)
    order = np.lexsort((code, row))
    return np.split(code[order], np.searchsorted(row[order], np.arange(1, len(x))))


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.diff(np.asarray(batch["vector"].offsets))
        for dims in np.unique(sizes):
            part = batch.filter(pa.array(sizes == dims))
            for i in range(0, len(part), 1024):
                rows = part.slice(i, 1024)
                x = rows["vector"].flatten().to_numpy().reshape(-1, dims)
                found = passed_filters(x / np.linalg.norm(x, axis=1, keepdims=True))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([f.astype(np.int32) for f in found], pa.list_(pa.int32()))],
                    [*rows.schema.names, "filters"])


def _first_common(filters: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest filter that both vectors of each pair pass. Rows are sorted and padded by -1."""
    out, open_ = np.full(len(a), -1), np.arange(len(a))
    for column in range(filters.shape[1]):
        value = filters[a[open_], column]
        hit = (filters[b[open_]] == value[:, None]).any(axis=1) & (value >= 0)
        out[open_[hit]] = value[hit]
        open_ = open_[~hit]
        if not len(open_):
            break
    return out


def _compare(threshold: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["label", "dims", "filter", "low", "high", "node"], ignore_index=True)
        tile = rows.groupby(["label", "dims", "filter", "low", "high"], sort=False).ngroup().to_numpy()
        out = []
        for own in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(tile)) + 1):
            if len(own) < 2:
                continue
            part = rows.iloc[own]
            x = np.stack(part["vector"].to_numpy())
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            a, b = np.nonzero(np.triu(x @ x.T >= threshold, 1))
            block = part["block"].to_numpy()
            if part["low"].iloc[0] != part["high"].iloc[0]:
                across = block[a] != block[b]
                a, b = a[across], b[across]
            if not len(a):
                continue
            lists = part["filters"].to_numpy()
            filters = np.full((len(lists), max(map(len, lists))), -1)
            for i, f in enumerate(lists):
                filters[i, :len(f)] = f
            once = _first_common(filters, a, b) == part["filter"].iloc[0]
            a, b = a[once], b[once]
            copies, nodes, forest = part["copies"].to_numpy(), part["node"].to_numpy(), Forest(len(part))
            forest.link(a, b)
            links = np.bincount(a, copies[b], len(part)) + np.bincount(b, copies[a], len(part))
            tied = links > 0
            out.append(pd.DataFrame({"node": nodes[tied], "root": nodes[forest.label[tied]],
                                     "links": links[tied].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"node": [], "root": [], "links": []}).astype("int64")

    return compare


def _links(vectors: DataFrame, threshold: float) -> DataFrame:
    """Link counts and tree edges among distinct vectors, from the filters they share."""
    listed = stored(vectors.mapInArrow(
        _filters, "node long, copies long, label string, vector array<double>, filters array<int>"), "cap_filters")
    passes = listed.select("*", F.size("vector").alias("dims"), F.explode("filters").alias("filter"))
    bucket = ["label", "dims", "filter"]
    shared = stored(passes.groupBy(*bucket).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1), "cap_filters", ROTATIONS * FILTERS * listed.count())
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    cut = passes.join(shared, bucket).withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    paired = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    total = shared.join(listed.select(F.size("vector").alias("dims")).distinct(), "dims").agg(
        F.sum(F.col("size") * F.ceil(F.col("size") / BLOCK) * F.col("dims"))).first()[0] or 0
    task = F.pmod(F.xxhash64(*bucket, "low", "high"), F.lit(int(total) // _TASK + 1))
    return paired.withColumn("task", task).groupBy("task").applyInPandas(
        _compare(threshold), "node long, root long, links long")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = 0.93) -> DataFrame:
    """Links vectors with equal labels and a cosine of ``threshold`` or more.

    Returns ``id_col``, n_links (other rows linked directly) and component_id (smallest id
    reachable, itself included) for each row. Every link is verified in double precision; a
    link at 0.93 is missed about once in 800 cases, closer ones less often. A lower ``threshold``
    raises ValueError, as more links would be missed. ids are integers, present and
    unique. Vectors that are null, empty, zero or hold null or non-finite numbers, and rows with
    a null label, are linked with nothing, as are vectors of different lengths. Equal
    vectors are compared once. Other columns are ignored.
    """
    if threshold < LEAST_THRESHOLD:
        raise ValueError(f"threshold {threshold} is below {LEAST_THRESHOLD}, the least that the filters are made for")
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = F.coalesce(sound & F.col(label_col).isNotNull(), F.lit(False))
    rows = stored(vectors.select(
        F.col(id_col).cast("long").alias("id"), F.when(usable, F.col(label_col).cast("string")).alias("label"),
        F.when(usable, vector).alias("vector"),
    ).withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), "vector")}), "vectors")
    same = stored(rows.where(F.col("label").isNotNull()).groupBy(*_KEY).agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "vectors", 16 * rows.count())
    found = stored(_links(same.select("node", "copies", "label", "vector"), threshold), "vector_links")
    labels = component_labels(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = stored(same.drop("vector").join(counts, "node", "left").join(labels.withColumnRenamed("label", "component"), "node", "left")
                    .select(*_KEY, "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                            F.coalesce("component", "node").alias("component_id")), "vector_links", same.count())
    return rows.drop("vector").join(groups, _KEY, "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
