"""Document fingerprints that tell how much of two texts is the same, in the same order.

A text is walked from its start. At each tick of the clock the walk notes the character
it stands on, with the few that follow, and a coin that all texts share, drawn for this tick and this
character, says whether it moves on. Walks of two texts part at an edit and soon
meet again, after which they note the same characters at the same ticks. An edit
distance thus becomes the number of ticks at which two notes differ.

A fingerprint keeps one byte of the note at each of 64 sampled ticks. A sample is drawn evenly from the
whole walk, however long, such that walks of similar length mostly share it. Near copies
are then found where a few samples in a row agree, which those of near copies always do
somewhere, and verified by all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.text import version
from offerlake.llm.tiles import Forest
from offerlake.operators.components import component_labels
from offerlake.storage import stored

# Walks with coins of their own, the samples of each, and characters in a note.
WALKS = 2
SAMPLES = 32
_NOTE = 4
# Coins repeat after so many ticks; characters share coins with one in 256 others.
_PERIOD = 1 << 8
# Characters walked at once. Below so many texts a plain loop is faster than one over arrays.
_SLICE = 1 << 22
_FEW = 100
# Fingerprints in a tile, and pairs of them compared at once.
TILE = 1 << 12
_CELLS = 1 << 16


def _stays() -> np.ndarray:
    """How many ticks a walk stays on a character; numbered by walk, character and tick of arrival."""
    coins = np.random.default_rng(12).random((WALKS, 256, _PERIOD)) < 0.5
    coins[:, :, -1] = True
    move = np.where(coins, np.arange(_PERIOD), _PERIOD)
    stays = np.minimum.accumulate(move[:, :, ::-1], axis=2)[:, :, ::-1] - np.arange(_PERIOD) + 1
    return stays.ravel().astype(np.int32)


def _records() -> list[np.ndarray]:
    """For each sample the ticks that it takes in turn as walks get longer.

    A walk of n ticks has the last of them below n, which is spread evenly over the walk."""
    rng = np.random.default_rng(13)
    out = []
    for _ in range(WALKS * SAMPLES):
        ticks = [0]
        while ticks[-1] < 1 << 48:
            ticks.append(int((ticks[-1] + 1) / (1 - rng.random())))
        out.append(np.unique(ticks))
    return out


_STAYS, _RECORDS = _stays(), _records()


def _walk(coins: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The tick at which each walk leaves each character. All texts and walks advance together, one
    character at a time. ``coins`` is the place of each character's coins in the table of a walk."""
    left = np.zeros(WALKS * len(coins), np.int32)
    order = np.argsort(-size, kind="stable")
    walk = np.tile(np.arange(WALKS, dtype=np.int32), len(order))
    first, size = np.repeat(first[order], WALKS), np.repeat(size[order], WALKS)
    target, table = first + walk * len(coins), walk * len(_STAYS) // WALKS
    longer = len(size) - np.cumsum(np.bincount(size))  # walks over texts with more than i characters
    tick = np.zeros(len(size), np.int32)
    at = 0
    while at < len(longer) and longer[at] > _FEW:
        if longer[at] < len(tick):
            first, target, table, tick = (x[:longer[at]] for x in (first, target, table, tick))
        place = coins.take(first + at)
        place += table
        place += tick & (_PERIOD - 1)
        tick = tick + _STAYS.take(place)
        left[target + at] = tick
        at += 1
    stays = _STAYS.tolist() if at < len(longer) and longer[at] else []
    for i in range(longer[at] if stays else 0):
        rest = (coins[first[i] + at:first[i] + size[i]] + table[i]).tolist()
        ticks = accumulate(rest, lambda t, c: t + stays[c + (t & (_PERIOD - 1))], initial=int(tick[i]))
        left[target[i] + at:target[i] + size[i]] = list(ticks)[1:]
    return left.reshape(WALKS, -1)


def _fingerprints(texts: list[str]) -> np.ndarray:
    """One row of bytes for each text; an empty one has zeros."""
    gap = "\0" * _NOTE
    codes = np.frombuffer((gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    size = np.array([len(t) for t in texts])
    first = np.cumsum(size + _NOTE) - size - _NOTE
    notes = np.zeros(len(codes) - _NOTE + 1, np.uint64)
    for i in range(_NOTE):
        notes = notes * np.uint64(0x9E3779B97F4A7C15) + codes[i:len(notes) + i] + np.uint64(1)
    notes = (notes ^ notes >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(48)
    out = np.zeros((len(texts), WALKS * SAMPLES), np.uint8)
    full = np.flatnonzero(size)
    if not len(full):
        return out
    coin = (notes >> np.uint64(8)).astype(np.int32) * _PERIOD
    ends = first[full] + size[full] - 1
    for walk, left in enumerate(_walk(coin, first, size)):
        ticks = left[ends].astype(np.int64)
        before = np.cumsum(ticks) - ticks
        # One rising clock for all texts; gaps between texts take its value at their start.
        clock = np.maximum.accumulate(left + np.repeat(before, np.diff(first[full], append=len(left))) * (left > 0))
        for s in range(walk * SAMPLES, (walk + 1) * SAMPLES):
            sample = _RECORDS[s][np.searchsorted(_RECORDS[s], ticks) - 1]
            out[full, s] = notes[np.searchsorted(clock, before + sample, "right")].astype(np.uint8)
    return out


def _parts(texts: pa.Array) -> Iterator[list[str]]:
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // _SLICE)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(texts)]):
        yield pc.fill_null(texts.slice(start, end - start), "").to_pylist()


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    """Fingerprints of whole texts as 128 hex digits each. A null text counts as empty."""
    return pa.array([row.tobytes().hex() for part in _parts(texts) for row in _fingerprints(part)], pa.string())


def fingerprint(text: Column) -> Column:
    """:func:`fingerprint_texts` of a column."""

    def digits(texts: pa.Array) -> pa.Array:
        return fingerprint_texts(texts)

    return F.arrow_udf(digits, "string")(text)


def likeness(a: str, b: str) -> Column:
    """Share of samples in which two columns of fingerprints agree, from 0 to 1; null if one is null."""
    pairs = [F.substring(a, i, 2) == F.substring(b, i, 2) for i in range(1, 2 * WALKS * SAMPLES, 2)]
    return sum((p.cast("int") for p in pairs[1:]), pairs[0].cast("int")) / float(len(pairs))


def _crowd_links(most: int):
    """Links within parts of crowds, as a tree for each group found. ``apart`` is how many samples of a member
    differ from the first one's, so members whose numbers lie more than ``most`` apart can't be linked."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["band", "left", "right", "apart"], ignore_index=True)
        prints = np.frombuffer(bytes.fromhex("".join(rows["fingerprint"])), np.uint8).reshape(len(rows), -1)
        apart, nodes = rows["apart"].to_numpy(), rows["node"].to_numpy()
        starts = np.flatnonzero(~rows.duplicated(["band", "left", "right"]).to_numpy())
        found = []
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            forest, at = Forest(end - start), start + np.searchsorted(apart[start:end], most, "right")
            while at < end:
                low = start + np.searchsorted(apart[start:end], apart[at] - most)
                stop = min(end, at + max(1, _CELLS // (end - low)))
                differ = (prints[at:stop, None] != prints[None, low:stop]).view(np.uint64)
                x, y = np.nonzero(np.bitwise_count(differ).sum(2) <= most)
                forest.link(at - start + x, low - start + y)
                at = stop
            tied = np.flatnonzero(forest.label != np.arange(end - start))
            found.append((nodes[start + tied], nodes[start + forest.label[tied]]))
        return pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})

    return links


def link_fingerprints(prints: DataFrame, least: float, tile: int = TILE) -> DataFrame:
    """Edges (a, b) that connect all fingerprints with a likeness of ``least`` or more, possibly through others.
    ``prints`` has distinct ones and a long node each.

    Samples are cut into one band more than may differ, so that linked fingerprints share a whole band. Members of
    a band are compared with its first one. Those unlike it are then compared with the other members, in
    parts of two tiles, so that a crowd of near copies costs no more than its size and no task gets a whole crowd.
    """
    width = WALKS * SAMPLES
    most = sum((width - k) / width >= least for k in range(1, width + 1))
    cuts = [i * width // (most + 1) for i in range(most + 2)]
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("fingerprint", 2 * i + 1, 2 * (j - i))) for i, j in zip(cuts, cuts[1:])])
    spread = prints.select("node", F.explode(bands).alias("band"))
    first = spread.groupBy("band").agg(F.min("node").alias("other"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = spread.join(first, "band").where(F.col("node") != F.col("other"))
    for side, name in (("node", "fingerprint"), ("other", "first")):
        members = members.join(prints.select(F.col("node").alias(side), F.col("fingerprint").alias(name)), side)
    apart = F.round((1 - likeness("fingerprint", "first")) * width).cast("int")
    members = stored(members.select("band", "size", "node", "other", "fingerprint", apart.alias("apart")), "fingerprint_bands")
    near = members.where(F.col("apart") <= most).select(F.col("node").alias("a"), F.col("other").alias("b"))

    mixed = members.groupBy("band").agg(F.max("apart").alias("furthest")).where(F.col("furthest") > most).select("band")
    tiles = F.ceil(F.col("size") / tile).cast("int")
    own = F.pmod(F.xxhash64("node"), tiles).cast("int")
    others = F.when(tiles == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), tiles - 1), F.col("own")))
    parts = stored(members.join(mixed, "band").withColumn("own", own).withColumn("other", F.explode(others)).select(
        "band", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "node", "fingerprint", "apart"),
        "fingerprint_crowds")
    # Small parts share a group.
    group = F.pmod(F.xxhash64("band", "left", "right"), F.lit(parts.count() // tile + 1))
    return near.unionByName(parts.groupBy(group).applyInPandas(_crowd_links(most), "a long, b long"))


def near_copies(prints: DataFrame, id_col: str = "doc_id", least: float = 0.8) -> DataFrame:
    """Adds component_id to rows with a ``fingerprint``: the smallest id whose fingerprint is linked, directly or
    through others, by a likeness of ``least`` or more.

    Ids are integers. Rows with equal fingerprints are one group; a row without an id takes the group of
    its fingerprint, null if no other row has it. Rows that share an id are not linked by it.
    """
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(F.col(id_col).cast("long")).alias("smallest")).withColumn(
        "node", version(F.col("fingerprint"))), "fingerprints")
    labels = component_labels(link_fingerprints(nodes, least)).withColumnRenamed("node", "tied")
    tied = nodes.join(labels, F.col("node") == F.col("tied"), "left").withColumn("label", F.coalesce("label", "node"))
    tied = stored(tied.select("fingerprint", "label", "smallest"), "fingerprint_groups")
    smallest = tied.groupBy("label").agg(F.min("smallest").alias("component_id"))
    return prints.join(tied.join(smallest, "label").select("fingerprint", "component_id"), "fingerprint")
