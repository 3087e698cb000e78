"""Mixing sources to target weights.

A document may belong to several sources. Documents are summed by membership pattern
(the set of their sources), and a small flow network routes the words of each pattern
to the quotas of its sources. Taking a pattern's words a second or third time costs more
than taking fresh words, so the flow repeats documents only where fresh ones run out.
Whole documents are then selected in a seeded order until each pattern's flow is met.

Only one row per pattern reaches the driver.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Seeded order is cut into this many blocks per pattern, each sorted by its own task.
_BLOCKS = 4096


def quotas(sizes: dict, weights: dict, total: float, max_repeats: int) -> dict:
    """Shares ``total`` words among sources by weight. No source gets more than
    ``max_repeats`` times its size; what it cannot take is shared by the others."""
    fixed: dict = {}
    open_ = {s for s in sizes if weights.get(s, 0) > 0}
    while open_:
        per_weight = (total - sum(fixed.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * per_weight > max_repeats * sizes[s]}
        fixed |= {s: float(max_repeats * sizes[s]) for s in full}
        open_ -= full
        if not full:
            fixed |= {s: weights[s] * per_weight for s in open_}
            break
    return {s: fixed.get(s, 0.0) for s in sizes}


def route(patterns: dict, wanted: dict, max_repeats: int) -> dict:
    """Words to take from each pattern (a tuple of sources) so that the sources get what is
    ``wanted``, at the least repetition.

    Costs lie on a pattern's words alone and rise with each repetition, so the cheapest
    way to send more is always over the lowest repetition that still reaches a quota:
    capacity is opened one repetition at a time, and flow is sent on shortest
    augmenting paths, which may move earlier words to another source.

    Paths are searched among the sources, of which there are few, and not among the patterns. Sources
    from which no open quota can be reached stay so, and are left out of later searches.
    """
    sent: dict = defaultdict(int)  # pattern, source: words
    movable: dict = defaultdict(lambda: defaultdict(dict))  # from source, to source: patterns that could move words
    taken = dict.fromkeys(patterns, 0)
    room = {s: int(w) for s, w in wanted.items()}
    closed: set = set()

    def send(p, s, words):
        before = sent[p, s]
        sent[p, s] += words
        for other in p:
            if other != s and not before:
                movable[s][other][p] = None
            elif other != s and not sent[p, s]:
                del movable[s][other][p]

    def find_path(p):
        """Sources from one of ``p`` to one with room, each of whose words can move to the next."""
        came = {s: None for s in p if s not in closed}
        queue = deque(came)
        while queue:
            at = queue.popleft()
            if room.get(at, 0) > 0:
                path = [at]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]][0])
                return path[::-1]
            for step, movers in movable[at].items():
                if movers and step not in came and step not in closed:
                    came[step] = (at,)
                    queue.append(step)
        closed.update(came)
        return None

    for repeat in range(1, max_repeats + 1):
        for p in patterns:
            while (spare := repeat * patterns[p] - taken[p]) > 0 and (path := find_path(p)):
                amount = min(spare, room[path[-1]])
                moves = []
                for source, target in zip(path, path[1:]):
                    movers, words = [], 0
                    for q in movable[source][target]:
                        movers.append(q)
                        words += sent[q, source]
                        if words >= amount:
                            break
                    amount = min(amount, words)
                    moves.append((source, target, movers))
                for source, target, movers in reversed(moves):
                    left = amount
                    for q in movers:
                        words = min(left, sent[q, source])
                        if words:
                            send(q, source, -words)
                            send(q, target, words)
                            left -= words
                send(p, path[0], amount)
                room[path[-1]] -= amount
                taken[p] += amount
    return taken


def mix_sources(docs: DataFrame, weights, id_col: str = "doc_id", sources_col: str = "sources",
                size_col: str = "size", max_repeats: int = 3, seed: int = 7, max_patterns: int = 100_000):
    """How often to take each document so that sources reach their target shares.

    ``docs`` has an id, an array of sources and a size of 0 or more words (null: 0).
    ``weights`` gives the weight of every source: a dict, or a function from the list of
    sources to one. Sources share the total size of all documents by weight.

    Returns (copies, figures). ``copies`` has id, pattern, size and copies (0 to
    ``max_repeats``) per row of ``docs``; a null source is a source like any other, and rows
    without sources or words are never taken. ``figures`` is a dict from source to (size, target).
    The same rows and seed give the same selection; the order of rows does not matter.
    Raises ValueError beyond ``max_patterns`` different sets of sources.
    """
    members = F.array_sort(F.array_distinct(F.coalesce(sources_col, F.array().cast("array<string>"))))
    rows = docs.select(
        F.col(id_col).alias("id"), members.alias("members"),
        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"),
    ).withColumn("pattern", F.to_json("members"))
    sums = rows.groupBy("pattern").agg(F.first("members").alias("members"), F.sum("size").alias("size"))
    found = sums.limit(max_patterns + 1).collect()
    if len(found) > max_patterns:
        raise ValueError(f"documents have more than {max_patterns} different sets of sources")

    names = {tuple(r["members"]): r["pattern"] for r in found}
    patterns = {tuple(r["members"]): r["size"] for r in sorted(found, key=lambda r: r["pattern"])}
    sizes: dict = defaultdict(int)
    for p, size in patterns.items():
        for s in p:
            sizes[s] += size
    weights = weights(list(sizes)) if callable(weights) else weights
    wanted = quotas(sizes, weights, sum(patterns.values()), max_repeats)
    taken = route(patterns, wanted, max_repeats)
    plan = docs.sparkSession.createDataFrame(
        [(names[p], taken[p] // max(size, 1), taken[p] % max(size, 1)) for p, size in patterns.items()],
        "pattern string, full long, rest long",
    )

    drawn = rows.withColumn("draw", F.xxhash64(F.lit(seed), "id")).withColumn(
        "block", F.pmod(F.shiftrightunsigned("draw", 32), F.lit(_BLOCKS)))
    blocks = drawn.groupBy("pattern", "block").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("pattern").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    cuts = blocks.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words").join(plan, "pattern")
    within = Window.partitionBy("pattern", "block").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = drawn.withColumn("upto", F.sum("size").over(within)).join(cuts, ["pattern", "block"])
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    more = F.when(middle < F.col("rest"), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("full") + more).otherwise(0)
    return placed.select(F.col("id").alias(id_col), "pattern", "size", copies.cast("int").alias("copies")), {
        s: (sizes[s], wanted[s]) for s in sizes}
