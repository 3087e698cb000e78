"""How the wording of sources differs, language by language.

Every kept term has a row: the sources that use it, in order, with their shares. Equal rows
are counted once. Sorted, the rows form a frequent-pattern tree whose nodes are their
shared beginnings. Two sources' divergence starts from the value it has if neither uses any
term. Nodes then add what their terms change, once for each pair of a node and
one of its ancestors however many terms pass through both.

Shares are whole numbers, billionths plus one, so that all results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.batches import Words, byte_set, slices
from offerlake.storage import stored

# Text bytes counted at once, and pairs of a node and an ancestor evaluated at once.
_SLICE = 1 << 23
_PAIRS = 1 << 20
# Terms consist of ASCII letters and of all characters beyond ASCII.
_BREAKS = byte_set((0, 64), (91, 96), (123, 127))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences (n) and documents (docs) of each term by language and source."""
    for batch in slices(batches, "text", _SLICE):
        words = Words(batch["text"], _BREAKS)
        number, names = words.encode()
        if not len(number):
            continue
        lang, source = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        in_text, n = np.unique(words.text * len(names) + number, return_counts=True)
        text, term = np.divmod(in_text, len(names))
        keys, at, docs = np.unique(group[text] * len(names) + term, return_inverse=True, return_counts=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, at, n)
        group, term = np.divmod(keys, len(names))
        where, one = np.divmod(group, len(source.dictionary))
        yield pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(where)), source.dictionary.take(pa.array(one)),
             pc.utf8_rtrim(names, " ").cast(pa.string()).take(pa.array(term)), pa.array(total), pa.array(docs)],
            ["lang", "source", "term", "n", "docs"])


def distance(p, q):
    """Chi-square distance of a share from the one expected; columns or whole numbers."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), q)
    return (p - q) * (p - q) // q


def _share(n: Column, total: Column, terms: Column) -> Column:
    """One more than the billionths that a term holds of a group's words, all counts being one higher."""
    billion = F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", (n + 1).cast("decimal(19,0)") * billion, (total + terms).cast("decimal(20,0)")) + 1


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """lang, term, source, n and in_lang (n of all sources), for terms in ``min_docs`` documents of the language."""
    counted = docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    rows = by_source.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "n")).alias("items"), F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"))
    return rows.where(F.col("docs") >= min_docs).select("lang", "term", "in_lang", F.inline("items"))


def source_groups(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Each lang and source of ``docs``, with total (its words), terms and lang_total (of its language), and base,
    the share of a term that it doesn't use."""
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = counts.groupBy("lang", "term").agg(F.first("in_lang").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    found = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
    filled = found.na.fill(0, ["total", "terms", "lang_total"])
    base = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))
    return filled.withColumn("base", base)


def _tree_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walks sorted rows (lang, items, n) as a tree. A node exists for each beginning that a row does not
    share with the row before it; its weight is the n of all rows that share it."""
    for batch in batches:
        items = batch["items"]
        first = np.asarray(items.offsets, np.int64) - items.offsets[0].as_py()
        flat = items.flatten()
        p, base = flat.field("p").to_numpy(), flat.field("base").to_numpy()
        names = flat.field("source").dictionary_encode()
        source = names.indices.to_numpy().astype(np.int64)
        langs = batch["lang"].dictionary_encode()
        lang, n, size = langs.indices.to_numpy().astype(np.int64), batch["n"].to_numpy(), np.diff(first)
        same = np.append(False, lang[1:] == lang[:-1])  # with the row before, down to the present depth
        rows, depths, weights = [], [], []
        for depth in range(size.max(initial=0)):
            long = size > depth
            here = np.where(long, first[:-1] + depth, 0)
            before = np.append(0, here[:-1])
            same &= long & np.append(False, long[:-1]) & (source[here] == source[before]) & (p[here] == p[before])
            new = np.flatnonzero(~same)
            weight = np.add.reduceat(np.where(long, n, 0), new)
            rows.append(new[long[new]])
            weights.append(weight[long[new]])
            depths.append(np.full(len(rows[-1]), depth))
        if not rows:
            continue
        row, depth, weight = map(np.concatenate, (rows, depths, weights))
        part = np.cumsum(depth) // _PAIRS
        for nodes in np.split(np.arange(len(row)), np.flatnonzero(np.diff(part)) + 1):
            node = np.repeat(nodes, depth[nodes])
            ancestor = np.arange(len(node)) - np.repeat(np.cumsum(depth[nodes]) - depth[nodes], depth[nodes])
            x, y = first[row[node]] + depth[node], first[row[node]] + ancestor
            for a, b in ((x, y), (y, x)):
                change = distance(p[a], p[b]) - distance(p[a], base[b]) - distance(base[a], p[b]) + distance(base[a], base[b])
                keys, at = np.unique((lang[row[node]] * len(names.dictionary) + source[a]) * len(names.dictionary) + source[b],
                                     return_inverse=True)
                value = np.zeros(len(keys), np.int64)
                np.add.at(value, at, change * weight[node])
                rest, other = np.divmod(keys, max(len(names.dictionary), 1))
                where, one = np.divmod(rest, max(len(names.dictionary), 1))
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(where)), names.dictionary.take(pa.array(one)),
                     names.dictionary.take(pa.array(other)), pa.array(value)], ["lang", "source", "item", "value"])


def pair_divergence(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (another source) and value, the distance of the first from the second over all terms.

    ``shares`` has lang, term, source, p and base for each term that a source uses."""
    paths = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "p", "base"))).alias("items"))
    rows = stored(paths.groupBy("lang", "items").agg(F.count(F.lit(1)).alias("n")), "term_rows")
    tree = rows.repartitionByRange("lang", "items").sortWithinPartitions("lang", "items")
    both = tree.mapInArrow(_tree_corrections, "lang string, source string, item string, value long")

    other = groups.select("lang", F.col("source").alias("item"), F.col("base").alias("other"))
    here, there = F.col("base"), F.col("other")
    nothing = groups.join(other, "lang").where(F.col("source") != F.col("item")).select(
        "lang", "source", "item", F.coalesce(F.col("terms") * distance(here, there), F.lit(0)).alias("value"))
    used = shares.groupBy("lang", "source", "p", "base").agg(F.count(F.lit(1)).alias("n")).join(other, "lang").where(
        F.col("source") != F.col("item"))
    p, n = F.col("p"), F.col("n")
    alone = used.select("lang", F.inline(F.array(
        F.struct("source", "item", (n * (distance(p, there) - distance(here, there))).alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"),
                 (n * (distance(there, p) - distance(there, here))).alias("value")))))
    return nothing.unionByName(alone).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_docs: int = 3, top: int = 200) -> DataFrame:
    """What sets each source apart from the others of its language, and how far.

    Terms are runs of letters or characters beyond ASCII, A-Z lower-cased, found in ``min_docs`` documents of the
    language. Returns lang, source, part, item, value and rank. Part ``pair`` has every other source; part
    ``term`` the ``top`` terms that the source uses more than its language does. Ties go by item.

    Null texts, languages and sources count as empty ones; sources without terms take part; repeated rows
    count each. Other columns are ignored.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = stored(term_counts(texts, min_docs), "term_counts")
    groups = stored(source_groups(texts, counts), "source_groups")
    total, terms = F.col("total"), F.col("terms")
    used = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "base", _share(F.col("n"), total, terms).alias("p"),
        _share(F.col("in_lang"), F.col("lang_total"), terms).alias("q"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = F.row_number().over(order).alias("rank")
    more = used.where(F.col("p") > F.col("q")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    pairs = pair_divergence(used, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.select("*", ranked).unionByName(more.select("*", ranked).where(F.col("rank") <= top))
