"""Finding benchmark passages in training documents with a positional inverted index.

The index lists for every word of the documents where it stands: document and position, sorted
by word. Each task writes the lists of its own documents, so that building the index moves no rows. The
words of each document are kept in their order beside it.

A window of benchmark words is looked up by its rarest words. Their lists are shifted by
the places that the words have in the benchmark and intersected: only where two of them agree can the
window occur. There, the words around are compared. An index answers any number of benchmarks.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.text import ascii_lower, stored_tidily, version, words
from offerlake.storage import stored

# Separators between words: every ASCII character that is neither letter nor digit (after lower-casing).
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


class PositionalIndex(NamedTuple):
    """documents: doc (number), id, version, words (hashes in order). postings: term (hash), doc, pos."""

    documents: DataFrame
    postings: DataFrame


def _words(text: Column) -> Column:
    return F.transform(words(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: F.xxhash64(w))


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> PositionalIndex:
    """Stores the index of all words of ``docs``. Words are told apart by 64-bit hashes."""
    text = F.coalesce(text_col, F.lit(""))
    documents = stored(docs.select(
        F.monotonically_increasing_id().alias("doc"), F.col(id_col).alias("id"), version(text).alias("version"),
        _words(text).alias("words")), "indexed_documents")
    places = documents.select("doc", F.posexplode("words").alias("pos", "term"))
    return PositionalIndex(documents, stored(places.select("term", "doc", "pos").sortWithinPartitions("term"), "postings"))


def _lookups(items: DataFrame, postings: DataFrame, spare: Column) -> DataFrame:
    """term, no and at (place in the item) of the rarest words of every window, two more than ``spare``.
    Words that no document holds are left out."""
    placed = items.select("no", F.posexplode("words").alias("at", "term"))
    counts = postings.join(placed.select("term").distinct(), "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    ranked = placed.join(counts, "term").groupBy("no").agg(F.collect_list(F.struct("n", "at", "term")).alias("ranked"))
    starts = F.sequence(F.lit(0), F.size("words") - F.col("width"))

    def rarest(start: Column) -> Column:
        inside = F.filter("ranked", lambda w: (w["at"] >= start) & (w["at"] < start + F.col("width")))
        return F.slice(F.array_sort(inside), 1, spare + 2)

    picked = F.array_distinct(F.flatten(F.transform(starts, rarest)))
    return items.join(ranked, "no").select("no", (F.size("words") == 1).alias("single"), F.inline(picked)).drop("n")


def _intersect(lookups: DataFrame, postings: DataFrame, reach: int) -> DataFrame:
    """no, at, doc and pos where two words of an item stand about as far apart in a document as in
    the item, or where its single word stands. Places may repeat."""
    start, span = F.col("pos") - F.col("at"), 4 * reach + 2
    # Starts that differ by half a span or less share one of two overlapping ranges.
    ranges = F.array(F.floor(start / span) * 2, F.floor(start / span + 0.5) * 2 + 1)
    shifted = postings.join(lookups, "term").select("no", "single", "doc", "at", "pos", F.explode(ranges).alias("range"))
    met = shifted.groupBy("doc", "no", "range").agg(
        F.collect_list(F.struct("at", "pos")).alias("places"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.first("single").alias("single"))
    return met.where("single or first < last").select("doc", "no", F.inline("places"))


def _around(tokens: Column, i: Column, reach: int) -> dict[str, Column]:
    """Up to ``reach`` words before position ``i`` (nearest first) and after it."""
    before = F.slice(tokens, F.greatest(i - reach + 1, F.lit(1)), F.least(i, F.lit(reach)))
    return {"before": F.reverse(before), "after": F.slice(tokens, i + 2, reach)}


def _agreement(a: str, b: str) -> Column:
    """Number of equal elements at the start of two arrays."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(same, False)
    return F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is worked out once however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _close(near_share: float) -> Column:
    """True if ``near_share`` of the words of a window around a place stand around it in the document."""
    here = F.array("term")
    region, near = F.concat(F.reverse("before"), here, "after"), F.concat("doc_before", here, "doc_after")
    present = _once(near, lambda n: F.transform(region, lambda w: F.array_contains(n, w).cast("int")))
    least = near_share * F.col("width")

    def any_window(p: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(p) - F.col("width") + 1)
        held = lambda s: F.aggregate(F.slice(p, s, F.col("width")), F.lit(0), lambda a, b: a + b)
        return (F.aggregate(p, F.lit(0), lambda a, b: a + b) >= least) & F.exists(starts, lambda s: held(s) >= least)

    return _once(present, any_window)


def _covered(spans: Column) -> Column:
    """Number of positions in the union of sorted (first, last) spans."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("n"))

    def add(s: Column, span: Column) -> Column:
        fresh = span["last"] - F.greatest(span["first"] - 1, s["last"])
        return F.struct(F.greatest(s["last"], span["last"]).alias("last"),
                        (s["n"] + F.greatest(fresh, F.lit(0))).alias("n"))

    return F.aggregate(spans, start, add, lambda s: s["n"])


def find_passages(index: PositionalIndex, benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
                  window: int = 13, near_share: float = 0.8) -> DataFrame:
    """Benchmark passages in each indexed document.

    Returns id, version (hash of the text), n_words, n_hit (words inside an occurrence of
    ``window`` consecutive words of an item, or of a whole shorter item), items (sorted
    distinct ids of those items as text) and near_items (items of which ``near_share`` of
    the words of a window stand within a window's length of each other, in any order). One row per document; rows
    with equal id (null included) and text are one document. Null and empty texts have no
    words. Items without an id count for n_hit but are not listed. Other columns are ignored.
    """
    read = benchmark.select(F.col(item_col).cast("string").alias("item"), _words(F.col(text_col)).alias("words"))
    width = F.least(F.size("words"), F.lit(window))
    items = stored(read.where(F.size("words") > 0).distinct().select(
        F.monotonically_increasing_id().alias("no"), "item", "words", width.alias("width")), "benchmark_items")
    spare = F.col("width") - F.ceil(near_share * F.col("width")).cast("int")
    lookups = stored(_lookups(items, index.postings, spare), "benchmark_lookups")
    met = _intersect(lookups, index.postings, window - 1)
    by_doc = stored_tidily(met.groupBy("doc").agg(F.collect_set(F.struct("no", "at", "pos")).alias("places")), "benchmark_places")

    tokens = F.col("words")
    in_doc = [c.alias("doc_" + n) for n, c in _around(tokens, F.col("pos"), window - 1).items()]
    read_there = index.documents.select("doc", "words").join(by_doc, "doc").select("doc", "words", F.inline("places")).select(
        "doc", "no", "at", "pos", F.get(tokens, F.col("pos")).alias("term"), *in_doc)
    in_item = [c.alias(n) for n, c in _around(tokens, F.col("at"), window - 1).items()]
    laid = read_there.join(items, "no").select("*", *in_item).select(
        "doc", "pos", "item", "width", _agreement("before", "doc_before").alias("left"),
        _agreement("after", "doc_after").alias("right"), _close(near_share).alias("near"),
    ).withColumn("exact", F.col("left") + F.col("right") + 1 >= F.col("width")).where("exact or near")
    span = F.struct((F.col("pos") - F.col("left")).alias("first"), (F.col("pos") + F.col("right")).alias("last"))
    hits = laid.groupBy("doc").agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), span))).alias("spans"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
        F.array_sort(F.collect_set(F.when(F.col("near"), F.col("item")))).alias("near_items"),
    )
    all_docs = index.documents.select("doc", "id", "version", F.size("words").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return all_docs.join(hits, "doc", "left").dropDuplicates(["id", "version"]).select(
        "id", "version", "n_words", F.coalesce(_covered(F.col("spans")), F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                       near_share: float = 0.8) -> DataFrame:
    """Indexes ``docs`` and returns what :func:`find_passages` finds there, with the id under its own name."""
    index = index_documents(docs, id_col, text_col)
    return find_passages(index, benchmark, item_col, item_text_col, window, near_share).withColumnRenamed("id", id_col)


def contaminated(share: int = 20) -> Column:
    """True if at least one word in ``share`` is inside a benchmark passage."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))
