"""Removing lines that many documents share (menus, license headers, cookie notices).

The text never takes part in counting. Each line becomes a 128-bit hash of its key;
hashes are range-partitioned together with document and position, so that a line found
in every document is spread over many tasks. A sorted pass keeps the first occurrence
of each key in each document, and those are counted per key. The lines of frequent keys
then come back as one compressed bitmap per document, which is applied to its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.text import BLANKS, ascii_lower, attach, version
from offerlake.storage import stored

_DOC = ["id", "version"]
_KEY = ["h1", "h2"]


def _documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), version(text).alias("version"), text.alias("text"))


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line that counts: document, position, and the hash of its key, which is
    the line without blanks at its ends and with A-Z lower-cased."""
    placed = docs.select(*_DOC, F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    keyed = placed.select(*_DOC, "pos", ascii_lower(F.btrim("line", F.lit(BLANKS))).alias("key"))
    return keyed.where(F.length("key") >= min_chars).select(
        *_DOC, "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )


def frequent_keys(hashes: DataFrame, min_docs: int) -> DataFrame:
    """Hashes of the keys found in at least ``min_docs`` documents."""
    spread = hashes.repartitionByRange(*_KEY, *_DOC)
    nth = F.row_number().over(Window.partitionBy(*_KEY, *_DOC).orderBy("pos"))
    first = spread.withColumn("nth", nth).where(F.col("nth") == 1)
    return first.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") >= min_docs).select(*_KEY)


def keep_bitmaps(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``keep`` per document that loses lines: bit i % 64 of element i div 64 is 1 if line i
    stays. Elements after the last dropped line are left out."""
    hashes = line_hashes(docs, min_chars)
    frequent = stored(frequent_keys(hashes, min_docs), "frequent_lines")
    blocks = hashes.join(frequent, _KEY).groupBy(*_DOC, F.expr("pos div 64").cast("int").alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("drop")
    )
    packed = blocks.groupBy(*_DOC).agg(
        F.map_from_entries(F.collect_list(F.struct("block", "drop"))).alias("drops"), F.max("block").alias("last")
    )
    keep = F.transform(
        F.sequence(F.lit(0), F.col("last")),
        lambda b: F.bitwise_not(F.coalesce(F.try_element_at("drops", b), F.lit(0).cast("long"))),
    )
    return packed.select(*_DOC, keep.alias("keep"))


def _stays(i: Column) -> Column:
    return F.coalesce(F.getbit(F.get("keep", F.floor(i / 64).cast("int")), i % 64), F.lit(1)) == 1


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 1, min_docs: int = 10) -> DataFrame:
    """Drops every line whose key has ``min_chars`` characters or more and occurs in at
    least ``min_docs`` documents, in all of them.

    Returns ``id_col``, n_lines (before), n_dropped and kept, the remaining lines joined
    by line feeds, for each row of ``docs``. A null text is one empty line. Rows with equal
    id (null included) and text count as one document. Other columns are ignored.
    """
    texts = _documents(docs, id_col, text_col)
    keep = keep_bitmaps(texts, min_chars, min_docs)
    cut = attach(texts, keep).select(
        "id", "text", F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.when(F.col("keep").isNotNull(), F.filter(F.split("text", "\n"), lambda line, i: _stays(i))).alias("left"),
    )
    return cut.select(
        F.col("id").alias(id_col), "n_lines",
        F.coalesce(F.col("n_lines") - F.size("left"), F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(F.array_join("left", "\n"), F.col("text")).alias("kept"),
    )
