"""Column expressions and storage shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.storage import stored

# Blank characters that separate words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\f\r"
BLANK_CLASS = r"[\x20\x09-\x0D]"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column, separator: str = BLANK_CLASS) -> Column:
    """Maximal runs of characters outside ``separator`` (a character class); null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator + "+"), "")


def word_count(text: Column) -> Column:
    """Number of blank-separated words, as a long; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def version(text: Column) -> Column:
    """Tells texts under one id apart: rows with equal id and text are one document."""
    return F.xxhash64(text)


def attach(rows: DataFrame, results: DataFrame, keys: tuple[str, ...] = ("id", "version")) -> DataFrame:
    """``rows`` with the result that has the same keys, if any; null keys are equal."""
    renamed = results.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return rows.join(renamed, same, "left").drop(*[f"_{k}" for k in keys])


def stored_tidily(df: DataFrame, label: str) -> DataFrame:
    """Stores ``df``; Spark then removes the shuffle files of that, which nothing reads again."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return stored(df.select("*"), label)
    finally:
        conf.set(name, before)
