"""Text expressions: missing values, case-folded matching, whole words, skills."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.rules import MISSING_SPELLINGS

# A character that may not touch a whole word: a Unicode letter, digit or '_'.
_WORD_CHAR = r"[\p{L}\p{N}_]"

# Blank text: nothing but white space (Unicode-aware, information separators included).
_BLANK = r"(?U)^[\s\x{1c}-\x{1f}]*\z"


def missing_to_null(col: Column | str, spellings: Iterable[str] = MISSING_SPELLINGS) -> Column:
    """NULL for the spellings upstream tools wrote for a missing value, else the text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*spellings), c)


def blank_to_null(col: Column | str) -> Column:
    """NULL for empty or all-blank text, else the text unchanged.

    Written with one reference to ``col`` (an all-blank text is replaced by '' and
    '' turned into NULL), so a large input expression is not duplicated.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_replace(c, _BLANK, ""), F.lit(""))


def norm(col: Column | str) -> Column:
    """Lower-cased text with NULL read as '' (so a missing value matches no fragment)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.coalesce(c, F.lit("")))


def contains_any(text: Column, fragments: Iterable[str]) -> Column:
    """True when the text holds any fragment as a plain substring."""
    conds = [text.contains(F.lit(f)) for f in fragments]
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def matches_any(text: Column, patterns: Iterable[str]) -> Column:
    """True when the text matches any Java regex, unanchored."""
    conds = [text.rlike(p) for p in patterns]
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def word_pattern(term: str) -> str:
    """Java regex matching ``term`` literally with no word character on either side."""
    if "\\E" in term:
        raise ValueError(f"unsupported term {term!r}")
    return rf"(?<!{_WORD_CHAR})\Q{term}\E(?!{_WORD_CHAR})"


def has_word(text: Column, term: str) -> Column:
    """Whole-word test; the cheap substring test runs first and gates the regex."""
    return text.contains(F.lit(term)) & text.rlike(word_pattern(term))


def search_text(title: Column | str, description: Column | str) -> Column:
    """Lower-cased title, one space, lower-cased description; NULL parts read as ''."""
    return F.concat(norm(title), F.lit(" "), norm(description))


def tag_skills(text: Column, vocabulary: Iterable[str]) -> Column:
    """Vocabulary terms found as whole words in ``text``, once each, in vocabulary order."""
    tagged = [F.when(has_word(text, t), F.lit(t)) for t in vocabulary]
    return F.array_compact(F.array(*tagged))


def split_skills(text: Column | str) -> Column:
    """Comma-joined skills to an array: parts trimmed of spaces, empty parts dropped.

    A missing value (NULL or a missing spelling) gives NULL.
    """
    t = missing_to_null(text)
    parts = F.transform(F.split(t, ","), lambda p: F.trim(p))
    return F.filter(parts, lambda p: p != F.lit(""))


def join_skills(skills: Column | str) -> Column:
    """Skills array to the stored comma-joined text ('' for an empty array)."""
    s = F.col(skills) if isinstance(skills, str) else skills
    return F.array_join(s, ", ")
