"""Screening rules of work-study data offers (the seven offer rules).

Each rule is a boolean Column over harmonized columns. Text is lower-cased first
(Unicode-aware) and a NULL reads as '', so a missing value passes the exclusions and
fails the inclusions. All rules fuse into one filter, evaluated before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.text import contains_any, has_word, matches_any, norm
from offerlake.rules import DEFAULT_RULES, Rules


def keep_work_study(rules: Rules = DEFAULT_RULES) -> Column:
    """The work-study flag when known, else a contract nature naming work-study."""
    return F.coalesce(
        F.col("is_work_study"), contains_any(norm("contract_nature"), rules.work_study_natures)
    )


def drop_permanent_titles(rules: Rules = DEFAULT_RULES) -> Column:
    """Titles holding the whole word CDI are dropped."""
    return ~has_word(norm("title"), rules.permanent_title_word)


def keep_target_titles(rules: Rules = DEFAULT_RULES) -> Column:
    return contains_any(norm("title"), rules.target_titles)


def drop_school_employers(rules: Rules = DEFAULT_RULES) -> Column:
    return ~contains_any(norm("employer"), rules.school_employers)


def drop_school_descriptions(rules: Rules = DEFAULT_RULES) -> Column:
    return ~contains_any(norm("description"), rules.school_phrases)


def keep_target_locations(rules: Rules = DEFAULT_RULES) -> Column:
    return contains_any(norm("location"), rules.target_locations)


def keep_target_duration(rules: Rules = DEFAULT_RULES) -> Column:
    """24 months by contract label, or two years written in title or description."""
    return (
        matches_any(norm("contract_label"), rules.duration_label_patterns)
        | matches_any(norm("title"), rules.duration_text_patterns)
        | matches_any(norm("description"), rules.duration_text_patterns)
    )


RULES = (
    keep_work_study, drop_permanent_titles, keep_target_titles, drop_school_employers,
    drop_school_descriptions, keep_target_locations, keep_target_duration,
)


def screen_condition(rules: Rules = DEFAULT_RULES) -> Column:
    """Conjunction of the seven rules."""
    return reduce(lambda a, b: a & b, [r(rules) for r in RULES])



def screen_offers(harmonized: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Records with an offer id that pass all seven rules."""
    return harmonized.where(F.col("offer_id").isNotNull() & screen_condition(rules))
