"""Offer-level expressions: links, zones, surrogate keys, dates and batch labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.text import missing_to_null
from offerlake.rules import DEFAULT_RULES, Rules

# Publication text accepted as a timestamp: a date, optionally a time with up to six
# fraction digits, and with a time an optional 'Z' or UTC offset that is dropped.
_PUBLISHED = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}:\d{2})?)?\z"
)


def resolve_url(url: Column | str, offer_id: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """The offer's own link unless missing or a France Travail one; else a link from the id.

    Ids of nine or more ASCII digits get the LinkedIn link, any other id the France
    Travail link. Applying the rule to its own output returns the same link.
    """
    u = missing_to_null(url, rules.missing_spellings)
    i = F.col(offer_id) if isinstance(offer_id, str) else offer_id
    own = u.isNotNull() & ~F.lower(u).contains("francetravail")
    return (
        F.when(own, u)
        .when(i.rlike(r"^[0-9]{9,}\z"), F.concat(F.lit(rules.linkedin_link), i))
        .otherwise(F.concat(F.lit(rules.france_travail_link), i))
    )


def classify_zone(location: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """First zone whose case-sensitive fragment occurs in the location, else the default."""
    loc = F.col(location) if isinstance(location, str) else location
    expr = None
    for zone, fragments in rules.zone_rules:
        cond = None
        for frag in fragments:
            c = loc.contains(F.lit(frag))
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(zone)) if expr is None else expr.when(cond, F.lit(zone))
    if expr is None:
        return F.lit(rules.default_zone)
    return expr.otherwise(F.lit(rules.default_zone))


def surrogate_key(name: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 name with outer spaces removed; NULL stays NULL."""
    c = F.col(name) if isinstance(name, str) else name
    return F.md5(F.trim(c))


def parse_published_at(text: Column | str) -> Column:
    """Publication text to TIMESTAMP_NTZ without zone shift; anything else gives NULL."""
    t = F.col(text) if isinstance(text, str) else text
    ok = t.rlike(_PUBLISHED)
    day = F.regexp_extract(t, _PUBLISHED, 1)
    clock = F.regexp_extract(t, _PUBLISHED, 2)
    wall = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock))
    return F.when(ok, wall.try_cast("timestamp_ntz"))


def batch_label(ts: Column | str) -> Column:
    """Run label 'yyyyMMdd_HHmmss' of a run start time, read off its text: formatting a
    zone-less time would shift hours that the session's time zone skips."""
    c = F.col(ts) if isinstance(ts, str) else ts
    wall = F.substring(c.cast("timestamp_ntz").cast("string"), 1, 19)
    return F.translate(wall, " -:", "_")
