"""Staging view, star schema and key checks over the offers table.

Keys are MD5 hashes of names, so the fact table needs no lookup join against the
dimensions; dimensions are plain distincts (map-side partial aggregation first).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.offers import parse_published_at, surrogate_key
from offerlake.functions.text import missing_to_null
from offerlake.rules import DEFAULT_RULES, NOT_PROVIDED, Rules

STORED_TEXT = [
    "id_offre", "titre_poste", "nom_entreprise", "localisation", "zone_geographique",
    "type_contrat", "duree_contrat", "nature_contrat", "salaire", "competences_tech",
    "date_publication", "url_offre",
]


def evolve_offers_table(stored: DataFrame) -> DataFrame:
    """The stored table under the full current schema; absent columns are NULL."""
    cols = []
    for c in STORED_TEXT:
        cols.append(F.col(c) if c in stored.columns else F.lit(None).cast("string").alias(c))
    ins = F.col("date_insertion") if "date_insertion" in stored.columns else F.lit(None).cast("timestamp_ntz")
    return stored.select(*cols, ins.alias("date_insertion"))


def stage_offers(stored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trimmed names, defaults for employer, zone and link, publication time parsed."""
    s = evolve_offers_table(stored)
    m = {c: missing_to_null(c, rules.missing_spellings) for c in STORED_TEXT}
    offer_id = m["id_offre"]
    return s.select(
        offer_id.alias("offer_id"),
        F.trim(m["titre_poste"]).alias("title"),
        F.coalesce(F.trim(m["nom_entreprise"]), F.lit(NOT_PROVIDED)).alias("employer"),
        F.trim(m["localisation"]).alias("location"),
        F.coalesce(F.trim(m["zone_geographique"]), F.lit(rules.default_zone)).alias("zone"),
        m["type_contrat"].alias("contract_type"),
        m["duree_contrat"].alias("contract_label"),
        m["nature_contrat"].alias("contract_nature"),
        m["salaire"].alias("salary"),
        m["competences_tech"].alias("skills"),
        parse_published_at(m["date_publication"]).alias("published_at"),
        F.coalesce(m["url_offre"], F.concat(F.lit(rules.france_travail_link), offer_id)).alias("url"),
        F.col("date_insertion").alias("inserted_at"),
    )


def fact_offers(staged: DataFrame) -> DataFrame:
    return staged.select(
        "offer_id",
        surrogate_key("employer").alias("employer_key"),
        surrogate_key("location").alias("location_key"),
        "title", "contract_type", "contract_label", "contract_nature", "salary", "skills",
        "url", "published_at", "inserted_at",
    )


def dim_employers(staged: DataFrame) -> DataFrame:
    return staged.select("employer").distinct().select(surrogate_key("employer").alias("employer_key"), "employer")


def dim_locations(staged: DataFrame) -> DataFrame:
    return staged.select("location", "zone").distinct().select(
        surrogate_key("location").alias("location_key"), "location", "zone"
    )


def dim_skills(skills: DataFrame) -> DataFrame:
    """Distinct skills that occur (from :func:`offerlake.operators.reports.explode_skills`)."""
    return skills.select("skill").distinct().select(F.md5("skill").alias("skill_key"), "skill")


def surrogate_keys(stored: DataFrame) -> DataFrame:
    return stored.select(
        F.col("id_offre").alias("offer_id"),
        surrogate_key("nom_entreprise").alias("employer_key"),
        surrogate_key("localisation").alias("location_key"),
    )


def _keys(checked: list[tuple[str, str, DataFrame]]) -> DataFrame:
    parts = [
        df.select(F.lit(model).alias("model"), F.lit(column).alias("column"), F.col(column).cast("string").alias("key_value"))
        for model, column, df in checked
    ]
    return reduce(DataFrame.unionByName, parts)


def check_unique(checked: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Non-NULL key values occurring more than once, per (model, column)."""
    return (
        _keys(checked)
        .where(F.col("key_value").isNotNull())
        .groupBy("model", "column", "key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def _pairs(checked: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """The checked (model, column) pairs as a tiny constant frame, present even when empty."""
    spark = checked[0][2].sparkSession
    pairs = F.array(*[F.struct(F.lit(m).alias("model"), F.lit(c).alias("column")) for m, c, _ in checked])
    return spark.range(1).select(F.inline(pairs))


def check_not_null(checked: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Rows with a NULL key, per (model, column); always one row per pair."""
    counts = _keys(checked).groupBy("model", "column").agg(
        F.count_if(F.col("key_value").isNull()).alias("failures")
    )
    return _pairs(checked).join(counts, ["model", "column"], "left").select(
        "model", "column", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")
    )


def quality_report(checked: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Six-row style report (model, column, check, failures); failures never raise."""
    keys = _keys(checked)
    per_value = keys.where(F.col("key_value").isNotNull()).groupBy("model", "column", "key_value").agg(
        F.count(F.lit(1)).alias("n")
    )
    unique = per_value.groupBy("model", "column").agg(F.count_if(F.col("n") > 1).alias("failures"))
    not_null = keys.groupBy("model", "column").agg(F.count_if(F.col("key_value").isNull()).alias("failures"))
    pairs = _pairs(checked)
    u = pairs.join(unique, ["model", "column"], "left").select(
        "model", "column", F.lit("unique").alias("check"), F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")
    )
    n = pairs.join(not_null, ["model", "column"], "left").select(
        "model", "column", F.lit("not_null").alias("check"), F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")
    )
    return u.unionByName(n)
