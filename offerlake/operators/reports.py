"""Demand reports and dashboard figures over the stored offers table.

All are exact counts with map-side partial aggregation; rankings break ties by
name so that results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.offers import parse_published_at
from offerlake.functions.text import missing_to_null
from offerlake.operators.ranking import global_rank, small_rank
from offerlake.rules import MISSING_SPELLINGS


def explode_skills(stored: DataFrame) -> DataFrame:
    """One row per listed skill: offer_id, pos (index in the comma split), skill."""
    text = missing_to_null("competences_tech")
    parts = stored.select(F.col("id_offre").alias("offer_id"), F.posexplode(F.split(text, ",")).alias("pos", "part"))
    return parts.select("offer_id", "pos", F.trim("part").alias("skill")).where(F.col("skill") != "")


def skill_occurrences(stored: DataFrame) -> DataFrame:
    """Skill occurrences with the offer's zone as stored."""
    text = missing_to_null("competences_tech")
    parts = stored.select(F.col("zone_geographique").alias("zone"), F.explode(F.split(text, ",")).alias("part"))
    return parts.select("zone", F.trim("part").alias("skill")).where(F.col("skill") != "")


def skill_demand(stored: DataFrame) -> DataFrame:
    counts = skill_occurrences(stored).groupBy("skill").agg(F.count(F.lit(1)).alias("offers"))
    return global_rank(counts, [F.col("offers").desc(), F.col("skill").asc()]).withColumn(
        "rank", F.col("rank").cast("int")
    )


def top_skills(stored: DataFrame, k: int = 10) -> DataFrame:
    counts = skill_occurrences(stored).groupBy("skill").agg(F.count(F.lit(1)).alias("offers"))
    top = counts.orderBy(F.col("offers").desc(), F.col("skill").asc()).limit(k)
    return small_rank(top, [F.col("offers").desc(), F.col("skill").asc()]).select(
        F.col("rank").cast("int"), "skill", "offers"
    )


def skill_demand_by_zone(stored: DataFrame) -> DataFrame:
    counts = skill_occurrences(stored).groupBy("zone", "skill").agg(F.count(F.lit(1)).alias("offers"))
    ranked = global_rank(counts, [F.col("zone").asc(), F.col("offers").desc(), F.col("skill").asc()], "place")
    starts = ranked.groupBy(F.col("zone").alias("group")).agg(F.min("place").alias("start"))
    return ranked.join(starts, F.col("zone").eqNullSafe(F.col("group"))).select(
        "zone", "skill", "offers", (F.col("place") - F.col("start") + 1).cast("int").alias("rank"))


def offers_by_zone(stored: DataFrame) -> DataFrame:
    counts = stored.groupBy(F.col("zone_geographique").alias("zone")).agg(F.count(F.lit(1)).alias("offers"))
    return small_rank(counts, [F.col("offers").desc(), F.col("zone").asc_nulls_last()]).withColumn(
        "rank", F.col("rank").cast("int")
    )


def zone_share(stored: DataFrame) -> DataFrame:
    """Each zone's share of all offers; the few zone rows are totalled in one window."""
    counts = stored.groupBy(F.col("zone_geographique").alias("zone")).agg(F.count(F.lit(1)).alias("offers"))
    total = F.sum("offers").over(Window.partitionBy())
    return counts.select("zone", (F.col("offers") / total).cast("double").alias("share"))


def named_employers(stored: DataFrame) -> DataFrame:
    return stored.where(~F.coalesce(F.col("nom_entreprise").isin(*MISSING_SPELLINGS), F.lit(True)))


def top_employers(stored: DataFrame) -> DataFrame:
    counts = named_employers(stored).groupBy(F.col("nom_entreprise").alias("employer")).agg(
        F.count(F.lit(1)).alias("offers")
    )
    return global_rank(counts, [F.col("offers").desc(), F.col("employer").asc()]).withColumn(
        "rank", F.col("rank").cast("int")
    )


def kpi_summary(stored: DataFrame) -> DataFrame:
    """Offers, distinct named employers, upper-cased top skill (or 'N/A'), distinct zones.

    The table figures and the top skill are two one-row aggregates, merged by a
    union and a final aggregate rather than a join.
    """
    figures = stored.agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct(missing_to_null("nom_entreprise")).alias("employers"),
        F.count_distinct("zone_geographique").alias("zones"),
    ).select("offers", "employers", F.lit(None).cast("string").alias("top_skill"), "zones")
    counts = skill_occurrences(stored).groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    top = counts.agg(F.min_by("skill", F.struct(-F.col("n"), F.col("skill"))).alias("top_skill")).select(
        F.lit(None).cast("bigint").alias("offers"), F.lit(None).cast("bigint").alias("employers"),
        F.upper("top_skill").alias("top_skill"), F.lit(None).cast("bigint").alias("zones"),
    )
    both = figures.unionByName(top)
    return both.agg(
        F.max("offers").alias("offers"),
        F.max("employers").alias("employers"),
        F.coalesce(F.max("top_skill"), F.lit("N/A")).alias("top_skill"),
        F.max("zones").alias("zones"),
    )


def facet_values(stored: DataFrame) -> DataFrame:
    zones = stored.where(F.col("zone_geographique").isNotNull()).select(
        F.lit("zone").alias("facet"), F.col("zone_geographique").alias("value")
    )
    employers = named_employers(stored).select(F.lit("employer").alias("facet"), F.col("nom_entreprise").alias("value"))
    return zones.unionByName(employers).distinct()


def list_offers(stored: DataFrame) -> DataFrame:
    """All offers ranked by publication text descending (NULL last), then id."""
    m = {c: missing_to_null(c) for c in [
        "id_offre", "titre_poste", "nom_entreprise", "localisation", "duree_contrat",
        "competences_tech", "url_offre", "date_publication",
    ]}
    rows = stored.select(
        m["id_offre"].alias("offer_id"), m["titre_poste"].alias("title"),
        m["nom_entreprise"].alias("employer"), m["localisation"].alias("location"),
        m["duree_contrat"].alias("contract_label"), m["competences_tech"].alias("skills"),
        m["url_offre"].alias("url"), m["date_publication"].alias("published_raw"),
    )
    ranked = global_rank(rows, [F.col("published_raw").desc_nulls_last(), F.col("offer_id").asc()])
    return ranked.select(
        F.col("rank").cast("bigint"), "offer_id", "title", "employer", "location", "contract_label",
        "skills", "url", "published_raw",
    )


def monthly_offer_counts(stored: DataFrame) -> DataFrame:
    published = parse_published_at(missing_to_null("date_publication"))
    month = F.date_format(published, "yyyy-MM")
    return stored.groupBy(month.alias("month"), F.col("zone_geographique").alias("zone")).agg(
        F.count(F.lit(1)).alias("offers")
    )
