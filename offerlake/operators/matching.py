"""Finding the same job under several ids: equal normalized keys, shared links and
connected components of both.

None of these emits all pairs of a group to find its members: groups are reduced
to their smallest id by aggregation and joined back, and components are found from
star edges (each member linked to its group's smallest id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake import storage
from offerlake.functions.offers import parse_published_at
from offerlake.functions.text import missing_to_null, split_skills
from offerlake.operators.components import connected_components

_SPACES = r"(?U)[\s\x{1c}-\x{1f}]+"


def norm_text(c: Column) -> Column:
    """Lower-case, white-space runs (no-break space included) as one space, ends trimmed."""
    return F.trim(F.regexp_replace(F.lower(c), _SPACES, " "))


def match_keys(stored: DataFrame) -> DataFrame:
    """offer_id and its job key; offers missing a title, employer or location have none."""
    parts = [missing_to_null(c) for c in ("titre_poste", "nom_entreprise", "localisation")]
    return stored.select(
        F.col("id_offre").alias("offer_id"),
        F.when(parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull(),
               F.struct(*[norm_text(p).alias(n) for p, n in zip(parts, ("t", "e", "l"))])).alias("job_key"),
    )


def group_members(members: DataFrame, key: str) -> DataFrame:
    """Members of groups of two or more ids: offer_id, canonical_id (smallest), group_size.

    Groups are counted by aggregation (partial, so a hot key is combined map-side)
    and the per-group row is joined back to its members. Both sides of that join are
    read from storage, so that Spark can split a popular key.
    """
    keyed = storage.stored(members.where(F.col(key).isNotNull()), "group_members")
    groups = storage.stored(
        keyed.groupBy(key).agg(
            F.min("offer_id").alias("canonical_id"), F.count_distinct("offer_id").alias("group_size")
        ).where(F.col("group_size") > 1),
        "group_members",
    )
    return keyed.join(groups, key).select("offer_id", "canonical_id", "group_size")


def cross_source_duplicates(stored: DataFrame) -> DataFrame:
    return group_members(match_keys(stored), "job_key")


def link_key(stored: DataFrame) -> DataFrame:
    url = missing_to_null("url_offre")
    return stored.select(
        F.col("id_offre").alias("offer_id"),
        F.trim(F.regexp_replace(F.lower(url), r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$", "")).alias("link"),
    )


def offer_repost_clusters(stored: DataFrame) -> DataFrame:
    """Every offer with its component (linked by job key or link) and its size."""
    keys = match_keys(stored)
    links = link_key(stored)
    star = []
    for df, key in ((keys, "job_key"), (links, "link")):
        members = storage.stored(df.where(F.col(key).isNotNull()), "repost_keys")
        smallest = storage.stored(members.groupBy(key).agg(F.min("offer_id").alias("b")), "repost_keys")
        star.append(members.join(smallest, key).select(F.col("offer_id").alias("a"), "b"))
    edges = star[0].unionByName(star[1])
    nodes = stored.select(F.col("id_offre").alias("node")).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("offer_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def merge_reposts(stored: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per repost cluster, with the newest value that any member has in each column.

    Missing spellings count as no value. Skills, links and offer ids of all members are kept, sorted by bytes.
    """
    newest = F.struct("date_insertion", "id_offre")

    def latest(column: str, value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), newest)).alias(column)

    def all_of(column: str) -> Column:
        return F.array_sort(F.collect_set(column))

    rows = stored.join(clusters.select(F.col("offer_id").alias("id_offre"), F.col("cluster_id").alias("job_id")), "id_offre")
    return rows.withColumn("link", missing_to_null("url_offre")).withColumn("listed", split_skills("competences_tech")).groupBy("job_id").agg(
        all_of("id_offre").alias("offer_ids"),
        latest("title", missing_to_null("titre_poste")),
        latest("employer", missing_to_null("nom_entreprise")),
        latest("location", missing_to_null("localisation")),
        latest("zone", missing_to_null("zone_geographique")),
        latest("contract_type", missing_to_null("type_contrat")),
        latest("contract_label", missing_to_null("duree_contrat")),
        latest("contract_nature", missing_to_null("nature_contrat")),
        latest("salary", missing_to_null("salaire")),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("listed")))).alias("skills"),
        all_of("link").alias("urls"),
        F.min(parse_published_at(missing_to_null("date_publication"))).alias("first_published"),
        F.min("date_insertion").alias("first_inserted"),
    )
