"""Bronze to Silver: screened, skill-tagged offers with resolved links.

All steps are narrow (projections and filters), so curation runs in the scan
stage without a shuffle; the 24 skill patterns run only on screened-in records.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.offers import resolve_url
from offerlake.functions.text import join_skills, search_text, split_skills, tag_skills
from offerlake.operators.screening import screen_offers
from offerlake.rules import DEFAULT_RULES, NOT_PROVIDED, Rules

CURATED_COLUMNS = [
    "offer_id", "title", "employer", "location", "contract_type", "contract_label",
    "contract_nature", "salary", "published_raw", "skills", "url",
]

# Curated column -> stored Silver column.
SILVER_NAMES = {
    "offer_id": "id_offre",
    "title": "titre_poste",
    "employer": "nom_entreprise",
    "location": "localisation",
    "contract_type": "type_contrat",
    "contract_label": "duree_contrat",
    "contract_nature": "nature_contrat",
    "salary": "salaire",
    "skills": "competences_tech",
    "published_raw": "date_publication",
    "url": "url_offre",
}
SILVER_COLUMNS = list(SILVER_NAMES.values())



def curate(harmonized: DataFrame, keys: list[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Screened-in records with skills and a resolved link, keyed by ``keys``.

    Survivors are not de-duplicated: the same offer in two files gives two rows.
    """
    screened = screen_offers(harmonized, rules)
    text = search_text(F.col("title"), F.col("description"))
    return screened.select(
        *keys,
        "offer_id", "title", "employer", "location", "contract_type", "contract_label",
        "contract_nature", "salary", "published_raw",
        tag_skills(text, rules.skills).alias("skills"),
        resolve_url(F.col("url"), F.col("offer_id"), rules).alias("url"),
    )


def project_silver(curated: DataFrame, keys: list[str]) -> DataFrame:
    """Curated rows under the stored Silver names, skills joined by ', '."""
    cols = [
        (join_skills("skills") if c == "skills" else F.col(c)).alias(SILVER_NAMES[c])
        for c in SILVER_NAMES
    ]
    return curated.select(*keys, *cols)


def fill_missing(silver: DataFrame, label: str = NOT_PROVIDED) -> DataFrame:
    """Display form: a NULL in any Silver text column reads as the not-provided label."""
    return silver.select(
        *[F.coalesce(F.col(c), F.lit(label)).alias(c) if c in SILVER_COLUMNS else F.col(c) for c in silver.columns]
    )


def retag_offers(stored: DataFrame, harmonized: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Stored offers with skills tagged anew from the newest text collected for each.

    ``harmonized`` holds the collected records with file_name, modified_at and pos. Records are tagged before
    the shuffle, so only skills travel, not texts. An offer without a record keeps the skills it lists. Adds
    ``retagged``, ``skills`` and, against the listed skills, ``added`` and ``removed`` to the stored columns.
    """
    tags = harmonized.where(F.col("offer_id").isNotNull()).select(
        F.col("offer_id").alias("id_offre"), tag_skills(search_text("title", "description"), vocabulary).alias("tagged"),
        F.struct("modified_at", "file_name", "pos").alias("version"))
    newest = tags.groupBy("id_offre").agg(F.max_by("tagged", "version").alias("tagged"))
    listed = F.coalesce(split_skills("competences_tech"), F.array().cast("array<string>"))
    both = stored.withColumn("listed", listed).join(newest, "id_offre", "left").withColumn(
        "skills", F.coalesce("tagged", "listed"))
    return both.select(
        *stored.columns, F.col("tagged").isNotNull().alias("retagged"), "skills",
        F.array_sort(F.array_except("skills", "listed")).alias("added"),
        F.array_sort(F.array_except("listed", "skills")).alias("removed"))
