"""The keyed offers table and its upsert.

The table has one row per ``offer_id``. Folding versions into it keeps four columns
from the earliest version (contract type and nature, publication text, insertion
time) and takes eight from the latest, even when NULL; nothing is ever deleted.

Every version carries ``seq``, a total order: stored rows first, then batch rows by
(time, file, line). Because the fold is a min/max by ``seq`` it is commutative,
associative and idempotent: batches may be folded in any grouping or order, or
replayed, with the same result. It runs as one aggregation by id with map-side
partial aggregation, so a hot id is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.offers import classify_zone, resolve_url
from offerlake.functions.text import missing_to_null, split_skills
from offerlake.operators.joins import without_known
from offerlake.rules import DEFAULT_RULES, Rules

TABLE_COLUMNS = [
    "offer_id", "title", "employer", "location", "zone", "contract_type", "contract_label",
    "contract_nature", "salary", "skills", "published_raw", "url", "inserted_at",
]
KEPT = ["contract_type", "contract_nature", "published_raw", "inserted_at"]
UPDATED = ["title", "employer", "location", "zone", "contract_label", "salary", "skills", "url"]

# Stored column -> table column.
STORED_NAMES = {
    "id_offre": "offer_id",
    "titre_poste": "title",
    "nom_entreprise": "employer",
    "localisation": "location",
    "zone_geographique": "zone",
    "type_contrat": "contract_type",
    "duree_contrat": "contract_label",
    "nature_contrat": "contract_nature",
    "salaire": "salary",
    "competences_tech": "skills",
    "date_publication": "published_raw",
    "url_offre": "url",
    "date_insertion": "inserted_at",
}
STORED_TEXT = [c for c in STORED_NAMES if c != "date_insertion"]

def seq(tier: int, at: Column, file: Column, line: Column) -> Column:
    """Version order: tier 0 for stored rows, 1 for batch rows; then time, file, line."""
    return F.struct(
        F.lit(tier).alias("tier"),
        at.cast("timestamp_ntz").alias("at"),
        file.cast("string").alias("file"),
        line.cast("bigint").alias("line"),
    )


def table_from_stored(stored: DataFrame) -> DataFrame:
    """Stored rows as table rows: missing spellings NULL, skills split into an array.

    Adds ``seq`` (stored rows precede every batch row).
    """
    cols = []
    for src, dst in STORED_NAMES.items():
        if src == "competences_tech":
            cols.append(split_skills(src).alias(dst))
        elif src in STORED_TEXT:
            cols.append(missing_to_null(src).alias(dst))
        else:
            cols.append(F.col(src).alias(dst))
    rows = stored.select(*cols)
    return rows.withColumn(
        "seq", seq(0, F.col("inserted_at"), F.col("offer_id"), F.lit(0))
    )


def batch_from_silver(rows: DataFrame, run_ts: Column, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Silver data rows as batch versions of the table.

    Missing ids are ignored; zone and link are derived; ``seq`` follows
    (created_at, snapshot_file, row_no); a new id would be inserted at ``run_ts``.
    """
    t = {c: missing_to_null(c) for c in STORED_TEXT if c not in ("zone_geographique",)}
    clean = rows.select(
        "snapshot_file", "created_at", "row_no",
        *[t[c].alias(c) for c in t],
    ).where(F.col("id_offre").isNotNull())
    return clean.select(
        F.col("id_offre").alias("offer_id"),
        F.col("titre_poste").alias("title"),
        F.col("nom_entreprise").alias("employer"),
        F.col("localisation").alias("location"),
        classify_zone(F.col("localisation"), rules).alias("zone"),
        F.col("type_contrat").alias("contract_type"),
        F.col("duree_contrat").alias("contract_label"),
        F.col("nature_contrat").alias("contract_nature"),
        F.col("salaire").alias("salary"),
        split_skills("competences_tech").alias("skills"),
        F.col("date_publication").alias("published_raw"),
        resolve_url(F.col("url_offre"), F.col("id_offre"), rules).alias("url"),
        run_ts.cast("timestamp_ntz").alias("inserted_at"),
        seq(1, F.col("created_at"), F.col("snapshot_file"), F.col("row_no")).alias("seq"),
    )


def batch_from_curated(curated: DataFrame, at: Column, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Curated Bronze rows (file_name, pos, offer columns) as batch versions.

    ``at`` is both the version time and the insertion time of a new id (the file's
    landing time, or the run time).
    """
    return curated.select(
        "offer_id", "title", "employer", "location",
        classify_zone(F.col("location"), rules).alias("zone"),
        "contract_type", "contract_label", "contract_nature", "salary", "skills",
        "published_raw", "url",
        at.cast("timestamp_ntz").alias("inserted_at"),
        seq(1, at, F.col("file_name"), F.col("pos")).alias("seq"),
    )


def _versions(df: DataFrame) -> DataFrame:
    if "kept_seq" not in df.columns:
        df = df.withColumn("kept_seq", F.col("seq"))
    return df.select(*TABLE_COLUMNS, "seq", "kept_seq")


def upsert_offers(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold ``batch`` versions into ``table``; both carry TABLE_COLUMNS and ``seq``.

    A folded row keeps ``kept_seq`` (order of its earliest version) and ``seq``
    (order of its latest), so the result can be folded again: folding it with a new
    batch equals folding every original version at once.
    """
    versions = _versions(table).unionByName(_versions(batch))
    folded = versions.groupBy("offer_id").agg(
        F.min_by(F.struct(*KEPT, "kept_seq"), "kept_seq").alias("k"),
        F.max_by(F.struct(*UPDATED, "seq"), "seq").alias("u"),
    )
    return folded.select(
        "offer_id",
        *[F.col(f"u.{c}").alias(c) for c in UPDATED],
        *[F.col(f"k.{c}").alias(c) for c in KEPT],
        F.col("u.seq").alias("seq"),
        F.col("k.kept_seq").alias("kept_seq"),
    ).select(*TABLE_COLUMNS, "seq", "kept_seq")


def new_offers(batch_rows: DataFrame, table_ids: DataFrame) -> DataFrame:
    """Batch rows whose offer_id the table does not hold (repeats kept)."""
    return without_known(batch_rows, table_ids, ["offer_id"])


def output(table: DataFrame) -> DataFrame:
    return table.select(*TABLE_COLUMNS)
