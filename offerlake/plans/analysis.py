"""Analysis jobs: duplicates and repost clusters, change history, sketches, near-copies,
and the learned work-study flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators import harmonize, history, learning, matching, neardup, sketches
from offerlake.plans.catalog import table
from offerlake.sources import bronze, responses


def cross_source_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.cross_source_duplicates(table(spark, tables_dir, "stored_offers"))


def offer_repost_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.offer_repost_clusters(table(spark, tables_dir, "stored_offers"))


def offer_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.offer_change_log(table(spark, tables_dir, "silver_snapshots"))


def approx_distinct_offers_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_offers(responses.union_sources(table(spark, tables_dir, "api_responses")))


def approx_top_employers(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = table(spark, tables_dir, "silver_snapshots").where(F.col("row_no").isNotNull())
    return sketches.heavy_employers(rows)


def approx_publication_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.publication_delay_quantiles(
        responses.unwrap_france_travail(table(spark, tables_dir, "api_responses"))
    )


def _harmonized(spark, tables_dir):
    elements = bronze.read_bronze_elements(table(spark, tables_dir, "bronze_files")).drop("modified_at")
    return harmonize.harmonize_fields(elements)


def near_duplicate_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    units = _harmonized(spark, tables_dir).where(
        F.col("offer_id").isNotNull() & F.col("description").isNotNull()
    ).select("offer_id", "description").distinct()
    return neardup.near_duplicate_pairs(units)


def predict_work_study_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.predict_work_study_flag(_harmonized(spark, tables_dir))


# Reference SQL (DuckDB) over the input tables, registered as views under their names.

_NORM = "trim(regexp_replace(lower({c}), '[\\s\\p{{Z}}\\x0B\\x{{85}}\\x{{1c}}-\\x{{1f}}]+', ' ', 'g'), ' ')"

CROSS_SOURCE_DUPLICATES_SQL = f"""
WITH k AS (
  SELECT id_offre AS offer_id,
         {_NORM.format(c='titre_poste')} AS t, {_NORM.format(c='nom_entreprise')} AS e,
         {_NORM.format(c='localisation')} AS l
  FROM stored_offers
  WHERE titre_poste NOT IN ('', 'nan', 'None', 'Non renseigné')
    AND nom_entreprise NOT IN ('', 'nan', 'None', 'Non renseigné')
    AND localisation NOT IN ('', 'nan', 'None', 'Non renseigné')
), g AS (
  SELECT t, e, l, min(offer_id) AS canonical_id, count(DISTINCT offer_id) AS group_size
  FROM k GROUP BY t, e, l HAVING count(DISTINCT offer_id) > 1
)
SELECT k.offer_id, g.canonical_id, g.group_size FROM k JOIN g USING (t, e, l)
"""

OFFER_CHANGE_LOG_SQL = """
WITH v AS (
  SELECT id_offre, snapshot_file, created_at, row_no,
    [CASE WHEN titre_poste IN ('', 'nan', 'None', 'Non renseigné') THEN NULL ELSE titre_poste END,
     CASE WHEN nom_entreprise IN ('', 'nan', 'None', 'Non renseigné') THEN NULL ELSE nom_entreprise END,
     CASE WHEN localisation IN ('', 'nan', 'None', 'Non renseigné') THEN NULL ELSE localisation END,
     CASE WHEN duree_contrat IN ('', 'nan', 'None', 'Non renseigné') THEN NULL ELSE duree_contrat END,
     CASE WHEN salaire IN ('', 'nan', 'None', 'Non renseigné') THEN NULL ELSE salaire END,
     CASE WHEN competences_tech IN ('', 'nan', 'None', 'Non renseigné') THEN NULL ELSE competences_tech END,
     CASE WHEN url_offre IN ('', 'nan', 'None', 'Non renseigné') THEN NULL ELSE url_offre END] AS vals
  FROM silver_snapshots
  WHERE row_no IS NOT NULL AND id_offre NOT IN ('', 'nan', 'None', 'Non renseigné')
), p AS (
  SELECT *, lag(vals) OVER (PARTITION BY id_offre ORDER BY created_at, snapshot_file, row_no) AS prev FROM v
), c AS (
  SELECT id_offre AS offer_id, snapshot_file, row_no,
    list_filter([
      CASE WHEN vals[1] IS DISTINCT FROM prev[1] THEN 'titre_poste' END,
      CASE WHEN vals[2] IS DISTINCT FROM prev[2] THEN 'nom_entreprise' END,
      CASE WHEN vals[3] IS DISTINCT FROM prev[3] THEN 'localisation' END,
      CASE WHEN vals[4] IS DISTINCT FROM prev[4] THEN 'duree_contrat' END,
      CASE WHEN vals[5] IS DISTINCT FROM prev[5] THEN 'salaire' END,
      CASE WHEN vals[6] IS DISTINCT FROM prev[6] THEN 'competences_tech' END,
      CASE WHEN vals[7] IS DISTINCT FROM prev[7] THEN 'url_offre' END], lambda x: x IS NOT NULL) AS changed
  FROM p WHERE prev IS NOT NULL
)
SELECT * FROM c WHERE len(changed) > 0
"""

APPROX_TOP_EMPLOYERS_SQL = """
WITH r AS (SELECT nom_entreprise FROM silver_snapshots WHERE row_no IS NOT NULL),
     n AS (SELECT count(*) AS total FROM r)
SELECT nom_entreprise AS employer, count(*) AS rows FROM r, n
WHERE nom_entreprise NOT IN ('', 'nan', 'None', 'Non renseigné')
GROUP BY nom_entreprise, total HAVING count(*) >= 0.01 * total
"""
