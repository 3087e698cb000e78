"""Reporting, dashboard and delivery jobs over the stored offers and alert tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlake.operators import alerts, dashboard, reports
from offerlake.plans.catalog import table
from offerlake.storage import lasting_dir, path_exists


def _stored(spark, tables_dir):
    return table(spark, tables_dir, "stored_offers")


def explode_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.explode_skills(_stored(spark, tables_dir))


def skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.skill_demand(_stored(spark, tables_dir)).select("skill", "offers", "rank")


def top_skills(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_skills(_stored(spark, tables_dir), k)


def skill_demand_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.skill_demand_by_zone(_stored(spark, tables_dir)).select("zone", "skill", "offers", "rank")


def offers_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.offers_by_zone(_stored(spark, tables_dir)).select("zone", "offers", "rank")


def zone_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zone_share(_stored(spark, tables_dir))


def top_employers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_employers(_stored(spark, tables_dir)).select("employer", "offers", "rank")


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_summary(_stored(spark, tables_dir))


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.facet_values(_stored(spark, tables_dir))


def list_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.list_offers(_stored(spark, tables_dir))


def monthly_offer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_offer_counts(_stored(spark, tables_dir))


def _searches(spark, tables_dir):
    return table(spark, tables_dir, "dashboard_searches")


def filter_by_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.filter_by_facets(_searches(spark, tables_dir), _stored(spark, tables_dir))


def search_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.search_keyword(_searches(spark, tables_dir), _stored(spark, tables_dir))


def search_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.search_demand(_searches(spark, tables_dir), _stored(spark, tables_dir))


def answer_dashboard_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.answer_searches(_searches(spark, tables_dir), _stored(spark, tables_dir))


def _ledger(spark, tables_dir):
    return table(spark, tables_dir, "alert_ledger")


def _receipts(spark, tables_dir):
    return table(spark, tables_dir, "delivery_receipts")


def record_alerts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Append newly delivered pairs to the ledger and return it, one row per pair.

    The ledger is the given table and the additions under ``out``, by default one lasting place for each
    tables folder; a second run finds its pairs there and adds nothing. An unreadable ledger is an
    error, not an empty one.
    """
    out = out or lasting_dir(spark, "ledger", tables_dir)
    given, receipts = _ledger(spark, tables_dir), _receipts(spark, tables_dir)
    ledger = given
    if path_exists(spark, out):
        ledger = given.unionByName(spark.read.schema(given.schema).parquet(out))
    added = alerts.new_ledger_pairs(ledger, receipts).withColumnRenamed("offer_id", "id_offre")
    added.write.mode("append").parquet(out)
    return alerts.record_alerts(given.unionByName(spark.read.schema(given.schema).parquet(out)), receipts)


def retry_failed_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.retry_failed_alerts(_receipts(spark, tables_dir), _ledger(spark, tables_dir))


def reconcile_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.reconcile_ledger(_ledger(spark, tables_dir), _receipts(spark, tables_dir))


def alert_delivery_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.alert_delivery_stats(_receipts(spark, tables_dir))


# Reference SQL (DuckDB) over the input tables, registered as views under their names.
# "Missing" is NULL or one of '', 'nan', 'None', 'Non renseigné'.

SKILL_OCCURRENCES_CTE = """
WITH parts AS (
  SELECT id_offre, zone_geographique, string_split(competences_tech, ',') AS l
  FROM stored_offers
  WHERE competences_tech IS NOT NULL AND competences_tech NOT IN ('', 'nan', 'None', 'Non renseigné')
), exploded AS (
  SELECT id_offre AS offer_id, zone_geographique AS zone,
         CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos, unnest(l) AS part
  FROM parts
), occurrences AS (
  SELECT offer_id, zone, pos, trim(part, ' ') AS skill FROM exploded WHERE trim(part, ' ') <> ''
)
"""

EXPLODE_SKILLS_SQL = SKILL_OCCURRENCES_CTE + "SELECT offer_id, pos, skill FROM occurrences"

SKILL_DEMAND_SQL = SKILL_OCCURRENCES_CTE + """
SELECT skill, offers, CAST(row_number() OVER (ORDER BY offers DESC, skill ASC) AS INTEGER) AS rank
FROM (SELECT skill, count(*) AS offers FROM occurrences GROUP BY skill)
"""

TOP_SKILLS_SQL = SKILL_OCCURRENCES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY offers DESC, skill ASC) AS INTEGER) AS rank, skill, offers
FROM (SELECT skill, count(*) AS offers FROM occurrences GROUP BY skill)
ORDER BY offers DESC, skill ASC LIMIT 10
"""

SKILL_DEMAND_BY_ZONE_SQL = SKILL_OCCURRENCES_CTE + """
SELECT zone, skill, offers,
       CAST(row_number() OVER (PARTITION BY zone ORDER BY offers DESC, skill ASC) AS INTEGER) AS rank
FROM (SELECT zone, skill, count(*) AS offers FROM occurrences GROUP BY zone, skill)
"""

OFFERS_BY_ZONE_SQL = """
SELECT zone, offers, CAST(row_number() OVER (ORDER BY offers DESC, zone ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT zone_geographique AS zone, count(*) AS offers FROM stored_offers GROUP BY zone_geographique)
"""

ZONE_SHARE_SQL = """
SELECT zone_geographique AS zone,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM stored_offers) AS share
FROM stored_offers GROUP BY zone_geographique
"""

TOP_EMPLOYERS_SQL = """
SELECT employer, offers, CAST(row_number() OVER (ORDER BY offers DESC, employer ASC) AS INTEGER) AS rank
FROM (
  SELECT nom_entreprise AS employer, count(*) AS offers FROM stored_offers
  WHERE nom_entreprise IS NOT NULL AND nom_entreprise NOT IN ('', 'nan', 'None', 'Non renseigné')
  GROUP BY nom_entreprise
)
"""

KPI_SUMMARY_SQL = SKILL_OCCURRENCES_CTE + """
SELECT
  (SELECT count(*) FROM stored_offers) AS offers,
  (SELECT count(DISTINCT nom_entreprise) FROM stored_offers
    WHERE nom_entreprise NOT IN ('', 'nan', 'None', 'Non renseigné')) AS employers,
  coalesce((SELECT upper(skill) FROM (SELECT skill, count(*) AS n FROM occurrences GROUP BY skill)
            ORDER BY n DESC, skill ASC LIMIT 1), 'N/A') AS top_skill,
  (SELECT count(DISTINCT zone_geographique) FROM stored_offers) AS zones
"""

FACET_VALUES_SQL = """
SELECT DISTINCT 'zone' AS facet, zone_geographique AS value FROM stored_offers WHERE zone_geographique IS NOT NULL
UNION
SELECT DISTINCT 'employer', nom_entreprise FROM stored_offers
WHERE nom_entreprise IS NOT NULL AND nom_entreprise NOT IN ('', 'nan', 'None', 'Non renseigné')
"""

OFFERS_CTE = """
WITH o AS (
  SELECT
    CASE WHEN id_offre IN ('', 'nan', 'None', 'Non renseigné') THEN NULL ELSE id_offre END AS offer_id,
    CASE WHEN titre_poste IN ('', 'nan', 'None', 'Non renseigné') THEN NULL ELSE titre_poste END AS title,
    CASE WHEN nom_entreprise IN ('', 'nan', 'None', 'Non renseigné') THEN NULL ELSE nom_entreprise END AS employer,
    CASE WHEN localisation IN ('', 'nan', 'None', 'Non renseigné') THEN NULL ELSE localisation END AS location,
    CASE WHEN zone_geographique IN ('', 'nan', 'None', 'Non renseigné') THEN NULL ELSE zone_geographique END AS zone,
    CASE WHEN duree_contrat IN ('', 'nan', 'None', 'Non renseigné') THEN NULL ELSE duree_contrat END AS contract_label,
    CASE WHEN competences_tech IN ('', 'nan', 'None', 'Non renseigné') THEN NULL ELSE competences_tech END AS skills,
    CASE WHEN url_offre IN ('', 'nan', 'None', 'Non renseigné') THEN NULL ELSE url_offre END AS url,
    CASE WHEN date_publication IN ('', 'nan', 'None', 'Non renseigné') THEN NULL ELSE date_publication END AS published_raw
  FROM stored_offers
)
"""

LIST_OFFERS_SQL = OFFERS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY published_raw DESC NULLS LAST, offer_id ASC) AS BIGINT) AS rank,
       offer_id, title, employer, location, contract_label, skills, url, published_raw
FROM o
"""

MONTHLY_OFFER_COUNTS_SQL = """
WITH p AS (
  SELECT zone_geographique AS zone,
    CASE WHEN regexp_full_match(date_publication,
           '(\\d{4}-\\d{2}-\\d{2})([T ](\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?)(Z|[+-]\\d{2}:\\d{2})?)?')
         THEN TRY_CAST(regexp_extract(date_publication, '^(\\d{4}-\\d{2}-\\d{2})', 1) || ' ' ||
              coalesce(nullif(regexp_extract(date_publication, '^\\d{4}-\\d{2}-\\d{2}[T ](\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?)', 1), ''), '00:00:00')
              AS TIMESTAMP) END AS published_at
  FROM stored_offers
)
SELECT strftime(published_at, '%Y-%m') AS month, zone, count(*) AS offers FROM p GROUP BY ALL
"""

SEARCH_OFFERS_CTE = OFFERS_CTE + """
, s AS (SELECT search_id, zones, employers, lower(keyword) AS kw FROM dashboard_searches)
, facet AS (
  SELECT s.search_id, o.offer_id, s.kw, o.title, o.skills, o.employer, o.published_raw
  FROM s JOIN o ON list_contains(s.zones, o.zone)
   AND (len(s.employers) = 0 OR list_contains(s.employers, o.employer))
  WHERE o.offer_id IS NOT NULL
)
, keyword AS (
  SELECT s.search_id, o.offer_id, o.published_raw FROM s, o
  WHERE o.offer_id IS NOT NULL AND (s.kw IS NULL OR s.kw = ''
    OR coalesce(instr(lower(o.title), s.kw) > 0, false)
    OR coalesce(instr(lower(o.skills), s.kw) > 0, false)
    OR coalesce(instr(lower(o.employer), s.kw) > 0, false))
)
"""

FILTER_BY_FACETS_SQL = SEARCH_OFFERS_CTE + "SELECT search_id, offer_id FROM facet"

SEARCH_KEYWORD_SQL = SEARCH_OFFERS_CTE + "SELECT search_id, offer_id FROM keyword"

SEARCH_DEMAND_SQL = SEARCH_OFFERS_CTE + """
, answered AS (
  SELECT DISTINCT search_id FROM facet
  WHERE kw IS NULL OR kw = ''
     OR coalesce(instr(lower(title), kw) > 0, false)
     OR coalesce(instr(lower(skills), kw) > 0, false)
     OR coalesce(instr(lower(employer), kw) > 0, false)
), held AS (SELECT search_id, count(*) AS offers FROM keyword GROUP BY search_id)
SELECT coalesce(lower(d.keyword), '') AS keyword, count(*) AS searches,
       count(*) FILTER (WHERE a.search_id IS NULL) AS unanswered,
       coalesce(max(h.offers), 0) AS offers, max(d.asked_at) AS last_asked
FROM dashboard_searches d LEFT JOIN answered a USING (search_id) LEFT JOIN held h USING (search_id)
GROUP BY ALL
"""

ANSWER_DASHBOARD_SEARCHES_SQL = SEARCH_OFFERS_CTE + """
SELECT search_id, offer_id,
  CAST(row_number() OVER (PARTITION BY search_id ORDER BY published_raw DESC NULLS LAST, offer_id ASC) AS INTEGER) AS rank
FROM facet
WHERE kw IS NULL OR kw = ''
   OR coalesce(instr(lower(title), kw) > 0, false)
   OR coalesce(instr(lower(skills), kw) > 0, false)
   OR coalesce(instr(lower(employer), kw) > 0, false)
"""

RECORD_ALERTS_SQL = """
SELECT offer_id, channel, min(sent_at) AS sent_at FROM (
  SELECT id_offre AS offer_id, channel, sent_at FROM alert_ledger
  UNION ALL
  SELECT id_offre, channel, attempted_at FROM delivery_receipts WHERE ok AND id_offre <> ''
) GROUP BY offer_id, channel
"""

RETRY_FAILED_ALERTS_SQL = """
SELECT id_offre AS offer_id, channel, count(*) AS attempts, max(attempted_at) AS last_attempt_at,
       arg_max(error, (attempted_at, receipt_id)) AS last_error
FROM delivery_receipts r
WHERE id_offre <> ''
GROUP BY id_offre, channel
HAVING NOT bool_or(ok)
   AND NOT EXISTS (SELECT 1 FROM alert_ledger l WHERE l.id_offre = r.id_offre AND l.channel = r.channel)
"""

RECONCILE_LEDGER_SQL = """
WITH rec AS (SELECT DISTINCT id_offre, channel FROM alert_ledger),
     sent AS (SELECT DISTINCT id_offre, channel FROM delivery_receipts WHERE ok AND id_offre <> '')
SELECT id_offre AS offer_id, channel, 'sent_not_recorded' AS status FROM (SELECT * FROM sent EXCEPT SELECT * FROM rec)
UNION ALL
SELECT id_offre, channel, 'recorded_not_sent' FROM (SELECT * FROM rec EXCEPT SELECT * FROM sent)
"""

ALERT_DELIVERY_STATS_SQL = """
SELECT channel, CAST(attempted_at AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE ok) AS delivered,
       count(*) - count(*) FILTER (WHERE ok) AS failed,
       count(*) FILTER (WHERE http_status IS NULL) AS timeouts,
       count(DISTINCT id_offre) AS offers,
       CAST(count(*) FILTER (WHERE ok) AS DOUBLE) / count(*) AS success_rate
FROM delivery_receipts GROUP BY ALL
"""
