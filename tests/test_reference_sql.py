"""Every job that has reference SQL returns the same rows as that SQL (DuckDB)."""

from __future__ import annotations

import pytest

from offerlake.plans import analysis, extraction, gold, reporting
from tests.compare import diff

CASES = {
    "offers_by_zone": (reporting.offers_by_zone, reporting.OFFERS_BY_ZONE_SQL),
    "top_employers": (reporting.top_employers, reporting.TOP_EMPLOYERS_SQL),
    "explode_skills": (reporting.explode_skills, reporting.EXPLODE_SKILLS_SQL),
    "skill_demand": (reporting.skill_demand, reporting.SKILL_DEMAND_SQL),
    "top_skills": (reporting.top_skills, reporting.TOP_SKILLS_SQL),
    "skill_demand_by_zone": (reporting.skill_demand_by_zone, reporting.SKILL_DEMAND_BY_ZONE_SQL),
    "zone_share": (reporting.zone_share, reporting.ZONE_SHARE_SQL),
    "kpi_summary": (reporting.kpi_summary, reporting.KPI_SUMMARY_SQL),
    "facet_values": (reporting.facet_values, reporting.FACET_VALUES_SQL),
    "list_offers": (reporting.list_offers, reporting.LIST_OFFERS_SQL),
    "monthly_offer_counts": (reporting.monthly_offer_counts, reporting.MONTHLY_OFFER_COUNTS_SQL),
    "filter_by_facets": (reporting.filter_by_facets, reporting.FILTER_BY_FACETS_SQL),
    "search_keyword": (reporting.search_keyword, reporting.SEARCH_KEYWORD_SQL),
    "search_demand": (reporting.search_demand, reporting.SEARCH_DEMAND_SQL),
    "answer_dashboard_searches": (reporting.answer_dashboard_searches, reporting.ANSWER_DASHBOARD_SEARCHES_SQL),
    "record_alerts": (reporting.record_alerts, reporting.RECORD_ALERTS_SQL),
    "retry_failed_alerts": (reporting.retry_failed_alerts, reporting.RETRY_FAILED_ALERTS_SQL),
    "reconcile_ledger": (reporting.reconcile_ledger, reporting.RECONCILE_LEDGER_SQL),
    "alert_delivery_stats": (reporting.alert_delivery_stats, reporting.ALERT_DELIVERY_STATS_SQL),
    "read_latest_snapshot": (gold.read_latest_snapshot, gold.READ_LATEST_SNAPSHOT_SQL),
    "evolve_offers_table": (gold.evolve_offers_table, gold.EVOLVE_OFFERS_TABLE_SQL),
    "dedup_keep_first": (gold.dedup_keep_first, gold.DEDUP_KEEP_FIRST_SQL),
    "resolve_url": (gold.resolve_url, gold.RESOLVE_URL_SQL),
    "classify_zone": (gold.classify_zone, gold.CLASSIFY_ZONE_SQL),
    "stage_offers": (gold.stage_offers, gold.STAGE_OFFERS_SQL),
    "fact_offers": (gold.fact_offers, gold.FACT_OFFERS_SQL),
    "dim_employers": (gold.dim_employers, gold.DIM_EMPLOYERS_SQL),
    "dim_locations": (gold.dim_locations, gold.DIM_LOCATIONS_SQL),
    "dim_skills": (gold.dim_skills, gold.DIM_SKILLS_SQL),
    "surrogate_key": (gold.surrogate_key, gold.SURROGATE_KEY_SQL),
    "parse_published_at": (gold.parse_published_at, gold.PARSE_PUBLISHED_AT_SQL),
    "check_unique": (gold.check_unique, gold.CHECK_UNIQUE_SQL),
    "check_not_null": (gold.check_not_null, gold.CHECK_NOT_NULL_SQL),
    "quality_report": (gold.quality_report, gold.QUALITY_REPORT_SQL),
    "new_offers": (gold.new_offers, gold.NEW_OFFERS_SQL),
    "pending_alerts": (gold.pending_alerts, gold.PENDING_ALERTS_SQL),
    "stamp_batch": (extraction.stamp_batch, extraction.STAMP_BATCH_SQL),
    "cross_source_duplicates": (analysis.cross_source_duplicates, analysis.CROSS_SOURCE_DUPLICATES_SQL),
    "offer_change_log": (analysis.offer_change_log, analysis.OFFER_CHANGE_LOG_SQL),
    "approx_top_employers": (analysis.approx_top_employers, analysis.APPROX_TOP_EMPLOYERS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    tables_dir = f"{data_root}/{folder}"
    problem = diff(job(spark, tables_dir), tables_dir, sql)
    assert problem is None, f"{name} on {folder}: {problem}"
