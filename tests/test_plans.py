"""Physical plans: curation runs in the scan stage, and no job evaluates Python per row."""

from __future__ import annotations

import pytest

from offerlake.plans import analysis, curation, gold, reporting


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_has_no_shuffle_or_python(spark, data_root):
    plan = _plan(curation.curated(spark, f"{data_root}/sf0.01"))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


@pytest.mark.parametrize("job", [
    gold.fact_offers, gold.quality_report, reporting.skill_demand, reporting.list_offers,
    reporting.filter_by_facets, analysis.cross_source_duplicates, analysis.offer_change_log,
])
def test_no_python_evaluation(spark, data_root, job):
    assert "EvalPython" not in _plan(job(spark, f"{data_root}/sf0.01"))


def test_stored_scan_is_pruned(spark, data_root):
    plan = _plan(reporting.offers_by_zone(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<zone_geographique:string>" in plan
