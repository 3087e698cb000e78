"""Insight jobs against plain Python over the same rows, and on small rows made up here."""

from __future__ import annotations

import collections
import datetime
import re

from offerlake.operators import insights
from offerlake.plans import curation, gold, reporting
from offerlake.plans import insights as jobs
from offerlake.rules import MISSING_SPELLINGS, SCHOOL_EMPLOYERS, SCHOOL_PHRASES

RESPONSES = "source string, batch_ts timestamp_ntz, request_no int, status int, body string"


def _day(n, hour=5):
    return datetime.datetime(2026, 3, n, hour)


def test_rejected_and_screened_offers_are_all_offers(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    rejected = {(r.file_name, r.pos): r.failed for r in jobs.explain_rejected_offers(spark, d, str(tmp_path)).collect()}
    screened = {(r.file_name, r.pos) for r in curation.screen_offers(spark, d).collect()}
    offers = {(r.file_name, r.pos) for r in curation.harmonize_fields(spark, d).where("offer_id IS NOT NULL").collect()}
    assert not screened & set(rejected) and screened | set(rejected) == offers
    kept = {(r.file_name, r.pos) for r in curation.keep_target_titles(spark, d).collect()}
    assert {k for k, f in rejected.items() if "keep_target_titles" in f} == offers - kept
    counts = {r.rule: (r.rejected, r.rejected_alone) for r in spark.read.parquet(f"{tmp_path}/rule_counts").collect()}
    assert counts == {rule: (sum(rule in f for f in rejected.values()), sum(f == [rule] for f in rejected.values()))
                      for rule in set().union(*rejected.values())}


def test_offer_lifetime(spark, data_root):
    for folder in ("sf0.001", "odd"):
        d = f"{data_root}/{folder}"
        zones = {(r.snapshot_file, r.row_no): r.zone for r in gold.classify_zone(spark, d).collect()}
        seen = collections.defaultdict(list)
        for r in spark.read.parquet(f"{d}/silver_snapshots.parquet").where("row_no IS NOT NULL").collect():
            if r.id_offre is not None and r.id_offre not in MISSING_SPELLINGS:
                employer = None if r.nom_entreprise in MISSING_SPELLINGS else r.nom_entreprise
                seen[r.id_offre].append((r.created_at, r.snapshot_file, r.row_no, zones[r.snapshot_file, r.row_no], employer))
        spans = collections.defaultdict(list)
        for rows in seen.values():
            last = max(rows, key=lambda r: r[:3])
            spans[last[3:]].append((last[0].date() - min(r[0] for r in rows).date()).days)
        got = {(r.zone, r.employer): (r.offers, round(r.avg_days, 9), r.max_days) for r in jobs.offer_lifetime(spark, d).collect()}
        assert got == {k: (len(v), round(sum(v) / len(v), 9), max(v)) for k, v in spans.items()}


def test_skill_pairs_and_pay(spark, data_root):
    d = f"{data_root}/sf0.01"
    skills = collections.defaultdict(set)
    for r in reporting.explode_skills(spark, d).collect():
        skills[r.offer_id].add(r.skill)
    pairs = collections.Counter((a, b) for s in skills.values() for a in s for b in s if a < b)
    assert {(r.skill_a, r.skill_b): r.offers for r in jobs.skill_cooccurrence(spark, d).collect()} == pairs
    pay = collections.defaultdict(list)
    for r in spark.read.parquet(f"{d}/stored_offers.parquet").collect():
        text = " ".join((r.salaire or "").lower().split())
        m = re.match(r"(horaire|mensuel|annuel) de (\d+(?:[.,]\d+)?) euros(?: à (\d+(?:[.,]\d+)?) euros)?", text, re.A)
        for s in skills[r.id_offre] if m else ():
            low = float(m[2].replace(",", "."))
            pay[s, m[1]].append((low, float(m[3].replace(",", ".")) if m[3] else low))
    got = {(r.skill, r.pay_period): (r.offers, round(r.avg_low, 4), round(r.avg_high, 4))
           for r in jobs.salary_by_skill(spark, d).collect()}
    assert got and got == {k: (len(v), *(round(sum(x) / len(v), 4) for x in zip(*v))) for k, v in pay.items()}


def test_employer_repost_rate(spark):
    # Made-up offers: 1 and 2 are one job; 3 shares its link with 4, which names no employer.
    rows = [("1", "Data Analyst", "Acme", "Paris", "u1"), ("2", "data  analyst", "Acme", "Paris", "u2"),
            ("3", "Analyst", "Acme", "Lille", "u3"), ("4", "Other", None, "Lille", "u3"),
            ("5", "Engineer", "Acme", "Lille", "u5"), ("6", "Engineer", "Birch", "Lille", None)]
    stored = spark.createDataFrame(rows, "id_offre string, titre_poste string, nom_entreprise string, localisation string, url_offre string")
    got = {tuple(r) for r in insights.employer_repost_rate(stored).collect()}
    assert got == {("Acme", 4, 3, 0.75), ("Birch", 1, 0, 0.0)}


def test_source_outages(spark):
    ok = '{"resultats": [{"id": "1"}]}'
    rows = [("france_travail", _day(1), 0, 200, ok), ("france_travail", _day(2), 0, 500, None),
            ("france_travail", _day(2), 0, 500, None), ("france_travail", _day(3), 0, 200, '{"resultats": []}'),
            ("france_travail", _day(4, 23), 0, 206, ok), ("linkedin", _day(6), 0, 200, '[{"id": "1"}]')]
    got = {(r.source, r.first_day.day, r.last_day.day, r.days, r.responses)
           for r in insights.source_outages(spark.createDataFrame(rows, RESPONSES)).collect()}
    assert got == {("france_travail", 2, 3, 2, 2), ("france_travail", 5, 6, 2, 0), ("linkedin", 1, 5, 5, 0), ("adzuna", 1, 6, 6, 0)}
    assert insights.source_outages(spark.createDataFrame([], RESPONSES)).collect() == []


def test_source_field_profile(spark):
    rows = [("linkedin", _day(1), 0, 200, '[{"id": 1, "a": {"b": {"c": null}, "d": [{"x": 1}]}}, "text", {"id": 2.5, "ID": true}]'),
            ("linkedin", _day(2), 0, 200, '[{"id": "1", "a": {}}, {"id": 7}]')]
    got = {(r.field, r.json_type): (r.records, r.first_batch.day, r.last_batch.day)
           for r in insights.source_field_profile(spark.createDataFrame(rows, RESPONSES)).collect()}
    assert got == {("id", "number"): (3, 1, 2), ("id", "string"): (1, 2, 2), ("ID", "boolean"): (1, 1, 1),
                   ("a", "object"): (2, 1, 2), ("a.b", "object"): (1, 1, 1), ("a.b.c", "null"): (1, 1, 1), ("a.d", "array"): (1, 1, 1)}
    assert insights.source_field_profile(spark.createDataFrame([], RESPONSES)).collect() == []


def test_suggest_new_skills(spark):
    # Made-up offer texts.
    rows = [("1", "Data", "Python, Pandas et power bi."), ("1", "Data", "pandas"), ("2", None, "C++/rust ; pandas nosqlx power"), (None, "x", "sql foo")]
    texts = spark.createDataFrame(rows, "offer_id string, title string, description string")
    got = {r.term: (r.offers, r.beside, r.share) for r in insights.suggest_new_skills(texts).collect()}
    assert got == {"data": (1, 1, 1.0), "pandas": (2, 1, 0.5), "et": (1, 1, 1.0), "rust": (1, 1, 1.0)}


def test_employer_blocklist_review(spark, data_root):
    for folder in ("sf0.001", "odd"):
        d = f"{data_root}/{folder}"
        offers, school = collections.defaultdict(set), collections.defaultdict(set)
        for r in curation.harmonize_fields(spark, d).where("offer_id IS NOT NULL AND employer IS NOT NULL").collect():
            offers[r.employer].add(r.offer_id)
            if any(p in (r.description or "").lower() for p in SCHOOL_PHRASES):
                school[r.employer].add(r.offer_id)
        found = {r.employer: (r.fragments, r.offers, r.school_offers, r.share) for r in jobs.review_employer_blocklist(spark, d).collect()}
        assert found == {e: ([f for f in SCHOOL_EMPLOYERS if f in e.lower()], len(ids), len(school[e]), len(school[e]) / len(ids))
                         for e, ids in offers.items()}

    rows = [("Studi CFA", "1", SCHOOL_PHRASES[0].upper()), ("Studi CFA", "1", None), ("Studi CFA", "2", "a job"),
            ("Plain", "1", f"x {SCHOOL_PHRASES[-1]}"), ("Plain", None, "x"), (None, "3", "x")]  # made up
    got = insights.review_employer_blocklist(spark.createDataFrame(rows, "employer string, offer_id string, description string"))
    assert sorted(map(tuple, got.collect())) == [("Plain", [], 1, 1, 1.0), ("Studi CFA", ["studi", "cfa"], 2, 1, 0.5)]
