"""Operators on small hand-built rows, odd rows included.

All offers, employers and texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from offerlake.functions import json as J
from offerlake.operators import curation, harmonize, marts, upsert
from offerlake.sources import bronze

FT = {
    "id": "190ABCD", "intitule": "Alternance Data Analyst", "description": "Python et SQL.",
    "alternance": True, "entreprise": {"nom": "Acme"}, "lieuTravail": {"libelle": "75 - Paris"},
    "typeContrat": "CDD", "typeContratLibelle": "CDD - 24 Mois", "natureContrat": "Contrat apprentissage",
    "salaire": {"libelle": "Mensuel de 1200 Euros"}, "dateCreation": "2026-03-04T05:06:07.000Z",
}


def _files(spark, contents):
    rows = [(f"bronze/f{i}.json", dt.datetime(2026, 1, 1, 0, 0, i), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_name string, modified_at timestamp_ntz, content string")


def _curate(spark, records):
    files = _files(spark, [json.dumps(records, ensure_ascii=False)])
    h = harmonize.harmonize_fields(bronze.read_bronze_elements(files).drop("modified_at"))
    return {r.pos: r for r in curation.curate(h, ["file_name", "pos"]).collect()}


def test_screening_cases(spark):
    def ft(**change):
        rec = dict(FT)
        for k, v in change.items():
            if k == "employer":
                rec["entreprise"] = {"nom": v}
            elif k == "location":
                rec["lieuTravail"] = {"libelle": v}
            else:
                rec[k] = v
        return rec

    cases = [
        (ft(), True), (ft(alternance=False), False), (ft(alternance=None), True),
        (ft(intitule="Data Analyst - CDI"), False), (ft(intitule="Comptable"), False),
        (ft(employer="ISCOD"), False), (ft(employer=None), True), (ft(employer="Studio Pixel"), False),
        (ft(employer="École Centrale"), False), (ft(description="Via notre centre de formation."), False),
        (ft(location="69 - Lyon"), False), (ft(location=None), False),
        (ft(location="Île-de-France, France"), True), (ft(location="Roubaix, Nord"), True),
        (ft(typeContratLibelle="CDD - 12 Mois"), False),
        (ft(typeContratLibelle="CDD - 12 Mois", description="Fondée il y a 12 ans."), True),
    ]
    kept = _curate(spark, [c for c, _ in cases])
    for pos, (_, expected) in enumerate(cases):
        assert (pos in kept) == expected, (pos, cases[pos][0])
    assert kept[0].skills == ["python", "sql"]
    assert kept[0].url.endswith("/190ABCD")


def test_skill_tagging_is_whole_word(spark):
    recs = [
        dict(FT, description="C’est PySpark, NoSQL et JavaScript."),
        dict(FT, description="C++, R&D, Power BI, PowerBI."),
    ]
    kept = _curate(spark, recs)
    assert kept[0].skills == ["pyspark", "nosql"]
    assert kept[1].skills == ["power bi", "powerbi", "r", "c++"]


def test_foreign_shapes(spark):
    linkedin = {"jobId": 4012345678, "jobTitle": "Data Engineer en alternance", "snippet": "Spark et Airflow.",
                "companyName": "Globex", "location": "Lille, France"}
    adzuna = {"id": "5012345678", "title": "Alternance Data Scientist", "description": "Python, AWS.",
              "company": {"display_name": "Initech"}, "location": {"display_name": "Paris, Ile-de-France"},
              "redirect_url": "https://jobs.example.com/5012345678"}
    not_work_study = {"title": "Data Analyst", "description": "Poste.", "location": "Paris"}
    kept = _curate(spark, [linkedin, adzuna, not_work_study])
    assert kept[0].offer_id == "4012345678" and kept[0].skills == ["spark", "airflow"]
    assert kept[0].url == "https://www.linkedin.com/jobs/view/4012345678"
    assert kept[0].contract_label == "CDD - 24 Mois"
    assert kept[1].employer == "Initech" and kept[1].url == "https://jobs.example.com/5012345678"
    assert 2 not in kept


def test_unreadable_files_are_quarantined(spark):
    contents = ['{"resultats": [{"id": "1"}]}', '{"resultats": [{"id": "1"', "", '{"error": "quota"}', "[]",
                '{"a": 1} trailing', "[1] ]", '[{"id": "2"}], 3']
    files = _files(spark, contents)
    bad = {r.file_name for r in bronze.quarantine_corrupt(files).collect()}
    assert bad == {"bronze/f1.json", "bronze/f2.json", "bronze/f5.json", "bronze/f6.json", "bronze/f7.json"}
    rows = bronze.read_bronze(files).collect()
    assert [(r.file_name, r.pos) for r in rows] == [("bronze/f0.json", 0)]


def test_parse_json_document_accepts_single_values(spark):
    df = spark.createDataFrame([(' {"a": [1, 2]} ',), ("null",), ('"x"',), ("1 2",), ('{"a":1}}',)], "t string")
    got = [r[0] for r in df.select(J.parse_json_document(F.col("t")).isNotNull()).collect()]
    assert got == [True, True, True, False, False]


def _table(spark, rows):
    df = spark.createDataFrame(rows, "offer_id string, title string, contract_type string, salary string, tier int, line int")
    cols = {c: F.lit(None).cast("string") for c in ["employer", "location", "zone", "contract_label", "contract_nature", "published_raw", "url"]}
    return df.select(
        "offer_id", "title", *[v.alias(k) for k, v in cols.items()], "contract_type", "salary",
        F.lit(None).cast("array<string>").alias("skills"),
        F.when(F.col("tier") == 0, F.lit(dt.datetime(2025, 1, 1))).otherwise(F.lit(dt.datetime(2026, 1, 1))).cast("timestamp_ntz").alias("inserted_at"),
        upsert.seq(0, F.lit(dt.datetime(2025, 1, 1)), F.lit("t"), F.col("line")).alias("seq0"),
        upsert.seq(1, F.lit(dt.datetime(2026, 1, 1)), F.lit("b"), F.col("line")).alias("seq1"),
        "tier",
    ).select("*", F.when(F.col("tier") == 0, F.col("seq0")).otherwise(F.col("seq1")).alias("seq")).drop("seq0", "seq1", "tier")


def test_upsert_keeps_and_updates(spark):
    table = _table(spark, [("A", "old", "CDD", "x", 0, 0), ("B", "b", "CDD", "y", 0, 0)])
    batch = _table(spark, [("A", "mid", "CDI", "z", 1, 1), ("A", "new", "MIS", None, 1, 2),
                           ("C", "c1", "CDD", None, 1, 3), ("C", "c2", "CDI", "w", 1, 4)])
    result = upsert.upsert_offers(table, batch)
    got = {r.offer_id: (r.title, r.contract_type, r.salary, r.inserted_at.year) for r in result.collect()}
    assert got == {"A": ("new", "CDD", None, 2025), "B": ("b", "CDD", "y", 2025), "C": ("c2", "CDD", "w", 2026)}
    again = upsert.upsert_offers(result, batch)
    assert sorted(map(tuple, upsert.output(again).collect())) == sorted(map(tuple, upsert.output(result).collect()))
    split = upsert.upsert_offers(upsert.upsert_offers(table, batch.where("seq.line <= 2")), batch.where("seq.line > 2"))
    assert sorted(map(tuple, upsert.output(split).collect())) == sorted(map(tuple, upsert.output(result).collect()))


def test_key_checks_report_failures(spark):
    keys = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    report = {(r.check): r.failures for r in marts.quality_report([("m", "k", keys)]).collect()}
    assert report == {"unique": 1, "not_null": 2}
    unique = marts.check_unique([("m", "k", keys)]).collect()
    assert [(r.key_value, r.occurrences) for r in unique] == [("a", 2)]


def test_staging_keys_and_dates(spark):
    stored = spark.createDataFrame(
        [("1", " Acme ", "2026-03-04T05:06:07.000Z"), ("2", None, "n/a"), ("3", "nan", "2026-03-04")],
        "id_offre string, nom_entreprise string, date_publication string",
    )
    staged = {r.offer_id: r for r in marts.stage_offers(stored).collect()}
    assert staged["1"].employer == "Acme" and staged["2"].employer == "Non renseigné"
    assert staged["1"].published_at == dt.datetime(2026, 3, 4, 5, 6, 7)
    assert staged["2"].published_at is None and staged["3"].published_at == dt.datetime(2026, 3, 4)
    fact = {r.offer_id: r.employer_key for r in marts.fact_offers(marts.stage_offers(stored)).collect()}
    assert fact["1"] == "79d894520f4f94c267986a819e110bec"
    assert fact["2"] == "e9883f41b49348f66cced5c30789d01c"


def test_near_copies_found_and_verified(spark):
    from offerlake.operators.neardup import near_duplicate_pairs

    base = " ".join(f"mot{i}" for i in range(60))
    near = base.replace("mot30", "autre")
    other = " ".join(f"terme{i}" for i in range(60))
    units = spark.createDataFrame(
        [("A", base), ("B", near), ("C", base), ("D", other), ("E", "trop court")], "offer_id string, description string"
    )
    got = {(r.id_a, r.id_b): r.similarity for r in near_duplicate_pairs(units).collect()}
    assert set(got) == {("A", "B"), ("A", "C"), ("B", "C")}
    assert got[("A", "C")] == 1.0 and 0.8 <= got[("A", "B")] < 1.0


def test_near_duplicates_at_the_threshold_are_all_found(spark):
    from offerlake.operators.neardup import near_duplicate_pairs

    rows = []
    for i in range(3000):
        words = [f"mot{i}x{j}" for j in range(8)] + ["contrat", "en", "alternance", "de"]
        rows += [(f"A{i}", " ".join(words)), (f"B{i}", " ".join(words[2:]))]  # 8 of 10 shingles
    got = near_duplicate_pairs(spark.createDataFrame(rows, "offer_id string, description string")).collect()
    assert {tuple(r) for r in got} == {(f"A{i}", f"B{i}", 0.8) for i in range(3000)}
