"""Operators against values worked out by hand. All offers and receipts are made up."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from offerlake.operators import alerts, curation, dedup
from offerlake.plans import reporting
from offerlake.sources.silver import SILVER_COLUMNS
from offerlake.streaming import load


def test_dedup_keeps_the_last_record_of_each_run(spark):
    rows = [("adzuna", 1, 0, 0, '{"id": "a", "n": 1}'), ("adzuna", 1, 0, 5, '{"id": "a", "n": 2}'),
            ("adzuna", 1, 1, 0, '{"id": "a", "n": 3}'), ("adzuna", 2, 0, 0, '{"id": "a", "n": 4}'),
            ("adzuna", 1, 0, 1, '{"id": "b", "n": 5}'), ("adzuna", 1, 0, 2, '{"id": "", "n": 6}'), ("adzuna", 1, 0, 3, '{"n": 7}')]
    df = spark.createDataFrame(rows, "source string, batch_ts int, request_no int, pos int, json string")
    kept = dedup.dedup_keep_last(df.withColumn("element", F.parse_json("json")))
    assert sorted(r["json"][-2] for r in kept.collect()) == ["3", "4", "5"]


def test_silver_rows_and_their_display_form(spark):
    offer = {"offer_id": "7", "title": "Data analyst", "employer": None, "location": "Lille", "contract_type": "CDD",
             "contract_label": None, "contract_nature": "", "salary": None, "skills": ["SQL", "Python"],
             "published_raw": "2026-01-02", "url": "http://a.example"}
    schema = ", ".join(f"{c} {'array<string>' if c == 'skills' else 'string'}" for c in offer) + ", file_name string"
    df = spark.createDataFrame([(*offer.values(), None)], schema)
    silver = curation.project_silver(df, ["file_name"])
    row = silver.first().asDict()
    assert row == {
        "file_name": None, "id_offre": "7", "titre_poste": "Data analyst", "nom_entreprise": None, "localisation": "Lille",
        "type_contrat": "CDD", "duree_contrat": None, "nature_contrat": "", "salaire": None, "competences_tech": "SQL, Python",
        "date_publication": "2026-01-02", "url_offre": "http://a.example"}
    shown = curation.fill_missing(silver).first().asDict()
    assert shown == {k: "Non renseigné" if v is None and k in SILVER_COLUMNS else v for k, v in row.items()}


def test_messages_per_channel(spark):
    messages = spark.createDataFrame([("1", "*Title*\nno stars"), ("2", None)], "offer_id string, message string")
    routed = alerts.route_alerts(messages, ["telegram", "discord"]).collect()
    assert sorted(map(repr, map(tuple, routed))) == sorted(map(repr, [
        ("1", "telegram", "*Title*\nno stars"), ("1", "discord", "**Title**\nno stars"), ("2", "telegram", None), ("2", "discord", None)]))


def test_ledger_lasts_between_plain_runs(spark, data_root, tmp_path):
    for name in ("alert_ledger", "delivery_receipts"):
        os.symlink(f"{data_root}/sf0.01/{name}.parquet", tmp_path / f"{name}.parquet")
    first = sorted(map(str, reporting.record_alerts(spark, str(tmp_path)).collect()))
    given = spark.read.parquet(f"{tmp_path}/alert_ledger.parquet").select("id_offre", "channel").distinct().count()
    again = reporting.record_alerts(spark, f"{tmp_path}/")
    assert sorted(map(str, again.collect())) == first and len(first) > given


def test_first_seen_state_lies_on_disk(spark, data_root, tmp_path):
    load.first_seen_stream(spark, f"{data_root}/sf0.001", out=str(tmp_path))
    saved = [f for _, _, files in os.walk(tmp_path / "checkpoint/state") for f in files]
    assert any(f.endswith(".changelog") for f in saved)
