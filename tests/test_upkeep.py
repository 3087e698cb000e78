"""Offer history, merged jobs, retagging and closed offers against plain Python and hand-worked values."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from offerlake.operators import closures, curation, history, matching, upsert
from offerlake.plans import gold
from offerlake.sources import silver

MISSING = (None, "", "nan", "None", "Non renseigné")


def _replayed(versions):
    """States and periods by folding one version after the other."""
    table, periods = {}, defaultdict(list)
    by_time = defaultdict(list)
    for v in sorted(versions, key=lambda v: tuple(v["seq"])):
        by_time[v["seq"]["at"]].append(v)
    for at in sorted(by_time):
        for v in by_time[at]:
            old = table.get(v["offer_id"])
            table[v["offer_id"]] = {c: (old[c] if old and c in upsert.KEPT else v[c]) for c in history.STATE}
        for offer in {v["offer_id"] for v in by_time[at]}:
            if not periods[offer] or periods[offer][-1][0] != table[offer]:
                periods[offer].append((table[offer], at))
    return {(o, at): (state, p[i + 1][1] if i + 1 < len(p) else None)
            for o, p in periods.items() for i, (state, at) in enumerate(p)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_a_replay_of_all_versions(spark, data_root, folder):
    rows = silver.data_rows(spark.read.parquet(f"{data_root}/{folder}/silver_snapshots.parquet"))
    versions = upsert.batch_from_silver(rows, F.lit(None).cast("timestamp_ntz"))
    states = gold.build_offer_history(spark, f"{data_root}/{folder}").collect()
    found = {(r["offer_id"], r["valid_from"]): ({c: r[c] for c in history.STATE}, r["valid_to"]) for r in states}
    assert len(found) == len(states) and found == _replayed(versions.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_jobs_take_the_newest_value_of_each_column(spark, data_root, folder):
    stored = spark.read.parquet(f"{data_root}/{folder}/stored_offers.parquet")
    clusters = matching.offer_repost_clusters(stored)
    job_of = {r["offer_id"]: r["cluster_id"] for r in clusters.collect()}
    members = defaultdict(list)
    for r in stored.collect():
        members[job_of[r["id_offre"]]].append(r)
    jobs = {r["job_id"]: r for r in matching.merge_reposts(stored, clusters).collect()}
    assert jobs.keys() == members.keys()
    columns = {"title": "titre_poste", "employer": "nom_entreprise", "location": "localisation", "zone": "zone_geographique",
               "contract_type": "type_contrat", "contract_label": "duree_contrat", "contract_nature": "nature_contrat",
               "salary": "salaire"}
    for job, rows in members.items():
        newest = sorted(rows, key=lambda r: (r["date_insertion"], r["id_offre"]), reverse=True)
        for ours, theirs in columns.items():
            assert jobs[job][ours] == next((r[theirs] for r in newest if r[theirs] not in MISSING), None)
        listed = {s.strip(" ") for r in rows if r["competences_tech"] not in MISSING for s in r["competences_tech"].split(",")}
        assert jobs[job]["skills"] == sorted(listed - {""}, key=str.encode)
        assert jobs[job]["urls"] == sorted({r["url_offre"] for r in rows} - set(MISSING), key=str.encode)
        assert jobs[job]["offer_ids"] == sorted({r["id_offre"] for r in rows}, key=str.encode)
        assert jobs[job]["first_inserted"] == min(r["date_insertion"] for r in rows)


def test_offers_are_tagged_from_their_newest_text(spark):
    stored = spark.createDataFrame(
        [("a", "SQL, dax"), ("b", "SQL, ,SQL"), ("c", None), ("d", "sql")], "id_offre string, competences_tech string")
    day = [dt.datetime(2026, 1, d) for d in range(1, 4)]
    records = spark.createDataFrame(
        [("a", day[0], "f", 1, "sql", None), ("a", day[1], "f", 0, "python", "dax."), ("a", day[1], "e", 9, "sql", ""),
         ("c", day[0], "f", 2, None, None), ("d", day[0], "f", 3, "SQL", None), (None, day[2], "f", 4, "sql", None)],
        "offer_id string, modified_at timestamp_ntz, file_name string, pos int, title string, description string")
    vocabulary = ["sql", "dax", "python"]
    found = curation.retag_offers(stored, records, vocabulary)
    assert {r["id_offre"]: tuple(r)[2:] for r in found.collect()} == {
        "a": (True, ["dax", "python"], ["python"], ["SQL"]),
        "b": (False, ["SQL", "SQL"], [], []),
        "c": (True, [], [], []),
        "d": (True, ["sql"], [], []),
    }
    again = curation.retag_offers(
        found.select("id_offre", F.array_join("skills", ", ").alias("competences_tech")), records, vocabulary)
    assert again.where((F.size("added") > 0) | (F.size("removed") > 0)).isEmpty()


def test_only_complete_runs_count_as_missing_an_offer(spark):
    day = [dt.datetime(2026, 1, d) for d in range(1, 7)]
    responses = [
        ("adzuna", day[0], 0, 200, '{"results": [{"id": "a", "title": ""}, {"id": "both", "title": ""}]}'),
        ("adzuna", day[1], 0, 200, '{"results": [{"id": "b", "title": ""}, 5]}'),
        ("adzuna", day[1], 0, 200, '{"results": [{"id": "b", "title": ""}, 5]}'),
        ("adzuna", day[2], 0, 200, '{"results": [{"id": "b", "title": ""}]}'),
        ("adzuna", day[2], 1, 500, None),
        ("adzuna", day[3], 0, 200, '{"results": []}'),
        ("adzuna", day[4], 0, 200, '{"results": [{"id": "b"'),
        ("adzuna", day[5], 0, 200, '{"results": [{"title": "no id"}]}'),
        ("france_travail", day[0], 0, 206, '{"resultats": [{"id": "both"}]}'),
        ("linkedin", day[3], 0, 200, '[{"jobId": 12, "title": ""}]'),
    ]
    df = spark.createDataFrame(responses, "source string, batch_ts timestamp_ntz, request_no int, status int, body string")
    stored = spark.createDataFrame([("a",), ("b",), ("both",), ("12",), ("never",)], "id_offre string")
    found = closures.find_closed_offers(stored, df)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "a": ("adzuna", day[0], 2), "b": ("adzuna", day[2], 1), "both": ("adzuna", day[0], 2),
        "12": ("linkedin", day[3], 0), "never": (None, None, None)}
