"""Analysis jobs against brute-force statements of what they compute."""

from __future__ import annotations

import collections
import datetime
import itertools
import re

import duckdb

from offerlake.operators.learning import HOLDOUT_PERCENT
from offerlake.plans import analysis, curation, extraction
from tests import brute


def test_prediction_beats_majority_on_held_out(spark, data_root):
    d = f"{data_root}/sf0.1"
    h = curation.harmonize_fields(spark, d)
    labelled = h.where("NOT is_foreign AND is_work_study IS NOT NULL").select("file_name", "pos", "is_work_study")
    pred = analysis.predict_work_study_flag(spark, d)
    joined = pred.join(labelled, ["file_name", "pos"]).collect()
    assert joined, "no held-out rows"
    from pyspark.sql import functions as F
    held = F.pmod(F.xxhash64("file_name", "pos"), F.lit(100)) < HOLDOUT_PERCENT
    train = labelled.where(~held).collect()
    majority = collections.Counter(r.is_work_study for r in train).most_common(1)[0][0]
    acc = sum(r.predicted == r.is_work_study for r in joined) / len(joined)
    base = sum(majority == r.is_work_study for r in joined) / len(joined)
    assert acc > base, (acc, base)
    assert all(0.0 <= r.p_work_study <= 1.0 for r in pred.collect())


def _words(text):
    return [w for w in re.split(r"[^\w]+|_", text.lower()) if w]


def test_near_duplicates_against_all_pairs(spark, data_root):
    d = f"{data_root}/sf0.01"
    units = set()
    for _, _, rec in brute.read_bronze(d):
        h = brute.harmonize(rec)
        if h and h["offer_id"] is not None and h["description"] is not None:
            units.add((h["offer_id"], h["description"]))
    sets = {}
    for oid, desc in units:
        w = _words(desc)
        if len(w) >= 3:
            sets.setdefault(oid, []).append({" ".join(w[i:i + 3]) for i in range(len(w) - 2)})
    best = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = max(len(x & y) / len(x | y) for x in sets[a] for y in sets[b])
        best[(a, b)] = j
    got = {(r.id_a, r.id_b): r.similarity for r in analysis.near_duplicate_descriptions(spark, d).collect()}
    true_pairs = {k for k, j in best.items() if j >= 0.8}
    assert len(true_pairs & set(got)) >= 0.9 * len(true_pairs)
    assert all(best.get(k, 0) >= 0.7 for k in got)


def test_repost_clusters_against_union_find(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = duckdb.sql(f"SELECT id_offre, titre_poste, nom_entreprise, localisation, url_offre FROM '{d}/stored_offers.parquet'").fetchall()
    missing = {None, "", "nan", "None", "Non renseigné"}
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    def norm(x):
        return " ".join(x.lower().split())

    groups = collections.defaultdict(list)
    for oid, t, e, loc, url in rows:
        if t not in missing and e not in missing and loc not in missing:
            groups[("k", norm(t), norm(e), norm(loc))].append(oid)
        if url not in missing:
            groups[("u", url.lower().strip())].append(oid)
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    comp = collections.Counter(find(r[0]) for r in rows)
    want = {r[0]: (find(r[0]), comp[find(r[0])]) for r in rows}
    got = {r.offer_id: (r.cluster_id, r.cluster_size) for r in analysis.offer_repost_clusters(spark, d).collect()}
    assert got == want


def test_sketches_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.1"
    exact = collections.defaultdict(set)
    for s, _, _, _, oid, _ in brute.union_sources(d):
        if oid is not None:
            exact[s].add(oid)
    approx = {r.source: r.distinct_offers for r in analysis.approx_distinct_offers_per_source(spark, d).collect()}
    assert set(approx) == set(exact)
    for s, ids in exact.items():
        assert abs(approx[s] - len(ids)) <= 0.05 * len(ids)
    q = {r.quantile: r.delay_hours for r in analysis.approx_publication_delay_quantiles(spark, d).collect()}
    assert sorted(q) == [0.5, 0.9, 0.99]
    pattern = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?")
    delays = []
    for source, ts, _, _, _, rec in brute.union_sources(d):
        raw = rec.get("dateCreation") if source == "france_travail" and isinstance(rec, dict) else None
        m = pattern.fullmatch(raw) if isinstance(raw, str) else None
        if m:
            try:
                published = datetime.datetime.fromisoformat(f"{m.group(1)} {m.group(2) or '00:00:00'}")
            except ValueError:
                continue
            delays.append((ts - published).total_seconds() / 3600)
    delays.sort()
    n = len(delays)
    assert n > 0
    for level, value in q.items():
        rank = sum(x <= value for x in delays)
        assert abs(rank - level * n) <= 0.01 * n + 1
