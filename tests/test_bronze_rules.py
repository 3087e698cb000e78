"""JSON unwrapping, harmonization, screening and curation against row-by-row Python."""

from __future__ import annotations

import collections
import json

import pytest

from offerlake.plans import curation, extraction
from tests import brute
from tests.compare import _norm

FOLDERS = ["sf0.01", "odd"]


def _numbers(v):
    """Integral floats as ints: 12.0 and 12 are the same JSON number."""
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, dict):
        return {k: _numbers(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_numbers(x) for x in v]
    return v


def _canon(v):
    """JSON content in one spelling: sorted keys, integral numbers without a fraction."""
    return json.dumps(_numbers(v), sort_keys=True, ensure_ascii=False)


@pytest.mark.parametrize("folder", FOLDERS)
def test_union_sources(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = collections.Counter(
        (r.source, _norm(r.batch_ts), r.request_no, r.pos, r.offer_id, _canon(json.loads(r.record)))
        for r in extraction.union_sources(spark, d).collect()
    )
    want = collections.Counter(
        (s, _norm(ts), q, p, o, _canon(e)) for s, ts, q, p, o, e in brute.union_sources(d)
    )
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_read_bronze(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = collections.Counter((r.file_name, r.pos, _canon(json.loads(r.record))) for r in curation.read_bronze(spark, d).collect())
    want = collections.Counter((f, p, _canon(e)) for f, p, e in brute.read_bronze(d))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_harmonize_fields(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    cols = ["is_foreign", "offer_id", "title", "description", "employer", "location", "contract_type",
            "contract_label", "contract_nature", "salary", "published_raw", "url", "is_work_study"]
    got = collections.Counter(
        (r.file_name, r.pos, *[r[c] for c in cols]) for r in curation.harmonize_fields(spark, d).collect()
    )
    want = collections.Counter()
    for f, p, e in brute.read_bronze(d):
        h = brute.harmonize(e)
        if h is not None:
            want[(f, p, *[h[c] for c in cols])] += 1
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_curated_rows(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = collections.Counter(tuple(_norm(x) for x in r) for r in curation.curated(spark, d).collect())
    want = collections.Counter(tuple(_norm(x) for x in row) for row in brute.curate(d))
    assert got == want
    assert sum(want.values()) > 0
