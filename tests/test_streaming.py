"""Streaming jobs: restart safety and equality with their batch counterparts."""

from __future__ import annotations

import shutil
import tempfile

from offerlake.plans import curation, extraction
from offerlake.streaming import extraction as stream_extraction
from offerlake.streaming import load


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_load_restart_gives_same_table(spark, data_root):
    d = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="incr-")
    first = _rows(load.incremental_load(spark, d, out=out))
    again = _rows(load.incremental_load(spark, d, out=out))
    fresh = _rows(load.incremental_load(spark, d))
    assert first == again == fresh
    shutil.rmtree(out)


def test_first_seen_never_repeats(spark, data_root):
    d = f"{data_root}/sf0.01"
    out = tempfile.mkdtemp(prefix="seen-")
    first = load.first_seen_stream(spark, d, out=out)
    ids = [r.offer_id for r in first.collect()]
    assert len(ids) == len(set(ids)) > 0
    second = load.first_seen_stream(spark, d, out=out)
    assert sorted(r.offer_id for r in second.collect()) == sorted(ids)
    shutil.rmtree(out)


def test_stream_unwrap_equals_batch(spark, data_root):
    d = f"{data_root}/odd"
    assert _rows(stream_extraction.stream_unwrap_responses(spark, d)) == _rows(extraction.union_sources(spark, d))


def test_stream_quarantine_equals_batch(spark, data_root):
    d = f"{data_root}/sf0.1"
    assert _rows(stream_extraction.stream_quarantine(spark, d)) == _rows(curation.quarantine_corrupt(spark, d))
