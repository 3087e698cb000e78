"""Bronze compaction: the same records before, during and after. All files are made up."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from offerlake.sources import compaction
from offerlake.storage import folder_names

SCHEMA = "file_name string, modified_at timestamp_ntz, content string"


def _file(name, month, content):
    return f"bronze/{name}.json", dt.datetime(2026, month, 28, 23, 30), content


def _files(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df):
    return Counter((r["file_name"], r["modified_at"], r["pos"], r["record"]) for r in df.collect())


FIRST = [
    _file("adzuna_offres_1_a", 1, '[{"id": 1}, {"id": 1}, 7]'),
    _file("adzuna_offres_2_a", 1, '[{"id": 2}]'),
    _file("offres_idf_lille_1_a", 1, '{"resultats": [{"id": "é"}]}'),
    _file("offres_idf_lille_2_a", 2, '{"error": "quota"}'),
    _file("notes", 2, '[{"id": null}]'),
    _file("linkedin_offres_1_a", 2, '[{"id": 3}'),
]
LATER = [_file("adzuna_offres_3_a", 1, '[{"id": 2}]'), _file("linkedin_offres_2_a", 3, "[]")]


def test_records_stay_the_same_and_only_touched_parts_are_rewritten(spark, tmp_path):
    bronze = compaction.CompactedBronze(spark, str(tmp_path / "c"))
    first = _files(spark, FIRST)
    expected = Counter(
        (name, at, pos, json.dumps(record, ensure_ascii=False, separators=(",", ":")))
        for name, at, text in FIRST[:5]
        for pos, record in enumerate(json.loads(text) if text[0] == "[" else json.loads(text).get("resultats", [])))
    assert _rows(bronze.read(first)) == expected
    bronze.compact(first)
    assert _rows(bronze.read(first)) == expected
    assert _rows(bronze.read(first.where("file_name like '%linkedin%'"))) == expected  # merged files may go
    held = {r["file_name"]: r["version"] for r in bronze.merged_files().collect()}
    assert len(held) == 5

    everything = _files(spark, FIRST + LATER)
    before = _rows(bronze.read(everything))
    bronze.compact(everything)
    assert _rows(bronze.read(everything)) == before and sum(before.values()) == sum(expected.values()) + 1
    now = {r["file_name"]: r["version"] for r in bronze.merged_files().collect()}
    assert {f for f in held if now[f] != held[f]} == {FIRST[0][0], FIRST[1][0]}

    manifests = folder_names(spark, f"{tmp_path}/c/manifests")
    bronze.compact(everything)
    assert folder_names(spark, f"{tmp_path}/c/manifests") == manifests


def test_differing_or_unfinished_merges_are_not_read(spark, tmp_path, monkeypatch):
    bronze = compaction.CompactedBronze(spark, str(tmp_path / "c"))
    files = _files(spark, FIRST)
    before = _rows(bronze.read(files))
    results = iter([(1, 1), (1, 2)])
    monkeypatch.setattr(compaction, "fingerprint", lambda _: next(results))
    with pytest.raises(RuntimeError):
        bronze.compact(files)
    assert bronze.merged_files().isEmpty() and _rows(bronze.read(files)) == before
    (tmp_path / "c" / "manifests" / "0").mkdir(parents=True)  # as a writer leaves it that was stopped midway
    assert bronze.merged_files().isEmpty() and _rows(bronze.read(files)) == before
    monkeypatch.undo()
    bronze.compact(files)
    assert bronze.merged_files().count() == 5 and _rows(bronze.read(files)) == before
