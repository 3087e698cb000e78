"""Corpus jobs as a whole, against plain Python over the same tables."""

from __future__ import annotations

import hashlib

from offerlake.llm import jobs


def test_archived_pages_come_back(spark, data_root):
    tables = f"{data_root}/sf0.01"
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    want = set()
    for i, html in pages.items():
        again = len(html) >= 100 and first[html] != i
        want.add((i, len(html), hashlib.sha256(html).hexdigest(), "revisit" if again else "response", first[html] if again else None))
    found = jobs.archive_pages(spark, tables)
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))


def test_columns_of_phrases_and_divergence(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert dict(jobs.mine_phrases(spark, tables).dtypes) == {
        "lang": "string", "phrase": "string", **dict.fromkeys(["rank", "a", "l", "r", "n", "score"], "bigint")}
    assert dict(jobs.audit_sources(spark, tables).dtypes) == {
        **dict.fromkeys(["lang", "source", "part", "item"], "string"), "value": "bigint", "rank": "int"}
