"""Archives: an exact round trip, skipped payloads and split files. All pages are made up."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from offerlake.llm import warc

SCHEMA = "page_id long, url string, html string, record_type string"


def test_round_trip_with_revisits_and_filters(spark, tmp_path, monkeypatch):
    body = "<p>WARC/1.1\r\n\r\n\r\nWARC/1.1\r\nété</p>" * 9
    pages = [(i, f"http://a.example/{i}\r\nWARC-Type: x", [body, f"{body}{i}", "short", "", None][i % 5], "x") for i in range(50)]
    pages.append((99, None, "long " * 200_000, None))
    warc.register(spark)
    folder = str(tmp_path / "archive")
    warc.archive_records(spark.createDataFrame(pages, SCHEMA).repartition(3)).write.format("warc").mode("append").save(folder)

    whole = spark.read.format("warc").load(folder).collect()
    page = lambda urn: int(urn.removeprefix("<urn:page:").removesuffix(">"))
    assert {page(r["record_id"]): (r["record_type"], r["refers_to"]) for r in whole} == {
        p[0]: ("revisit", "<urn:page:0>") if p[0] % 5 == 0 and p[0] else ("response", None) for p in pages}
    for r in whole:
        html = next(p[2] for p in pages if p[0] == page(r["record_id"])) or ""
        assert r["payload_length"] == len(html.encode())
        assert r["payload_digest"] == "sha256:" + hashlib.sha256(html.encode()).hexdigest()
        assert r["payload"] == (None if r["record_type"] == "revisit" else html.encode())

    read = spark.read.format("warc").load(folder)
    assert read.where("record_type = 'revisit'").count() == 9
    assert read.where("record_id in ('<urn:page:3>', '<urn:page:99>') and refers_to is null").count() == 2
    reader = warc.WarcReader("file://" + folder)
    monkeypatch.setattr(warc, "_SPLIT_BYTES", 700)
    parts = reader.partitions()
    assert len(parts) > 20
    assert sorted(r[0] for p in parts for r in reader.read(p)) == sorted(r["record_id"] for r in whole)


def test_empty_table_and_overwrite(spark, tmp_path):
    warc.register(spark)
    records = warc.archive_records(spark.createDataFrame([], SCHEMA))
    records.write.format("warc").mode("append").save(str(tmp_path / "none"))
    assert spark.read.format("warc").load(str(tmp_path / "none")).count() == 0
    with pytest.raises(Exception, match="only added to"):
        records.write.format("warc").mode("overwrite").save(str(tmp_path / "none"))


def other_record(n, kind, version):
    """A record as other writers make them."""
    body = f"page {n}\r\n\r\nWARC/1.0\r\nnot a record\r\n\r\n".encode() * 3
    block, media = body, "text/plain"
    if kind == "response":
        packed = gzip.compress(body)
        chunked = b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in (packed[:7], packed[7:])) + b"0\r\n\r\n"
        block = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked
        media = "application/http;msgtype=response"
    head = (f"WARC/{version}\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{n}>\r\nContent-Type: {media}\r\n"
            f"Content-Length: {len(block)}\r\n\r\n").encode()
    return head + block + b"\r\n\r\n", (f"<urn:uuid:{n}>", kind, body)


@pytest.mark.parametrize("version", ["0.17", "1.0", "1.1"])
def test_archives_of_other_writers(spark, tmp_path, monkeypatch, version):
    made = [other_record(n, ["response", "resource", "warcinfo"][n % 3], version) for n in range(60)]
    (tmp_path / "a.warc").write_bytes(b"".join(r for r, _ in made[:40]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(gzip.compress(r) for r, _ in made[40:]))
    warc.register(spark)
    found = spark.read.format("warc").load(str(tmp_path)).select("record_id", "record_type", "payload").collect()
    assert sorted(map(tuple, found)) == sorted(r for _, r in made)
    reader = warc.WarcReader(f"file://{tmp_path}")
    monkeypatch.setattr(warc, "_SPLIT_BYTES", 500)
    parts = reader.partitions()
    assert len(parts) > 20
    assert sorted(r[0] for p in parts for r in reader.read(p)) == sorted(r[0] for _, r in made)
