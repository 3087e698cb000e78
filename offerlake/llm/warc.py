"""WARC archives as a Spark data source.

    register(spark)
    records.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

Reading plans one partition per byte range of a ``.warc`` file, and one per ``.warc.gz`` file, which can't be
entered midway. Each record's header is parsed first. Filters on the record's type or header
fields are pushed down, so the payloads of other records are skipped by seeking, neither read nor decoded.

Columns of header fields hold them as written. The payload is the body of an HTTP message, or the whole block of
a record that holds none; a revisit has no payload.

Paths go to pyarrow's file systems (file, hdfs, s3, gs, ...), so executors and driver must
share the folder.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, IsNotNull, WriterCommitMessage,
)

from offerlake.storage import stored

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_length long, payload binary")
_FIELDS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_length": "X-Payload-Length",
}
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SPLIT_BYTES = 1 << 27
_PENDING = "_pending-"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r?\n")


def _clean(value) -> str:
    """A header value on one line."""
    return "".join(c if c >= " " else f"%{ord(c):02X}" for c in str(value))


def encode_record(row: dict, date: str) -> bytes:
    """One record. A response holds an HTTP message with the gzipped payload, a revisit only
    the HTTP header."""
    payload = b"" if row["record_type"] == "revisit" else gzip.compress(row["payload"] or b"", 5, mtime=0)
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload
    head = [f"{name}: {_clean(row[c])}" for c, name in _FIELDS.items() if row[c] is not None]
    if row["record_type"] == "revisit":
        head.append(f"WARC-Profile: {_PROFILE}")
    head += [f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return ("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def _read_headers(file) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name."""
    fields = {}
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _read_payload(file, head: dict[str, str], after: int) -> bytes:
    """The payload of a record whose block starts here and ends at ``after``."""
    if not head.get("content-type", "").startswith("application/http"):
        return file.read(after - file.tell())
    file.readline()
    http = _read_headers(file)
    body = file.read(after - file.tell())
    if http.get("transfer-encoding", "").lower() == "chunked" and re.match(rb"[0-9A-Fa-f]+[^\r\n]*\r\n", body):
        body = _join_chunks(body)
    if http.get("content-encoding", "").lower() in ("gzip", "x-gzip") and body.startswith(b"\x1f\x8b"):
        body = zlib.decompressobj(31).decompress(body)  # takes truncated bodies as far as they go
    return body


def _join_chunks(body: bytes) -> bytes:
    file, parts = io.BytesIO(body), []
    while size := int(file.readline().split(b";")[0].strip() or b"0", 16):
        parts.append(file.read(size))
        file.readline()
    return b"".join(parts)


@dataclass
class _Part(InputPartition):
    path: str
    start: int
    end: int


@dataclass
class _Written(WriterCommitMessage):
    path: str | None


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path, self.wanted = path, []

    def pushFilters(self, filters):
        """Takes equality, membership and presence tests on header columns."""
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if isinstance(f, (EqualTo, In, IsNotNull)) and column in _FIELDS and column != "payload_length":
                self.wanted.append((column, None if isinstance(f, IsNotNull) else
                                    {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self):
        files, root = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(fs.FileSelector(root, recursive=True))
        warcs = sorted((f.path, f.size) for f in found if f.path.endswith((".warc", ".warc.gz")) and _PENDING not in f.path)
        whole = [_Part(p, 0, 1 << 62) for p, _ in warcs if p.endswith(".gz")]
        ranges = [_Part(p, i, min(size, i + _SPLIT_BYTES))
                  for p, size in warcs if not p.endswith(".gz") for i in range(0, size, _SPLIT_BYTES)]
        return whole + ranges or [_Part("", 0, 0)]

    def _seek_record(self, file, start: int) -> None:
        """Moves to the first record that begins at ``start`` or later."""
        if start == 0:
            return
        file.seek(start - 4)
        before = b""
        while line := file.readline():
            if _VERSION.fullmatch(line) and before.endswith(b"\r\n\r\n"):
                at = file.tell()
                is_record = {"warc-type", "content-length"} <= _read_headers(file).keys()
                file.seek(at - len(line) if is_record else at)
                if is_record:
                    return
            before = (before + line)[-4:]

    def read(self, partition: _Part) -> Iterator[tuple]:
        if not partition.path:
            return
        files, _ = fs.FileSystem.from_uri(self.path)
        with files.open_input_file(partition.path) as raw:
            file = io.BufferedReader(raw, 1 << 16)
            yield from self._records(gzip.GzipFile(fileobj=file) if partition.path.endswith(".gz") else file, partition)

    def _records(self, file, partition: _Part) -> Iterator[tuple]:
        self._seek_record(file, partition.start)
        while file.tell() < partition.end and file.readline():
            head = _read_headers(file)
            row = {c: head.get(name.lower()) for c, name in _FIELDS.items()}
            after = file.tell() + int(head["content-length"])
            if all(row[c] is not None and (values is None or row[c] in values) for c, values in self.wanted):
                payload = None if row["record_type"] == "revisit" else _read_payload(file, head, after)
                length = row["payload_length"]
                row["payload_length"] = int(length) if length else None if payload is None else len(payload)
                yield (*row.values(), payload)
            file.seek(after + 4)


class WarcWriter(DataSourceArrowWriter):
    """Writes one file per task. Files get their final name when the whole job has succeeded,
    so that repeated or failed tasks leave no records."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        files, root = fs.FileSystem.from_uri(self.path)
        files.create_dir(root, recursive=True)
        path, out = f"{root}/{_PENDING}{uuid.uuid4().hex}.warc", None
        for batch in iterator:
            for i in range(len(batch)):
                out = out or files.open_output_stream(path, compression=None)
                out.write(encode_record({c: batch[c][i].as_py() for c in batch.schema.names}, self.date))
        if out:
            out.close()
        return _Written(path if out else None)

    def commit(self, messages) -> None:
        files, _ = fs.FileSystem.from_uri(self.path)
        for m in messages:
            if m and m.path:
                files.move(m.path, m.path.replace(_PENDING, "part-"))

    def abort(self, messages) -> None:
        files, _ = fs.FileSystem.from_uri(self.path)
        for m in messages:
            if m and m.path:
                files.delete_file(m.path)


class WarcDataSource(DataSource):
    """Options: ``path``, and for writing ``date`` (WARC-Date of the records)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(_uri(self.options["path"]))

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to; use mode('append')")
        return WarcWriter(_uri(self.options["path"]), self.options.get("date", "1970-01-01T00:00:00Z"))


def register(spark: SparkSession) -> None:
    """Makes the ``warc`` format known to the session and lets it take filters."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def _uri(path: str) -> str:
    """A URI that pyarrow takes; Hadoop writes file:/x for file:///x."""
    if "://" in path:
        return path
    return "file://" + path.removeprefix("file:")


def record_urn(page_id: str) -> Column:
    """The record id of a page; null for none."""
    return F.concat(F.lit("<urn:page:"), F.col(page_id).cast("string"), F.lit(">"))


def page_of(urn: str) -> Column:
    """The page that :func:`record_urn` names, as text."""
    return F.regexp_extract(urn, "^<urn:page:(.*)>$", 1)


def archive_records(pages: DataFrame, id_col: str = "page_id", uri_col: str = "url", html_col: str = "html",
                    min_bytes: int = 100) -> DataFrame:
    """The records of an archive of ``pages``, ready to be written.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the smallest id becomes a
    response and the others revisits that refer to it. A null page is an empty payload. Page
    ids are present and unique; other columns are ignored. Records are named by :func:`record_urn`. Only ids and digests are
    compared; pages are shuffled once, to attach the outcome.
    """
    payload = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("target_uri"), payload.alias("payload"))
    digests = stored(rows.select("id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("bytes")),
                     "page_digests")
    long_ = digests.where(F.col("bytes") >= min_bytes)
    first = stored(long_.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > 1), "page_digests", digests.count())
    revisits = long_.join(first, "digest").where(F.col("id") != F.col("first")).select(
        F.col("id").alias("again"), "first")
    marked = rows.join(revisits, F.col("id") == F.col("again"), "left")
    revisit = F.col("first").isNotNull()
    return marked.select(
        record_urn("id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        record_urn("first").alias("refers_to"), F.concat(F.lit("sha256:"), F.sha2("payload", 256)).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"))
