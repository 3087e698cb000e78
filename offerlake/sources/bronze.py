"""Bronze: landed JSON files (one row per file) and the batches this engine writes.

A file holds either a ``{"resultats": [...]}`` envelope or a bare array of offers.
Unreadable files are quarantined and yield no records, so a run continues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions import json as J


def parsed_files(bronze_files: DataFrame) -> DataFrame:
    """One row per file: file_name, modified_at, ``reason`` and ``offers``.

    ``reason`` says why a file is unreadable (not exactly one JSON value), NULL for a readable one.
    ``offers`` holds the records as variants, NULL when the file carries no offer array.
    """
    content = F.col("content")
    docs = bronze_files.select("file_name", "modified_at", "content", J.parse_json_document(content).alias("doc"))
    reason = F.when(
        F.col("doc").isNull(),
        F.when(content.isNull(), F.lit("no content"))
        .when(F.trim(content) == "", F.lit("empty file"))
        .when(F.try_parse_json("content").isNull(), F.lit("invalid or truncated JSON"))
        .otherwise(F.lit("text after the JSON value")),
    )
    return docs.select("file_name", "modified_at", reason.alias("reason"), file_offers(F.col("doc")).alias("offers"))


def file_offers(doc) -> "F.Column":
    """Offer array of a parsed file: the ``resultats`` value, or the bare array."""
    return F.coalesce(J.array_of(doc, "$.resultats"), J.array_of(doc))


def read_bronze_elements(bronze_files: DataFrame) -> DataFrame:
    """Every record of every readable file: file_name, modified_at, pos, element (variant).

    Records repeated within or across files all stay.
    """
    return parsed_files(bronze_files).select(
        "file_name", "modified_at", F.posexplode("offers").alias("pos", "element")
    )


def read_bronze(bronze_files: DataFrame) -> DataFrame:
    """file_name, pos and the record as JSON text."""
    return read_bronze_elements(bronze_files).select(
        "file_name", "pos", F.to_json("element").alias("record")
    )


def quarantine_corrupt(bronze_files: DataFrame) -> DataFrame:
    """Files whose content is not exactly one JSON value, with a reason."""
    return unreadable_files(parsed_files(bronze_files))


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """The unreadable ones of parsed files, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "modified_at", "reason")


_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def write_bronze_batches(records: DataFrame, path: str) -> None:
    """Store de-duplicated records as JSON lines, one folder per source and batch_id.

    Only batches present in ``records`` are (re)written, so a replayed run replaces
    its own batch instead of appending a copy, and a run without records writes
    nothing. ``records`` needs source, batch_ts, batch_id, record_key, request_no,
    pos and record.
    """
    (
        records.select("source", "batch_id", "batch_ts", "record_key", "request_no", "pos", "record")
        .hint("rebalance", "source", "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source", "batch_id")
        .option("timestampNTZFormat", _TIME_FORMAT)
        .json(path)
    )


BATCH_SCHEMA = (
    "batch_ts timestamp_ntz, record_key string, request_no int, pos int, record string, "
    "source string, batch_id string"
)


def read_bronze_batches(spark, path: str) -> DataFrame:
    """Batches written by :func:`write_bronze_batches`, line-split so reads parallelise."""
    return spark.read.schema(BATCH_SCHEMA).option("timestampNTZFormat", _TIME_FORMAT).json(path)
