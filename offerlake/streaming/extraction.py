"""Streaming extraction: landed responses unwrapped, Bronze files quarantined, as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions import json as J
from offerlake.sources import responses
from offerlake.storage import run_dir
from offerlake.streaming.common import run_to_end, stream_table
from offerlake.streaming.load import run_incremental_load


def unwrap_stream(landed: DataFrame) -> DataFrame:
    """Offers of each distinct successful response, however late it arrives.

    A response landed twice is recognised by its columns with the body replaced by a
    digest, so the de-duplication state holds small keys, never bodies. No watermark:
    a late duplicate must still be dropped.
    """
    ok = landed.where(responses.is_success(F.col("source"), F.col("status")))
    keyed = ok.withColumn("_digest", F.sha2(F.coalesce(F.col("body"), F.lit("")), 256)).withColumn(
        "_null_body", F.col("body").isNull()
    )
    distinct = keyed.dropDuplicates(["source", "batch_ts", "request_no", "status", "_digest", "_null_body"])
    docs = distinct.select(
        "source", "batch_ts", "request_no",
        responses.offer_array(F.col("source"), J.parse_json_document(F.col("body"))).alias("offers"),
    )
    elements = docs.select("source", "batch_ts", "request_no", F.posexplode("offers").alias("pos", "element"))
    return elements.select(
        "source", "batch_ts", "request_no", "pos",
        responses.offer_id_of(F.col("source"), F.col("element")).alias("offer_id"),
        F.to_json("element").alias("record"),
    )


def stream_unwrap_responses(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "stream_unwrap")
    landed = stream_table(spark, tables_dir, "api_responses")
    writer = unwrap_stream(landed).writeStream.format("parquet").option("path", f"{out}/offers").outputMode("append")
    run_to_end(writer, f"{out}/checkpoint")
    return spark.read.schema(
        "source string, batch_ts timestamp_ntz, request_no int, pos int, offer_id string, record string"
    ).parquet(f"{out}/offers")


def stream_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Unreadable Bronze files, reported as they land; readable ones go on to the load."""
    out = out or run_dir(spark, "stream_quarantine")
    run_incremental_load(spark, tables_dir, out)
    columns = "file_name string, modified_at timestamp_ntz, reason string"
    return spark.read.schema(columns).parquet(f"{out}/quarantine").drop("batch_id")
