"""Extraction jobs over landed API responses: unwrap, de-duplicate, land as Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions import json as J
from offerlake.functions.offers import batch_label
from offerlake.operators.dedup import dedup_keep_last as keep_last
from offerlake.plans.catalog import table
from offerlake.sources import bronze, responses
from offerlake.storage import run_dir


def _responses(spark, tables_dir):
    return table(spark, tables_dir, "api_responses")


def unwrap_france_travail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.unwrap_france_travail(_responses(spark, tables_dir))


def unwrap_linkedin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.unwrap_linkedin(_responses(spark, tables_dir))


def unwrap_adzuna(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.unwrap_adzuna(_responses(spark, tables_dir))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.union_sources(_responses(spark, tables_dir))


def stamp_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs (source, batch_ts) with their label and number of distinct responses."""
    distinct = _responses(spark, tables_dir).select(
        "source", "batch_ts", "request_no", "status", F.sha2("body", 256)).distinct()
    runs = distinct.groupBy("source", "batch_ts").agg(F.count(F.lit(1)).alias("responses"))
    return runs.select("source", "batch_ts", batch_label("batch_ts").alias("batch_id"), "responses")


def dedup_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    elements = responses.unwrap_elements(_responses(spark, tables_dir))
    return keep_last(elements).select("source", "batch_ts", "record_key", "request_no", "pos")


def last_records(api_responses: DataFrame) -> DataFrame:
    """Last record per key per run and source, with its batch label and JSON text."""
    kept = keep_last(responses.unwrap_elements(api_responses))
    return kept.select(
        "source", "batch_ts", batch_label("batch_ts").alias("batch_id"), "record_key",
        "request_no", "pos", F.to_json("element").alias("record"),
    )


def land_bronze_batches(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Unwrap, keep the last record per key, append Bronze batches; returns what was stored."""
    out = out or run_dir(spark, "bronze")
    records = last_records(_responses(spark, tables_dir))
    bronze.write_bronze_batches(records, out)
    return bronze.read_bronze_batches(spark, out).select(
        "source", "batch_ts", "batch_id", "record_key", "request_no", "pos", "record"
    )


def source_response_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: distinct responses, successes, unreadable successes, errors, offers."""
    distinct = responses.distinct_responses(_responses(spark, tables_dir))
    ok = responses.is_success(F.col("source"), F.col("status"))
    unreadable = ok & J.parse_json_document(F.col("body")).isNull()
    health = distinct.groupBy("source").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("success"),
        F.count_if(unreadable).alias("unreadable"),
        F.count_if(~ok).alias("errors"),
    )
    offers = responses.union_sources(_responses(spark, tables_dir)).groupBy("source").agg(
        F.count(F.lit(1)).alias("offers"), F.count_distinct("offer_id").alias("distinct_offers")
    )
    return health.join(offers, "source", "left").select(
        "source", "responses", "success", "unreadable", "errors",
        F.coalesce("offers", F.lit(0)).alias("offers"),
        F.coalesce("distinct_offers", F.lit(0)).alias("distinct_offers"),
    )


# Reference SQL (DuckDB) over the input tables, registered as views under their names.

STAMP_BATCH_SQL = """
SELECT source, batch_ts, strftime(batch_ts, '%Y%m%d_%H%M%S') AS batch_id, count(*) AS responses
FROM (SELECT DISTINCT source, batch_ts, request_no, status, body FROM api_responses)
GROUP BY source, batch_ts
"""
