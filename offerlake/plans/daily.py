"""The end-to-end daily run: landed responses to Bronze, Silver and the offers table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators import curation, harmonize, upsert
from offerlake.plans.catalog import table
from offerlake.plans.extraction import last_records
from offerlake.plans.gold import publish_gold
from offerlake.sources import bronze
from offerlake.storage import run_dir


def run_daily_refresh(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Land the last record per key and run, curate them, and bring Gold up to date: alert
    outbox, offers table, reports, star schema, checks and counts. Returns the table.

    Sources are independent: a source without successful responses lands nothing and the
    others go on. New ids are inserted at their run's start time; versions are ordered by
    (run start, source and request, position). Outputs are filed under the newest landed run,
    so repeating a run over the same responses replaces them and adds nothing.
    """
    out = out or run_dir(spark, "daily")
    bronze.write_bronze_batches(last_records(table(spark, tables_dir, "api_responses")), f"{out}/bronze")
    landed = bronze.read_bronze_batches(spark, f"{out}/bronze")
    label = landed.agg(F.max("batch_id")).first()[0] or "none"
    elements = landed.select(
        F.concat_ws("/", "source", F.format_string("%06d", "request_no")).alias("file_name"),
        F.col("batch_ts").alias("modified_at"),
        "pos",
        F.parse_json("record").alias("element"),
    )
    keys = ["file_name", "modified_at", "pos"]
    curated = curation.curate(harmonize.harmonize_fields(elements), keys)
    curated.write.mode("overwrite").parquet(f"{out}/silver/batch_id={label}")
    snapshot = spark.read.schema(curated.schema).parquet(f"{out}/silver/batch_id={label}")
    rows = curation.project_silver(snapshot, keys).withColumn("row_no", F.struct(*keys)).drop(*keys)
    return publish_gold(spark, tables_dir, rows, upsert.batch_from_curated(snapshot, F.col("modified_at")), label, out)[0]
