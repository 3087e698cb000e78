"""Access to the input tables by name: ``<tables_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlake.storage import configure

TABLES = (
    "api_responses", "bronze_files", "silver_snapshots", "stored_offers", "alert_ledger",
    "delivery_receipts", "dashboard_searches",
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
