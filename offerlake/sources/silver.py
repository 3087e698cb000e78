"""Silver snapshots: the curated offers of one run, as stored and as read back.

The given ``silver_snapshots`` table holds one row per CSV data line, with the
snapshot's file name and creation time; a header-only file is one row whose
``row_no`` is NULL. Our own runs write Parquet partitioned by ``batch_id`` and an
optional CSV export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.text import missing_to_null
from offerlake.operators.curation import SILVER_COLUMNS


def data_rows(snapshots: DataFrame) -> DataFrame:
    """Data lines of every snapshot (the stand-in row of an empty file is dropped)."""
    return snapshots.where(F.col("row_no").isNotNull())


def latest_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Data rows of the newest snapshot only (greatest created_at, then greatest file name);
    a header-only newest file gives no rows.

    The newest snapshot is looked up first, so that the scan filters on plain values and
    skips older files.
    """
    newest = snapshots.select(F.max(F.struct("created_at", "snapshot_file")).alias("s")).select(
        F.col("s.created_at").cast("string"), "s.snapshot_file").first()
    created_at, snapshot_file = newest
    return data_rows(snapshots).where(
        (F.col("created_at") == F.lit(created_at).cast("timestamp_ntz")) & (F.col("snapshot_file") == snapshot_file))


def read_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot's rows as stored, without file name and time."""
    return latest_snapshot_rows(snapshots).select("row_no", *SILVER_COLUMNS)


def with_missing_as_null(df: DataFrame, columns=SILVER_COLUMNS) -> DataFrame:
    """The missing spellings ('', 'nan', 'None', 'Non renseigné') read as NULL."""
    return df.select(*[missing_to_null(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def write_snapshot(silver: DataFrame, path: str) -> None:
    """Parquet snapshot partitioned by ``batch_id``; replaces only its own batch."""
    (
        silver.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def export_csv(silver: DataFrame, path: str) -> None:
    """UTF-8 CSV copy with a header; multi-line text is quoted."""
    silver.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
