"""Keyed de-duplication that keeps the first or last version in a stored order.

Ranking windows filtered to rank 1 are planned by Spark with a partial group limit
before the shuffle, so a hot key is reduced map-side instead of being sent whole to
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.text import missing_to_null
from offerlake.sources.responses import record_key


def keep_one_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row of each ``keys`` group in ``order`` (Columns with direction)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def with_record_key(elements: DataFrame) -> DataFrame:
    """Adds the per-source ``record_key``; records whose key is NULL or '' are dropped."""
    keyed = elements.withColumn("record_key", record_key(F.col("source"), F.col("element")))
    return keyed.where(F.col("record_key").isNotNull() & (F.col("record_key") != ""))


def dedup_keep_last(elements: DataFrame) -> DataFrame:
    """Within one run (source, batch_ts), the last record per key: greatest request_no,
    then greatest pos."""
    return keep_one_per_key(
        with_record_key(elements),
        ["source", "batch_ts", "record_key"],
        [F.col("request_no").desc(), F.col("pos").desc()],
    )


def dedup_keep_first(silver_rows: DataFrame) -> DataFrame:
    """Within each snapshot, the first row (smallest row_no) per offer id.

    Missing ids are dropped. A plain aggregate suffices since only the row number
    travels: partial aggregation absorbs hot ids before the shuffle.
    """
    ids = silver_rows.select("snapshot_file", missing_to_null("id_offre").alias("offer_id"), "row_no")
    return (
        ids.where(F.col("offer_id").isNotNull())
        .groupBy("snapshot_file", "offer_id")
        .agg(F.min("row_no").alias("row_no"))
    )
