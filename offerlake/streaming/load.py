"""Streaming loads: Bronze files folded into the offers table, first-seen offers and
their alerts, and live skill demand.

The table fold is order-free (see :mod:`offerlake.operators.upsert`): each micro-batch folds
its files into the buckets of the table that hold their offers and writes these under its own
batch id, so a stop, restart or replay at any point gives the same final table as
applying every file in landing order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.text import missing_to_null
from offerlake.operators import alerts, curation, harmonize, upsert
from offerlake.plans.catalog import table
from offerlake.sources import bronze, silver
from offerlake.sources.buckets import BucketedTable
from offerlake.storage import run_dir, stored
from offerlake.streaming.common import read_batches, run_to_end, state_on_disk, stream_table, write_batch

SNAPSHOT_COLUMNS = [*upsert.TABLE_COLUMNS, "seq", "kept_seq"]
# Rows of the offers table for each bucket, and the least number of buckets.
BUCKET_ROWS = 1 << 18
BUCKETS = 32


def file_versions(files: DataFrame) -> DataFrame:
    """The curated records of Bronze ``files`` as versions of offers.

    A new id is inserted at its file's landing time; versions are ordered by
    (landing time, file name, position).
    """
    elements = bronze.read_bronze_elements(files)
    curated = curation.curate(harmonize.harmonize_fields(elements), ["file_name", "modified_at", "pos"])
    return upsert.batch_from_curated(curated, F.col("modified_at"))


def offers_table(spark: SparkSession, out: str) -> BucketedTable:
    """The offers table that :func:`run_incremental_load` keeps under ``out``."""
    return BucketedTable(spark, f"{out}/offers", "offer_id")


def run_incremental_load(spark: SparkSession, tables_dir: str, out: str,
                         on_change: Callable[[DataFrame, DataFrame, int], None] | None = None,
                         files_per_batch: int | None = None) -> BucketedTable:
    """Folds landed files into the offers table until all are processed; returns the table.

    Per batch id, writes the quarantine list and a state of the table, in which only the buckets that
    hold offers of the batch are new. ``on_change`` gets the old and the new rows of these buckets.
    """
    offers = offers_table(spark, out)
    if not offers.exists():
        start = table(spark, tables_dir, "stored_offers")
        rows = upsert.table_from_stored(start).withColumn("kept_seq", F.col("seq")).select(*SNAPSHOT_COLUMNS)
        offers.create(rows, max(BUCKETS, start.count() // BUCKET_ROWS))

    def fold(batch: DataFrame, batch_id: int) -> None:
        write_batch(bronze.quarantine_corrupt(batch), f"{out}/quarantine", batch_id)
        changed = offers.merge(stored(file_versions(batch), "file_versions"), batch_id, upsert.upsert_offers)
        if on_change is not None and changed:
            on_change(*changed, batch_id)

    files = stream_table(spark, tables_dir, "bronze_files", files_per_batch)
    run_to_end(files.writeStream.foreachBatch(fold), f"{out}/checkpoint")
    return offers


def incremental_load(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The offers table after every landed Bronze file has been folded in."""
    return upsert.output(run_incremental_load(spark, tables_dir, out or run_dir(spark, "incremental_load")).read())


def skill_counts(table_rows: DataFrame) -> DataFrame:
    """Offers per skill over table rows (an offer counts once per skill)."""
    skills = table_rows.select(F.explode(F.array_distinct("skills")).alias("skill"))
    return skills.groupBy("skill").agg(F.count(F.lit(1)).alias("offers"))


def stream_skill_demand(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Skill demand kept up to date by every micro-batch of the streaming load; the latest.

    A batch writes only how it changes the counts of the offers that it touches."""
    out = out or run_dir(spark, "stream_skill_demand")

    def report(before: DataFrame, after: DataFrame, batch_id: int) -> None:
        gone = skill_counts(before).withColumn("offers", -F.col("offers"))
        changes = skill_counts(after).unionByName(gone).groupBy("skill").agg(F.sum("offers").alias("offers"))
        write_batch(changes.where(F.col("offers") != 0), f"{out}/skill_changes", batch_id)

    offers = run_incremental_load(spark, tables_dir, out, on_change=report)
    counts = skill_counts(offers.read(before=0))
    changes = read_batches(spark, f"{out}/skill_changes")
    if changes is not None:
        counts = counts.unionByName(changes.select("skill", "offers"))
    return counts.groupBy("skill").agg(F.sum("offers").alias("offers")).where(F.col("offers") > 0)


def _snapshot_rows(rows: DataFrame) -> DataFrame:
    """Silver data rows with a non-missing id."""
    data = rows.where(F.col("row_no").isNotNull())
    return data.withColumn("id_offre", missing_to_null("id_offre")).where(F.col("id_offre").isNotNull())


def first_seen_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each offer id once, the first time it appears after the stored table.

    Seen ids are kept in the streaming de-duplication state, checkpointed and never
    expired (no watermark), so a restart never emits an id twice. The state lies on disk.
    """
    out = out or run_dir(spark, "first_seen")
    stored_ids = table(spark, tables_dir, "stored_offers").select(F.col("id_offre").alias("offer_id"))
    rows = _snapshot_rows(stream_table(spark, tables_dir, "silver_snapshots"))
    ids = rows.select(F.col("id_offre").alias("offer_id")).join(stored_ids, "offer_id", "left_anti")
    writer = ids.dropDuplicates(["offer_id"]).writeStream.format("parquet").option(
        "path", f"{out}/first_seen"
    ).outputMode("append")
    with state_on_disk(spark):
        run_to_end(writer, f"{out}/checkpoint")
    return spark.read.schema("offer_id string").parquet(f"{out}/first_seen")


def stream_pending_alerts(spark: SparkSession, tables_dir: str, channels=None, out: str | None = None) -> DataFrame:
    """Outbox of alerts for ids seen for the first time, written per micro-batch.

    Per batch: the first row of each id in (created_at, snapshot_file, row_no)
    order, minus ids stored or seen in earlier batches; the batch's ids join the
    seen-id table and its messages (minus ledger pairs) the outbox, both under the
    batch id, so a replay rewrites the same rows.
    """
    out = out or run_dir(spark, "stream_alerts")
    stored_ids = table(spark, tables_dir, "stored_offers").select("id_offre")
    ledger = table(spark, tables_dir, "alert_ledger")

    def emit(batch: DataFrame, batch_id: int) -> None:
        rows = silver.with_missing_as_null(_snapshot_rows(batch)).join(stored_ids, "id_offre", "left_anti")
        order = F.struct("created_at", "snapshot_file", "row_no")
        first = rows.groupBy("id_offre").agg(F.min_by(F.struct(*rows.columns), order).alias("r")).select("r.*")
        seen = read_batches(spark, f"{out}/seen", before=batch_id)
        if seen is not None:
            first = first.join(seen.select("id_offre"), "id_offre", "left_anti")
        first = stored(first, "first_alerts")
        write_batch(first.select("id_offre"), f"{out}/seen", batch_id)
        messages = alerts.unsent_pairs(alerts.route_alerts(alerts.render_alerts(first), channels), ledger)
        write_batch(messages, f"{out}/outbox", batch_id)

    run_to_end(stream_table(spark, tables_dir, "silver_snapshots").writeStream.foreachBatch(emit), f"{out}/checkpoint")
    outbox = read_batches(spark, f"{out}/outbox")
    if outbox is None:
        return spark.createDataFrame([], "offer_id string, channel string, message string")
    return outbox.select("offer_id", "channel", "message")
