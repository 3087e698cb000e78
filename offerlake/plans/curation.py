"""Bronze to Silver jobs: read every Bronze file, harmonize, screen, tag and link."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.text import search_text as search_text_col
from offerlake.functions.text import tag_skills as tag_skills_col
from offerlake.operators import curation, harmonize, screening
from offerlake.plans.catalog import table
from offerlake.rules import DEFAULT_RULES
from offerlake.sources import bronze
from offerlake.sources.compaction import CompactedBronze
from offerlake.sources.silver import export_csv, write_snapshot
from offerlake.storage import lasting_dir, path_exists, run_dir, stored

KEYS = ["file_name", "pos"]


def _elements(spark, tables_dir):
    return bronze.read_bronze_elements(table(spark, tables_dir, "bronze_files")).drop("modified_at")


def _harmonized(spark, tables_dir):
    return harmonize.harmonize_fields(_elements(spark, tables_dir))


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.read_bronze(table(spark, tables_dir, "bronze_files"))


def quarantine_corrupt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.quarantine_corrupt(table(spark, tables_dir, "bronze_files"))


def compact_bronze(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merges the small Bronze files of each source and month; returns how many files and records each
    part holds. Merged records lie under ``out``, by default one lasting place for each tables folder,
    so that a second run finds nothing left to do."""
    compacted = CompactedBronze(spark, out or lasting_dir(spark, "compacted_bronze", tables_dir))
    compacted.compact(table(spark, tables_dir, "bronze_files"))
    return compacted.merged_files().groupBy("source", "month").agg(
        F.count(F.lit(1)).alias("files"), F.sum("records").alias("records"))


def detect_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harmonize.with_shape(_elements(spark, tables_dir)).select("file_name", "pos", "is_foreign")


def harmonize_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _harmonized(spark, tables_dir)


def unwrap_display_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harmonize.unwrap_display_name(_elements(spark, tables_dir))


def classify_work_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harmonize.classify_work_study(_harmonized(spark, tables_dir)).select(
        "file_name", "pos", "is_work_study", "contract_label"
    )


def flatten_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harmonize.flatten_nested(_elements(spark, tables_dir))


def search_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = _harmonized(spark, tables_dir)
    return h.select("file_name", "pos", search_text_col(F.col("title"), F.col("description")).alias("search_text"))


def tag_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = _harmonized(spark, tables_dir)
    text = search_text_col(F.col("title"), F.col("description"))
    return h.select("file_name", "pos", tag_skills_col(text, DEFAULT_RULES.skills).alias("skills"))


def _rule_job(rule):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return _harmonized(spark, tables_dir).where(rule(DEFAULT_RULES)).select("file_name", "pos", "offer_id")

    job.__name__ = rule.__name__
    job.__doc__ = f"Harmonized records kept by the rule {rule.__name__}."
    return job


keep_work_study = _rule_job(screening.keep_work_study)
drop_permanent_titles = _rule_job(screening.drop_permanent_titles)
keep_target_titles = _rule_job(screening.keep_target_titles)
drop_school_employers = _rule_job(screening.drop_school_employers)
drop_school_descriptions = _rule_job(screening.drop_school_descriptions)
keep_target_locations = _rule_job(screening.keep_target_locations)
keep_target_duration = _rule_job(screening.keep_target_duration)


def screen_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screening.screen_offers(_harmonized(spark, tables_dir)).select("file_name", "pos", "offer_id")


def reject_invalid_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot be loaded: not an object, or no offer id."""
    shaped = harmonize.with_shape(_elements(spark, tables_dir))
    not_object = shaped.where(F.col("is_foreign").isNull()).select(
        "file_name", "pos", "is_foreign", F.lit("not_an_object").alias("reason")
    )
    missing = _harmonized(spark, tables_dir).where(F.col("offer_id").isNull()).select(
        "file_name", "pos", "is_foreign", F.lit("missing_id").alias("reason")
    )
    return not_object.unionByName(missing)


def curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows of every Bronze file, without side effects."""
    return curation.curate(_harmonized(spark, tables_dir), KEYS)


def project_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.project_silver(curated(spark, tables_dir), KEYS)


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.fill_missing(project_silver(spark, tables_dir))


def run_curation(spark: SparkSession, bronze_files: DataFrame, out: str, run_ts: _dt.datetime) -> dict:
    """One Bronze-to-Silver run with its side effects.

    Writes the quarantine list, the Silver snapshot (Parquet, partition
    ``batch_id``) and, when some offer survived, a CSV export with skills joined by
    ', '. The files are parsed once; all steps read the stored result. Records read and
    records with an id are counted in one aggregate, kept records from the written snapshot.
    Returns paths, the batch id and the counts.
    """
    batch_id = run_ts.strftime("%Y%m%d_%H%M%S")
    parsed = stored(harmonize.harmonize_files(bronze.parsed_files(bronze_files)), "harmonized_bronze")
    bronze.unreadable_files(parsed).withColumn("batch_id", F.lit(batch_id)).write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out}/quarantine")

    harmonized = parsed.where(F.col("is_foreign").isNotNull())
    kept = curation.curate(harmonized, KEYS)
    silver_path = f"{out}/silver"
    write_snapshot(kept.withColumn("batch_id", F.lit(batch_id)), silver_path)
    counts = harmonized.agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(F.col("offer_id").isNotNull()).alias("records_with_id"),
    ).first().asDict()
    snapshot = spark.read.parquet(silver_path).where(F.col("batch_id") == batch_id) if path_exists(
        spark, f"{silver_path}/batch_id={batch_id}"
    ) else None
    counts["records_kept"] = snapshot.count() if snapshot is not None else 0
    csv_path = f"{out}/silver_csv/batch_id={batch_id}"
    if counts["records_kept"] > 0:
        export_csv(curation.project_silver(snapshot, KEYS), csv_path)
    return {"silver": silver_path, "csv": csv_path, "batch_id": batch_id, "counts": counts}


def curate_offers(spark: SparkSession, tables_dir: str, out: str | None = None,
                  run_ts: _dt.datetime | None = None) -> DataFrame:
    """Bronze to Silver over every Bronze file; returns the stored Silver snapshot."""
    out = out or run_dir(spark, "curation")
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    result = run_curation(spark, table(spark, tables_dir, "bronze_files"), out, run_ts)
    if not result["counts"]["records_kept"]:
        return curated(spark, tables_dir).where(F.lit(False))
    snapshot = spark.read.parquet(result["silver"])
    return snapshot.where(F.col("batch_id") == result["batch_id"]).select(KEYS + curation.CURATED_COLUMNS)
