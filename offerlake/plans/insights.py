"""Jobs that tell maintainers about rejected offers, listing times, skills, pay and sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlake.operators import closures, insights
from offerlake.plans.catalog import table
from offerlake.plans.curation import harmonize_fields
from offerlake.sources import silver
from offerlake.storage import run_dir, stored


def explain_rejected_offers(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every offer that screening drops with all rules that drop it; the counts per rule are
    written to ``out``/rule_counts."""
    rejected = stored(insights.rejected_offers(harmonize_fields(spark, tables_dir)), "rejected_offers")
    insights.rule_counts(rejected).write.parquet(f"{out or run_dir(spark, 'screening')}/rule_counts")
    return rejected


def offer_lifetime(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Days that offers stay listed per zone and employer; each offer's own span is written to
    ``out``/listing_spans."""
    path = f"{out or run_dir(spark, 'lifetimes')}/listing_spans"
    spans = insights.listing_spans(silver.data_rows(table(spark, tables_dir, "silver_snapshots")))
    spans.write.parquet(path)
    return insights.offer_lifetime(spark.read.schema(spans.schema).parquet(path))


def employer_repost_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.employer_repost_rate(table(spark, tables_dir, "stored_offers"))


def skill_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.skill_cooccurrence(table(spark, tables_dir, "stored_offers"))


def salary_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.salary_by_skill(table(spark, tables_dir, "stored_offers"))


def suggest_new_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.suggest_new_skills(harmonize_fields(spark, tables_dir))


def source_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.source_outages(table(spark, tables_dir, "api_responses"))


def source_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.source_field_profile(table(spark, tables_dir, "api_responses"))


def review_employer_blocklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.review_employer_blocklist(harmonize_fields(spark, tables_dir))


def find_closed_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closures.find_closed_offers(table(spark, tables_dir, "stored_offers"), table(spark, tables_dir, "api_responses"))
