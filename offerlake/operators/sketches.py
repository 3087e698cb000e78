"""Approximate figures: distinct offers per source, heavy-hitter employers, delay quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.offers import parse_published_at
from offerlake.functions.text import missing_to_null


def approx_distinct_offers(records: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL offer ids per source (about 1% error)."""
    return records.where(F.col("offer_id").isNotNull()).groupBy("source").agg(
        F.approx_count_distinct("offer_id", relative_sd).cast("double").alias("distinct_offers")
    )


def heavy_employers(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Employers holding at least ``share`` of all rows, with their row counts.

    Counts are exact: one aggregation whose map-side partial combine already
    collapses a hot employer, so no sketch error needs to be paid.
    """
    least = rows.count() * share
    named = rows.select(missing_to_null("nom_entreprise").alias("employer"))
    counts = named.groupBy("employer").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("employer").isNotNull() & (F.col("rows") >= least))


def publication_delay_quantiles(records: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Quantiles of (landing time - publication time) in hours, rank error about 1/accuracy."""
    published = parse_published_at(
        F.try_variant_get(F.parse_json("record"), "$.dateCreation", "string")
    )
    micros = F.timestamp_diff("MICROSECOND", published, F.col("batch_ts"))
    delays = records.select((micros / F.lit(3.6e9)).alias("delay")).where(F.col("delay").isNotNull())
    q = delays.agg(F.percentile_approx("delay", list(quantiles), accuracy).alias("q"))
    levels = F.array(*[F.lit(float(x)) for x in quantiles])
    return q.select(F.posexplode(levels).alias("i", "quantile"), "q").select(
        F.col("quantile").cast("double"), F.element_at("q", F.col("i") + 1).cast("double").alias("delay_hours")
    )
