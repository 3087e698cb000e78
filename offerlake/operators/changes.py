"""Report figures kept up to date from the rows that a load changes.

Every offer adds one to the figures of its zone, its employer and each skill it lists. A load takes
away what the old rows of its offers had added and adds what the new rows do; no other row is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_entries(rows: DataFrame) -> DataFrame:
    """report and name for everything that table rows count for.

    A missing zone counts as a zone of its own, a missing employer for nothing, a repeated skill each time."""
    def one(report, name):
        return F.struct(F.lit(report).alias("report"), name.alias("name"))

    fixed = F.array(one("zone", F.col("zone")), one("employer", F.col("employer")))
    skills = F.transform(F.coalesce("skills", F.array().cast("array<string>")), lambda s: one("skill", s))
    entries = rows.select(F.inline(F.concat(fixed, skills)))
    return entries.where((F.col("report") == "zone") | F.col("name").isNotNull())


def count_entries(rows: DataFrame) -> DataFrame:
    """Full count: report, name and offers."""
    return report_entries(rows).groupBy("report", "name").agg(F.count(F.lit(1)).alias("offers"))


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """report, name and change, for figures that differ between the old and the new rows of the same offers."""
    signed = report_entries(after).withColumn("sign", F.lit(1)).unionByName(
        report_entries(before).withColumn("sign", F.lit(-1)))
    return signed.groupBy("report", "name").agg(F.sum("sign").alias("change")).where(F.col("change") != 0)


def apply_changes(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """report, name, before, after and change for every name in the counts or the changes."""
    both = counts.select("report", "name", F.col("offers").alias("before"), F.lit(0).cast("long").alias("change")).unionByName(
        changes.select("report", "name", F.lit(0).cast("long").alias("before"), "change"))
    summed = both.groupBy("report", "name").agg(F.sum("before").alias("before"), F.sum("change").alias("change"))
    return summed.select("report", "name", "before", (F.col("before") + F.col("change")).alias("after"), "change")
