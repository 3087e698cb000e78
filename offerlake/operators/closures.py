"""Offers that their source no longer delivers.

Only complete runs count as having missed an offer: a run in which some response failed, was unreadable or
carried no offers says nothing about what the source still lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake import storage
from offerlake.functions import json as J
from offerlake.operators.harmonize import harmonize_fields
from offerlake.sources.responses import is_success, offer_array


def parsed_responses(responses: DataFrame) -> DataFrame:
    """source, batch_ts and the offers of each response, NULL for one that carries none."""
    offers = offer_array(F.col("source"), J.parse_json_document(F.col("body")))
    ok = is_success(F.col("source"), F.col("status"))
    return responses.select("source", "batch_ts", F.when(ok, offers).alias("offers"))


def find_closed_offers(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Each stored offer with its last delivery and the number of complete runs of that source since.

    All three figures are NULL for an offer that was never delivered. Repeated responses change nothing.
    """
    delivered = storage.stored(harmonize_fields(
        parsed_responses(responses).select("source", "batch_ts", F.posexplode_outer("offers").alias("pos", "element")),
        keep_others=True,
    ).groupBy("source", "batch_ts", "offer_id").agg(F.count_if(F.col("pos").isNull()).alias("without_offers")), "deliveries")

    runs = delivered.groupBy("source", "batch_ts").agg((F.sum("without_offers") == 0).cast("long").alias("complete"))
    later = Window.partitionBy("source").orderBy(F.col("batch_ts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    missed = runs.select("source", F.col("batch_ts").alias("last_delivered"),
                         F.coalesce(F.sum("complete").over(later), F.lit(0)).alias("missed_runs"))

    per_source = delivered.where(F.col("offer_id").isNotNull()).groupBy("offer_id", "source").agg(F.max("batch_ts").alias("at"))
    last = per_source.groupBy("offer_id").agg(
        F.max("at").alias("last_delivered"), F.collect_list(F.struct("at", "source")).alias("sources"))
    newest = F.filter("sources", lambda s: s["at"] == F.col("last_delivered"))
    last = last.select("offer_id", "last_delivered", F.array_min(F.transform(newest, lambda s: s["source"])).alias("source"))
    return stored.select(F.col("id_offre").alias("offer_id")).join(
        last.join(missed, ["source", "last_delivered"]), "offer_id", "left",
    ).select("offer_id", "source", "last_delivered", "missed_runs")
