"""Change history of offers across Silver snapshots.

Versions of an id are compared with the previous version in (created_at,
snapshot_file, row_no) order. To keep a hot id from landing in one task, the
previous version is found in two levels: within one snapshot by row number (a
window per id and snapshot file), and for the first row of a snapshot from the
last row of the id's previous snapshot (a window over one summary row per id and
snapshot).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.operators.upsert import KEPT, TABLE_COLUMNS, UPDATED
from offerlake.sources.silver import data_rows, with_missing_as_null

TRACKED = ["titre_poste", "nom_entreprise", "localisation", "duree_contrat", "salaire", "competences_tech", "url_offre"]


def offer_change_log(snapshots: DataFrame) -> DataFrame:
    rows = with_missing_as_null(data_rows(snapshots)).where(F.col("id_offre").isNotNull())
    v = rows.select("id_offre", "created_at", "snapshot_file", "row_no", F.struct(*TRACKED).alias("vals"))

    in_file = Window.partitionBy("id_offre", "snapshot_file").orderBy("row_no")
    local = v.withColumn("prev", F.lag("vals").over(in_file)).withColumn("first_in_file", F.row_number().over(in_file) == 1)

    per_file = v.groupBy("id_offre", "snapshot_file", "created_at").agg(
        F.max_by("vals", "row_no").alias("last_vals")
    )
    across = Window.partitionBy("id_offre").orderBy("created_at", "snapshot_file")
    carried = per_file.select(
        "id_offre", "snapshot_file", F.lag("last_vals").over(across).alias("prev_file_vals")
    )
    joined = local.join(carried, ["id_offre", "snapshot_file"])
    prev = F.when(F.col("first_in_file"), F.col("prev_file_vals")).otherwise(F.col("prev"))
    compared = joined.withColumn("p", prev).where(F.col("p").isNotNull())
    changed = F.array_compact(F.array(*[
        F.when(~F.col("vals").getField(c).eqNullSafe(F.col("p").getField(c)), F.lit(c)) for c in TRACKED
    ]))
    out = compared.select(
        F.col("id_offre").alias("offer_id"), "snapshot_file", "row_no", changed.alias("changed")
    )
    return out.where(F.size("changed") > 0)


STATE = [c for c in TABLE_COLUMNS if c not in ("offer_id", "inserted_at")]


def offer_history(versions: DataFrame) -> DataFrame:
    """Every state of each offer in a table that starts empty and takes in ``versions``, with its period.

    ``versions`` are those that the upsert folds. A state holds from ``valid_from`` until ``valid_to``, NULL for
    the current one. Versions of the same time are first reduced to the state that they leave, so that
    the windows see one short row per offer and time at most.
    """
    kept = [c for c in KEPT if c != "inserted_at"]
    at_once = versions.groupBy("offer_id", F.col("seq.at").alias("valid_from")).agg(
        F.min_by(F.struct(*kept), "seq").alias("kept"), F.max_by(F.struct(*UPDATED), "seq").alias("updated"))
    by_time = Window.partitionBy("offer_id").orderBy("valid_from")
    states = at_once.withColumn("kept", F.first("kept").over(by_time)).withColumn("before", F.lag("updated").over(by_time))
    changed = states.where(F.col("before").isNull() | ~F.col("updated").eqNullSafe(F.col("before")))
    return changed.withColumn("valid_to", F.lead("valid_from").over(by_time)).select(
        "offer_id", *[F.col(f"kept.{c}" if c in kept else f"updated.{c}").alias(c) for c in STATE], "valid_from", "valid_to")
