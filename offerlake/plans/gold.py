"""Silver to Gold jobs: upsert into the keyed offers table, star schema, checks, counts."""

from __future__ import annotations

import datetime as _dt
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.offers import batch_label, classify_zone as classify_zone_col
from offerlake.functions.offers import parse_published_at as parse_published_at_col
from offerlake.functions.offers import resolve_url as resolve_url_col
from offerlake.functions.text import join_skills, missing_to_null
from offerlake.operators import alerts, changes, curation, harmonize, history, marts, matching, reports, upsert
from offerlake.operators.dedup import dedup_keep_first as keep_first
from offerlake.plans.catalog import table
from offerlake.rules import DEFAULT_RULES
from offerlake.sources import bronze, silver
from offerlake.storage import run_dir, work_root
from offerlake.storage import stored as store


def _snapshots(spark, tables_dir):
    return table(spark, tables_dir, "silver_snapshots")


def _stored(spark, tables_dir):
    return table(spark, tables_dir, "stored_offers")


def read_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.read_latest_snapshot(_snapshots(spark, tables_dir))


def evolve_offers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.evolve_offers_table(_stored(spark, tables_dir))


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep_first(silver.data_rows(_snapshots(spark, tables_dir)))


def resolve_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = silver.data_rows(_snapshots(spark, tables_dir))
    rows = rows.where(missing_to_null("id_offre").isNotNull())
    return rows.select("snapshot_file", "row_no", resolve_url_col(F.col("url_offre"), F.col("id_offre")).alias("url"))


def classify_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = silver.data_rows(_snapshots(spark, tables_dir))
    return rows.select("snapshot_file", "row_no", classify_zone_col(F.col("localisation")).alias("zone"))


def stage_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.stage_offers(_stored(spark, tables_dir))


def fact_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.fact_offers(marts.stage_offers(_stored(spark, tables_dir)))


def dim_employers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.dim_employers(marts.stage_offers(_stored(spark, tables_dir)))


def dim_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.dim_locations(marts.stage_offers(_stored(spark, tables_dir)))


def dim_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.dim_skills(reports.explode_skills(_stored(spark, tables_dir)))


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.surrogate_keys(_stored(spark, tables_dir))


def parse_published_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _stored(spark, tables_dir)
    return s.select(
        F.col("id_offre").alias("offer_id"),
        parse_published_at_col(missing_to_null("date_publication")).alias("published_at"),
    )


def checked_models(stored: DataFrame) -> list[tuple[str, str, DataFrame]]:
    """The three keyed models of the star schema and the key column each must hold."""
    staged = marts.stage_offers(stored)
    return [
        ("fact_offers", "offer_id", marts.fact_offers(staged)),
        ("dim_employers", "employer_key", marts.dim_employers(staged)),
        ("dim_skills", "skill_key", marts.dim_skills(reports.explode_skills(stored))),
    ]


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.check_unique(checked_models(_stored(spark, tables_dir)))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.check_not_null(checked_models(_stored(spark, tables_dir)))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.quality_report(checked_models(_stored(spark, tables_dir)))


def latest_created_at(snapshots: DataFrame) -> _dt.datetime | None:
    """Creation time of the newest snapshot: the default load time of a Gold run."""
    row = snapshots.agg(F.max("created_at").alias("t")).first()
    return row["t"] if row else None


def _run_ts(snapshots: DataFrame, run_ts):
    """The load time as a column. It goes through text, as a datetime literal would be read
    in the session's time zone."""
    at = run_ts if run_ts is not None else latest_created_at(snapshots)
    return F.lit(at and at.isoformat(sep=" ")).cast("timestamp_ntz")


def new_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch = silver.read_latest_snapshot(_snapshots(spark, tables_dir))
    rows = batch.select("row_no", missing_to_null("id_offre").alias("offer_id")).where(F.col("offer_id").isNotNull())
    stored_ids = _stored(spark, tables_dir).select(F.col("id_offre").alias("offer_id"))
    return upsert.new_offers(rows, stored_ids).select("row_no", "offer_id")


def upsert_offers(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None,
                  out: str | None = None) -> DataFrame:
    """Every snapshot's data rows folded into the stored table, written as a new snapshot with
    its row counts beside it."""
    snaps = _snapshots(spark, tables_dir)
    stored = _stored(spark, tables_dir)
    table_rows = upsert.table_from_stored(stored)
    batch = upsert.batch_from_silver(silver.data_rows(snaps), _run_ts(snaps, run_ts))
    folded = upsert.upsert_offers(table_rows, batch)
    out = out or run_dir(spark, "offers_table")
    new_table = write_table_snapshot(spark, folded, f"{out}/snapshot=upsert")
    write_counts(stored, new_table, f"{out}/run_counts")
    return new_table


def write_counts(before: DataFrame, after: DataFrame, path: str) -> None:
    """Rows of the table before and after a run, and the difference."""
    counts = after.sparkSession.createDataFrame(
        [(before.count(), after.count())], "table_before bigint, table_after bigint"
    ).withColumn("inserted", F.col("table_after") - F.col("table_before"))
    counts.write.mode("overwrite").parquet(path)


def write_table_snapshot(spark: SparkSession, folded: DataFrame, path: str) -> DataFrame:
    """Write a table snapshot to its own folder (never over the one read); read it back."""
    folded.write.mode("overwrite").parquet(path)
    return upsert.output(spark.read.parquet(path))


def table_to_stored(table_df: DataFrame) -> DataFrame:
    """Table rows in the stored layout (stored column names, skills comma-joined)."""
    names = {v: k for k, v in upsert.STORED_NAMES.items()}
    cols = [
        (join_skills(c) if c == "skills" else F.col(c)).alias(names[c]) for c in upsert.TABLE_COLUMNS
    ]
    return table_df.select(*cols)


def alert_outbox(latest_rows: DataFrame, stored_ids: DataFrame, ledger: DataFrame, channels=None) -> DataFrame:
    """Messages for offers new in the latest snapshot, per channel not yet in the ledger."""
    rows = silver.with_missing_as_null(latest_rows).where(F.col("id_offre").isNotNull())
    new = rows.join(stored_ids.select(F.col("id_offre")), "id_offre", "left_anti")
    first = new.groupBy("id_offre").agg(F.min_by(F.struct(*new.columns), "row_no").alias("r")).select("r.*")
    routed = alerts.route_alerts(alerts.render_alerts(first), channels)
    return alerts.unsent_pairs(routed, ledger)


def send_new_offer_alerts(spark: SparkSession, tables_dir: str, channels=None, out: str | None = None) -> DataFrame:
    """Write the messages for offers new in the latest snapshot to the outbox; returns them.

    The outbox keeps one place across runs unless ``out`` names another. Each snapshot has
    its own part, which a repeated run replaces.
    """
    out = out or f"{work_root(spark)}/offerlake/outbox"
    snaps = _snapshots(spark, tables_dir)
    latest = silver.latest_snapshot_rows(snaps)
    batch_id = snaps.agg(F.max_by("snapshot_file", F.struct("created_at", "snapshot_file"))).first()[0]
    outbox = alert_outbox(latest, _stored(spark, tables_dir), table(spark, tables_dir, "alert_ledger"), channels)
    return write_outbox(outbox, out, batch_id or "none")


def write_outbox(outbox: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Outbox rows under their batch id, as written; a repeated batch replaces its own rows,
    also when none are left to send."""
    part = f"{path}/batch_id={quote(batch_id, safe='')}"
    outbox.select("offer_id", "channel", "message").write.mode("overwrite").parquet(part)
    return outbox.sparkSession.read.schema("offer_id string, channel string, message string").parquet(part)


def build_gold(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None,
               out: str | None = None, channels=None) -> DataFrame:
    """Silver to Gold for the newest snapshot; returns the new offers table."""
    return refresh_gold(spark, tables_dir, run_ts, out, channels)[0]


def refresh_gold(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None,
                 out: str | None = None, channels=None) -> tuple[DataFrame, DataFrame]:
    """Silver to Gold for the newest snapshot; returns the new offers table and the report of
    the six key checks."""
    snaps = _snapshots(spark, tables_dir)
    latest = silver.latest_snapshot_rows(snaps)
    ts = _run_ts(snaps, run_ts)
    label = spark.range(1).select(batch_label(ts)).first()[0] or "none"
    return publish_gold(spark, tables_dir, latest, upsert.batch_from_silver(latest, ts), label,
                        out or run_dir(spark, "gold"), channels)


def publish_gold(spark: SparkSession, tables_dir: str, latest: DataFrame, versions: DataFrame, label: str,
                 out: str, channels=None) -> tuple[DataFrame, DataFrame]:
    """Brings everything behind the offers table up to date with a batch.

    ``latest`` holds the batch as Silver rows, ``versions`` as table versions. Order of
    effects: new offers are listed against the table before the upsert and their alert
    outbox is written; the new table is written as a new snapshot; report views are
    published; fact and dimension tables are rebuilt; the six key checks and the run counts
    are written beside them. A repeated run under the same label replaces its outputs.
    """
    stored = _stored(spark, tables_dir)
    outbox = alert_outbox(latest, stored, table(spark, tables_dir, "alert_ledger"), channels)
    write_outbox(outbox, f"{out}/outbox", label)
    folded = upsert.upsert_offers(upsert.table_from_stored(stored), versions)
    new_table = write_table_snapshot(spark, folded, f"{out}/offers/snapshot={label}")
    report = publish_models(spark, table_to_stored(new_table), f"{out}/marts")
    write_counts(stored, new_table, f"{out}/run_counts")
    return new_table, report


def publish_models(spark: SparkSession, stored_form: DataFrame, path: str) -> DataFrame:
    """Report views and star-schema tables over a table in stored layout; returns the checks."""
    reports.offers_by_zone(stored_form).createOrReplaceTempView("offers_by_zone")
    reports.top_employers(stored_form).createOrReplaceTempView("top_employers")
    reports.skill_demand(stored_form).createOrReplaceTempView("skill_demand")
    marts.stage_offers(stored_form).createOrReplaceTempView("stage_offers")
    for model, _, df in checked_models(stored_form):
        df.write.mode("overwrite").parquet(f"{path}/{model}")
    marts.dim_locations(marts.stage_offers(stored_form)).write.mode("overwrite").parquet(f"{path}/dim_locations")
    written = [
        (model, column, spark.read.parquet(f"{path}/{model}"))
        for model, column, _ in checked_models(stored_form)
    ]
    report = marts.quality_report(written)
    report.write.mode("overwrite").parquet(f"{path}/quality_report")
    return spark.read.parquet(f"{path}/quality_report")


def build_offer_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every state of each offer over all snapshots and the period it held, written as a table under ``out``."""
    rows = silver.data_rows(_snapshots(spark, tables_dir))
    states = history.offer_history(upsert.batch_from_silver(rows, F.lit(None).cast("timestamp_ntz")))
    return _written(states, f"{out or run_dir(spark, 'offer_history')}/states")


def merge_reposted_offers(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One record per real job, written as a table under ``out``."""
    offers = _stored(spark, tables_dir)
    jobs = matching.merge_reposts(offers, matching.offer_repost_clusters(offers))
    return _written(jobs, f"{out or run_dir(spark, 'merged_jobs')}/jobs")


def retag_stored_offers(spark: SparkSession, tables_dir: str, vocabulary=DEFAULT_RULES.skills,
                        out: str | None = None) -> DataFrame:
    """Tags the stored offers with ``vocabulary`` and writes the table with the new skills as a new snapshot
    to ``out``/offers; returns what changed for each offer."""
    offers = _stored(spark, tables_dir)
    records = harmonize.harmonize_fields(bronze.read_bronze_elements(table(spark, tables_dir, "bronze_files")))
    retagged = store(curation.retag_offers(offers, records, vocabulary), "retagged_offers")
    snapshot = retagged.withColumn("competences_tech", join_skills("skills")).select(*offers.columns)
    snapshot.write.parquet(f"{out or run_dir(spark, 'retagged')}/offers")
    return retagged.select(F.col("id_offre").alias("offer_id"), "retagged", "skills", "added", "removed")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def refresh_reports(spark: SparkSession, tables_dir: str, previous: DataFrame | None = None,
                    out: str | None = None) -> DataFrame:
    """Brings the zone, employer and skill reports up to date with the newest snapshot.

    Returns before, after and change for each name. ``previous`` holds the counts before the load (report, name,
    offers), as this job writes them; without it the stored offers are counted once. The load itself is
    followed through the old and new rows of its own offers. The three refreshed reports are written as
    tables, one folder each.
    """
    snaps = _snapshots(spark, tables_dir)
    before = upsert.table_from_stored(_stored(spark, tables_dir))
    versions = store(upsert.batch_from_silver(silver.latest_snapshot_rows(snaps), _run_ts(snaps, None)), "versions")
    touched = store(before.join(versions.select("offer_id").distinct(), "offer_id", "left_semi"), "touched_offers")
    changed = changes.count_changes(touched, upsert.upsert_offers(touched, versions))
    counts = previous if previous is not None else changes.count_entries(before)
    out = out or run_dir(spark, "reports")
    changes.apply_changes(counts, changed).write.partitionBy("report").parquet(f"{out}/changes")
    refreshed = spark.read.schema("name string, before long, after long, change long, report string").parquet(f"{out}/changes")
    for report in ("zone", "employer", "skill"):
        kept = refreshed.where((F.col("report") == report) & (F.col("after") > 0))
        kept.select("report", "name", F.col("after").alias("offers")).write.parquet(f"{out}/{report}")
    return refreshed.select("report", "name", "before", "after", "change")


def pending_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    new = new_offers(spark, tables_dir)
    return alerts.pending_alerts(new, table(spark, tables_dir, "alert_ledger")).select("offer_id", "row_no")


def _pending_rows(spark, tables_dir):
    pend = pending_alerts(spark, tables_dir)
    latest = silver.with_missing_as_null(silver.read_latest_snapshot(_snapshots(spark, tables_dir)))
    return latest.join(pend.withColumnRenamed("offer_id", "id_offre"), ["id_offre", "row_no"], "left_semi")


def render_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.render_alerts(_pending_rows(spark, tables_dir))


def route_alerts(spark: SparkSession, tables_dir: str, channels=None) -> DataFrame:
    return alerts.route_alerts(alerts.render_alerts(_pending_rows(spark, tables_dir)), channels)


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures of one run. The Bronze files are parsed once, into a table that their figures are counted from."""
    parsed = store(harmonize.harmonize_files(bronze.parsed_files(table(spark, tables_dir, "bronze_files"))), "harmonized_bronze")
    read = parsed.agg(
        F.count("pos").alias("records_read"),
        F.count("offer_id").alias("records_with_id"),
        F.count("reason").alias("unreadable_files"),
    )
    kept = curation.curate(parsed.where(F.col("is_foreign").isNotNull()), ["file_name", "pos"]).agg(
        F.count(F.lit(1)).alias("records_kept"), F.count_distinct("offer_id").alias("distinct_kept")
    )
    snaps = _snapshots(spark, tables_dir)
    stored = _stored(spark, tables_dir)
    folded = upsert.upsert_offers(
        upsert.table_from_stored(stored),
        upsert.batch_from_silver(silver.latest_snapshot_rows(snaps), F.lit(None).cast("timestamp_ntz")),
    )
    before = stored.agg(F.count(F.lit(1)).alias("table_before"))
    after = folded.agg(F.count(F.lit(1)).alias("table_after"))
    parts = [read, kept, before, after]
    row = parts[0]
    for p in parts[1:]:
        row = row.unionByName(p, allowMissingColumns=True)
    merged = row.agg(*[F.max(c).alias(c) for c in [
        "records_read", "records_with_id", "records_kept", "distinct_kept", "table_before", "table_after",
        "unreadable_files",
    ]])
    return merged.select(
        "records_read", "records_with_id", "records_kept", "distinct_kept", "table_before", "table_after",
        (F.col("table_after") - F.col("table_before")).alias("inserted"), "unreadable_files",
    )


# Reference SQL (DuckDB) over the input tables, registered as views under their names.
# "Missing" is NULL or one of '', 'nan', 'None', 'Non renseigné'.


def _missing(col: str) -> str:
    return f"CASE WHEN {col} IN ('', 'nan', 'None', 'Non renseigné') THEN NULL ELSE {col} END"


def _published_at(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, "
        "'(\\d{4}-\\d{2}-\\d{2})([T ](\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?)(Z|[+-]\\d{2}:\\d{2})?)?') "
        f"THEN TRY_CAST(regexp_extract({col}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) || ' ' || "
        f"coalesce(nullif(regexp_extract({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ](\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?)', 1), ''), '00:00:00') "
        "AS TIMESTAMP) END"
    )


LATEST_SNAPSHOT_CTE = """
WITH latest AS (
  SELECT snapshot_file FROM silver_snapshots ORDER BY created_at DESC, snapshot_file DESC LIMIT 1
), batch AS (
  SELECT s.* FROM silver_snapshots s JOIN latest USING (snapshot_file) WHERE s.row_no IS NOT NULL
)
"""

READ_LATEST_SNAPSHOT_SQL = LATEST_SNAPSHOT_CTE + """
SELECT row_no, id_offre, titre_poste, nom_entreprise, localisation, type_contrat, duree_contrat,
       nature_contrat, salaire, competences_tech, date_publication, url_offre FROM batch
"""

EVOLVE_OFFERS_TABLE_SQL = """
SELECT id_offre, titre_poste, nom_entreprise, localisation, zone_geographique, type_contrat, duree_contrat,
       nature_contrat, salaire, competences_tech, date_publication, url_offre, date_insertion FROM stored_offers
"""

DEDUP_KEEP_FIRST_SQL = f"""
SELECT snapshot_file, {_missing('id_offre')} AS offer_id, min(row_no) AS row_no
FROM silver_snapshots WHERE row_no IS NOT NULL AND {_missing('id_offre')} IS NOT NULL
GROUP BY ALL
"""

RESOLVE_URL_SQL = f"""
SELECT snapshot_file, row_no,
  CASE WHEN {_missing('url_offre')} IS NOT NULL AND NOT contains(lower(url_offre), 'francetravail') THEN url_offre
       WHEN regexp_full_match(id_offre, '[0-9]{{9,}}') THEN 'https://www.linkedin.com/jobs/view/' || id_offre
       ELSE 'https://candidat.francetravail.fr/offres/recherche/detail/' || id_offre END AS url
FROM silver_snapshots WHERE row_no IS NOT NULL AND {_missing('id_offre')} IS NOT NULL
"""

CLASSIFY_ZONE_SQL = """
SELECT snapshot_file, row_no,
  CASE WHEN contains(localisation, '59') OR contains(localisation, 'Lille') THEN 'Lille / Nord'
       ELSE 'Île-de-France' END AS zone
FROM silver_snapshots WHERE row_no IS NOT NULL
"""

STAGED_CTE = f"""
WITH staged AS (
  SELECT {_missing('id_offre')} AS offer_id,
    trim({_missing('titre_poste')}, ' ') AS title,
    coalesce(trim({_missing('nom_entreprise')}, ' '), 'Non renseigné') AS employer,
    trim({_missing('localisation')}, ' ') AS location,
    coalesce(trim({_missing('zone_geographique')}, ' '), 'Île-de-France') AS zone,
    {_missing('type_contrat')} AS contract_type,
    {_missing('duree_contrat')} AS contract_label,
    {_missing('nature_contrat')} AS contract_nature,
    {_missing('salaire')} AS salary,
    {_missing('competences_tech')} AS skills,
    {_published_at(_missing('date_publication'))} AS published_at,
    coalesce({_missing('url_offre')}, 'https://candidat.francetravail.fr/offres/recherche/detail/' || {_missing('id_offre')}) AS url,
    date_insertion AS inserted_at
  FROM stored_offers
)
"""

STAGE_OFFERS_SQL = STAGED_CTE + "SELECT * FROM staged"

FACT_OFFERS_SQL = STAGED_CTE + """
SELECT offer_id, md5(trim(employer, ' ')) AS employer_key, md5(trim(location, ' ')) AS location_key,
       title, contract_type, contract_label, contract_nature, salary, skills, url, published_at, inserted_at
FROM staged
"""

DIM_EMPLOYERS_SQL = STAGED_CTE + "SELECT DISTINCT md5(employer) AS employer_key, employer FROM staged"

DIM_LOCATIONS_SQL = STAGED_CTE + "SELECT DISTINCT md5(location) AS location_key, location, zone FROM staged"

SKILLS_CTE = """
, parts AS (
  SELECT string_split(competences_tech, ',') AS l FROM stored_offers
  WHERE competences_tech IS NOT NULL AND competences_tech NOT IN ('', 'nan', 'None', 'Non renseigné')
), skills AS (
  SELECT trim(p, ' ') AS skill FROM (SELECT unnest(l) AS p FROM parts) WHERE trim(p, ' ') <> ''
)
"""

DIM_SKILLS_SQL = "WITH x AS (SELECT 1)" + SKILLS_CTE + "SELECT DISTINCT md5(skill) AS skill_key, skill FROM skills"

SURROGATE_KEY_SQL = """
SELECT id_offre AS offer_id, md5(trim(nom_entreprise, ' ')) AS employer_key,
       md5(trim(localisation, ' ')) AS location_key FROM stored_offers
"""

PARSE_PUBLISHED_AT_SQL = f"""
SELECT id_offre AS offer_id, {_published_at(_missing('date_publication'))} AS published_at FROM stored_offers
"""

KEYS_CTE = STAGED_CTE + SKILLS_CTE + """
, keys AS (
  SELECT 'fact_offers' AS model, 'offer_id' AS "column", offer_id AS key_value FROM staged
  UNION ALL SELECT 'dim_employers', 'employer_key', md5(employer) FROM (SELECT DISTINCT employer FROM staged)
  UNION ALL SELECT 'dim_skills', 'skill_key', md5(skill) FROM (SELECT DISTINCT skill FROM skills)
), pairs AS (
  SELECT * FROM (VALUES ('fact_offers', 'offer_id'), ('dim_employers', 'employer_key'), ('dim_skills', 'skill_key'))
    AS t(model, "column")
)
"""

CHECK_UNIQUE_SQL = KEYS_CTE + """
SELECT model, "column", key_value, count(*) AS occurrences FROM keys
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = KEYS_CTE + """
SELECT p.model, p."column", count(k.model) FILTER (WHERE k.key_value IS NULL) AS failures
FROM pairs p LEFT JOIN keys k ON p.model = k.model AND p."column" = k."column" GROUP BY ALL
"""

QUALITY_REPORT_SQL = KEYS_CTE + """
, dup AS (
  SELECT model, "column", count(*) AS failures FROM (
    SELECT model, "column", key_value FROM keys WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
  ) GROUP BY ALL
), nul AS (
  SELECT model, "column", count(*) AS failures FROM keys WHERE key_value IS NULL GROUP BY ALL
)
SELECT p.model, p."column", 'unique' AS "check", coalesce(d.failures, 0) AS failures
FROM pairs p LEFT JOIN dup d USING (model, "column")
UNION ALL
SELECT p.model, p."column", 'not_null', coalesce(n.failures, 0) FROM pairs p LEFT JOIN nul n USING (model, "column")
"""

NEW_OFFERS_SQL = LATEST_SNAPSHOT_CTE + f"""
SELECT row_no, {_missing('id_offre')} AS offer_id FROM batch
WHERE {_missing('id_offre')} IS NOT NULL AND id_offre NOT IN (SELECT id_offre FROM stored_offers)
"""

PENDING_ALERTS_SQL = LATEST_SNAPSHOT_CTE + f"""
SELECT id_offre AS offer_id, min(row_no) AS row_no FROM batch
WHERE {_missing('id_offre')} IS NOT NULL
  AND id_offre NOT IN (SELECT id_offre FROM stored_offers)
  AND id_offre NOT IN (SELECT id_offre FROM alert_ledger)
GROUP BY id_offre
"""
