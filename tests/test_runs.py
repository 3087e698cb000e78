"""Runs with nothing to do, repeated runs, and zone-less times in a session with a time zone."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from offerlake.functions.offers import batch_label
from offerlake.plans import daily, gold, reporting
from offerlake.plans.catalog import TABLES
from offerlake.sources import bronze
from offerlake.storage import work_root


@pytest.fixture
def tables(spark, data_root, tmp_path):
    """Copies the small tables, each changed by a function if one is given."""
    def make(**changes):
        for name in TABLES:
            df = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
            changes.get(name, lambda d: d)(df).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return make


@pytest.fixture
def paris(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_header_only_newest_snapshot_sends_and_changes_nothing(spark, tables):
    def add_empty(df):
        late = F.lit("2030-01-01 00:00:00").cast("timestamp_ntz")
        empty = df.limit(1).select(*[
            late.alias(c) if c == "created_at" else F.lit("zz.csv").alias(c) if c == "snapshot_file"
            else F.lit(None).cast(t).alias(c) for c, t in df.dtypes])
        return df.unionByName(empty)

    folder = tables(silver_snapshots=add_empty)
    assert gold.send_new_offer_alerts(spark, folder).count() == 0
    table, report = gold.refresh_gold(spark, folder)
    assert table.count() == spark.read.parquet(f"{folder}/stored_offers.parquet").count()
    assert report.count() == 6


def test_daily_run_without_successful_responses(spark, tables, tmp_path):
    folder = tables(api_responses=lambda d: d.withColumn("status", F.lit(500)))
    table = daily.run_daily_refresh(spark, folder, out=f"{tmp_path}/out")
    assert table.count() == spark.read.parquet(f"{folder}/stored_offers.parquet").count()


def test_second_runs_add_nothing(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    def pairs(df):
        return sorted((r["offer_id"], r["channel"]) for r in df.collect())

    first = pairs(gold.send_new_offer_alerts(spark, folder))
    assert pairs(gold.send_new_offer_alerts(spark, folder)) == first
    assert len(pairs(spark.read.parquet(f"{work_root(spark)}/offerlake/outbox"))) >= len(first)

    ledger = f"{tmp_path}/ledger"
    once = sorted(map(str, reporting.record_alerts(spark, folder, out=ledger).collect()))
    added = spark.read.parquet(ledger).count()
    assert added > 0
    assert sorted(map(str, reporting.record_alerts(spark, folder, out=ledger).collect())) == once
    assert spark.read.parquet(ledger).count() == added

    out = f"{tmp_path}/daily"
    sizes = []
    for _ in range(2):
        daily.run_daily_refresh(spark, folder, out=out)
        sizes.append([spark.read.parquet(f"{out}/{part}").count() for part in (
            "outbox", "offers", "marts/fact_offers", "marts/quality_report", "run_counts")])
    assert sizes[0] == sizes[1] and sizes[0][3:] == [6, 1]


def test_times_keep_their_wall_clock(spark, data_root, tmp_path, paris):
    gap = spark.sql("select timestamp_ntz'2026-03-29 02:30:00.123456' t")
    assert gap.select(batch_label("t")).first()[0] == "20260329_023000"
    record = gap.select(F.lit("adzuna").alias("source"), batch_label("t").alias("batch_id"), F.col("t").alias("batch_ts"),
                        F.lit("k").alias("record_key"), F.lit(0).alias("request_no"), F.lit(0).alias("pos"), F.lit("{}").alias("record"))
    bronze.write_bronze_batches(record, f"{tmp_path}/bronze")
    back = bronze.read_bronze_batches(spark, f"{tmp_path}/bronze").select(F.col("batch_ts").cast("string"), "batch_id").first()
    assert tuple(back) == ("2026-03-29 02:30:00.123456", "20260329_023000")

    run_ts = datetime.datetime(2026, 7, 1, 8, 1, 23)
    table = gold.upsert_offers(spark, f"{data_root}/sf0.001", run_ts=run_ts, out=f"{tmp_path}/table")
    assert table.where(F.col("inserted_at") == F.lit("2026-07-01 08:01:23").cast("timestamp_ntz")).count() > 0
    counts = spark.read.parquet(f"{tmp_path}/table/run_counts").first()
    assert counts["table_after"] == table.count() == counts["table_before"] + counts["inserted"]
