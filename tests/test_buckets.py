"""The bucketed offers table and the reports that follow its changes. All offers are made up."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from offerlake.operators import changes, upsert
from offerlake.plans import gold
from offerlake.sources.buckets import BucketedTable
from offerlake.streaming import load


def rows_of(df):
    return sorted(map(repr, df.collect()))


def newer(before, batch):
    """Keeps the row with the greatest v of each id."""
    both = before.unionByName(batch)
    return both.groupBy("id").agg(F.max_by(F.struct(*both.columns), "v").alias("r")).select("r.*")


def test_a_batch_rewrites_only_its_buckets(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), "id")
    assert not table.exists()
    table.create(spark.range(1000).select(F.col("id").cast("string").alias("id"), F.lit(0).alias("v")), 64)
    ten = spark.createDataFrame([(str(i), 1) for i in [*range(9), 5000]], "id string, v int")
    before, after = table.merge(ten, 0, newer)
    assert len([d for d in os.listdir(tmp_path / "t/data/batch_id=0") if d.startswith("bucket=")]) <= 10
    assert after.count() == before.count() + 1 < 400
    want = {str(i): int(i < 9) for i in range(1000)} | {"5000": 1}
    assert {r["id"]: r["v"] for r in table.read().collect()} == want

    table.merge(spark.createDataFrame([("3", 7), ("x", 2)], "id string, v int"), 1, newer)
    assert table.merge(ten.limit(0), 2, newer) is None
    last = rows_of(table.read())
    assert len(last) == 1002 and {r["id"]: r["v"] for r in table.read(before=1).collect()} == want
    table.merge(spark.createDataFrame([("3", 7), ("x", 2)], "id string, v int"), 1, newer)  # a replay
    assert rows_of(table.read()) == last


def test_empty_start(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), "id")
    table.create(spark.createDataFrame([], "id string, v int"), 8)
    assert table.read().count() == 0
    table.merge(spark.createDataFrame([("a", 1), (None, 1)], "id string, v int"), 0, newer)
    assert table.read().count() == 2


def test_stream_over_several_files_with_a_late_one(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.01"
    files = spark.read.parquet(f"{source}/bronze_files.parquet").orderBy("modified_at").toPandas()
    tables = str(tmp_path / "tables")
    spark.read.parquet(f"{source}/stored_offers.parquet").write.parquet(f"{tables}/stored_offers.parquet")
    schema = spark.read.parquet(f"{source}/bronze_files.parquet").schema
    third = len(files) // 3
    for part in (files[third:2 * third], files[2 * third:], files[:third]):  # the oldest files come last
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{tables}/bronze_files.parquet")
    got = load.run_incremental_load(spark, tables, str(tmp_path / "out"), files_per_batch=1).read()
    whole = upsert.upsert_offers(
        upsert.table_from_stored(spark.read.parquet(f"{source}/stored_offers.parquet")),
        load.file_versions(spark.read.parquet(f"{source}/bronze_files.parquet")))
    assert rows_of(upsert.output(got)) == rows_of(upsert.output(whole))
    assert got.count() > 0 and os.path.exists(tmp_path / "out/offers/versions/batch_id=2")

    demand = {r["skill"]: r["offers"] for r in load.stream_skill_demand(spark, tables, str(tmp_path / "demand")).collect()}
    assert demand == Counter(s for r in whole.select("skills").collect() for s in set(r["skills"] or []))


def recount(df):
    found = Counter()
    for r in df.collect():
        found["zone", r["zone"]] += 1
        found.update([("employer", r["employer"])] if r["employer"] is not None else [])
        found.update(("skill", s) for s in r["skills"] or [])
    return found


def test_changes_equal_a_recount(spark):
    schema = "offer_id string, zone string, employer string, skills array<string>"
    before = spark.createDataFrame([("1", "A", "x", ["SQL", "SQL"]), ("2", None, None, None), ("3", "B", "y", ["R"])], schema)
    after = spark.createDataFrame([("1", "B", "x", ["SQL"]), ("2", None, "z", []), ("3", "B", "y", ["R"]), ("4", "A", "x", ["R"])], schema)
    found = changes.apply_changes(changes.count_entries(before), changes.count_changes(before, after)).collect()
    assert {(r["report"], r["name"]): (r["before"], r["after"], r["change"]) for r in found} == {
        k: (recount(before)[k], recount(after)[k], recount(after)[k] - recount(before)[k])
        for k in recount(before) | recount(after)}


def test_refreshed_reports_equal_a_recount_of_the_new_table(spark, data_root, tmp_path):
    for scale in ("sf0.01", "odd"):
        tables, out = f"{data_root}/{scale}", str(tmp_path / scale)
        found = {(r["report"], r["name"]): r for r in gold.refresh_reports(spark, tables, out=out).collect()}
        old = recount(upsert.table_from_stored(spark.read.parquet(f"{tables}/stored_offers.parquet")))
        new = recount(gold.build_gold(spark, tables))
        assert found.keys() == old.keys() | new.keys()
        assert all((r["before"], r["after"], r["change"]) == (old[k], new[k], new[k] - old[k]) for k, r in found.items())
        assert any(r["change"] for r in found.values())
        zones = spark.read.parquet(f"{out}/zone")
        assert {r["name"]: r["offers"] for r in zones.collect()} == {k[1]: n for k, n in new.items() if k[0] == "zone"}
