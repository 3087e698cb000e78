"""Few large files in place of many small ones for Bronze records.

A compaction copies the records of files that aren't merged yet into one part per source and month, and
then publishes a manifest: the list of all merged files with the version of the part that holds them.
Readers take the newest complete manifest, read its parts and add the files that it doesn't list. So they
see each file either as it landed or merged, never both or neither, whether a compaction runs, fails or has
just finished. Parts of earlier versions stay for readers that still use them. Landed files never change
and are never removed here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.sources import bronze
from offerlake.sources.responses import ADZUNA, FRANCE_TRAVAIL, LINKEDIN
from offerlake.storage import folder_names, path_exists, stored

FILE_PREFIXES = {"offres_idf_lille_": FRANCE_TRAVAIL, "linkedin_offres_": LINKEDIN, "adzuna_offres_": ADZUNA}

_RECORDS = "file_name string, modified_at timestamp_ntz, pos int, record string"
_MANIFEST = "file_name string, source string, month string, part string, records long, version string"


def file_source(file_name: Column) -> Column:
    """Source of a Bronze file by the start of its name; NULL for other names."""
    name = F.substring_index(file_name, "/", -1)
    return F.coalesce(*[F.when(name.startswith(p), F.lit(s)) for p, s in FILE_PREFIXES.items()])


def file_month() -> Column:
    return F.substring(F.col("modified_at").cast("string"), 1, 7)


def part_name() -> Column:
    """Folder name of the part that a file's records belong to."""
    return F.concat_ws("_", F.coalesce(file_source(F.col("file_name")), F.lit("other")), file_month())


def _records(parsed: DataFrame) -> DataFrame:
    kept = [c for c in parsed.columns if c not in ("reason", "offers")]
    exploded = parsed.select(*kept, F.posexplode("offers").alias("pos", "element"))
    return exploded.withColumn("record", F.to_json("element")).drop("element")


def fingerprint(records: DataFrame) -> tuple:
    """Number of records and a sum of their hashes, which doesn't depend on their order."""
    hashes = F.xxhash64("file_name", "modified_at", "pos", "record").cast("decimal(20,0)")
    return tuple(records.agg(F.count(F.lit(1)), F.sum(hashes)).first())


class CompactedBronze:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _started(self) -> list[int]:
        return sorted(int(n) for n in folder_names(self.spark, f"{self.path}/manifests"))

    def _versions(self) -> list[int]:
        """Complete manifests; a writer that was stopped midway leaves one that doesn't count."""
        return [n for n in self._started() if path_exists(self.spark, f"{self.path}/manifests/{n}/_SUCCESS")]

    def merged_files(self) -> DataFrame:
        """Every merged file with source, month, number of records and where they lie."""
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], _MANIFEST)
        return self.spark.read.schema(_MANIFEST).parquet(f"{self.path}/manifests/{versions[-1]}")

    def _merged_records(self, merged: DataFrame) -> DataFrame:
        """Records of the parts that ``merged`` files lie in; there is one per source and month."""
        parts = merged.where(F.col("records") > 0).select("version", "part").distinct().collect()
        if not parts:
            return self.spark.createDataFrame([], _RECORDS)
        return self.spark.read.schema(_RECORDS).parquet(
            *[f"{self.path}/parts/version={p['version']}/part={p['part']}" for p in parts])

    def _unmerged(self, bronze_files: DataFrame, merged: DataFrame) -> DataFrame:
        return bronze_files.join(merged.select("file_name"), "file_name", "left_anti")

    def read(self, bronze_files: DataFrame) -> DataFrame:
        """The records of all files, merged or not: file_name, modified_at, pos, record."""
        merged = self.merged_files()
        landed = _records(bronze.parsed_files(self._unmerged(bronze_files, merged)))
        return self._merged_records(merged).unionByName(landed)

    def compact(self, bronze_files: DataFrame) -> None:
        """Merges the readable files that aren't merged yet; without any, nothing is written.

        Only parts that gain files are written anew. The written records are compared with those that they
        replace; if they differ, an error is raised and everything stays in use as it was. Of two compactions
        at the same time, the later one fails likewise.
        """
        started, merged = self._started(), self.merged_files()
        added = stored(
            bronze.parsed_files(self._unmerged(bronze_files, merged)).where(F.col("reason").isNull()).select(
                "file_name", "modified_at", "offers", file_source(F.col("file_name")).alias("source"),
                file_month().alias("month"), part_name().alias("part")),
            "bronze_to_merge")
        touched = [r["part"] for r in added.select("part").distinct().collect()]
        if not touched:
            return
        version = uuid.uuid4().hex
        renewed = F.col("part").isin(touched)
        old = self._merged_records(merged.where(renewed)).select("*", part_name().alias("part"))
        before = old.unionByName(_records(added.drop("source", "month")))
        before.hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.path}/parts/version={version}")

        files = added.select("file_name", "source", "month", "part",
                             F.size(F.coalesce("offers", F.array().cast("array<variant>"))).cast("long").alias("records"))
        manifest = merged.where(~renewed).unionByName(
            merged.where(renewed).drop("version").unionByName(files).withColumn("version", F.lit(version)))
        after = self.spark.read.schema(_RECORDS).parquet(f"{self.path}/parts/version={version}")
        if fingerprint(before) != fingerprint(after):
            raise RuntimeError(f"merged records differ from the landed ones; {self.path} stays as it was")
        if self._started() != started:
            raise RuntimeError(f"another compaction of {self.path} went on at the same time")
        manifest.hint("rebalance").write.parquet(f"{self.path}/manifests/{started[-1] + 1 if started else 0}")
