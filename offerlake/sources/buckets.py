"""A keyed table on plain files of which a batch rewrites only the parts it touches.

Rows are dealt to buckets by a hash of their key. A batch writes new versions of the buckets
that hold its keys under its own batch id, and last of all the list of these buckets,
which makes them visible. The table as of a batch is the newest version of each bucket up
to it, so earlier states stay readable and a repeated batch replaces just its own versions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.storage import path_exists

# Batch id of the rows that the table starts with.
START = -1


class BucketedTable:
    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path, key

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.path}/versions/batch_id={START}/_SUCCESS")

    def create(self, rows: DataFrame, buckets: int) -> None:
        """Starts the table with ``rows``, dealt to ``buckets`` buckets from now on."""
        rows.limit(0).write.mode("overwrite").parquet(f"{self.path}/columns")
        self._write(rows, START, buckets, range(buckets))

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _write(self, rows: DataFrame, batch_id: int, buckets: int, touched) -> None:
        dealt = rows.withColumn("bucket", self._bucket(buckets))
        dealt.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/data/batch_id={batch_id}")
        listed = self.spark.createDataFrame([(b, buckets) for b in touched], "bucket int, buckets int")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/versions/batch_id={batch_id}")

    def _versions(self, before: int | None) -> tuple[dict[int, int], int]:
        """The newest batch that wrote each bucket, and the number of buckets: a row for each at most."""
        listed = self.spark.read.schema("bucket int, buckets int, batch_id long").parquet(f"{self.path}/versions")
        if before is not None:
            listed = listed.where(F.col("batch_id") < before)
        newest = listed.groupBy("bucket").agg(F.max("batch_id").alias("batch_id"), F.max("buckets").alias("buckets")).collect()
        return {r["bucket"]: r["batch_id"] for r in newest}, newest[0]["buckets"]

    def read(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The table, or some of its buckets, now or as it was before a batch. Other buckets aren't opened."""
        versions, _ = self._versions(before)
        wanted = versions if buckets is None else {b: versions[b] for b in buckets}
        paths = [f"{self.path}/data/batch_id={batch}/bucket={b}" for b, batch in sorted(wanted.items())]
        held = [p for p in paths if path_exists(self.spark, p)]  # a bucket without rows has no folder
        columns = self.spark.read.parquet(f"{self.path}/columns")
        return self.spark.read.schema(columns.schema).parquet(*held) if held else columns

    def merge(self, batch: DataFrame, batch_id: int,
              fold: Callable[[DataFrame, DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame] | None:
        """Folds ``batch`` into the buckets that hold its keys: ``fold(their rows, batch)`` replaces them.

        Returns the rows of these buckets before and after, or None if the batch is empty. ``batch`` is read
        twice. A repeated batch starts from the same state as the first time."""
        _, buckets = self._versions(batch_id)
        touched = [r[0] for r in batch.select(self._bucket(buckets)).distinct().collect()]
        if not touched:
            self._write(batch.limit(0), batch_id, buckets, [])
            return None
        before = self.read(batch_id, touched)
        self._write(fold(before, batch).select(*before.columns), batch_id, buckets, touched)
        return before, self.read(batch_id + 1, touched)
