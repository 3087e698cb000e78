"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.plans.catalog import table, table_path
from offerlake.storage import path_exists, stream_source_path


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The named table read as a stream of its files (schema from the table itself)."""
    schema = table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source_path(spark, table_path(tables_dir, name)))


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, on the executors' disks, and save only its changes
    per batch. State that grows with all ids ever seen then doesn't fill memory."""
    settings = {
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Output of micro-batch ``batch_id``; a replay of the batch replaces it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows written by :func:`write_batch` (those of batches before ``before`` if given)."""
    if not path_exists(spark, path):
        return None
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df
