"""Where jobs keep their outputs, checkpoints and table snapshots.

Jobs write under a shared work root: the session's ``spark.checkpoint.dir`` when the
cluster names one, else the session's SQL warehouse folder. Nothing is written to a
machine-local temporary folder, so a lost executor or a restarted job finds its data.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs.

    Raises ValueError when no checkpoint folder is set and the warehouse folder lies on
    the driver's own disk although executors run on other machines.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_offerlake_checkpoints"
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    scheme = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getScheme()
    if scheme == "file" and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"{root} is a folder of the driver's machine that executors cannot share; "
            "set spark.checkpoint.dir to a folder on shared storage"
        )
    return root


# Rows of a narrow table that one file and one task take well.
_ROWS_PER_FILE = 1 << 20


def stored(df: DataFrame, label: str, rows: int | None = None) -> DataFrame:
    """Writes ``df`` under the work root and reads it back.

    ``rows`` is an upper bound of its rows, if known; the number of files then follows it
    instead of the number of shuffle partitions.

    The result starts a new, short plan with real size statistics, and a lost executor
    costs no recomputation. Empty results keep their columns.
    """
    path = run_dir(df.sparkSession, label)
    if rows is not None:
        df = df.coalesce(rows // _ROWS_PER_FILE + 1)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{work_root(spark)}/offerlake/{job}/{stamp}_{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (a metadata call, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, none if it doesn't exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def lasting_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """One place under the work root for what ``job`` keeps between runs over the same tables folder."""
    return f"{work_root(spark)}/offerlake/{job}/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def configure(spark: SparkSession) -> None:
    """SQL settings the jobs rely on.

    A JSON object with a repeated key keeps its last value, as common JSON readers do,
    instead of making the whole document unreadable.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is; a single file as a glob
    matching only that file (the source watches folders or patterns)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    stripped = path.rstrip("/")
    return f"{stripped[:-1]}[{stripped[-1]}]"
