"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import collections
import datetime
import decimal
import math

import duckdb

TABLES = (
    "api_responses", "bronze_files", "silver_snapshots", "stored_offers", "alert_ledger",
    "delivery_receipts", "dashboard_searches",
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(x) for x in r) for r in df.collect()]


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5):
    """None when equal as multisets, else a short description of the difference."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duckdb_rows(tables_dir, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark {scols} vs sql {dcols}"
    a, b = collections.Counter(srows), collections.Counter(drows)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return f"{len(srows)} vs {len(drows)} rows; only spark {only_spark}; only sql {only_sql}"
