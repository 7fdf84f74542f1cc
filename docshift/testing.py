"""Helpers to compare a Spark result with DuckDB reference SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from pyspark.sql import DataFrame

COLLECTION_NAMES = [
    "members", "projects", "trackers", "launches", "launch_counters", "test_items", "item_logs",
    "blob_files", "saved_filters", "widgets", "dashboards", "preferences",
    "oauth_access_token", "server_settings", "auth_config",
]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each collection registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in COLLECTION_NAMES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool) or v is None or isinstance(v, (int, str, bytes)):
        return v
    return str(v)


def _key(row: tuple):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(cols: list[str], rows, order: list[str]) -> list[tuple]:
    idx = [cols.index(c) for c in order]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=_key)


def compare(df: DataFrame, source_dir: str, sql: str) -> tuple[bool, str]:
    """True when the DataFrame and the SQL return the same bag of rows (by column name)."""
    spark_cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    sql_cols, sql_rows = duckdb_rows(source_dir, sql)
    if sorted(spark_cols) != sorted(sql_cols):
        return False, f"columns differ: {spark_cols} vs {sql_cols}"
    a = normalized(spark_cols, spark_rows, spark_cols)
    b = normalized(sql_cols, sql_rows, spark_cols)
    if a == b:
        return True, f"{len(a)} rows"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
