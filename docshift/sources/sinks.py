"""Writing relational tables and keeping id maps between runs."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.session import session_settings


def write_table(df: DataFrame, target_dir: str, table: str, mode: str = "overwrite") -> str:
    """Write a table as Parquet under ``target_dir/table``; returns the path.

    Overwrite mode makes a retried or repeated write replace its own output
    instead of adding rows.
    """
    path = os.path.join(target_dir, table)
    df.write.mode(mode).parquet(path)
    return path


def write_split(df: DataFrame, path: str, by: Sequence[str], rows_per_file: int = 1_000_000) -> DataFrame:
    """Write ``df`` in one folder for each value of the columns ``by``, and read it back.

    Small groups share a task and get one file each.  A large one is split over several tasks by the
    bytes that its rows take, so none writes it whole, and no file has more than ``rows_per_file`` rows.
    An empty text in ``by`` comes back as NULL.
    """
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
        writer = df.hint("rebalance", *by).write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
        writer.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 5000) -> None:
    """Append a table to a relational database through JDBC in batches."""
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties)


def append_new_rows(df: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``existing`` yet (what a resumed load still has to add)."""
    return df.join(existing.select(*key), list(key), "left_anti").select(*df.columns)


def upsert_id_map(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge id maps: every key of either map once, the new entry winning."""
    key = list(key)
    return new.unionByName(old.join(new.select(*key), key, "left_anti"))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, or an empty one with ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def count_rows(df: DataFrame) -> int:
    return df.select(F.count(F.lit(1))).first()[0]
