"""Session helpers: the shared checkpoint folder, lineage cuts and UTC instants."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder the cluster names for checkpoints.

    The folder comes from the session (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``).  It must be visible to every executor, so on a
    cluster it has to be set.  A session whose executors run inside the
    driver's process may leave it out and gets a sub-folder of its warehouse
    directory (``spark.sql.warehouse.dir``).
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/docshift-checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame, name: str = "table", partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where a result must not be recomputed differently (sampled range
    bounds, numbering) and to cut long lineages, so a lost executor only
    costs the tasks after the cut.  Parquet rather than an RDD checkpoint
    keeps later narrow reads (an id map out of a wide table) column-pruned.
    With ``partition_by`` the table is laid out by that column, so a later
    filter on it reads only the matching folders.
    """
    return _stored(df, _table_path(df.sparkSession, name), partition_by)


def _table_path(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_dir(spark), "docshift-tables", f"{name}-{uuid.uuid4().hex}")


def _stored(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    spark = df.sparkSession
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    # the table takes the place of the shuffles behind it, so their files can go at once
    with session_settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        writer.parquet(path)
    # read with the written schema: an empty result has no files to infer it from
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def temporary_table(df: DataFrame, name: str = "table") -> Iterator[DataFrame]:
    """``materialize`` for the time of a block, after which the table's files are gone.

    For large tables in between.  What is built on the table has to be written inside the block.
    """
    spark = df.sparkSession
    path = _table_path(spark, name)
    try:
        yield _stored(df, path)
    finally:
        # an empty table in its place frees the files on any file system that Spark writes to
        spark.range(0).write.mode("overwrite").parquet(path)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the actions run inside the block, then restore the previous values."""
    saved = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def as_date(value: str | date | datetime) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def utc_midnight(value: str | date | datetime) -> Column:
    """Timestamp literal for UTC midnight of a date, independent of the session zone."""
    d = as_date(value)
    moment = datetime(d.year, d.month, d.day, tzinfo=timezone.utc)
    micros = int((moment - _EPOCH).total_seconds()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
