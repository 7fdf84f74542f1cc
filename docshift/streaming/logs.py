"""Log documents migrated as they arrive.

The stream reads new log files from a folder, applies the same rules as the
batch log job against id maps fixed by the batch jobs, and appends to the
log table, partitioned by the UTC day of each line.  Progress lives in the
stream's checkpoint folder, so a restart resumes where it stopped; each
micro-batch drops documents already in the target, so a replayed batch or a
document that arrives again (a resumed export) adds no row.  That check
reads only the day partitions the batch touches, so its cost follows the
batch, not the size of the table already loaded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.operators.filters import keep_since
from docshift.plans.logs import LOG_COLUMNS, log_rows, resolve_logs
from docshift.schemas import COLLECTIONS
from docshift.session import utc_date
from docshift.sources.sinks import read_or_empty

LOG_SCHEMA = (
    "uuid string, log_time timestamp, log_message string, item_id bigint, last_modified timestamp, "
    "log_level int, attachment_id bigint"
)
# The streamed log table is partitioned by the UTC day of each line.
DAY_COLUMN = "log_day"
TARGET_SCHEMA = LOG_SCHEMA + f", {DAY_COLUMN} date"


def written_on_days(spark: SparkSession, target: str, days: list) -> DataFrame:
    """``(log_day, uuid)`` of lines already in the target on the given days (partition-pruned read)."""
    written = read_or_empty(spark, target, TARGET_SCHEMA)
    return written.filter(F.col(DAY_COLUMN).isin(days)).select(DAY_COLUMN, "uuid")


def log_batch_writer(
    item_ids: DataFrame, blobs: DataFrame, attachment_ids: DataFrame, cutoff: str, target: str
):
    """The ``foreachBatch`` function appending one micro-batch of log documents to ``target``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        cut = keep_since(batch, "logTime", cutoff)
        # the days this batch touches: a short list (one entry per calendar day)
        days = [r[0] for r in cut.select(utc_date(F.col("logTime")).alias("d")).distinct().collect()]
        if not days:
            return
        distinct = log_rows(cut).dropDuplicates(["uuid"])
        kept = resolve_logs(distinct, item_ids, blobs).withColumn(DAY_COLUMN, utc_date(F.col("log_time")))
        # copies are identical, so an earlier copy of a line sits in the same day partition:
        # only those partitions of the target are read, not the whole table
        fresh = kept.join(written_on_days(spark, target, days), [DAY_COLUMN, "uuid"], "left_anti")
        rows = fresh.join(attachment_ids, "uuid", "left").select(*LOG_COLUMNS, DAY_COLUMN)
        rows.write.mode("append").partitionBy(DAY_COLUMN).parquet(target)

    return write


def migrate_log_stream(
    spark: SparkSession,
    source: str,
    item_ids: DataFrame,
    blobs: DataFrame,
    attachment_ids: DataFrame,
    cutoff: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 64,
) -> None:
    """Process every log file available under ``source`` and stop (``availableNow``).

    Each micro-batch takes up to ``files_per_batch`` new files, so a large
    export runs as a bounded number of batches, each with bounded memory.

    ``item_ids`` is ``(item_uuid, item_id, launch_id)``, ``blobs`` the
    retained blob metadata with project ids, ``attachment_ids`` is
    ``(uuid, attachment_id)`` from the attachment job.
    """
    stream = (
        spark.readStream.schema(COLLECTIONS["item_logs"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    query = (
        stream.writeStream.foreachBatch(log_batch_writer(item_ids, blobs, attachment_ids, cutoff, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def incremental_logs(m, source: str, work: str, runs: int = 2) -> DataFrame:
    """Stream the log documents under ``source`` into ``work/log``; restart ``runs`` times.

    Maps are the batch jobs' (items, retained blobs, attachment ids).  The
    second and later runs find no new files and must add nothing.
    """
    logs = m.logs
    item_ids = logs.item_ids
    attachment_ids = logs.attachments.select("uuid", F.col("id").alias("attachment_id"))
    target = os.path.join(work, "log")
    checkpoint = os.path.join(work, "_stream")
    for _ in range(runs):
        migrate_log_stream(
            m.spark, source, item_ids, logs.blobs, attachment_ids, m.cutoffs.log_cutoff, target, checkpoint
        )
    return read_or_empty(m.spark, target, TARGET_SCHEMA).select(*LOG_COLUMNS)
