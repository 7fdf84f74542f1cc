"""Log lines and their attachments.

Log documents are the largest collection and are skewed: one test item can
own a tenth of all lines.  A first pass reads only ids and times: it removes
resumed-export copies, resolves items and files with skew-splitting joins and
stages what becomes of each line.  The log table, its attachments and the audit
all start from that narrow table, so message texts are read once and move once,
by line id, which has no hot values.  File bytes take part in no join but the copy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.functions.columns import url_safe_base64
from docshift.operators.filters import KEPT, first_reason, keep_since
from docshift.operators.ids import assign_ids
from docshift.operators.joins import hot_keys, skew_join
from docshift.plans.files import (
    DEFAULT_PUBLIC_ROOT,
    FILE_SYSTEM,
    attachment_path,
    is_image,
    names_a_file,
    safe_file_name,
    stored_path,
    thumbnail_of,
)
from docshift.seeds import DEFAULT_LOG_LEVEL
from docshift.session import materialize, utc_midnight

LOG_COLUMNS = ["uuid", "log_time", "log_message", "item_id", "last_modified", "log_level", "attachment_id"]
ATTACHMENT_COLUMNS = ["id", "file_id", "thumbnail_id", "content_type", "project_id", "launch_id", "item_id"]


def log_rows(item_logs: DataFrame) -> DataFrame:
    """Source log documents projected to target names, with the default level applied."""
    return item_logs.select(
        F.col("_id").alias("uuid"), F.col("testItemRef").alias("item_uuid"),
        F.col("logTime").alias("log_time"), F.col("logMsg").alias("log_message"), "last_modified",
        F.coalesce(F.col("level.log_level"), F.lit(DEFAULT_LOG_LEVEL)).alias("log_level"),
        F.col("binary_content.id").alias("blob_id"),
    )


def retained_blobs(blobs: DataFrame, project_ids: DataFrame, cutoff: str) -> DataFrame:
    """Blobs uploaded on or after the cutoff, with the id of their project (NULL if not migrated)."""
    recent = keep_since(blobs, "uploadDate", cutoff).select(
        F.col("_id").alias("blob_id"), F.col("metadata.project").alias("project_name"),
        F.col("contentType").alias("content_type"), F.col("filename").alias("file_name"),
        F.col("uploadDate").alias("upload_date"), F.lit(True).alias("blob_found"),
    )
    return skew_join(recent, project_ids, ["project_name"], "left").drop("project_name")


def resolve_logs(logs: DataFrame, item_ids: DataFrame, blobs: DataFrame) -> DataFrame:
    """Logs of migrated items and retries, with their retained blob (if any).

    ``logs`` are already cut and de-duplicated.  A log whose retained blob
    belongs to a project that was not migrated is dropped.
    """
    resolved = skew_join(logs, item_ids, ["item_uuid"], "inner")
    with_blob = skew_join(resolved, blobs, ["blob_id"], "left")
    return with_blob.filter(F.col("blob_found").isNull() | F.col("project_id").isNotNull())


class LogTables:
    """Log and attachment tables of one run."""

    def __init__(self, migration, item_logs: DataFrame) -> None:
        self.m = migration
        self.source = item_logs

    @cached_property
    def item_ids(self) -> DataFrame:
        return self.m.items.numbered.select(
            F.col("uuid").alias("item_uuid"), "item_id", "launch_id"
        )

    @cached_property
    def blobs(self) -> DataFrame:
        return retained_blobs(self.m.blobs(), self.m.project_ids, self.m.cutoffs.attachments)

    def classify(self, documents: DataFrame) -> DataFrame:
        """What becomes of each log document: one narrow row per id, staged.

        Gives ``uuid``, ``copies`` (equal documents of a resumed export), ``log_time``, ``item_id``,
        ``launch_id``, the metadata of its retained file, if any, and ``reason``: why the line is
        dropped, or ``kept``.  A line whose file belongs to a project that was not migrated is dropped.
        """
        lines = log_rows(documents).groupBy("uuid").agg(
            F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("item_uuid", "log_time", "blob_id")]
        )
        lines = materialize(lines, "log-lines")
        placed = skew_join(lines, self.item_ids, ["item_uuid"], "left")
        found = skew_join(placed, self.blobs, ["blob_id"], "left", hot=hot_keys(lines, "blob_id"))
        reason = first_reason([
            (F.col("log_time") < utc_midnight(self.m.cutoffs.log_cutoff), "before_cutoff"),
            (F.col("item_id").isNull(), "unknown_item"),
            (F.col("blob_found") & F.col("project_id").isNull(), "unknown_blob_project"),
        ])
        return materialize(found.drop("item_uuid").withColumn("reason", reason), "log-reasons")

    @cached_property
    def recent(self) -> DataFrame:
        """Source documents at or after the cutoff."""
        return keep_since(self.source, "logTime", self.m.cutoffs.log_cutoff)

    @cached_property
    def kept(self) -> DataFrame:
        """Narrow rows of the lines to load, as ``classify`` gives them."""
        return self.classify(self.recent).filter(F.col("reason") == KEPT)

    @cached_property
    def attachments(self) -> DataFrame:
        """Kept logs with a retained blob of a migrated project, numbered by log uuid, with planned paths.

        A file name that is missing, absolute or climbs out with ``..`` is not
        used: the file is stored under its blob id instead and
        ``safe_name`` is false.  So is a file whose name is empty or ends like a
        folder's; the plan lists it by that name all the same (``planned_path``).
        """
        numbered = assign_ids(self.kept.filter(F.col("project_id").isNotNull()), ["uuid"])
        safe = safe_file_name(F.col("file_name"))
        name = F.when(safe & names_a_file(F.col("file_name")), F.col("file_name")).otherwise(F.col("blob_id"))
        path = lambda file_name: attachment_path(F.col("project_id"), F.col("upload_date"), F.col("uuid"), file_name)
        return numbered.withColumns({"safe_name": safe, "planned_path": path(F.col("file_name")), "path": path(name)}).withColumn(
            "thumbnail_path", F.when(is_image(F.col("content_type")), thumbnail_of(F.col("path")))
        )

    @property
    def log_table(self) -> DataFrame:
        """The ``log`` table: texts joined to their line's narrow row, copies removed where they met for that."""
        attached = self.attachments.select("uuid", F.col("id").alias("attachment_id"))
        placed = self.kept.select("uuid", "item_id").join(attached, "uuid", "left")
        return log_rows(self.recent).join(placed, "uuid").select(*LOG_COLUMNS).dropDuplicates(["uuid"])

    def failures(self, level: int) -> DataFrame:
        """``(uuid, item_id, log_level, log_message)`` of loaded lines from ``level`` on that have a text.

        Other lines are left out in the scan, before texts move.
        """
        wanted = log_rows(self.recent).select("uuid", "log_level", "log_message").filter(
            (F.col("log_level") >= level) & (F.col("log_message") != "")
        )
        return wanted.join(self.kept.select("uuid", "item_id"), "uuid").dropDuplicates(["uuid"]).select(
            "uuid", "item_id", "log_level", "log_message"
        )

    @property
    def manifest(self) -> DataFrame:
        """``plan_blob_paths``: attachments with a usable file name."""
        thumbnail = F.when(is_image(F.col("content_type")), thumbnail_of(F.col("planned_path")))
        return self.attachments.filter("safe_name").select(
            F.col("uuid").alias("log_uuid"), "blob_id", F.col("planned_path").alias("path"), thumbnail.alias("thumbnail_path")
        )

    @property
    def rejected_names(self) -> DataFrame:
        """Attachments whose file name could not be used as planned."""
        return self.attachments.filter(~F.col("safe_name")).select(
            F.col("uuid").alias("log_uuid"), "blob_id", F.lit("unsafe_file_name").alias("reason")
        )

    def attachment_table(
        self, copied: DataFrame | None = None, thumbs: DataFrame | None = None,
        store_kind: str = FILE_SYSTEM, public_root: str = DEFAULT_PUBLIC_ROOT,
    ) -> DataFrame:
        """The ``attachment`` table.

        ``copied`` and ``thumbs`` are copy status tables ``(path, stored,
        ...)``; a thumbnail id is set only where a thumbnail was stored.
        Without status tables the ids are derived from the planned paths and
        no thumbnail is assumed.
        """
        a = self.attachments
        file_id = url_safe_base64(stored_path(F.col("path"), store_kind, public_root))
        thumb_id = url_safe_base64(stored_path(F.col("thumbnail_path"), store_kind, public_root))
        if thumbs is not None:
            ok = thumbs.filter(F.col("stored").isNotNull()).select(
                F.col("path").alias("thumbnail_path"), F.lit(True).alias("thumb_ok")
            )
            a = a.join(ok, "thumbnail_path", "left")
            thumb_id = F.when(F.col("thumb_ok"), thumb_id)
        else:
            thumb_id = F.lit(None).cast("string")
        return a.select(
            "id", file_id.alias("file_id"), thumb_id.alias("thumbnail_id"), "content_type",
            "project_id", "launch_id", "item_id",
        )

    def copy_manifest(self) -> DataFrame:
        """``(path, thumbnail_path, content_type, content)``: every attachment joined to its bytes."""
        content = self.m.blobs(with_content=True).select(F.col("_id").alias("blob_id"), "content")
        return self.attachments.select("blob_id", "path", "thumbnail_path", "content_type").join(
            content, "blob_id"
        )


# Reference SQL (DuckDB, source collections as views) for the tables above.
def _log_sql() -> dict[str, str]:
    from docshift.plans.items import ITEM_TABLES_SQL
    from docshift.plans.projects import MIGRATED_PROJECTS_SQL

    base = ITEM_TABLES_SQL["base"] + f"""
    , p AS ({MIGRATED_PROJECTS_SQL}),
    lg AS (SELECT DISTINCT * FROM item_logs WHERE logTime >= TIMESTAMPTZ '2019-03-30 00:00:00+00'),
    tgt AS (SELECT uuid, item_id, launch_id FROM items
            UNION ALL SELECT uuid, item_id, CAST(NULL AS BIGINT) FROM retries),
    lk AS (SELECT lg.*, tgt.item_id, tgt.launch_id FROM lg JOIN tgt ON tgt.uuid = lg.testItemRef),
    bl AS (SELECT b._id AS blob_id, b.contentType AS content_type, b.filename AS file_name,
                  b.uploadDate AS upload_date, p.id AS project_id
           FROM blob_files b LEFT JOIN p ON p.name = b.metadata.project
           WHERE b.uploadDate >= TIMESTAMPTZ '2019-03-30 00:00:00+00'),
    kept AS (SELECT lk.*, bl.* FROM lk LEFT JOIN bl ON bl.blob_id = lk.binary_content.id
             WHERE bl.blob_id IS NULL OR bl.project_id IS NOT NULL),
    att AS (SELECT row_number() OVER (ORDER BY _id) AS att_id, _id AS log_uuid, blob_id, project_id, content_type,
                   file_name, upload_date, md5(_id) AS h,
                   coalesce(NOT starts_with(file_name, '/') AND NOT starts_with(file_name, '\\')
                            AND NOT list_contains(string_split_regex(file_name, '[/\\\\]'), '..'), false) AS safe
            FROM kept WHERE project_id IS NOT NULL),
    plan AS (SELECT log_uuid, blob_id, content_type, safe,
                    CAST(project_id AS VARCHAR) || '/' || CAST(dayofyear(upload_date AT TIME ZONE 'UTC') AS VARCHAR)
                    || '/' || h[1:2] || '/' || h[3:4] || '/' || h[5:6] || '/' || h[7:32] || '/'
                    || file_name AS path FROM att),
    manifest AS (SELECT log_uuid, blob_id, path,
                        CASE WHEN contains(content_type, 'image')
                             THEN regexp_replace(path, '([^/]*)$', 'thumbnail-\\1') END AS thumbnail_path
                 FROM plan WHERE safe),
    paths AS (SELECT path FROM manifest UNION ALL SELECT thumbnail_path FROM manifest WHERE thumbnail_path IS NOT NULL)
    """
    return {
        "logs": base + """
        SELECT k._id AS uuid, k.logTime AS log_time, k.logMsg AS log_message, k.item_id, k.last_modified,
               coalesce(k.level.log_level, 30000) AS log_level, att.att_id AS attachment_id
        FROM kept k LEFT JOIN att ON att.log_uuid = k._id""",
        "manifest": base + "SELECT log_uuid, blob_id, path, thumbnail_path FROM manifest",
        "unsafe_names": base + "SELECT log_uuid, blob_id, 'unsafe_file_name' AS reason FROM att WHERE NOT safe",
        "buckets": base + """
        SELECT path, CASE WHEN contains(path, '/') THEN 'prj-' || split_part(path, '/', 1) ELSE 'rp-bucket' END AS bucket,
               CASE WHEN contains(path, '/') THEN substr(path, strpos(path, '/') + 1) ELSE path END AS key
        FROM paths""",
        "file_ids": base + """
        SELECT path, '/data/storage/' || path AS stored,
               replace(replace(rtrim(to_base64(encode('/data/storage/' || path)), '='), '+', '-'), '/', '_') AS file_id
        FROM paths""",
    }


LOG_TABLES_SQL = _log_sql()
