"""Planning and encoding target paths of stored files (attachments and avatars)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.functions.columns import md5_hex, url_safe_base64
from docshift.seeds import DEFAULT_BUCKET, PROJECT_BUCKET_PREFIX
from docshift.session import utc_date

FILE_SYSTEM = "filesystem"
OBJECT_STORE = "object_store"
DEFAULT_PUBLIC_ROOT = "/data/storage"


def safe_file_name(name: Column) -> Column:
    """False for a NULL name, an absolute one, or one with a ``..`` segment."""
    segments = F.split(name, r"[/\\]")
    return F.coalesce(~name.startswith("/") & ~name.startswith("\\") & ~F.array_contains(segments, ".."), F.lit(False))


def names_a_file(name: Column) -> Column:
    """False for an empty name and for one that ends like a folder's."""
    return (name != "") & ~name.endswith("/")


def attachment_path(project_id: Column, uploaded: Column, log_uuid: Column, file_name: Column) -> Column:
    """``<project>/<day of year>/<h1-2>/<h3-4>/<h5-6>/<h7-32>/<file name>``, ``h`` the MD5 of the log uuid.

    The day of year is taken from the upload instant in UTC and is not padded.
    """
    h = md5_hex(log_uuid)
    return F.concat_ws(
        "/", project_id.cast("string"), F.dayofyear(utc_date(uploaded)).cast("string"),
        F.substring(h, 1, 2), F.substring(h, 3, 2), F.substring(h, 5, 2), F.substring(h, 7, 26), file_name,
    )


def thumbnail_of(path: Column) -> Column:
    """The path with its last segment prefixed ``thumbnail-``."""
    return F.regexp_replace(path, r"(^|/)([^/]*)$", "$1thumbnail-$2")


def is_image(content_type: Column) -> Column:
    return F.coalesce(content_type.contains("image"), F.lit(False))


def route_buckets(paths: DataFrame, default_bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """``(path, bucket, key)``: the first path segment names the bucket ``prj-<segment>``.

    A path without ``/`` goes to the default bucket with the whole path as key.
    """
    has_dir = F.col("path").contains("/")
    return paths.select(
        "path",
        F.when(has_dir, F.concat(F.lit(PROJECT_BUCKET_PREFIX), F.substring_index("path", "/", 1)))
        .otherwise(F.lit(default_bucket)).alias("bucket"),
        F.when(has_dir, F.expr("substring(path, instr(path, '/') + 1)")).otherwise(F.col("path")).alias("key"),
    )


def stored_path(path: Column, store_kind: str = FILE_SYSTEM, public_root: str = DEFAULT_PUBLIC_ROOT) -> Column:
    """Where a file lives: under the public root on a file system, the bare path in an object store."""
    if store_kind == OBJECT_STORE:
        return path
    if store_kind != FILE_SYSTEM:
        raise ValueError(f"unknown store kind {store_kind}")
    return F.concat(F.lit(public_root.rstrip("/")), F.lit("/"), path)


def with_file_ids(
    df: DataFrame, path_col: str = "path", out: str = "file_id",
    store_kind: str = FILE_SYSTEM, public_root: str = DEFAULT_PUBLIC_ROOT,
) -> DataFrame:
    """Add the opaque file id of each stored path: unpadded URL-safe Base64 of where it is stored.

    NULL and empty paths pass through as NULL and empty ids.
    """
    stored = stored_path(F.col(path_col), store_kind, public_root)
    return df.withColumn(out, url_safe_base64(stored))


def blob_file_ids(paths: DataFrame, store_kind: str = FILE_SYSTEM, public_root: str = DEFAULT_PUBLIC_ROOT) -> DataFrame:
    """``(path, stored, file_id)``: the opaque file id is unpadded URL-safe Base64 of ``stored``."""
    stored = stored_path(F.col("path"), store_kind, public_root)
    return with_file_ids(paths.select("path", stored.alias("stored")), "path", "file_id", store_kind, public_root)


def manifest_paths(manifest: DataFrame) -> DataFrame:
    """Every planned path of a manifest, thumbnails included, as one ``path`` column."""
    return manifest.select("path").unionByName(
        manifest.filter(F.col("thumbnail_path").isNotNull()).select(F.col("thumbnail_path").alias("path"))
    )


def attachment_copies(logs, root: str, resize=None) -> tuple[DataFrame, DataFrame]:
    """Copy attachment files and store thumbnails of images under ``root``.

    Returns the two status tables ``(path, stored, bytes, md5, error)``:
    files, then thumbnails.  Both are written to the checkpoint folder so
    the copies run exactly once per call.
    """
    from docshift.seeds import ATTACHMENT_THUMBNAIL
    from docshift.sources.blobs import store_with_thumbnails

    return store_with_thumbnails(logs.copy_manifest(), root, ATTACHMENT_THUMBNAIL, resize)


def avatar_copies(avatars: DataFrame, blobs_with_content: DataFrame, root: str, resize=None) -> tuple[DataFrame, DataFrame]:
    """Copy avatar photos to ``users/<login>`` and store their thumbnails; returns both status tables."""
    from docshift.seeds import AVATAR_THUMBNAIL
    from docshift.sources.blobs import store_with_thumbnails

    content = blobs_with_content.select(F.col("_id").alias("blob_id"), "content")
    return store_with_thumbnails(avatars.join(content, "blob_id"), root, AVATAR_THUMBNAIL, resize)


def users_with_avatars(users: DataFrame, members: DataFrame, avatars: DataFrame, copied: DataFrame,
                       thumbs: DataFrame, store_kind: str = FILE_SYSTEM,
                       public_root: str = DEFAULT_PUBLIC_ROOT) -> DataFrame:
    """Users with ``attachment`` / ``attachment_thumbnail`` file ids and the photo's content type.

    A user without a stored photo keeps NULL ids and unchanged metadata; a
    thumbnail id is set only when the thumbnail was stored; the metadata of
    a user with a photo gains ``attachmentContentType``.
    """
    from docshift.plans.users import USER_COLUMNS, user_metadata

    stored_ok = copied.filter(F.col("stored").isNotNull()).select("path", F.lit(True).alias("photo_ok"))
    thumb_ok = thumbs.filter(F.col("stored").isNotNull()).select(
        F.col("path").alias("thumbnail_path"), F.lit(True).alias("thumb_ok")
    )
    photos = avatars.join(stored_ok, "path").join(thumb_ok, "thumbnail_path", "left").select(
        "login", "path", "thumbnail_path", "content_type", "thumb_ok"
    )
    meta = members.select(F.col("_id").alias("login"), "metaInfo")
    joined = users.join(photos, "login", "left").join(meta, "login", "left")
    has_photo = F.col("path").isNotNull()
    return joined.select(
        "id", "login", "password", "email", "role", "type", "expired", "full_name",
        F.when(has_photo, user_metadata(F.col("metaInfo"), F.col("content_type")))
        .otherwise(F.col("metadata")).alias("metadata"),
        F.when(has_photo, url_safe_base64(stored_path(F.col("path"), store_kind, public_root))).alias("attachment"),
        F.when(F.col("thumb_ok"), url_safe_base64(stored_path(F.col("thumbnail_path"), store_kind, public_root)))
        .alias("attachment_thumbnail"),
    ).select(*USER_COLUMNS)
