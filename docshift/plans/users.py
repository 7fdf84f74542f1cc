"""User accounts: retained users, their security identities and avatar files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.functions.columns import epoch_millis
from docshift.operators.filters import keep_since
from docshift.operators.ids import continue_ids

USER_COLUMNS = [
    "id", "login", "password", "email", "role", "type", "expired", "full_name",
    "metadata", "attachment", "attachment_thumbnail",
]


def user_metadata(meta: F.Column, content_type: F.Column | None = None) -> F.Column:
    """``{"metadata": {...}}``: ``metaInfo`` with ``lastLogin`` renamed ``last_login``
    and dates as epoch milliseconds; absent values are left out."""
    fields = [
        epoch_millis(meta["lastLogin"]).alias("last_login"),
        epoch_millis(meta["synchronizationDate"]).alias("synchronizationDate"),
    ]
    if content_type is not None:
        fields.append(content_type.alias("attachmentContentType"))
    return F.when(meta.isNull(), F.lit('{"metadata":{}}')).otherwise(
        F.to_json(F.struct(F.struct(*fields).alias("metadata")))
    )


def retained_users(members: DataFrame, cutoff: str) -> DataFrame:
    """User rows of members whose last login is on or after the cutoff, before numbering.

    ``login`` is the source ``_id`` exactly; a missing full name becomes an
    empty string; attachments are filled in later by the avatar job.
    """
    return keep_since(members, "metaInfo.lastLogin", cutoff).select(
            F.col("_id").alias("login"), "password", "email", "role", "type",
            F.col("isExpired").alias("expired"),
            F.coalesce(F.col("fullName"), F.lit("")).alias("full_name"),
            user_metadata(F.col("metaInfo")).alias("metadata"),
            F.lit(None).cast("string").alias("attachment"),
            F.lit(None).cast("string").alias("attachment_thumbnail"),
        )


def migrate_users(members: DataFrame, cutoff: str, known: DataFrame | None = None) -> DataFrame:
    """Users whose last login is on or after the cutoff, numbered by login; those in ``known`` keep their id."""
    return continue_ids(retained_users(members, cutoff), ["login"], known).select(*USER_COLUMNS)


def acl_sids(users: DataFrame) -> DataFrame:
    """One principal security identity per user, sharing the user's id."""
    return users.select("id", F.lit(True).alias("principal"), F.col("login").alias("sid"))


def avatar_paths(users: DataFrame, members: DataFrame, blobs: DataFrame) -> DataFrame:
    """Where each migrated user's photo and its thumbnail are stored.

    Only users whose ``photoId`` names an existing stored file get a row;
    avatars have no upload cutoff.
    """
    photos = members.select(F.col("_id").alias("login"), F.col("photoId").alias("blob_id")).filter(
        F.col("blob_id").isNotNull()
    )
    meta = blobs.select(F.col("_id").alias("blob_id"), F.col("contentType").alias("content_type"))
    return (
        users.select("login")
        .join(photos, "login")
        .join(meta, "blob_id")
        .select(
            "login", "blob_id",
            F.concat(F.lit("users/"), F.col("login")).alias("path"),
            F.concat(F.lit("users/thumbnail-"), F.col("login")).alias("thumbnail_path"),
            "content_type",
        )
    )


# Reference SQL (DuckDB, source collections as views) for the tables above.
USER_CUTOFF_SQL = "TIMESTAMPTZ '2019-03-30 00:00:00+00'"

MIGRATED_USERS_SQL = """
SELECT row_number() OVER (ORDER BY _id) AS id, _id AS login, password, email, role, type,
       isExpired AS expired, coalesce(fullName, '') AS full_name,
       '{"metadata":{"last_login":' || (epoch_us(metaInfo.lastLogin) // 1000)
         || coalesce(',"synchronizationDate":' || (epoch_us(metaInfo.synchronizationDate) // 1000), '')
         || '}}' AS metadata,
       CAST(NULL AS VARCHAR) AS attachment, CAST(NULL AS VARCHAR) AS attachment_thumbnail
FROM members
WHERE metaInfo.lastLogin >= TIMESTAMPTZ '2019-03-30 00:00:00+00'
"""

ACL_SIDS_SQL = f"""
SELECT id, true AS principal, login AS sid FROM ({MIGRATED_USERS_SQL}) u
"""

AVATAR_PATHS_SQL = f"""
SELECT u.login, m.photoId AS blob_id, 'users/' || u.login AS path,
       'users/thumbnail-' || u.login AS thumbnail_path, b.contentType AS content_type
FROM ({MIGRATED_USERS_SQL}) u
JOIN members m ON m._id = u.login
JOIN blob_files b ON b._id = m.photoId
"""
