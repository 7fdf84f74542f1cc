"""Published tables, one function each: ``(spark, source_dir) -> DataFrame``.

Each function runs its job with the default parameters (every cutoff at
UTC midnight of 2019-03-30) over the collections exported to
``source_dir`` and returns the target table.  Jobs that depend on other
jobs' ids rebuild them through :class:`~docshift.plans.context.Migration`
with the same deterministic numbering, so each table can be produced alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.plans import items as item_plans
from docshift.plans import launches as launch_plans
from docshift.plans import projects as project_plans
from docshift.plans import shareables as share_plans
from docshift.plans import statistics as stat_plans
from docshift.plans import users as user_plans
from docshift.plans.context import Migration


def _run(spark: SparkSession, source_dir: str) -> Migration:
    return Migration(spark, source_dir)


# ---- users and projects ---------------------------------------------------


def migrate_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """``users``: retained accounts with dense ids and JSON metadata."""
    return _run(spark, source_dir).users


def acl_sids(spark: SparkSession, source_dir: str) -> DataFrame:
    """``acl_sid``: one principal identity per migrated user."""
    return user_plans.acl_sids(_run(spark, source_dir).users)


def migrate_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """``project``: projects with a non-empty member list."""
    return _run(spark, source_dir).projects


def project_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """``project_user``: migrated members of migrated projects with their first listed role."""
    return _run(spark, source_dir).project_members


def project_issue_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """``issue_type``: custom defect types declared by migrated projects."""
    return _run(spark, source_dir).issue_types[0]


def issue_type_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """``issue_type_project``: built-in and custom defect types offered by each project."""
    return _run(spark, source_dir).issue_types[1]


def project_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """``project_attribute``: fourteen settings rows per migrated project."""
    m = _run(spark, source_dir)
    return project_plans.project_attributes(m.read("projects"), m.project_ids)


def _rules(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    m = _run(spark, source_dir)
    return project_plans.notification_rules(m.read("projects"), m.project_ids)


def notification_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """``sender_case``: one row per e-mail notification case."""
    return _rules(spark, source_dir)["sender_case"]


def email_recipients(spark: SparkSession, source_dir: str) -> DataFrame:
    """``recipients`` of each e-mail notification case."""
    return _rules(spark, source_dir)["recipients"]


def email_launch_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """``launch_names`` that trigger each e-mail notification case."""
    return _rules(spark, source_dir)["launch_names"]


def email_tag_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """``launch_attribute_rules``: tag rules of each e-mail notification case."""
    return _rules(spark, source_dir)["launch_attribute_rules"]


def tracker_integrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """``integration``: Jira and Rally trackers of migrated projects, disabled."""
    from docshift.plans.trackers import INTEGRATION_COLUMNS

    return _run(spark, source_dir).trackers.select(*INTEGRATION_COLUMNS)


# ---- instance settings (exports that carry them) ---------------------------------


def _settings_table(spark: SparkSession, source_dir: str, table: str, collection: str) -> DataFrame:
    tables = _run(spark, source_dir).settings_tables
    if table not in tables:
        raise ValueError(f"{table}: the export in {source_dir} has no {collection} collection")
    return tables[table]


def migrate_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """``oauth_access_token``: stored login tokens, each linked to its migrated user (or NULL)."""
    return _settings_table(spark, source_dir, "oauth_access_token", "oauth_access_token")


def server_settings(spark: SparkSession, source_dir: str) -> DataFrame:
    """``server_settings``: the analytics flag and instance id as key/value rows."""
    return _settings_table(spark, source_dir, "server_settings", "server_settings")


def _rows_of(spark: SparkSession, source_dir: str, tables: list[str], collection: str) -> DataFrame:
    """Rows of several target tables as ``(target_table, row)``, each row as a JSON document."""
    rows = [
        _settings_table(spark, source_dir, t, collection).select(
            F.lit(t).alias("target_table"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row")
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, rows)


def login_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    """GitHub OAuth registrations and scopes and SAML identity providers, as rows of their target tables."""
    tables = ["oauth_registration", "oauth_registration_scope", "saml_provider_details"]
    return _rows_of(spark, source_dir, tables, "server_settings")


def directory_configs(spark: SparkSession, source_dir: str) -> DataFrame:
    """LDAP and Active Directory configurations and sync attributes, as rows of their target tables."""
    tables = ["ldap_config", "active_directory_config", "ldap_synchronization_attributes"]
    return _rows_of(spark, source_dir, tables, "auth_config")


def service_integrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """``integration`` rows of mail servers, LDAP and Active Directory, with their settings document.

    The table is written together with the directory configurations, which have the ids of their
    integrations.
    """
    from docshift.plans.context import work_dir
    from docshift.sources.collections import scan_target
    from docshift.sources.sinks import write_table

    tables, target = _run(spark, source_dir).settings_tables, work_dir(spark, "integrations")
    if "integration" not in tables:
        raise ValueError(f"the export in {source_dir} has neither server_settings nor auth_config")
    for table in ("integration", "ldap_config", "active_directory_config"):
        if table in tables:
            write_table(tables[table], target, table)
    return scan_target(spark, target, "integration").select(
        "id", "source_id", "name", F.col("type").cast("bigint").alias("type"), "enabled", "params", "creator"
    )


# ---- launches ---------------------------------------------------------------


def migrate_launches(spark: SparkSession, source_dir: str) -> DataFrame:
    """``launch``: retained test runs of migrated projects."""
    return _run(spark, source_dir).launches


def launch_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """``launch_number``: last run number per project and launch name still in use."""
    m = _run(spark, source_dir)
    return launch_plans.launch_numbers(m.read("launch_counters"), m.launch_ids, m.project_ids)


def backfill_slices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retained launches labelled with one of at most 12 equal-width time slices."""
    m = _run(spark, source_dir)
    return launch_plans.backfill_slices(m.read("launches"), m.cutoffs.launches, 12)


# ---- items ------------------------------------------------------------------


def migrate_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """``test_item``: main items with parent, dotted id path and test-case hash."""
    return _run(spark, source_dir).items.items


def item_retries(spark: SparkSession, source_dir: str) -> DataFrame:
    """``test_item`` rows of retries, linked to their main item."""
    return _run(spark, source_dir).items.retries


def item_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """``test_item_results``: status, end time and duration of items and retries."""
    return _run(spark, source_dir).items.results


def item_parameters(spark: SparkSession, source_dir: str) -> DataFrame:
    """``parameter``: key/value parameters of items and retries."""
    return _run(spark, source_dir).items.parameters


def item_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """``issue``: failure classification of main items."""
    m = _run(spark, source_dir)
    return m.items.issues(m.issue_types[0])


def _mentions(m: Migration) -> DataFrame:
    return m.items.ticket_mentions(m.issue_types[0], m.trackers)


def tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """``ticket``: one row per distinct ticket URL of migrated issues."""
    return item_plans.tickets(_mentions(_run(spark, source_dir)))


def issue_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """``issue_ticket``: one link per kept ticket mention."""
    m = _run(spark, source_dir)
    mentions = _mentions(m)
    return item_plans.issue_tickets(mentions, item_plans.tickets(mentions))


def test_case_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stable 32-bit test identity of each distinct unique id."""
    return item_plans.test_case_ids(_run(spark, source_dir).read("test_items"))


def item_depth_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start-time bounds and row counts per tree depth of retained items."""
    m = _run(spark, source_dir)
    return item_plans.item_depth_bounds(m.read("test_items"), m.cutoffs.items)


# ---- counters and tags ------------------------------------------------------


def statistics_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """``statistics_field``: seeded counter fields plus every new defect field."""
    m = _run(spark, source_dir)
    return stat_plans.statistics_fields(spark, m.counters)


def migrate_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """``statistics``: positive stored counters of launches and main items."""
    return _run(spark, source_dir).statistics


def migrate_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """``item_attribute``: tags of launches, items and retries."""
    return _run(spark, source_dir).tags


# ---- shareables -------------------------------------------------------------


def shareable_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """``shareable_entity``: filters, widgets and dashboards in one id space."""
    e = _run(spark, source_dir).shareables.entities
    return e.select("id", "kind", "source_id", "shared", "owner", "project_id")


def expand_acl(spark: SparkSession, source_dir: str) -> DataFrame:
    """``acl_entry``: owner and member access entries of each shareable."""
    return _run(spark, source_dir).shareables.acl_entries


def acl_object_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """``acl_object_identity``: one access-control object per shareable."""
    return share_plans.acl_object_identities(_run(spark, source_dir).shareables.entities)


def migrate_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """``filter``: saved filter definitions."""
    return _run(spark, source_dir).shareables.filter_table


def filter_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    """``filter_condition``: conditions of migrated saved filters."""
    return _run(spark, source_dir).shareables.filter_conditions


def filter_sorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """``filter_sort``: sort orders of migrated saved filters."""
    return _run(spark, source_dir).shareables.filter_sorts


def migrate_widgets(spark: SparkSession, source_dir: str) -> DataFrame:
    """``widget``: widget definitions with recoded type and options."""
    return _run(spark, source_dir).shareables.widget_table


def widget_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(id, widget_type, widget_options)``: rewritten option documents of migrated widgets."""
    return _run(spark, source_dir).shareables.widget_table.select("id", "widget_type", "widget_options")


def widget_content_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """``content_field``: recoded content fields of migrated widgets."""
    return _run(spark, source_dir).shareables.content_fields


def widget_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """``widget_filter``: each widget's applied filter, when migrated."""
    return _run(spark, source_dir).shareables.widget_filters


def migrate_dashboards(spark: SparkSession, source_dir: str) -> DataFrame:
    """``dashboard``: dashboard definitions."""
    return _run(spark, source_dir).shareables.dashboard_table


def dashboard_widgets(spark: SparkSession, source_dir: str) -> DataFrame:
    """``dashboard_widget``: placements of migrated widgets on migrated dashboards."""
    return _run(spark, source_dir).shareables.dashboard_widgets


def user_preferences(spark: SparkSession, source_dir: str) -> DataFrame:
    """``user_preference``: open launch-filter tabs limited to migrated filters."""
    m = _run(spark, source_dir)
    return m.shareables.user_preferences(m.read("preferences"))


# ---- logs and files ---------------------------------------------------------


def migrate_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """``log``: retained log lines of migrated items and retries."""
    return _run(spark, source_dir).logs.log_table


def plan_blob_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target paths of every attachment file to copy."""
    return _run(spark, source_dir).logs.manifest


def unsafe_file_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attachments whose file name is missing, absolute or climbs out with ``..``.

    Such a file is stored under its blob id instead of its name; this lists
    them ``(log_uuid, blob_id, reason)`` so the names can be reviewed.
    """
    return _run(spark, source_dir).logs.rejected_names


def route_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Object-store bucket and key of every planned path, thumbnails included."""
    from docshift.plans.files import manifest_paths
    from docshift.plans.files import route_buckets as route

    return route(manifest_paths(_run(spark, source_dir).logs.manifest))


def blob_file_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opaque file ids of every planned path on the default file-system store."""
    from docshift.plans.files import blob_file_ids as encode
    from docshift.plans.files import manifest_paths

    return encode(manifest_paths(_run(spark, source_dir).logs.manifest))


def avatar_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned photo and thumbnail paths of migrated users."""
    m = _run(spark, source_dir)
    return user_plans.avatar_paths(m.users, m.read("members"), m.blobs())


# ---- audit ------------------------------------------------------------------


def migration_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, kept and dropped per entity and reason across the run-data jobs."""
    from docshift.plans.audit import migration_rejects as rejects

    return rejects(_run(spark, source_dir))


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dropped launch, item, retry and log with its reason, without its contents."""
    from docshift.plans.audit import orphan_rows as orphans

    return orphans(_run(spark, source_dir))


def check_enums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source values the target's enumerated columns would refuse (default member sets)."""
    from docshift.plans.audit import check_enums as check

    return check(_run(spark, source_dir))


# ---- after the migration ------------------------------------------------------


def analyzer_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure logs with their defect type, written in one folder for each project."""
    from docshift.plans.context import work_dir
    from docshift.plans.reports import analyzer_index as index
    from docshift.sources.sinks import write_split

    return write_split(index(_run(spark, source_dir)), work_dir(spark, "analyzer-index"), ["project_id"])


def flaky_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tests of each project that keep switching between passed and failed."""
    from docshift.plans.reports import flaky_tests as flaky

    return flaky(_run(spark, source_dir))


def cleanup_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the target's clean-up job of 15 August 2019 would delete of each project."""
    from docshift.plans.reports import cleanup_preview as preview

    return preview(_run(spark, source_dir))


def archive_old_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives the runs that the migration leaves behind, with their items, logs and files, and lists what it holds."""
    from docshift.plans.archive import archive_runs
    from docshift.plans.context import work_dir

    return archive_runs(_run(spark, source_dir), work_dir(spark, "archive"))


# ---- restartable loads, streams and files -----------------------------------


def migrate_items_by_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """``test_item`` loaded one tree level per round into a fresh target folder."""
    from docshift.plans.context import work_dir
    from docshift.plans.loads import load_items_by_depth

    return load_items_by_depth(spark, _run(spark, source_dir).items, work_dir(spark, "items-by-depth"))


def incremental_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """``log`` built by a restartable stream over the log documents (run twice; the rerun adds nothing)."""
    import os

    from docshift.plans.context import work_dir
    from docshift.sources.collections import collection_path
    from docshift.streaming.logs import incremental_logs as stream_logs

    m = _run(spark, source_dir)
    source = collection_path(source_dir, "item_logs")
    if os.path.isfile(source):
        source = os.path.dirname(source) + "/item_logs*.parquet"
    return stream_logs(m, source, work_dir(spark, "log-stream"))


def _store_root(spark: SparkSession) -> str:
    from docshift.plans.context import work_dir

    return spark.conf.get("spark.docshift.storeRoot", None) or work_dir(spark, "store")


def log_attachments(spark: SparkSession, source_dir: str) -> DataFrame:
    """``attachment``: copies each retained file (and image thumbnails) into the store, then lists them."""
    from docshift.plans.files import FILE_SYSTEM, attachment_copies
    from docshift.sources.blobs import default_resizer

    m = _run(spark, source_dir)
    root = _store_root(spark)
    copied, thumbs = attachment_copies(m.logs, root, default_resizer())
    return m.logs.attachment_table(copied, thumbs, FILE_SYSTEM, root)


def relocate_blobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy status of every planned attachment and avatar file: ``(kind, path, stored, bytes, md5, error)``."""
    from docshift.plans.files import attachment_copies, avatar_copies

    m = _run(spark, source_dir)
    root = _store_root(spark)
    files, _ = attachment_copies(m.logs, root, None)
    avatars = user_plans.avatar_paths(m.users, m.read("members"), m.blobs())
    photos, _ = avatar_copies(avatars, m.blobs(with_content=True), root, None)
    return files.select(F.lit("attachment").alias("kind"), "*").unionByName(
        photos.select(F.lit("avatar").alias("kind"), "*")
    )


def thumbnail_blobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thumbnail status of image attachments and avatars; an undecodable image gives a NULL ``stored``."""
    from docshift.plans.files import attachment_copies, avatar_copies
    from docshift.sources.blobs import default_resizer

    m = _run(spark, source_dir)
    root = _store_root(spark)
    resize = default_resizer()
    _, thumbs = attachment_copies(m.logs, root, resize)
    avatars = user_plans.avatar_paths(m.users, m.read("members"), m.blobs())
    _, avatar_thumbs = avatar_copies(avatars, m.blobs(with_content=True), root, resize)
    return thumbs.select(F.lit("attachment").alias("kind"), "*").unionByName(
        avatar_thumbs.select(F.lit("avatar").alias("kind"), "*")
    )


def migrate_avatars(spark: SparkSession, source_dir: str) -> DataFrame:
    """``users`` after copying photos: file ids set and the photo's content type in the metadata."""
    from docshift.plans.files import FILE_SYSTEM, avatar_copies, users_with_avatars
    from docshift.sources.blobs import default_resizer

    m = _run(spark, source_dir)
    root = _store_root(spark)
    members = m.read("members")
    avatars = user_plans.avatar_paths(m.users, members, m.blobs())
    copied, thumbs = avatar_copies(avatars, m.blobs(with_content=True), root, default_resizer())
    return users_with_avatars(m.users, members, avatars, copied, thumbs, FILE_SYSTEM, root)


def full_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every job in dependency order into a fresh target folder; returns ``(table, rows)``."""
    from docshift.plans.context import work_dir
    from docshift.plans.migration import run_migration

    return run_migration(_run(spark, source_dir), work_dir(spark, "target"), _store_root(spark))
