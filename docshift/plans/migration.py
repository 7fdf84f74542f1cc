"""The whole migration: every job in dependency order, written to a target folder.

Parents are written before children (users and projects, then launches,
items, logs, shareables), each table in overwrite mode, so a rerun of the
whole migration replaces its output.  Id maps come from one deterministic
numbering, so rerunning after a stop gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.plans import items as item_plans
from docshift.plans import launches as launch_plans
from docshift.plans import projects as project_plans
from docshift.plans import statistics as stat_plans
from docshift.plans import users as user_plans
from docshift.plans.audit import migration_rejects
from docshift.plans.files import FILE_SYSTEM, attachment_copies, avatar_copies, users_with_avatars
from docshift.plans.shareables import acl_object_identities
from docshift.plans.trackers import INTEGRATION_COLUMNS
from docshift.sources.blobs import default_resizer
from docshift.sources.id_maps import save_id_maps
from docshift.sources.sinks import count_rows, write_table


def migration_tables(m, store_root: str, resize=None):
    """Yield ``(table name, DataFrame)`` in load order.  File copies happen as tables are produced."""
    members = m.read("members")
    avatars = user_plans.avatar_paths(m.users, members, m.blobs())
    photos, photo_thumbs = avatar_copies(avatars, m.blobs(with_content=True), store_root, resize)
    users = users_with_avatars(m.users, members, avatars, photos, photo_thumbs, FILE_SYSTEM, store_root)
    yield "users", users
    yield "acl_sid", user_plans.acl_sids(m.users)
    settings = m.settings_tables
    if "oauth_access_token" in settings:
        yield "oauth_access_token", settings["oauth_access_token"]
    yield "project", m.projects
    yield "project_user", m.project_members
    issue_types, links = m.issue_types
    yield "issue_type", issue_types
    yield "issue_type_project", links
    projects = m.read("projects")
    yield "project_attribute", project_plans.project_attributes(projects, m.project_ids)
    for name, df in project_plans.notification_rules(projects, m.project_ids).items():
        yield name, df
    for name in ("server_settings", "oauth_registration", "oauth_registration_scope", "saml_provider_details",
                 "ldap_synchronization_attributes", "ldap_config", "active_directory_config"):
        if name in settings:
            yield name, settings[name]
    integrations = m.trackers.select(*INTEGRATION_COLUMNS)
    if "integration" in settings:
        # trackers follow the settings in the shared table
        behind = F.col("id") + count_rows(settings["integration"])
        integrations = settings["integration"].select(*INTEGRATION_COLUMNS).unionByName(integrations.withColumn("id", behind))
    yield "integration", integrations
    yield "launch", m.launches
    yield "launch_number", launch_plans.launch_numbers(m.read("launch_counters"), m.launch_ids, m.project_ids)
    items = m.items
    yield "test_item", items.all_items
    yield "test_item_results", items.results
    launches_src = m.read("launches")
    launch_stats = m.launches.select(F.col("uuid").alias("_id"), F.col("id").alias("launch_id")).join(
        launches_src.select("_id", "statistics", "tags"), "_id"
    )
    counters = stat_plans.counter_rows(launch_stats.drop("tags"), items.counters)
    fields = stat_plans.statistics_fields(m.spark, counters)
    yield "statistics_field", fields
    yield "statistics", stat_plans.migrate_statistics(counters, fields)
    launch_tags = launch_stats.select(
        F.explode("tags").alias("value"), "launch_id", F.lit(None).cast("bigint").alias("item_id")
    )
    yield "item_attribute", launch_tags.unionByName(items.tags)
    yield "parameter", items.parameters
    yield "issue", items.issues(issue_types)
    mentions = items.ticket_mentions(issue_types, m.trackers)
    tickets = item_plans.tickets(mentions)
    yield "ticket", tickets
    yield "issue_ticket", item_plans.issue_tickets(mentions, tickets)
    copied, thumbs = attachment_copies(m.logs, store_root, resize)
    yield "attachment", m.logs.attachment_table(copied, thumbs, FILE_SYSTEM, store_root)
    yield "log", m.logs.log_table
    s = m.shareables
    yield "shareable_entity", s.entities.select("id", "shared", "owner", "project_id")
    yield "acl_class", s.acl_classes
    yield "acl_object_identity", acl_object_identities(s.entities)
    yield "acl_entry", s.acl_entries
    yield "filter", s.filter_table
    yield "filter_condition", s.filter_conditions
    yield "filter_sort", s.filter_sorts
    yield "widget", s.widget_table
    yield "content_field", s.content_fields
    yield "widget_filter", s.widget_filters
    yield "dashboard", s.dashboard_table
    yield "dashboard_widget", s.dashboard_widgets
    yield "user_preference", s.user_preferences(m.read("preferences"))
    yield "migration_rejects", migration_rejects(m)


def run_migration(m, target_dir: str, store_root: str, resize=None) -> DataFrame:
    """Write every table under ``target_dir``; returns ``(table, rows)`` read back from the written files.

    The ids of all documents are saved first, under ``_id_maps`` in the target.  A later run that is
    given them (``known_ids``) keeps them, also where its export has changed since.
    """
    save_id_maps(m.id_maps(), f"{target_dir}/_id_maps")
    written = []
    for name, df in migration_tables(m, store_root, resize or default_resizer()):
        write_table(df, target_dir, name)
        written.append(name)
    spark = m.spark
    counts = None
    for name in written:
        # a global count gives one row per table, also for an empty one
        part = spark.read.parquet(f"{target_dir}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts
