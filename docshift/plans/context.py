"""One migration run: source collections, parameters and the id maps shared by its jobs.

Jobs depend on each other only through id maps (project name -> id,
login -> id, launch uuid -> id, item uuid -> id, ...).  ``Migration`` builds
each map once per run, lazily, from the same deterministic numbering, so
any single job can run alone and still agree with the others.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.seeds import DEFAULT_CUTOFF
from docshift.session import checkpoint_dir
from docshift.sources.collections import scan_blobs, scan_collection

WORK_DIR_CONF = "spark.docshift.workDir"


@dataclass(frozen=True)
class Cutoffs:
    """Retention cutoffs (UTC midnight of each date).  Logs follow launches unless set."""

    users: str = DEFAULT_CUTOFF
    launches: str = DEFAULT_CUTOFF
    items: str = DEFAULT_CUTOFF
    logs: str | None = None
    attachments: str = DEFAULT_CUTOFF

    @property
    def log_cutoff(self) -> str:
        return self.logs or self.launches


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for files a job writes (targets, stream progress).

    Taken from ``spark.docshift.workDir`` when set, else from a new
    sub-folder of the shared checkpoint folder -- never a machine-local one.
    """
    base = spark.conf.get(WORK_DIR_CONF, None) or os.path.join(checkpoint_dir(spark), "docshift-work")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


class Migration:
    """Source collections of one export plus the id maps derived from them."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        cutoffs: Cutoffs | None = None,
        fmt: str = "parquet",
        known_ids: DataFrame | None = None,
    ) -> None:
        """``known_ids`` ``(kind, source_id, id)`` are the ids of an earlier run, which its rows keep."""
        self.spark = spark
        self.source_dir = source_dir
        self.cutoffs = cutoffs or Cutoffs()
        self.fmt = fmt
        self.known_ids = known_ids

    def _known(self, kind: str, key: str, id_col: str = "id") -> DataFrame | None:
        if self.known_ids is None:
            return None
        return self.known_ids.filter(F.col("kind") == kind).select(F.col("source_id").alias(key), F.col("id").alias(id_col))

    def id_maps(self) -> DataFrame:
        """``(kind, source_id, id)`` of every user, project, tracker, launch, item and shareable of this run."""
        maps = {
            "user": (self.users, "login", "id"), "project": (self.projects, "name", "id"),
            "tracker": (self.trackers, "tracker_id", "id"), "launch": (self.launches, "uuid", "id"),
            "item": (self.items.ids, "uuid", "item_id"),
        }
        found = [df.select(F.lit(kind).alias("kind"), F.col(key).alias("source_id"), F.col(id_col).alias("id")) for kind, (df, key, id_col) in maps.items()]
        return reduce(DataFrame.unionByName, [*found, self.shareables.entities.select("kind", "source_id", "id")])

    def read(self, name: str) -> DataFrame:
        return scan_collection(self.spark, self.source_dir, name, self.fmt)

    def read_optional(self, name: str) -> DataFrame | None:
        """A collection that an export may lack (instance settings, login tokens), or None."""
        from docshift.sources.collections import scan_optional

        return scan_optional(self.spark, self.source_dir, name, self.fmt)

    def blobs(self, with_content: bool = False) -> DataFrame:
        return scan_blobs(self.spark, self.source_dir, with_content, self.fmt)

    # ---- users and projects -------------------------------------------------

    @cached_property
    def users(self) -> DataFrame:
        from docshift.plans.users import migrate_users

        return migrate_users(self.read("members"), self.cutoffs.users, self._known("user", "login"))

    @cached_property
    def user_ids(self) -> DataFrame:
        """``(login, user_id, role)``."""
        return self.users.select("login", self.users["id"].alias("user_id"), "role")

    @cached_property
    def projects(self) -> DataFrame:
        from docshift.plans.projects import migrate_projects

        return migrate_projects(self.read("projects"), self._known("project", "name"))

    @cached_property
    def project_ids(self) -> DataFrame:
        """``(project_name, project_id)``."""
        return self.projects.select(
            self.projects["name"].alias("project_name"), self.projects["id"].alias("project_id")
        )

    @cached_property
    def project_members(self) -> DataFrame:
        from docshift.plans.projects import project_members

        return project_members(self.read("projects"), self.project_ids, self.user_ids)

    @cached_property
    def issue_types(self) -> tuple[DataFrame, DataFrame]:
        from docshift.plans.projects import project_issue_types

        return project_issue_types(self.read("projects"), self.project_ids)

    # ---- run data -----------------------------------------------------------

    @cached_property
    def launches(self) -> DataFrame:
        from docshift.plans.launches import migrate_launches

        return migrate_launches(
            self.read("launches"), self.project_ids, self.user_ids, self.cutoffs.launches, self._known("launch", "uuid")
        )

    @cached_property
    def launch_ids(self) -> DataFrame:
        """``(launch_uuid, launch_id, launch_name)``."""
        return self.launches.select(
            self.launches["uuid"].alias("launch_uuid"),
            self.launches["id"].alias("launch_id"),
            self.launches["name"].alias("launch_name"),
        )

    @cached_property
    def items(self):
        from docshift.plans.items import ItemTables

        return ItemTables(self.read("test_items"), self.launch_ids, self.cutoffs.items, self._known("item", "uuid", "item_id"))

    @cached_property
    def counters(self) -> DataFrame:
        """Positive stored counters of launches and main items."""
        from docshift.plans.statistics import counter_rows

        launches = self.launches.select(F.col("uuid").alias("_id"), F.col("id").alias("launch_id")).join(
            self.read("launches").select("_id", "statistics"), "_id"
        )
        return counter_rows(launches, self.items.counters)

    @cached_property
    def statistics(self) -> DataFrame:
        from docshift.plans.statistics import migrate_statistics, statistics_fields

        return migrate_statistics(self.counters, statistics_fields(self.spark, self.counters))

    @cached_property
    def tags(self) -> DataFrame:
        """Tags of launches, items and retries."""
        launch_tags = self.launches.select(F.col("uuid").alias("_id"), F.col("id").alias("launch_id")).join(
            self.read("launches").select("_id", "tags"), "_id"
        ).select(F.explode("tags").alias("value"), "launch_id", F.lit(None).cast("bigint").alias("item_id"))
        return launch_tags.unionByName(self.items.tags)

    @cached_property
    def settings_tables(self) -> dict[str, DataFrame]:
        """Tables of the instance settings, login tokens and directory logins the export carries.

        Integrations are numbered e-mail server first, then directories.
        """
        from docshift.plans import settings as plans
        from docshift.sources.sinks import count_rows

        tables: dict[str, DataFrame] = {}
        integrations: list[DataFrame] = []
        next_id = 1
        tokens = self.read_optional("oauth_access_token")
        if tokens is not None:
            tables["oauth_access_token"] = plans.migrate_tokens(tokens, self.user_ids)
        settings = self.read_optional("server_settings")
        if settings is not None:
            server = plans.server_settings(settings, next_id)
            tables["server_settings"] = server["server_settings"]
            integrations.append(server["integration"])
            next_id += count_rows(server["integration"])
            tables.update(plans.login_providers(settings))
        auth = self.read_optional("auth_config")
        if auth is not None:
            directory = plans.directory_configs(auth, next_id)
            integrations.append(directory.pop("integration"))
            tables.update(directory)
        if integrations:
            merged = integrations[0]
            for more in integrations[1:]:
                merged = merged.unionByName(more)
            tables["integration"] = merged
        return tables

    @cached_property
    def trackers(self) -> DataFrame:
        from docshift.plans.trackers import tracker_integrations

        return tracker_integrations(self.read("trackers"), self.project_ids, self._known("tracker", "tracker_id"))

    @cached_property
    def logs(self):
        from docshift.plans.logs import LogTables

        return LogTables(self, self.read("item_logs"))

    # ---- shareables ---------------------------------------------------------

    @cached_property
    def shareables(self):
        from docshift.plans.shareables import ShareableTables

        return ShareableTables(self)
