"""Launches (test runs): launch rows, run counters, backfill slices and resumed loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.operators.filters import keep_since, time_slices
from docshift.operators.ids import continue_ids
from docshift.operators.joins import dimension_join, skew_join
from docshift.operators.reshape import explode_map
from docshift.sources.sinks import append_new_rows

LAUNCH_COLUMNS = [
    "id", "uuid", "project_id", "user_id", "name", "description", "start_time", "end_time",
    "number", "last_modified", "mode", "status", "approximate_duration",
]


def resolve_launches(
    launches: DataFrame, project_ids: DataFrame, user_ids: DataFrame, cutoff: str
) -> DataFrame:
    """Retained launches with project and user ids, before numbering.

    The project is required and resolved first (it drops rows); the user is
    optional.  Projects and users are looked up in separate maps.  The
    cutoff is a plain column predicate, so it reaches the Parquet scan.
    """
    kept = keep_since(launches, "start_time", cutoff).select(
        F.col("_id").alias("uuid"), F.col("projectRef").alias("project_name"),
        F.col("userRef").alias("login"), "name", "description", "start_time", "end_time",
        "number", "last_modified", "mode", "status",
        F.col("approximateDuration").alias("approximate_duration"),
    )
    with_project = skew_join(kept, project_ids, ["project_name"], "inner")
    return skew_join(with_project, user_ids.select("login", "user_id"), ["login"], "left")


def migrate_launches(
    launches: DataFrame, project_ids: DataFrame, user_ids: DataFrame, cutoff: str, known: DataFrame | None = None
) -> DataFrame:
    """Launches started on or after the cutoff whose project was migrated, numbered by uuid; those in ``known`` keep their id."""
    resolved = resolve_launches(launches, project_ids, user_ids, cutoff)
    return continue_ids(resolved, ["uuid"], known).select(*LAUNCH_COLUMNS)


def launch_numbers(counters: DataFrame, launch_names: DataFrame, project_ids: DataFrame) -> DataFrame:
    """Last run number per (project, launch name) for names that still have launches.

    A counter document counts when any migrated launch, in any project,
    carries its name; each of its project entries that names a migrated
    project gives a row.
    """
    live = counters.join(
        launch_names.select(F.col("launch_name").alias("_id")).distinct(), "_id", "left_semi"
    )
    entries = explode_map(live, [F.col("_id").alias("launch_name")], "projects", "project_name", "number")
    # one project can own a large share of the launch names
    return dimension_join(entries, project_ids, ["project_name"], "inner").select(
        "project_id", "launch_name", "number"
    )


def backfill_slices(launches: DataFrame, cutoff: str, n: int = 12) -> DataFrame:
    """``(uuid, slice)``: retained launches in at most ``n`` equal-width start-time slices."""
    kept = keep_since(launches, "start_time", cutoff).select(F.col("_id").alias("uuid"), "start_time")
    return time_slices(kept, "start_time", n).select("uuid", "slice")


def resume_launch_load(computed: DataFrame, loaded: DataFrame) -> DataFrame:
    """The launch table after finishing a stopped load.

    ``computed`` is the full result of :func:`migrate_launches` (its ids come
    from the same deterministic numbering, so they match the rows already
    loaded); rows whose uuid is already in ``loaded`` are skipped.  Running
    it again on its own output adds nothing.
    """
    missing = append_new_rows(computed, loaded, ["uuid"])
    return loaded.select(*LAUNCH_COLUMNS).unionByName(missing.select(*LAUNCH_COLUMNS))


# Reference SQL (DuckDB, source collections as views) for the tables above.
def _launch_sql() -> dict[str, str]:
    from docshift.plans.projects import MIGRATED_PROJECTS_SQL
    from docshift.plans.users import MIGRATED_USERS_SQL

    launches = f"""
    SELECT row_number() OVER (ORDER BY l._id) AS id, l._id AS uuid, p.id AS project_id, u.id AS user_id,
           l.name, l.description, l.start_time, l.end_time, l.number, l.last_modified, l.mode, l.status,
           l.approximateDuration AS approximate_duration
    FROM launches l
    JOIN ({MIGRATED_PROJECTS_SQL}) p ON p.name = l.projectRef
    LEFT JOIN ({MIGRATED_USERS_SQL}) u ON u.login = l.userRef
    WHERE l.start_time >= TIMESTAMPTZ '2019-03-30 00:00:00+00'
    """
    numbers = f"""
    WITH c AS (SELECT _id, unnest(map_entries(projects)) AS e FROM launch_counters
               WHERE _id IN (SELECT name FROM ({launches}) l))
    SELECT p.id AS project_id, c._id AS launch_name, c.e.value AS number
    FROM c JOIN ({MIGRATED_PROJECTS_SQL}) p ON p.name = c.e.key
    """
    slices = """
    WITH k AS (SELECT _id, epoch_us(start_time) // 1000 AS ms FROM launches
               WHERE start_time >= TIMESTAMPTZ '2019-03-30 00:00:00+00'),
    b AS (SELECT min(ms) AS lo, (max(ms) - min(ms)) // 12 + 1 AS w FROM k)
    SELECT k._id AS uuid, CAST((k.ms - b.lo) // b.w AS INTEGER) AS slice FROM k, b
    """
    return {"launches": launches, "numbers": numbers, "slices": slices}


LAUNCH_TABLES_SQL = _launch_sql()
MIGRATED_LAUNCHES_SQL = LAUNCH_TABLES_SQL["launches"]
