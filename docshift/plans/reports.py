"""Tables for the days after a migration: failure logs to index, flaky tests, the next clean-up.

All of them start from the ids of the run, so their rows name launches, items and projects as
the target does.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift.operators.ids import assign_ids
from docshift.operators.joins import skew_join
from docshift.session import as_date

ERROR_LEVEL = 40000
# Months that the target keeps launches: its keepLaunches setting of every migrated project.
KEEP_LAUNCHES_MONTHS = 3
OUTCOMES = ["PASSED", "FAILED"]

INDEX_COLUMNS = [
    "uuid", "project_id", "launch_id", "launch_name", "item_id", "unique_id", "issue_type", "auto_analyzed",
    "log_level", "log_message",
]


# ---- failure logs -----------------------------------------------------------------


def analyzer_index(m) -> DataFrame:
    """Error logs of classified items with their defect type, from which a failure analyzer learns.

    Logs without a text, logs of retries (which have no issue) and logs of items that the analyzer was
    told to ignore give no row.  Equal texts of different logs give a row each.
    """
    issues = m.items.issues(m.issue_types[0]).filter(~F.coalesce("ignore_analyzer", F.lit(False))).select(
        F.col("issue_id").alias("item_id"), "issue_type", "auto_analyzed"
    )
    classified = m.items.main.select("item_id", "unique_id", "launch_id").join(issues, "item_id")
    launches = m.launches.select(F.col("id").alias("launch_id"), "project_id", F.col("name").alias("launch_name"))
    placed = skew_join(classified, launches, ["launch_id"])
    return skew_join(m.logs.failures(ERROR_LEVEL), placed, ["item_id"]).select(*INDEX_COLUMNS)


# ---- flaky tests ------------------------------------------------------------------


def with_previous(df: DataFrame, group: list[str], order: list[str], value: str, out: str, rows_per_window: int = 200_000) -> DataFrame:
    """Add ``out``: ``value`` of the row before in the same group, NULL for its first row.

    A window over each group would put a large group into one task.  Here all rows are numbered in one
    order and cut into windows of a fixed length, each of which also sees the last row of the one before.
    """
    rows = assign_ids(df, [*group, *order], "__n", start=0)
    own = F.floor(F.col("__n") / rows_per_window)
    last = F.col("__n") % rows_per_window == rows_per_window - 1
    seen = rows.withColumn("__window", F.explode(F.when(last, F.array(own, own + 1)).otherwise(F.array(own))))
    before = F.lag(F.struct(*group, F.col(value).alias("__value"))).over(Window.partitionBy("__window").orderBy("__n"))
    same: Column = F.lit(True)
    for column in group:
        same = same & F.col("__before")[column].eqNullSafe(F.col(column))
    return (
        seen.withColumn("__before", before)
        .filter(F.col("__window") == own)
        .withColumn(out, F.when(same, F.col("__before")["__value"]))
        .drop("__n", "__window", "__before")
    )


def flaky_tests(m) -> DataFrame:
    """Tests of each project that switched between passed and failed at least once.

    A test is a unique id within one project; its attempts are its items and retries without children,
    by start time (missing ones first) and uuid.  Attempts with another outcome neither count nor
    separate others.
    """
    attempts = m.items.numbered.filter(F.col("status").isin(OUTCOMES) & ~F.coalesce("has_children", F.lit(False))).select(
        F.col("run_id").alias("launch_id"), "unique_id", "start_time", "uuid", "status"
    )
    projects = m.launches.select(F.col("id").alias("launch_id"), "project_id")
    placed = skew_join(attempts, projects, ["launch_id"]).drop("launch_id")
    compared = with_previous(placed, ["project_id", "unique_id"], ["start_time", "uuid"], "status", "before")
    one = lambda condition: F.sum(F.when(condition, 1).otherwise(0))
    # the latest attempt as the largest (start time, uuid); a missing time is smallest there too
    return compared.groupBy("project_id", "unique_id").agg(
        F.count(F.lit(1)).alias("attempts"), one(F.col("status") == "FAILED").alias("failures"),
        one(F.col("status") != F.col("before")).alias("switches"),
        F.max(F.struct("start_time", "uuid", "status"))["status"].alias("last_status"),
    ).filter(F.col("switches") > 0)


# ---- clean-up ---------------------------------------------------------------------


def cleanup_preview(m, day: str | date = "2019-08-15") -> DataFrame:
    """What the target's clean-up of ``day`` would delete of each project, and how many launches it leaves.

    Launches that started before UTC midnight of the day three calendar months earlier go, with their
    items, retries, logs and attachments.  Projects that lose nothing are listed too.
    """
    oldest = F.timestamp_seconds(F.unix_date(F.add_months(F.lit(as_date(day)), -KEEP_LAUNCHES_MONTHS)) * 86_400)
    launches = m.launches.select(F.col("id").alias("run_id"), "project_id", (F.col("start_time") < oldest).alias("old"))
    per_launch = launches.groupBy("project_id").agg(
        F.count_if("old").alias("launches"), F.count_if(~F.col("old")).alias("launches_left")
    )
    logs = m.logs.kept.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("logs"), F.count("project_id").alias("attachments")  # only lines with a file have its project
    )
    items = m.items.numbered.select("item_id", "run_id").join(logs, "item_id", "left")
    old = launches.filter("old").select("run_id", "project_id")
    per_item = skew_join(items, old, ["run_id"]).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("logs").alias("logs"), F.sum("attachments").alias("attachments")
    )
    counts = ["launches", "launches_left", "items", "logs", "attachments"]
    return m.projects.select(F.col("id").alias("project_id"), "name").join(per_launch, "project_id", "left").join(
        per_item, "project_id", "left"
    ).select("project_id", "name", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


# Reference SQL (DuckDB, source collections as views) for the tables above.
def _report_sql() -> dict[str, str]:
    from docshift.plans.items import ITEM_TABLES_SQL
    from docshift.plans.logs import LOG_TABLES_SQL

    prefix = LOG_TABLES_SQL["logs"].split("SELECT k._id AS uuid")[0]
    issues = ITEM_TABLES_SQL["issues_full"][len(ITEM_TABLES_SQL["base"]):]
    return {
        "index": prefix + f"""
        SELECT k._id AS uuid, l.project_id, l.id AS launch_id, l.name AS launch_name, i.item_id, i.unique_id,
               s.issue_type, s.auto_analyzed, k.level.log_level AS log_level, k.logMsg AS log_message
        FROM kept k JOIN items i ON i.item_id = k.item_id JOIN ({issues}) s ON s.issue_id = i.item_id
        JOIN l ON l.id = i.launch_id
        WHERE k.level.log_level >= 40000 AND k.logMsg <> '' AND s.ignore_analyzer IS DISTINCT FROM true""",
        "flaky": ITEM_TABLES_SQL["base"] + """
        , tries AS (
          SELECT launch_id, unique_id, start_time, uuid, status, has_children FROM items
          UNION ALL SELECT i.launch_id, r.unique_id, r.start_time, r.uuid, r.status, r.has_children
          FROM retries r JOIN items i ON i.item_id = r.retry_of),
        ordered AS (
          SELECT l.project_id, t.unique_id, t.status, lag(t.status) OVER w AS before, lead(t.uuid) OVER w AS following
          FROM tries t JOIN l ON l.id = t.launch_id
          WHERE t.status IN ('PASSED', 'FAILED') AND t.has_children IS DISTINCT FROM true
          WINDOW w AS (PARTITION BY l.project_id, t.unique_id ORDER BY t.start_time NULLS FIRST, t.uuid))
        SELECT project_id, unique_id, count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failures,
               count(*) FILTER (status <> before) AS switches, max(status) FILTER (following IS NULL) AS last_status
        FROM ordered GROUP BY ALL HAVING switches > 0""",
        "cleanup": prefix + """
        , gone AS (SELECT id, project_id FROM l WHERE start_time < TIMESTAMPTZ '2019-05-15 00:00:00+00'),
        lost AS (SELECT g.project_id, i.item_id FROM items i JOIN gone g ON g.id = i.launch_id
                 UNION ALL SELECT g.project_id, r.item_id FROM retries r JOIN items i ON i.item_id = r.retry_of
                 JOIN gone g ON g.id = i.launch_id),
        lines AS (SELECT lost.project_id, att.att_id FROM kept k JOIN lost ON lost.item_id = k.item_id
                  LEFT JOIN att ON att.log_uuid = k._id)
        SELECT id AS project_id, name, (SELECT count(*) FROM gone WHERE gone.project_id = p.id) AS launches,
               (SELECT count(*) FROM l WHERE l.project_id = p.id AND l.id NOT IN (SELECT id FROM gone)) AS launches_left,
               (SELECT count(*) FROM lost WHERE lost.project_id = p.id) AS items,
               (SELECT count(*) FROM lines WHERE lines.project_id = p.id) AS logs,
               (SELECT count(att_id) FROM lines WHERE lines.project_id = p.id) AS attachments
        FROM p""",
    }


REPORT_TABLES_SQL = _report_sql()
