"""Projects: project rows, members, defect types, settings and e-mail rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.operators.aggregates import first_per_key
from docshift.operators.filters import require_present
from docshift.operators.ids import assign_ids, continue_ids
from docshift.operators.reshape import explode_map, settings_to_rows
from docshift.seeds import (
    ISSUE_GROUPS,
    ISSUE_TYPES,
    PROJECT_ATTRIBUTES_CONSTANT,
    PROJECT_ATTRIBUTES_READ,
)

# Provenance marker stored in every migrated project's metadata.
PROJECT_METADATA = '{"metadata":{"migrated_from":"document_export"}}'


def migrate_projects(projects: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Projects whose member list is non-empty, numbered by name; those in ``known`` keep their id.

    The emptiness check looks at the source list before members are
    resolved, so a project whose members are all unknown survives.
    """
    kept = require_present(projects, [], lists=["users"])
    numbered = continue_ids(
        kept.select(
            F.col("_id").alias("name"),
            F.col("configuration.entryType").alias("project_type"),
            F.col("customer").alias("organization"),
            F.col("creationDate").alias("creation_date"),
            F.lit(PROJECT_METADATA).alias("metadata"),
        ),
        ["name"], known,
    )
    return numbered.select("id", "name", "project_type", "organization", "creation_date", "metadata")


def _project_ids_of(projects: DataFrame, project_ids: DataFrame, *cols) -> DataFrame:
    return projects.select(F.col("_id").alias("project_name"), *cols).join(project_ids, "project_name")


def project_members(projects: DataFrame, project_ids: DataFrame, user_ids: DataFrame) -> DataFrame:
    """``(project_id, user_id, project_role)`` for members that were migrated.

    A login listed twice keeps its first listed role; logins compare exactly.
    """
    listed = _project_ids_of(projects, project_ids, F.posexplode("users").alias("pos", "m")).select(
        "project_id", "pos", F.col("m.login").alias("login"), F.col("m.projectRole").alias("project_role")
    )
    resolved = listed.join(user_ids.select("login", "user_id"), "login")
    return first_per_key(resolved, ["project_id", "user_id"], ["pos"], ["project_role"]).select(
        "project_id", "user_id", "project_role"
    )


def _group_id(col: F.Column) -> F.Column:
    pairs = []
    for k, v in ISSUE_GROUPS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col).cast("bigint")


def _builtin_type(locator: F.Column) -> F.Column:
    pairs = []
    for k, v in ISSUE_TYPES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.lower(locator)).cast("bigint")


def project_issue_types(projects: DataFrame, project_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Custom defect types and the project -> type links.

    For the five known groups of ``configuration.subTypes``, a locator that
    is built-in (ignoring case) links to the built-in type; any other
    element creates a new type, numbered from 6 by (project name, group id,
    list position), even when a locator repeats.
    Returns ``(issue_type, issue_type_project)``.
    """
    groups = explode_map(
        _project_ids_of(projects, project_ids, F.col("configuration.subTypes").alias("st")),
        ["project_name", "project_id"], "st", "group", "types",
    ).withColumn("issue_group_id", _group_id(F.col("group"))).filter(F.col("issue_group_id").isNotNull())
    elements = groups.select(
        "project_name", "project_id", "issue_group_id", F.posexplode("types").alias("pos", "t")
    ).withColumn("builtin", _builtin_type(F.col("t.locator")))
    custom = assign_ids(
        elements.filter(F.col("builtin").isNull()), ["project_name", "issue_group_id", "pos"], "id", start=6
    )
    issue_type = custom.select(
        "id", "issue_group_id", F.col("t.locator").alias("locator"),
        F.col("t.longName").alias("issue_name"), F.col("t.shortName").alias("abbreviation"),
        F.col("t.hexColor").alias("hex_color"),
    )
    links = elements.filter(F.col("builtin").isNotNull()).select(
        "project_id", F.col("builtin").alias("issue_type_id")
    ).unionByName(custom.select("project_id", F.col("id").alias("issue_type_id")))
    return issue_type, links


def _setting(path: str) -> F.Column:
    return F.col(f"configuration.{path}")


def project_attributes(projects: DataFrame, project_ids: DataFrame) -> DataFrame:
    """Fourteen ``(attribute_id, value, project_id)`` rows per migrated project.

    Seven values are read from the configuration (a NULL value or NULL
    containing struct takes the default) and seven are constants.
    """
    values = {}
    for attr_id in sorted({*PROJECT_ATTRIBUTES_READ, *PROJECT_ATTRIBUTES_CONSTANT}):
        if attr_id in PROJECT_ATTRIBUTES_READ:
            path, default = PROJECT_ATTRIBUTES_READ[attr_id]
            values[attr_id] = F.coalesce(_setting(path).cast("string"), F.lit(default).cast("string"))
        else:
            values[attr_id] = F.lit(PROJECT_ATTRIBUTES_CONSTANT[attr_id])
    base = projects.select(F.col("_id").alias("project_name"), "configuration").join(project_ids, "project_name")
    return settings_to_rows(base, ["project_id"], values, "attribute_id", "value").select(
        "attribute_id", "value", "project_id"
    )


def notification_rules(projects: DataFrame, project_ids: DataFrame) -> dict[str, DataFrame]:
    """E-mail cases as ``sender_case`` rows plus their three child tables.

    Cases are numbered by (project name, list position); recipients, launch
    names and tag rules keep repeats and text unchanged.
    """
    cases = _project_ids_of(
        projects, project_ids, F.posexplode("configuration.emailConfig.emailCases").alias("pos", "c")
    )
    numbered = assign_ids(cases, ["project_name", "pos"])
    return {
        "sender_case": numbered.select("id", F.col("c.sendCase").alias("send_case"), "project_id"),
        "recipients": numbered.select(
            F.col("id").alias("sender_case_id"), F.explode("c.recipients").alias("recipient")
        ),
        "launch_names": numbered.select(
            F.col("id").alias("sender_case_id"), F.explode("c.launchNames").alias("launch_name")
        ),
        "launch_attribute_rules": numbered.select(
            F.col("id").alias("sender_case_id"), F.explode("c.tags").alias("value")
        ),
    }


# Reference SQL (DuckDB, source collections as views) for the tables above.
MIGRATED_PROJECTS_SQL = """
SELECT row_number() OVER (ORDER BY _id) AS id, _id AS name, configuration.entryType AS project_type,
       customer AS organization, creationDate AS creation_date,
       '{"metadata":{"migrated_from":"document_export"}}' AS metadata
FROM projects
WHERE len(users) > 0
"""

PROJECT_MEMBERS_SQL = """
WITH p AS ({projects}), u AS ({users}),
e AS (SELECT _id AS pname, unnest(users) AS m, generate_subscripts(users, 1) AS pos FROM projects)
SELECT p.id AS project_id, u.id AS user_id, arg_min(e.m.projectRole, e.pos) AS project_role
FROM e JOIN p ON p.name = e.pname JOIN u ON u.login = e.m.login
GROUP BY 1, 2
"""

_GROUPS_SQL = """
CASE grp WHEN 'TO_INVESTIGATE' THEN 1 WHEN 'AUTOMATION_BUG' THEN 2 WHEN 'PRODUCT_BUG' THEN 3
         WHEN 'NO_DEFECT' THEN 4 WHEN 'SYSTEM_ISSUE' THEN 5 END
"""

_BUILTIN_SQL = """
CASE lower(t.locator) WHEN 'ti001' THEN 1 WHEN 'ab001' THEN 2 WHEN 'pb001' THEN 3
                      WHEN 'nd001' THEN 4 WHEN 'si001' THEN 5 END
"""

ISSUE_TYPE_ELEMENTS_SQL = """
WITH p AS ({projects}),
g AS (SELECT pr._id AS pname, p.id AS project_id,
             unnest(map_keys(pr.configuration.subTypes)) AS grp,
             unnest(map_values(pr.configuration.subTypes)) AS types
      FROM projects pr JOIN p ON p.name = pr._id),
g2 AS (SELECT *, {groups} AS gid FROM g),
e AS (SELECT pname, project_id, gid, unnest(types) AS t, generate_subscripts(types, 1) AS pos
      FROM g2 WHERE gid IS NOT NULL),
e2 AS (SELECT *, {builtin} AS builtin FROM e)
SELECT e2.*, CASE WHEN builtin IS NULL
                  THEN 5 + row_number() OVER (PARTITION BY builtin IS NULL ORDER BY pname, gid, pos) END AS new_id
FROM e2
"""

CUSTOM_ISSUE_TYPES_SQL = """
SELECT new_id AS id, gid AS issue_group_id, t.locator AS locator, t.longName AS issue_name,
       t.shortName AS abbreviation, t.hexColor AS hex_color
FROM ({elements}) x WHERE builtin IS NULL
"""

ISSUE_TYPE_LINKS_SQL = """
SELECT project_id, coalesce(builtin, new_id) AS issue_type_id FROM ({elements}) x
"""

PROJECT_ATTRIBUTES_SQL = """
WITH p AS ({projects})
SELECT a.attribute_id, a.value, p.id AS project_id
FROM projects pr JOIN p ON p.name = pr._id,
LATERAL (VALUES
  (1, coalesce(pr.configuration.interruptJobTime, '1 day')),
  (2, '3 months'),
  (3, coalesce(pr.configuration.keepLogs, '3 months')),
  (4, coalesce(pr.configuration.keepScreenshots, '2 weeks')),
  (5, '1'), (6, '1'), (7, '95'), (8, '4'), (9, 'false'),
  (10, coalesce(CAST(pr.configuration.analyzerConfig.isAutoAnalyzerEnabled AS VARCHAR), 'false')),
  (11, coalesce(pr.configuration.analyzerConfig.analyzerMode, 'LAUNCH_NAME')),
  (12, coalesce(CAST(pr.configuration.emailConfig.emailEnabled AS VARCHAR), 'false')),
  (13, pr.configuration.emailConfig."from"),
  (14, 'false')) a(attribute_id, value)
"""

SENDER_CASES_BASE_SQL = """
WITH p AS ({projects}),
c AS (SELECT pr._id AS pname, p.id AS project_id,
             unnest(pr.configuration.emailConfig.emailCases) AS c,
             generate_subscripts(pr.configuration.emailConfig.emailCases, 1) AS pos
      FROM projects pr JOIN p ON p.name = pr._id)
SELECT row_number() OVER (ORDER BY pname, pos) AS id, c, project_id FROM c
"""


def _fill(sql: str, **parts: str) -> str:
    for k, v in parts.items():
        sql = sql.replace("{" + k + "}", v)
    return sql


def _projects_sql() -> dict[str, str]:
    from docshift.plans.users import MIGRATED_USERS_SQL

    elements = _fill(ISSUE_TYPE_ELEMENTS_SQL, projects=MIGRATED_PROJECTS_SQL, groups=_GROUPS_SQL, builtin=_BUILTIN_SQL)
    cases = _fill(SENDER_CASES_BASE_SQL, projects=MIGRATED_PROJECTS_SQL)
    return {
        "members": _fill(PROJECT_MEMBERS_SQL, projects=MIGRATED_PROJECTS_SQL, users=MIGRATED_USERS_SQL),
        "issue_types": _fill(CUSTOM_ISSUE_TYPES_SQL, elements=elements),
        "links": _fill(ISSUE_TYPE_LINKS_SQL, elements=elements),
        "attributes": _fill(PROJECT_ATTRIBUTES_SQL, projects=MIGRATED_PROJECTS_SQL),
        "sender_cases": f"SELECT id, c.sendCase AS send_case, project_id FROM ({cases}) s",
        "recipients": f"SELECT id AS sender_case_id, unnest(c.recipients) AS recipient FROM ({cases}) s",
        "launch_names": f"SELECT id AS sender_case_id, unnest(c.launchNames) AS launch_name FROM ({cases}) s",
        "tag_rules": f"SELECT id AS sender_case_id, unnest(c.tags) AS value FROM ({cases}) s",
    }


PROJECT_TABLES_SQL = _projects_sql()
