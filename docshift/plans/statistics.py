"""Stored run counters: unpivoted counter rows and the counter field dictionary.

Counters are copied from the documents, never recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.operators.aggregates import extend_dimension
from docshift.operators.joins import dimension_join
from docshift.operators.reshape import unpivot_counters
from docshift.seeds import DEFECT_GROUPS, EXECUTION_FIELDS, STATISTICS_FIELDS


def seed_fields(spark: SparkSession) -> DataFrame:
    """The fourteen seeded counter fields ``(sf_id, name)``."""
    return spark.createDataFrame(STATISTICS_FIELDS, "sf_id bigint, name string")


def counter_rows(launches: DataFrame, items: DataFrame) -> DataFrame:
    """Positive counters ``(launch_id, item_id, kind, field, s_counter)``.

    ``launches`` holds ``(launch_id, statistics)`` and ``items``
    ``(item_id, statistics)`` of migrated main items.
    """
    from_launches = unpivot_counters(
        launches.select("launch_id", F.lit(None).cast("bigint").alias("item_id"), "statistics"),
        ["launch_id", "item_id"], "statistics", DEFECT_GROUPS,
    )
    from_items = unpivot_counters(
        items.select(F.lit(None).cast("bigint").alias("launch_id"), "item_id", "statistics"),
        ["launch_id", "item_id"], "statistics", DEFECT_GROUPS,
    )
    return from_launches.unionByName(from_items).withColumnRenamed("count", "s_counter")


def statistics_fields(spark: SparkSession, counters: DataFrame) -> DataFrame:
    """Seeds plus every new defect field seen, numbered from 15 by name."""
    observed = counters.filter(F.col("kind") == "defect").select(F.col("field").alias("name"))
    return extend_dimension(seed_fields(spark), observed, "name", "sf_id")


def migrate_statistics(counters: DataFrame, fields: DataFrame) -> DataFrame:
    """``(s_counter, launch_id, item_id, statistics_field_id)``.

    Execution keys map to their seeded ids (an unknown key gives a NULL
    field id); defect fields are looked up in the extended dictionary.
    """
    pairs = []
    for k, v in EXECUTION_FIELDS.items():
        pairs += [F.lit(k), F.lit(v)]
    execution = counters.filter(F.col("kind") == "execution").select(
        "s_counter", "launch_id", "item_id",
        F.try_element_at(F.create_map(*pairs), F.col("field")).cast("bigint").alias("statistics_field_id"),
    )
    # every field name is shared by a large share of all counter rows: the dictionary is
    # broadcast when its counted size allows, else hot names take the skew-aware route
    defects = dimension_join(
        counters.filter(F.col("kind") == "defect"),
        fields.select(F.col("name").alias("field"), F.col("sf_id").alias("statistics_field_id")),
        ["field"], "inner",
    ).select("s_counter", "launch_id", "item_id", "statistics_field_id")
    return execution.unionByName(defects)


# Reference SQL (DuckDB, source collections as views) for the tables above.
def _statistics_sql() -> dict[str, str]:
    from docshift.plans.items import ITEM_TABLES_SQL
    from docshift.plans.launches import MIGRATED_LAUNCHES_SQL

    base = ITEM_TABLES_SQL["base"]
    groups = """CASE g.key WHEN 'automationBug' THEN 'automation_bug' WHEN 'productBug' THEN 'product_bug'
                WHEN 'systemIssue' THEN 'system_issue' WHEN 'toInvestigate' THEN 'to_investigate'
                WHEN 'noDefect' THEN 'no_defect' END"""
    rows = base + f"""
    , lstat AS (SELECT lm.id AS launch_id, CAST(NULL AS BIGINT) AS item_id, src.statistics AS st
                FROM ({MIGRATED_LAUNCHES_SQL}) lm JOIN launches src ON src._id = lm.uuid),
    istat AS (SELECT CAST(NULL AS BIGINT) AS launch_id, i.item_id, m.statistics AS st
              FROM items i JOIN main m ON m._id = i.uuid),
    st AS (SELECT * FROM lstat UNION ALL SELECT * FROM istat),
    ex AS (SELECT launch_id, item_id, unnest(map_entries(st.executionCounter)) AS e FROM st),
    gr AS (SELECT launch_id, item_id, unnest(map_entries(st.issueCounter)) AS g FROM st),
    df AS (SELECT launch_id, item_id, {groups} AS grp, unnest(map_entries(g.value)) AS e FROM gr),
    counters AS (
      SELECT launch_id, item_id, 'execution' AS kind, e.key AS field, e.value AS s_counter FROM ex WHERE e.value > 0
      UNION ALL
      SELECT launch_id, item_id, 'defect', 'statistics$defects$' || grp || '$' || lower(e.key), e.value
      FROM df WHERE grp IS NOT NULL AND e.value > 0),
    seeds AS (SELECT * FROM (VALUES (1, 'total'), (2, 'passed'), (3, 'skipped'), (4, 'failed'),
      (5, 'statistics$defects$automation_bug$total'), (6, 'statistics$defects$automation_bug$ab001'),
      (7, 'statistics$defects$product_bug$total'), (8, 'statistics$defects$product_bug$pb001'),
      (9, 'statistics$defects$system_issue$total'), (10, 'statistics$defects$system_issue$si001'),
      (11, 'statistics$defects$to_investigate$total'), (12, 'statistics$defects$to_investigate$ti001'),
      (13, 'statistics$defects$no_defect$total'), (14, 'statistics$defects$no_defect$nd001')) v(sf_id, name)),
    fields AS (SELECT sf_id, name FROM seeds
               UNION ALL
               SELECT 14 + row_number() OVER (ORDER BY name), name FROM (
                 SELECT DISTINCT field AS name FROM counters WHERE kind = 'defect'
                 AND field NOT IN (SELECT name FROM seeds)) n)
    """
    return {
        "fields": rows + "SELECT sf_id, name FROM fields",
        "statistics": rows + """
        SELECT c.s_counter, c.launch_id, c.item_id,
               CASE WHEN c.kind = 'execution' THEN (CASE c.field WHEN 'total' THEN 1 WHEN 'passed' THEN 2
                    WHEN 'skipped' THEN 3 WHEN 'failed' THEN 4 END) ELSE f.sf_id END AS statistics_field_id
        FROM counters c LEFT JOIN fields f ON c.kind = 'defect' AND f.name = c.field""",
        "tags": base + f"""
        SELECT unnest(src.tags) AS value, lm.id AS launch_id, CAST(NULL AS BIGINT) AS item_id
        FROM ({MIGRATED_LAUNCHES_SQL}) lm JOIN launches src ON src._id = lm.uuid
        UNION ALL
        SELECT unnest(tags) AS value, CAST(NULL AS BIGINT) AS launch_id, item_id FROM all_items""",
    }


STATISTICS_TABLES_SQL = _statistics_sql()
