"""Test items: the item tree, retries, results, parameters, issues and tickets.

Items and their embedded retries share one id space, numbered together by
uuid in a single sort.  Every source document lists its ancestors, so one
explode / join / regroup resolves parents and dotted paths at any depth:
no loop over tree levels is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.functions.columns import duration_seconds, java_string_hash
from docshift.operators.aggregates import first_per_key
from docshift.operators.filters import flag_non_empty, keep_since
from docshift.operators.ids import assign_ids, continue_ids
from docshift.operators.joins import dimension_join, skew_join
from docshift.operators.reshape import explode_structs, explode_values
from docshift.seeds import ISSUE_TYPES

ITEM_COLUMNS = [
    "item_id", "uuid", "name", "type", "start_time", "description", "last_modified", "unique_id",
    "has_children", "has_retries", "parent_id", "launch_id", "test_case_id", "retry_of", "path",
]

_SHARED = ["name", "type", "status", "start_time", "end_time", "last_modified", "tags", "parameters"]


def _main_rows(items: DataFrame) -> DataFrame:
    return items.select(
        F.col("_id").alias("uuid"), *_SHARED,
        F.col("itemDescription").alias("description"), F.col("uniqueId").alias("unique_id"),
        F.col("has_childs").alias("has_children"),
        flag_non_empty("retries").alias("has_retries"),
        F.col("parent").alias("parent_uuid"), F.col("path").alias("path_uuids"),
        "launch_id", F.col("launch_id").alias("run_id"), F.lit(None).cast("string").alias("main_uuid"),
        "statistics", "issue", F.size("path").alias("depth"),
    )


def _retry_rows(items: DataFrame) -> DataFrame:
    r = items.select(
        F.col("_id").alias("main_uuid"), F.col("launch_id").alias("run_id"), F.size("path").alias("depth"),
        F.explode("retries").alias("r"),
    )
    return r.select(
        F.col("r._id").alias("uuid"), *[F.col(f"r.{c}").alias(c) for c in _SHARED],
        F.col("r.itemDescription").alias("description"), F.col("r.uniqueId").alias("unique_id"),
        F.col("r.has_childs").alias("has_children"),
        F.lit(None).cast("boolean").alias("has_retries"),
        F.lit(None).cast("string").alias("parent_uuid"),
        F.lit(None).cast("array<string>").alias("path_uuids"),
        F.lit(None).cast("bigint").alias("launch_id"), "run_id", "main_uuid",
        F.lit(None).cast(items.schema["statistics"].dataType).alias("statistics"),
        F.lit(None).cast(items.schema["issue"].dataType).alias("issue"), "depth",
    )


class ItemTables:
    """All item-derived tables of one run.

    ``numbered`` holds every migrated main item and retry with its
    ``item_id`` and is materialized once; the tables below are projections
    and joins of it.  Its ``run_id`` is the launch that a row belongs to, which
    ``launch_id`` gives for main items only.  Items in ``known`` ``(uuid, item_id)``
    keep their id.
    """

    def __init__(self, test_items: DataFrame, launch_ids: DataFrame, cutoff: str, known: DataFrame | None = None) -> None:
        self.source = test_items
        self.cutoff = cutoff
        retained = keep_since(test_items, "start_time", cutoff)
        with_launch = skew_join(
            retained.withColumnRenamed("launchRef", "launch_uuid"),
            launch_ids.select("launch_uuid", "launch_id"), ["launch_uuid"], "inner",
        )
        main = with_launch.filter(F.col("uniqueId").isNotNull())
        retries = _retry_rows(main).filter(F.col("unique_id").isNotNull())
        self.candidates = _main_rows(main).unionByName(retries)
        self.numbered = continue_ids(self.candidates, ["uuid"], known, "item_id")

    # ---- id map and tree --------------------------------------------------

    @property
    def ids(self) -> DataFrame:
        """``(uuid, item_id)`` of every migrated main item and retry."""
        return self.numbered.select("uuid", "item_id")

    @property
    def main(self) -> DataFrame:
        return self.numbered.filter(F.col("main_uuid").isNull())

    @property
    def retry_rows(self) -> DataFrame:
        return self.numbered.filter(F.col("main_uuid").isNotNull())

    def _tree(self) -> DataFrame:
        """``(uuid, parent_id, path)`` of main items.

        Ancestors and the parent are exploded together (the parent at
        position ``size(path)``), resolved with one join against the id map
        and regrouped per item.
        """
        main = self.main.select("uuid", "item_id", "path_uuids", "parent_uuid")
        refs = main.select(
            "uuid", F.size("path_uuids").alias("n"),
            F.posexplode(F.concat(F.coalesce("path_uuids", F.array().cast("array<string>")),
                                  F.array("parent_uuid"))).alias("pos", "ref"),
        )
        resolved = skew_join(
            refs, self.ids.select(F.col("uuid").alias("ref"), F.col("item_id").alias("ref_id")), ["ref"], "left"
        )
        grouped = resolved.groupBy("uuid").agg(
            F.sort_array(F.collect_list(F.struct("pos", "ref_id", "n"))).alias("refs")
        )
        ancestors = F.filter("refs", lambda x: x["pos"] < x["n"])
        parent = F.filter("refs", lambda x: x["pos"] == x["n"])
        tree = grouped.select(
            "uuid",
            F.get(parent, 0)["ref_id"].alias("parent_id"),
            F.array_join(F.transform(ancestors, lambda x: x["ref_id"].cast("string")), ".", "null").alias("prefix"),
        )
        return main.select("uuid", "item_id").join(tree, "uuid").select(
            "uuid", "parent_id",
            F.when(F.col("prefix") == "", F.col("item_id").cast("string"))
            .otherwise(F.concat_ws(".", "prefix", F.col("item_id").cast("string"))).alias("path"),
        )

    def _items(self, extra: tuple[str, ...] = ()) -> DataFrame:
        return self.main.join(self._tree(), "uuid").select(
            "item_id", "uuid", "name", "type", "start_time", "description", "last_modified", "unique_id",
            "has_children", "has_retries", "parent_id", "launch_id",
            java_string_hash("unique_id").alias("test_case_id"),
            F.lit(None).cast("bigint").alias("retry_of"), "path", *extra,
        )

    def _retries(self, extra: tuple[str, ...] = ()) -> DataFrame:
        owner = self._items().select(
            F.col("uuid").alias("main_uuid"), F.col("item_id").alias("retry_of"),
            "parent_id", F.col("path").alias("main_path"),
        )
        return self.retry_rows.join(owner, "main_uuid").select(
            "item_id", "uuid", "name", "type", "start_time", "description", "last_modified", "unique_id",
            "has_children", "has_retries", "parent_id", "launch_id",
            F.lit(None).cast("int").alias("test_case_id"), "retry_of",
            F.concat_ws(".", "main_path", F.col("item_id").cast("string")).alias("path"), *extra,
        )

    @property
    def items(self) -> DataFrame:
        """Main item rows of the ``test_item`` table."""
        return self._items()

    @property
    def retries(self) -> DataFrame:
        """Retry rows of the ``test_item`` table: linked to their main item, under its parent."""
        return self._retries()

    @property
    def all_items(self) -> DataFrame:
        return self.items.unionByName(self.retries)

    @property
    def all_items_by_depth(self) -> DataFrame:
        """Items and retries with the tree ``depth`` of the main item (retries go with their owner)."""
        return self._items(("depth",)).unionByName(self._retries(("depth",)))

    # ---- child tables -----------------------------------------------------

    @property
    def results(self) -> DataFrame:
        """``test_item_results``: status, end time and duration in seconds per item and retry."""
        return self.numbered.select(
            F.col("item_id").alias("result_id"), "status", "end_time",
            duration_seconds("start_time", "end_time").alias("duration"),
        )

    @property
    def parameters(self) -> DataFrame:
        """``parameter``: one row per key/value of items and retries; a NULL value becomes ''."""
        return explode_structs(self.numbered.select("item_id", "parameters"), ["item_id"], "parameters").select(
            "key", F.coalesce(F.col("val"), F.lit("")).alias("value"), "item_id"
        )

    @property
    def tags(self) -> DataFrame:
        """Item and retry tags as ``(value, launch_id, item_id)``."""
        return explode_values(self.numbered.select("item_id", "tags"), ["item_id"], "tags", "value").select(
            "value", F.lit(None).cast("bigint").alias("launch_id"), "item_id"
        )

    @property
    def counters(self) -> DataFrame:
        """``(item_id, statistics)`` of main items (retries carry no counters)."""
        return self.main.select("item_id", "statistics")

    def issues(self, custom_types: DataFrame) -> DataFrame:
        """``issue`` rows: one per main item with an issue; its type by lower-cased locator.

        Stored locators are matched exactly against the lower-cased source
        value, so an upper-case custom locator never matches; among several
        matches the lowest id wins; no match keeps the row with a NULL type.
        """
        builtin = self.numbered.sparkSession.createDataFrame(
            [(k, v) for k, v in ISSUE_TYPES.items()], "locator string, id bigint"
        )
        types = builtin.unionByName(custom_types.select("locator", "id"))
        lowest = types.groupBy("locator").agg(F.min("id").alias("issue_type"))
        with_issue = self.main.filter(F.col("issue").isNotNull()).select(
            "item_id", "issue", F.lower(F.col("issue.issueType")).alias("locator")
        )
        return skew_join(with_issue, lowest, ["locator"], "left").select(
            F.col("item_id").alias("issue_id"), "issue_type",
            F.col("issue.issueDescription").alias("issue_description"),
            F.col("issue.autoAnalyzed").alias("auto_analyzed"),
            F.col("issue.ignoreAnalyzer").alias("ignore_analyzer"),
        )

    def ticket_mentions(self, custom_types: DataFrame, integrations: DataFrame) -> DataFrame:
        """Kept ticket mentions ``(issue_id, depth, uuid, pos, url, ticket fields, bts_url, bts_project)``.

        Null URLs are dropped.  A typed issue keeps a mention only when its
        tracker was migrated and takes that tracker's URL and project; an
        untyped issue keeps all mentions without tracker fields.
        """
        typed = self.issues(custom_types).select("issue_id", "issue_type")
        mentions = self.main.select(
            F.col("item_id").alias("issue_id"), "uuid", "depth",
            F.posexplode("issue.externalSystemIssues").alias("pos", "t"),
        ).filter(F.col("t.url").isNotNull()).join(typed, "issue_id")
        trackers = integrations.select(
            F.col("tracker_id").alias("tracker"), F.col("tracker_url").alias("bts_url"),
            F.col("tracker_project").alias("bts_project"),
        )
        # a few trackers hold most mentions: a small tracker table is broadcast (counted first),
        # a large one goes through the skew-aware join
        with_tracker = dimension_join(
            mentions.filter(F.col("issue_type").isNotNull()).withColumn("tracker", F.col("t.externalSystemId")),
            trackers, ["tracker"], "inner",
        ).drop("tracker")
        untyped = mentions.filter(F.col("issue_type").isNull()).select(
            "*", F.lit(None).cast("string").alias("bts_url"), F.lit(None).cast("string").alias("bts_project")
        )
        return with_tracker.unionByName(untyped).select(
            "issue_id", "depth", "uuid", "pos", F.col("t.url").alias("url"),
            F.col("t.ticketId").alias("ticket_id"), F.col("t.submitter").alias("submitter"),
            F.timestamp_millis(F.col("t.submitDate")).alias("submit_date"), "bts_url", "bts_project",
        )


def tickets(mentions: DataFrame) -> DataFrame:
    """One ticket per distinct URL; the first mention by (depth, item uuid, position) supplies its fields."""
    first = first_per_key(
        mentions, ["url"], ["depth", "uuid", "pos"],
        ["ticket_id", "submitter", "submit_date", "bts_url", "bts_project"],
    )
    return assign_ids(first, ["url"]).select(
        "id", "ticket_id", "submitter", "submit_date", "bts_url", "bts_project", "url"
    )


def issue_tickets(mentions: DataFrame, ticket_table: DataFrame) -> DataFrame:
    """One ``(issue_id, ticket_id)`` link per kept mention, repeats included."""
    return skew_join(
        mentions.select("issue_id", "url"), ticket_table.select("url", F.col("id").alias("ticket_id")),
        ["url"], "inner",
    ).select("issue_id", "ticket_id")


def test_case_ids(test_items: DataFrame) -> DataFrame:
    """``(unique_id, test_case_id)`` for every distinct unique id of items and retries."""
    own = test_items.select(F.col("uniqueId").alias("unique_id"))
    retried = test_items.select(F.explode("retries.uniqueId").alias("unique_id"))
    distinct = own.unionByName(retried).filter(F.col("unique_id").isNotNull()).distinct()
    return distinct.select("unique_id", java_string_hash("unique_id").alias("test_case_id"))


def item_depth_bounds(test_items: DataFrame, cutoff: str) -> DataFrame:
    """Per depth of retained items: first and last start time and row count.

    ``max_depth`` is the deepest level over all items before any cutoff; it
    is one aggregate number, read back and added as a literal.
    """
    from docshift.operators.aggregates import max_depth, time_bounds

    retained = keep_since(test_items, "start_time", cutoff).select(
        F.size("path").cast("int").alias("depth"), "start_time"
    )
    deepest = max_depth(test_items, "path").first()[0]
    return time_bounds(retained, "start_time", ["depth"]).select(
        "depth", F.col("first").alias("first_start"), F.col("last").alias("last_start"),
        F.col("rows").alias("items"), F.lit(deepest).cast("int").alias("max_depth"),
    )


# Reference SQL (DuckDB, source collections as views) for the tables above.
def java_hash_sql(col: str) -> str:
    """DuckDB expression of the 32-bit UTF-16 string hash of ``col``."""
    cp = f"unicode(substr({col}, i, 1))"
    units = (
        f"flatten(list_transform(range(1, length({col}) + 1), lambda i: CASE WHEN {cp} < 65536 THEN [{cp}] "
        f"ELSE [55296 + (({cp} - 65536) >> 10), 56320 + (({cp} - 65536) & 1023)] END))"
    )
    h = f"list_reduce(list_prepend(CAST(0 AS BIGINT), CAST({units} AS BIGINT[])), lambda acc, u: (acc * 31 + u) % 4294967296)"
    return (
        f"CAST(CASE WHEN {col} IS NULL THEN NULL WHEN length({col}) = 0 THEN 0 "
        f"WHEN {h} >= 2147483648 THEN {h} - 4294967296 ELSE {h} END AS INTEGER)"
    )


def _item_sql() -> dict[str, str]:
    from docshift.plans.launches import MIGRATED_LAUNCHES_SQL
    from docshift.plans.projects import PROJECT_TABLES_SQL

    base = f"""
    WITH l AS ({MIGRATED_LAUNCHES_SQL}),
    main AS (SELECT t.*, l.id AS launch_id FROM test_items t JOIN l ON l.uuid = t.launchRef
             WHERE t.start_time >= TIMESTAMPTZ '2019-03-30 00:00:00+00' AND t.uniqueId IS NOT NULL),
    r0 AS (SELECT m._id AS main_uuid, unnest(m.retries) AS r FROM main m),
    rr AS (SELECT * FROM r0 WHERE r.uniqueId IS NOT NULL),
    ids AS (SELECT uuid, row_number() OVER (ORDER BY uuid) AS item_id
            FROM (SELECT _id AS uuid FROM main UNION ALL SELECT r._id FROM rr) x),
    anc AS (SELECT m._id AS uuid, unnest(m.path) AS a, generate_subscripts(m.path, 1) AS pos FROM main m),
    pre AS (SELECT anc.uuid, string_agg(coalesce(CAST(ids.item_id AS VARCHAR), 'null'), '.' ORDER BY pos) AS prefix
            FROM anc LEFT JOIN ids ON ids.uuid = anc.a GROUP BY anc.uuid),
    items AS (
      SELECT i.item_id, m._id AS uuid, m.name, m.type, m.start_time, m.itemDescription AS description,
             m.last_modified, m.uniqueId AS unique_id, m.has_childs AS has_children,
             coalesce(len(m.retries) > 0, false) AS has_retries, par.item_id AS parent_id, m.launch_id,
             {java_hash_sql('m.uniqueId')} AS test_case_id, CAST(NULL AS BIGINT) AS retry_of,
             CASE WHEN pre.prefix IS NULL THEN CAST(i.item_id AS VARCHAR)
                  ELSE pre.prefix || '.' || CAST(i.item_id AS VARCHAR) END AS path,
             m.status, m.end_time, m.parameters, m.tags, m.issue, len(m.path) AS depth
      FROM main m JOIN ids i ON i.uuid = m._id
      LEFT JOIN ids par ON par.uuid = m.parent LEFT JOIN pre ON pre.uuid = m._id),
    retries AS (
      SELECT i.item_id, rr.r._id AS uuid, rr.r.name AS name, rr.r.type AS type, rr.r.start_time AS start_time,
             rr.r.itemDescription AS description, rr.r.last_modified AS last_modified,
             rr.r.uniqueId AS unique_id, rr.r.has_childs AS has_children, CAST(NULL AS BOOLEAN) AS has_retries,
             mi.parent_id, CAST(NULL AS BIGINT) AS launch_id, CAST(NULL AS INTEGER) AS test_case_id,
             mi.item_id AS retry_of, mi.path || '.' || CAST(i.item_id AS VARCHAR) AS path,
             rr.r.status AS status, rr.r.end_time AS end_time, rr.r.parameters AS parameters, rr.r.tags AS tags
      FROM rr JOIN ids i ON i.uuid = rr.r._id JOIN items mi ON mi.uuid = rr.main_uuid),
    all_items AS (
      SELECT item_id, start_time, status, end_time, parameters, tags FROM items
      UNION ALL SELECT item_id, start_time, status, end_time, parameters, tags FROM retries)
    """
    cols = ("item_id, uuid, name, type, start_time, description, last_modified, unique_id, has_children, "
            "has_retries, parent_id, launch_id, test_case_id, retry_of, path")
    types = f"""
    SELECT locator, min(id) AS id FROM (
      SELECT * FROM (VALUES ('ti001', 1), ('ab001', 2), ('pb001', 3), ('nd001', 4), ('si001', 5)) v(locator, id)
      UNION ALL SELECT locator, id FROM ({PROJECT_TABLES_SQL['issue_types']}) c) x GROUP BY locator
    """
    issues = f"""
    SELECT i.item_id AS issue_id, ty.id AS issue_type, i.issue.issueDescription AS issue_description,
           i.issue.autoAnalyzed AS auto_analyzed, i.issue.ignoreAnalyzer AS ignore_analyzer, i.issue, i.uuid, i.depth
    FROM items i LEFT JOIN ({types}) ty ON ty.locator = lower(i.issue.issueType)
    WHERE i.issue IS NOT NULL
    """
    return {
        "base": base,
        "items": base + f"SELECT {cols} FROM items",
        "retries": base + f"SELECT {cols} FROM retries",
        "results": base + """SELECT item_id AS result_id, status, end_time,
               ((epoch_us(end_time) // 1000) - (epoch_us(start_time) // 1000)) / 1000.0 AS duration FROM all_items""",
        "parameters": base + """SELECT p.key AS key, coalesce(p.val, '') AS value, item_id
               FROM (SELECT item_id, unnest(parameters) AS p FROM all_items) x""",
        "issues_full": base + issues,
        "issues": base + f"""SELECT issue_id, issue_type, issue_description, auto_analyzed, ignore_analyzer
               FROM ({issues}) s""",
        "item_tags": base + """SELECT unnest(tags) AS value, CAST(NULL AS BIGINT) AS launch_id, item_id FROM all_items""",
    }


ITEM_TABLES_SQL = _item_sql()


def _ticket_sql() -> dict[str, str]:
    from docshift.plans.projects import MIGRATED_PROJECTS_SQL

    issues = ITEM_TABLES_SQL["issues_full"][len(ITEM_TABLES_SQL["base"]):]
    mentions = ITEM_TABLES_SQL["base"] + f"""
    , iss AS ({issues}),
    trk AS (SELECT _id AS tracker, url AS bts_url, project AS bts_project FROM trackers
            WHERE externalSystemType IN ('JIRA', 'RALLY')
              AND projectRef IN (SELECT name FROM ({MIGRATED_PROJECTS_SQL}) p)),
    m0 AS (SELECT issue_id, issue_type, uuid, depth, unnest(issue.externalSystemIssues) AS t,
                  generate_subscripts(issue.externalSystemIssues, 1) AS pos FROM iss),
    m AS (SELECT m0.*, trk.bts_url, trk.bts_project FROM m0 JOIN trk ON trk.tracker = m0.t.externalSystemId
          WHERE m0.issue_type IS NOT NULL AND m0.t.url IS NOT NULL
          UNION ALL
          SELECT m0.*, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM m0
          WHERE m0.issue_type IS NULL AND m0.t.url IS NOT NULL),
    f AS (SELECT * FROM (SELECT m.*, row_number() OVER (PARTITION BY t.url ORDER BY depth, uuid, pos) AS rn FROM m) x
          WHERE rn = 1),
    tk AS (SELECT row_number() OVER (ORDER BY t.url) AS id, t.ticketId AS ticket_id, t.submitter AS submitter,
                  epoch_ms(t.submitDate) AS submit_date, bts_url, bts_project, t.url AS url FROM f)
    """
    return {
        "tickets": mentions + "SELECT id, ticket_id, submitter, submit_date, bts_url, bts_project, url FROM tk",
        "issue_tickets": mentions + "SELECT m.issue_id, tk.id AS ticket_id FROM m JOIN tk ON tk.url = m.t.url",
    }


TICKET_TABLES_SQL = _ticket_sql()


TEST_CASE_IDS_SQL = f"""
SELECT unique_id, {java_hash_sql('unique_id')} AS test_case_id FROM (
  SELECT DISTINCT unique_id FROM (
    SELECT uniqueId AS unique_id FROM test_items
    UNION ALL SELECT unnest(retries).uniqueId FROM test_items) a
  WHERE unique_id IS NOT NULL) d
"""

ITEM_DEPTH_BOUNDS_SQL = """
SELECT CAST(len(path) AS INTEGER) AS depth, min(start_time) AS first_start, max(start_time) AS last_start,
       count(*) AS items, (SELECT CAST(max(len(path)) AS INTEGER) FROM test_items) AS max_depth
FROM test_items WHERE start_time >= TIMESTAMPTZ '2019-03-30 00:00:00+00'
GROUP BY 1
"""

ITEMS_AND_RETRIES_SQL = (
    "SELECT * FROM (" + ITEM_TABLES_SQL["items"] + ") main_rows UNION ALL SELECT * FROM ("
    + ITEM_TABLES_SQL["retries"] + ") retry_rows"
)
