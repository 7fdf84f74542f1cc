"""Saved filters, widgets and dashboards: shareable entities, access lists and definitions.

Definitions are moved as they are; a filter is never evaluated and a
widget never computed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.functions.columns import classify, fold_case, last_segment, recode
from docshift.functions.widget_options import options_json
from docshift.operators.filters import flag_non_empty, valid_ref
from docshift.operators.ids import continue_ids, number_within
from docshift.operators.joins import dimension_join, fan_out_members, skew_join
from docshift.operators.reshape import array_to_columns, explode_structs, explode_values
from docshift.seeds import (
    ADMIN_ROLE,
    CONTENT_FIELDS,
    FILTER_FIELDS,
    MANAGER_ROLE,
    MASK_FULL,
    MASK_READ,
    WIDGET_TYPES,
)

KINDS = ["filter", "widget", "dashboard"]
KIND_SOURCES = {"filter": "saved_filters", "widget": "widgets", "dashboard": "dashboards"}

# Access-control classes of the three kinds: (id, class, class_id_type).
ACL_CLASSES = [
    (1, "UserFilter", "java.lang.Long"),
    (2, "Widget", "java.lang.Long"),
    (3, "Dashboard", "java.lang.Long"),
]
ACL_CLASS_IDS = {"filter": 1, "widget": 2, "dashboard": 3}


def shareable_candidates(sources: dict[str, DataFrame]) -> DataFrame:
    """``(kind, kind_order, source_id, project_name, owner, shared)`` of all three kinds."""
    parts = []
    for order, kind in enumerate(KINDS):
        df = sources[kind]
        parts.append(df.select(
            F.lit(kind).alias("kind"), F.lit(order).alias("kind_order"), F.col("_id").alias("source_id"),
            F.col("projectName").alias("project_name"), F.col("acl.ownerUserId").alias("owner"),
            flag_non_empty("acl.entries").alias("shared"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shareable_entities(
    candidates: DataFrame, project_ids: DataFrame, user_ids: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Entities with a migrated project and owner, in one id space ordered by kind, then ``_id``.

    Those in ``known`` keep their id.
    """
    with_project = skew_join(candidates, project_ids, ["project_name"], "inner")
    owners = user_ids.select(F.col("login").alias("owner"), F.col("user_id").alias("owner_id"))
    with_owner = skew_join(with_project, owners, ["owner"], "inner")
    numbered = continue_ids(with_owner, ["kind", "source_id"], known, order_by=["kind_order", "source_id"])
    return numbered.drop("kind_order", "project_name")


def expand_acl(entities: DataFrame, members: DataFrame, user_ids: DataFrame) -> DataFrame:
    """``acl_entry`` rows: the owner first with full rights, then, for shared entities,
    every other project member ordered by identity id.

    Member order is computed once per project (a global sort, not a window
    holding a whole project in one task); each entity then only shifts the
    ranks after its owner.  Managers and administrators (ignoring case) get
    full rights, other members read rights.
    """
    roles = user_ids.select("user_id", F.col("role").alias("user_role"))
    ranked = number_within(members.join(roles, "user_id", "left"), ["project_id"], ["user_id"], "rank", start=1)
    owner_rank = ranked.select(
        "project_id", F.col("user_id").alias("owner_id"), F.col("rank").alias("owner_rank")
    )
    owner_rows = entities.select(
        F.col("id").alias("acl_object_identity"), F.lit(0).alias("ace_order"),
        F.col("owner_id").alias("sid"), F.lit(MASK_FULL).alias("mask"),
    )
    shared = entities.filter("shared").select("id", "project_id", "owner_id").join(
        owner_rank, ["project_id", "owner_id"], "left"
    )
    pairs = fan_out_members(shared, ranked, "project_id", "owner_id", "user_id")
    shift = F.when(F.col("owner_rank").isNotNull() & (F.col("owner_rank") < F.col("rank")), 1).otherwise(0)
    mask = classify(
        [((F.upper("project_role") == MANAGER_ROLE) | (F.upper("user_role") == ADMIN_ROLE), MASK_FULL)],
        MASK_READ,
    )
    member_rows = pairs.select(
        F.col("id").alias("acl_object_identity"), (F.col("rank") - shift).cast("int").alias("ace_order"),
        F.col("user_id").alias("sid"), mask.alias("mask"),
    )
    return owner_rows.unionByName(member_rows).select(
        "acl_object_identity", F.col("ace_order").cast("int"), "sid", F.col("mask").cast("int"),
        F.lit(True).alias("granting"), F.lit(False).alias("audit_success"), F.lit(False).alias("audit_failure"),
    )


def acl_object_identities(entities: DataFrame) -> DataFrame:
    """One access-control object per entity, owned by its owner's identity."""
    cls = recode(F.col("kind"), {k: str(v) for k, v in ACL_CLASS_IDS.items()}, keep_unknown=False)
    return entities.select(
        "id", cls.cast("bigint").alias("object_id_class"), F.col("id").alias("object_id_identity"),
        F.col("owner_id").alias("owner_sid"), F.lit(True).alias("entries_inheriting"),
    )


class ShareableTables:
    """All shareable-derived tables of one run."""

    def __init__(self, migration) -> None:
        self.m = migration
        self.sources = {kind: migration.read(name) for kind, name in KIND_SOURCES.items()}

    @cached_property
    def entities(self) -> DataFrame:
        known = None if self.m.known_ids is None else self.m.known_ids.filter(F.col("kind").isin(*KINDS))
        return shareable_entities(shareable_candidates(self.sources), self.m.project_ids, self.m.user_ids, known)

    def of_kind(self, kind: str) -> DataFrame:
        return self.entities.filter(F.col("kind") == kind)

    def _kept(self, kind: str) -> DataFrame:
        ids = self.of_kind(kind).select(F.col("source_id").alias("_id"), "id", "owner", "shared")
        return self.sources[kind].join(ids, "_id")

    @property
    def acl_classes(self) -> DataFrame:
        return self.m.spark.createDataFrame(ACL_CLASSES, "id bigint, class string, class_id_type string")

    @property
    def acl_entries(self) -> DataFrame:
        return expand_acl(self.entities, self.m.project_members, self.m.user_ids)

    # ---- saved filters ------------------------------------------------------

    @cached_property
    def filters(self) -> DataFrame:
        return self._kept("filter")

    @property
    def filter_table(self) -> DataFrame:
        return self.filters.select(
            "id", "name", last_segment(F.col("filter.target.className")).alias("target"), "description"
        )

    @property
    def filter_conditions(self) -> DataFrame:
        rows = explode_structs(self.filters.select("id", "filter"), [F.col("id").alias("filter_id")],
                               "filter.filterConditions")
        return rows.select(
            "filter_id", "condition", "value",
            recode(F.col("searchCriteria"), FILTER_FIELDS).alias("search_criteria"), "negative",
        )

    @property
    def filter_sorts(self) -> DataFrame:
        rows = explode_structs(self.filters.select("id", "selectionOptions"), [F.col("id").alias("filter_id")],
                               "selectionOptions.orders")
        return rows.select(
            "filter_id", recode(F.col("sortingColumnName"), FILTER_FIELDS).alias("field"),
            F.when(F.col("isAsc"), F.lit("ASC")).otherwise(F.lit("DESC")).alias("direction"),
        )

    @property
    def filter_ids(self) -> DataFrame:
        """``(filter_uuid, filter_id)`` of migrated filters."""
        return self.of_kind("filter").select(F.col("source_id").alias("filter_uuid"), F.col("id").alias("filter_id"))

    # ---- widgets ------------------------------------------------------------

    @cached_property
    def widgets(self) -> DataFrame:
        return self._kept("widget")

    @property
    def widget_table(self) -> DataFrame:
        gadget = F.col("contentOptions.gadgetType")
        return self.widgets.select(
            "id", "name", "description", recode(gadget, WIDGET_TYPES, keep_unknown=False).alias("widget_type"),
            F.col("contentOptions.itemsCount").alias("items_count"),
            options_json(gadget, F.col("contentOptions.widgetOptions")).alias("widget_options"),
        )

    @property
    def content_fields(self) -> DataFrame:
        rows = explode_values(self.widgets.select("id", "contentOptions"), ["id"], "contentOptions.contentFields", "f")
        return rows.select("id", fold_case(recode(F.col("f"), CONTENT_FIELDS), "statistics").alias("field"))

    @property
    def widget_filters(self) -> DataFrame:
        refs = self.widgets.filter(valid_ref("applyingFilterId")).select(
            F.col("id").alias("widget_id"), F.col("applyingFilterId").alias("filter_uuid")
        )
        return refs.join(self.filter_ids, "filter_uuid").select("widget_id", "filter_id")

    # ---- dashboards ---------------------------------------------------------

    @cached_property
    def dashboards(self) -> DataFrame:
        return self._kept("dashboard")

    @property
    def dashboard_table(self) -> DataFrame:
        return self.dashboards.select("id", "name", "description", F.col("creationDate").alias("creation_date"))

    @property
    def dashboard_widgets(self) -> DataFrame:
        placed = self.dashboards.select(F.col("id").alias("dashboard_id"), F.explode("widgets").alias("w"))
        widgets = self.widget_table.select(
            F.col("id").alias("widget_id"), F.col("name").alias("widget_name"), "widget_type"
        ).join(
            self.of_kind("widget").select(
                F.col("id").alias("widget_id"), F.col("source_id").alias("widget_uuid"),
                F.col("owner").alias("widget_owner"), F.col("shared").alias("share"),
            ),
            "widget_id",
        )
        rows = placed.withColumn("widget_uuid", F.col("w.widgetId")).join(widgets, "widget_uuid")
        return rows.select(
            "dashboard_id", "widget_id", "widget_name", "widget_owner", "share", "widget_type",
            *array_to_columns(F.col("w.widgetSize"), ["widget_width", "widget_height"]),
            *array_to_columns(F.col("w.widgetPosition"), ["widget_position_x", "widget_position_y"]),
            F.lit(True).alias("is_created_on"),
        )

    # ---- preferences --------------------------------------------------------

    def user_preferences(self, preferences: DataFrame) -> DataFrame:
        """``(project_id, user_id, filter_id)`` per open launch-filter tab that names a migrated filter."""
        prefs = preferences.select(
            F.col("projectRef").alias("project_name"), F.col("userRef").alias("login"),
            F.col("launchTabs.filters").alias("filters"),
        )
        # one project can hold a large share of all preferences
        resolved = dimension_join(prefs, self.m.project_ids, ["project_name"], "inner").join(
            self.m.user_ids.select("login", "user_id"), "login"
        )
        tabs = explode_values(resolved, ["project_id", "user_id"], "filters", "filter_uuid")
        return tabs.join(self.filter_ids, "filter_uuid").select("project_id", "user_id", "filter_id")


# Reference SQL (DuckDB, source collections as views) for the tables above.
def _shareable_sql() -> dict[str, str]:
    from docshift.plans.projects import MIGRATED_PROJECTS_SQL, PROJECT_TABLES_SQL
    from docshift.plans.users import MIGRATED_USERS_SQL

    def recode_sql(col: str, mapping: dict[str, str], keep: bool) -> str:
        whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
        return f"CASE {col} {whens} ELSE {col if keep else 'NULL'} END"

    base = f"""
    WITH p AS ({MIGRATED_PROJECTS_SQL}), u AS ({MIGRATED_USERS_SQL}), pm AS ({PROJECT_TABLES_SQL['members']}),
    cand AS (
      SELECT 'filter' AS kind, 0 AS ko, _id AS source_id, projectName AS pname, acl.ownerUserId AS owner,
             coalesce(len(acl.entries) > 0, false) AS shared FROM saved_filters
      UNION ALL
      SELECT 'widget', 1, _id, projectName, acl.ownerUserId, coalesce(len(acl.entries) > 0, false) FROM widgets
      UNION ALL
      SELECT 'dashboard', 2, _id, projectName, acl.ownerUserId, coalesce(len(acl.entries) > 0, false) FROM dashboards),
    ent AS (SELECT row_number() OVER (ORDER BY ko, source_id) AS id, kind, source_id, shared, owner,
                   p.id AS project_id, u.id AS owner_id
            FROM cand JOIN p ON p.name = cand.pname JOIN u ON u.login = cand.owner),
    wt AS (SELECT e.id, w.name, {recode_sql('w.contentOptions.gadgetType', WIDGET_TYPES, False)} AS widget_type,
                  e.owner, e.shared
           FROM ent e JOIN widgets w ON w._id = e.source_id WHERE e.kind = 'widget')
    """
    return {
        "entities": base + "SELECT id, kind, source_id, shared, owner, project_id FROM ent",
        "acl": base + f"""
        SELECT id AS acl_object_identity, 0 AS ace_order, owner_id AS sid, {MASK_FULL} AS mask,
               true AS granting, false AS audit_success, false AS audit_failure FROM ent
        UNION ALL
        SELECT e.id, CAST(row_number() OVER (PARTITION BY e.id ORDER BY pm.user_id) AS INTEGER), pm.user_id,
               CASE WHEN upper(pm.project_role) = '{MANAGER_ROLE}' OR upper(u.role) = '{ADMIN_ROLE}'
                    THEN {MASK_FULL} ELSE {MASK_READ} END, true, false, false
        FROM ent e JOIN pm ON pm.project_id = e.project_id JOIN u ON u.id = pm.user_id
        WHERE e.shared AND pm.user_id <> e.owner_id""",
        "identities": base + """
        SELECT id, CASE kind WHEN 'filter' THEN 1 WHEN 'widget' THEN 2 ELSE 3 END AS object_id_class,
               id AS object_id_identity, owner_id AS owner_sid, true AS entries_inheriting FROM ent""",
        "filters": base + """
        SELECT e.id, f.name, string_split(f."filter".target.className, '.')[-1] AS target, f.description
        FROM ent e JOIN saved_filters f ON f._id = e.source_id WHERE e.kind = 'filter'""",
        "conditions": base + f"""
        SELECT filter_id, c.condition AS condition, c.value AS value,
               {recode_sql('c.searchCriteria', FILTER_FIELDS, True)} AS search_criteria, c.negative AS negative
        FROM (SELECT e.id AS filter_id, unnest(f."filter".filterConditions) AS c
              FROM ent e JOIN saved_filters f ON f._id = e.source_id WHERE e.kind = 'filter') x""",
        "sorts": base + f"""
        SELECT filter_id, {recode_sql('o.sortingColumnName', FILTER_FIELDS, True)} AS field,
               CASE WHEN o.isAsc THEN 'ASC' ELSE 'DESC' END AS direction
        FROM (SELECT e.id AS filter_id, unnest(f.selectionOptions.orders) AS o
              FROM ent e JOIN saved_filters f ON f._id = e.source_id WHERE e.kind = 'filter') x""",
        "content_fields": base + f"""
        SELECT id, CASE WHEN starts_with(f2, 'statistics') THEN lower(f2) ELSE f2 END AS field
        FROM (SELECT id, {recode_sql('f', CONTENT_FIELDS, True)} AS f2 FROM (
              SELECT e.id, unnest(w.contentOptions.contentFields) AS f
              FROM ent e JOIN widgets w ON w._id = e.source_id WHERE e.kind = 'widget') x) y""",
        "widget_filters": base + """
        SELECT e.id AS widget_id, fe.id AS filter_id
        FROM ent e JOIN widgets w ON w._id = e.source_id
        JOIN ent fe ON fe.kind = 'filter' AND fe.source_id = w.applyingFilterId
        WHERE e.kind = 'widget' AND regexp_full_match(w.applyingFilterId, '[0-9a-fA-F]{24}')""",
        "dashboards": base + """
        SELECT e.id, d.name, d.description, d.creationDate AS creation_date
        FROM ent e JOIN dashboards d ON d._id = e.source_id WHERE e.kind = 'dashboard'""",
        "dashboard_widgets": base + """
        SELECT x.dashboard_id, we.id AS widget_id, wt.name AS widget_name, we.owner AS widget_owner,
               we.shared AS share, wt.widget_type, x.w.widgetSize[1] AS widget_width,
               x.w.widgetSize[2] AS widget_height, x.w.widgetPosition[1] AS widget_position_x,
               x.w.widgetPosition[2] AS widget_position_y, true AS is_created_on
        FROM (SELECT e.id AS dashboard_id, unnest(d.widgets) AS w
              FROM ent e JOIN dashboards d ON d._id = e.source_id WHERE e.kind = 'dashboard') x
        JOIN ent we ON we.kind = 'widget' AND we.source_id = x.w.widgetId
        JOIN wt ON wt.id = we.id""",
        "preferences": base + """
        SELECT x.project_id, x.user_id, fe.id AS filter_id
        FROM (SELECT p.id AS project_id, u.id AS user_id, unnest(pr.launchTabs.filters) AS f
              FROM preferences pr JOIN p ON p.name = pr.projectRef JOIN u ON u.login = pr.userRef) x
        JOIN ent fe ON fe.kind = 'filter' AND fe.source_id = x.f""",
    }


SHAREABLE_TABLES_SQL = _shareable_sql()
