"""Bug-tracker connections: Jira and Rally systems become disabled integrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.functions.columns import recode, replace_text
from docshift.operators.filters import filter_in
from docshift.operators.ids import continue_ids
from docshift.seeds import TRACKER_TYPES

INTEGRATION_COLUMNS = ["id", "name", "type", "enabled", "params", "creator", "project_id"]

# Creator recorded for integrations whose document names no user.
DEFAULT_CREATOR = "mongodb"


def tracker_params(trackers: DataFrame) -> F.Column:
    """``{"params": document}``: the tracker document without ``_class``, keys renamed.

    ``_id`` -> ``id``, ``externalSystemAuth`` -> ``authType``, ``accessKey`` ->
    ``oauthAccessKey``, ``fields`` -> ``defectFormFields`` (kept as JSON when
    it parses).  Then every ``isRequired`` in the text, values included,
    becomes ``required``.
    """
    fields = F.coalesce(F.try_parse_json(F.col("fields")), F.col("fields").cast("variant"))
    document = F.struct(
        F.col("_id").alias("id"), "projectRef", "externalSystemType",
        F.col("externalSystemAuth").alias("authType"), F.col("accessKey").alias("oauthAccessKey"),
        "username", "project", "url", fields.alias("defectFormFields"),
    )
    return replace_text(F.to_json(F.struct(document.alias("params"))), "isRequired", "required")


def tracker_integrations(trackers: DataFrame, project_ids: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Integration rows of Jira and Rally trackers of migrated projects, numbered by ``_id`` from 1.

    Trackers in ``known`` keep their id.

    The type test is exact (lower-case ``jira`` is not migrated).  Returned
    columns are the ``integration`` table plus ``tracker_id``,
    ``tracker_url`` and ``tracker_project`` for ticket resolution.
    """
    kept = filter_in(trackers, "externalSystemType", TRACKER_TYPES).join(
        project_ids, trackers["projectRef"] == project_ids["project_name"]
    )
    rows = kept.select(
        F.col("_id").alias("tracker_id"),
        F.concat(F.lower(F.coalesce("project", F.lit(""))), F.lit("_"), F.col("_id")).alias("name"),
        recode("externalSystemType", TRACKER_TYPES, keep_unknown=False).alias("type"),
        F.lit(False).alias("enabled"),
        tracker_params(kept).alias("params"),
        F.coalesce(F.col("username"), F.lit(DEFAULT_CREATOR)).alias("creator"),
        "project_id",
        F.col("url").alias("tracker_url"), F.col("project").alias("tracker_project"),
    )
    return continue_ids(rows, ["tracker_id"], known)
