"""Jobs whose results SQL cannot state in full: checked by round trips and brute force."""

import base64
import hashlib
import json
import os

import pyarrow.parquet as pq
import pytest

from docshift import jobs
from docshift.plans.logs import LOG_TABLES_SQL
from docshift.plans.projects import MIGRATED_PROJECTS_SQL
from docshift.testing import compare, duckdb_rows


def _decode(file_id):
    return base64.urlsafe_b64decode(file_id + "=" * (-len(file_id) % 4)).decode("utf-8")


def _md5(path):
    with open(path, "rb") as f:
        return hashlib.md5(f.read()).hexdigest()


@pytest.fixture()
def store(spark, tmp_path):
    spark.conf.set("spark.docshift.storeRoot", str(tmp_path / "store"))
    yield str(tmp_path / "store")
    spark.conf.unset("spark.docshift.storeRoot")


def _blob_md5(source):
    blobs = pq.read_table(os.path.join(source, "blob_files.parquet"), columns=["_id", "content", "contentType"])
    return {b["_id"]: (None if b["content"] is None else hashlib.md5(b["content"]).hexdigest(), b["contentType"])
            for b in blobs.to_pylist()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_attachments_match_sql_and_round_trip_to_their_files(spark, data_dir, store, folder):
    source = os.path.join(data_dir, folder)
    table = jobs.log_attachments(spark, source)
    sql = LOG_TABLES_SQL["logs"].split("SELECT k._id AS uuid")[0] + """
        SELECT att.att_id AS id, att.content_type, att.project_id, k.launch_id, k.item_id
        FROM att JOIN kept k ON k._id = att.log_uuid"""
    ok, message = compare(table.drop("file_id", "thumbnail_id"), source, sql)
    assert ok, message

    _, plan = duckdb_rows(source, LOG_TABLES_SQL["logs"].split("SELECT k._id AS uuid")[0]
                          + "SELECT att_id, blob_id, path FROM plan JOIN att USING (log_uuid, blob_id)")
    planned = {att_id: (blob_id, path) for att_id, blob_id, path in plan}
    md5 = _blob_md5(source)
    rows = table.collect()
    assert len(rows) == len(planned)
    for r in rows:
        blob_id, path = planned[r.id]
        stored = _decode(r.file_id)
        assert stored == store.rstrip("/") + "/" + path
        if md5[blob_id][0] is not None:
            assert _md5(stored) == md5[blob_id][0]
        # no image library is installed here, so no thumbnail is stored
        assert r.thumbnail_id is None


def test_avatars_round_trip_to_the_photo_bytes(spark, data_dir, store):
    source = os.path.join(data_dir, "sf0.01")
    users = jobs.migrate_avatars(spark, source).collect()
    photos = {m["_id"]: m["photoId"] for m in pq.read_table(
        os.path.join(source, "members.parquet"), columns=["_id", "photoId"]).to_pylist()}
    md5 = _blob_md5(source)
    with_photo = [u for u in users if photos.get(u.login) in md5]
    assert with_photo
    for u in users:
        blob = photos.get(u.login)
        if blob not in md5:
            assert u.attachment is None and u.attachment_thumbnail is None
            continue
        stored = _decode(u.attachment)
        assert stored == store.rstrip("/") + "/users/" + u.login
        if md5[blob][0] is not None:
            assert _md5(stored) == md5[blob][0]
        meta = json.loads(u.metadata)["metadata"]
        assert meta.get("attachmentContentType") == md5[blob][1]


def test_tracker_integrations_brute_force(spark, data_dir):
    source = os.path.join(data_dir, "sf0.1")
    _, projects = duckdb_rows(source, f"SELECT name, id FROM ({MIGRATED_PROJECTS_SQL}) p")
    project_ids = dict(projects)
    trackers = pq.read_table(os.path.join(source, "trackers.parquet")).to_pylist()
    kept = sorted((t for t in trackers if t["externalSystemType"] in ("JIRA", "RALLY") and t["projectRef"] in project_ids),
                  key=lambda t: t["_id"])
    expected = {
        t["_id"]: (i + 1, f"{(t['project'] or '').lower()}_{t['_id']}", t["externalSystemType"].lower(), False,
                   t["username"] or "mongodb", project_ids[t["projectRef"]])
        for i, t in enumerate(kept)
    }
    got = jobs.tracker_integrations(spark, source).collect()
    assert len(got) == len(expected) > 0
    by_name = {v[1]: (k, v) for k, v in expected.items()}
    for r in got:
        tracker_id, want = by_name[r.name]
        assert (r.id, r.name, r.type, r.enabled, r.creator, r.project_id) == want
        assert "isRequired" not in r.params and "_class" not in r.params
        params = json.loads(r.params)["params"]
        assert params["id"] == tracker_id
        source_row = next(t for t in kept if t["_id"] == tracker_id)
        assert params.get("authType") == source_row["externalSystemAuth"]
        assert params.get("oauthAccessKey") == source_row["accessKey"]


def test_full_run_counts_match_the_single_jobs(spark, data_dir, store):
    source = os.path.join(data_dir, "odd")
    counts = {r.table: r.rows for r in jobs.full_migration(spark, source).collect()}
    singles = {
        "launch": jobs.migrate_launches, "log": jobs.migrate_logs, "statistics": jobs.migrate_statistics,
        "acl_entry": jobs.expand_acl, "issue_ticket": jobs.issue_tickets, "dashboard_widget": jobs.dashboard_widgets,
        "users": jobs.migrate_users, "project_attribute": jobs.project_attributes,
    }
    for table, job in singles.items():
        assert counts[table] == job(spark, source).count(), table
    assert counts["test_item"] == jobs.migrate_items(spark, source).count() + jobs.item_retries(spark, source).count()


def _expected_options(gadget, raw):
    """The widget option rules written plainly in Python, one widget at a time."""
    from docshift.seeds import ACTIVITY_ACTIONS

    o = dict(raw or {})

    def present(k):
        return o.get(k) is not None

    def first(k):
        v = o.get(k)
        return v[0] if v else None

    def lower(v):
        return None if v is None else v.lower()

    def timeline(r):
        if o.get("timeline"):
            r["timeline"] = lower(first("timeline"))
        return r

    def latest():
        if present("latest"):
            return {**o, "latest": True}
        return {"latest": False}

    def view(r):
        mode = lower(first("viewMode"))
        if not present("viewMode") or mode == "barmode":
            r["viewMode"] = "bar"
        elif mode == "piechartmode":
            r["viewMode"] = "pie"
        return r

    if gadget == "activity_stream":
        r = dict(o)
        if present("userRef"):
            r["userRef"] = ",".join("" if u is None else u for u in o["userRef"])
        r["actionType"] = [ACTIVITY_ACTIONS.get(a) for a in (o.get("actionType") or [])]
        return r
    if gadget in ("investigated_trend", "cases_trend"):
        return timeline(dict(o))
    if gadget in ("flaky_test_cases", "most_failed_test_cases"):
        r = dict(o)
        if present("include_methods"):
            del r["include_methods"]
            r["includeMethods"] = True
        else:
            r["includeMethods"] = False
        if present("launchNameFilter"):
            r["launchNameFilter"] = first("launchNameFilter")
        return r
    if gadget == "launches_duration_chart":
        return latest()
    if gadget == "overall_statistics":
        r = latest()
        r["viewMode"] = first("viewMode") if present("latest") and o.get("viewMode") else "panel"
        return r
    if gadget == "passing_rate_summary":
        return view(dict(o))
    if gadget == "passing_rate_per_launch":
        r = dict(o)
        if o.get("launchNameFilter"):
            r["launchNameFilter"] = first("launchNameFilter")
        return view(r)
    if gadget == "statistic_trend":
        r = timeline(dict(o))
        r["viewMode"] = "area-spline" if lower(first("viewMode")) == "areachartmode" else "bar"
        r["zoom"] = False
        return r
    if gadget == "unique_bug_table":
        return {"latest": False}
    return {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_widget_options_brute_force(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    widgets = {w["_id"]: w for w in pq.read_table(os.path.join(source, "widgets.parquet")).to_pylist()}
    ids = {r.id: r.source_id for r in jobs.shareable_entities(spark, source).filter("kind = 'widget'").collect()}
    rows = jobs.widget_options(spark, source).collect()
    assert rows
    for r in rows:
        content = widgets[ids[r.id]]["contentOptions"] or {}
        raw = content.get("widgetOptions")
        expected = _expected_options(content.get("gadgetType"), None if raw is None else dict(raw))
        assert json.loads(r.widget_options)["options"] == expected, (content.get("gadgetType"), raw)


def test_thumbnail_rows_cover_every_planned_image(spark, data_dir, store):
    from docshift.plans.users import AVATAR_PATHS_SQL
    from docshift.sources.blobs import default_resizer

    source = os.path.join(data_dir, "sf0.01")
    prefix = LOG_TABLES_SQL["logs"].split("SELECT k._id AS uuid")[0]
    _, images = duckdb_rows(source, prefix + """
        SELECT regexp_replace(path, '([^/]+)$', 'thumbnail-\\1') FROM plan
        WHERE contains(content_type, 'image')""")
    _, avatars = duckdb_rows(source, f"SELECT thumbnail_path FROM ({AVATAR_PATHS_SQL}) a")
    rows = jobs.thumbnail_blobs(spark, source).collect()
    assert sorted((r.kind, r.path) for r in rows) == sorted(
        [("attachment", p) for (p,) in images] + [("avatar", p) for (p,) in avatars]
    )
    if default_resizer() is None:
        assert all(r.stored is None and r.error == "no_resizer" for r in rows)
