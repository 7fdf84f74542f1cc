"""A tiny export written here (all rows invented for the test), run through the jobs."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from docshift.plans.context import Migration
from docshift.plans import launches as launch_plans
from docshift.plans import statistics as stat_plans
from docshift.streaming.logs import LOG_SCHEMA, migrate_log_stream

T = "2019-04-01T00:00:00Z"

DOCS = {
    "members": [
        {"_id": "alice", "role": "ADMINISTRATOR", "metaInfo": {"lastLogin": "2019-03-30T00:00:00Z"}},
        {"_id": "bob", "role": "USER", "fullName": "Bob", "metaInfo": {"lastLogin": "2019-05-01T00:00:00Z"}},
        {"_id": "carol", "role": "USER", "metaInfo": {"lastLogin": "2019-03-29T23:59:59.999Z"}},
        {"_id": "dave", "role": "USER"},
    ],
    "projects": [
        {"_id": "alpha", "creationDate": T, "users": [
            {"login": "bob", "projectRole": "MEMBER"}, {"login": "bob", "projectRole": "PROJECT_MANAGER"},
            {"login": "alice", "projectRole": "MEMBER"}, {"login": "carol", "projectRole": "MEMBER"},
            {"login": None, "projectRole": "MEMBER"}]},
        {"_id": "empty", "creationDate": T, "users": []},
        {"_id": "ghost", "creationDate": T, "users": [{"login": "carol", "projectRole": "MEMBER"}]},
    ],
    "launches": [
        {"_id": "L1", "projectRef": "alpha", "userRef": "bob", "name": "smoke", "number": 1,
         "start_time": "2019-04-01T00:00:00Z",
         "statistics": {"executionCounter": {"total": 3, "passed": 2, "failed": 1, "skipped": 0},
                        "issueCounter": {"productBug": {"total": 1, "PB001": 0, "PB_X": 1}}}},
        {"_id": "L2", "projectRef": "alpha", "userRef": "carol", "name": "smoke", "number": 2,
         "start_time": "2019-04-02T00:00:00Z"},
        {"_id": "L3", "projectRef": "empty", "userRef": "bob", "name": "nightly", "number": 1,
         "start_time": "2019-04-03T00:00:00Z"},
        {"_id": "L4", "projectRef": "alpha", "userRef": "bob", "name": "old", "number": 1,
         "start_time": "2019-01-01T00:00:00Z"},
    ],
    "launch_counters": [
        {"_id": "smoke", "projects": {"alpha": 2, "ghost": 7, "empty": 1}},
        {"_id": "nightly", "projects": {"alpha": 4}},
        {"_id": "unused", "projects": None},
    ],
    "test_items": [
        {"_id": "I1", "launchRef": "L1", "path": [], "name": "a", "type": "SUITE", "uniqueId": "a",
         "start_time": T, "end_time": "2019-04-01T00:00:01.250Z", "last_modified": T},
        {"_id": "I2", "launchRef": "L1", "parent": "I1", "path": ["I1"], "name": "b", "type": "STEP",
         "uniqueId": "hello", "start_time": T, "last_modified": T,
         "retries": [{"_id": "I2r", "uniqueId": "hello", "start_time": T},
                     {"_id": "I2s", "uniqueId": None, "start_time": T}]},
        {"_id": "I3", "launchRef": "L1", "parent": "I1", "path": ["I1"], "name": "c", "type": "STEP",
         "uniqueId": "b", "start_time": "2019-01-01T00:00:00Z", "last_modified": T},
        {"_id": "I4", "launchRef": "L1", "parent": "I3", "path": ["I1", "I3"], "name": "d", "type": "STEP",
         "uniqueId": "Aa", "start_time": T, "last_modified": T},
        {"_id": "I5", "launchRef": "L3", "path": [], "name": "e", "type": "SUITE", "uniqueId": "c",
         "start_time": "2019-04-03T00:00:00Z", "last_modified": T},
        {"_id": "I6", "launchRef": "L1", "path": [], "name": "f", "type": "SUITE", "uniqueId": None,
         "start_time": T, "last_modified": T},
    ],
    "item_logs": [
        {"_id": "G1", "testItemRef": "I2", "logTime": T, "last_modified": T},
        {"_id": "G1", "testItemRef": "I2", "logTime": T, "last_modified": T},
        {"_id": "G2", "testItemRef": "I2r", "logTime": T, "last_modified": T, "level": {"log_level": 40000}},
        {"_id": "G3", "testItemRef": "I5", "logTime": "2019-04-03T00:00:00Z", "last_modified": T},
        {"_id": "G4", "testItemRef": "I1", "logTime": "2019-01-03T00:00:00Z", "last_modified": T},
    ],
    "blob_files": [], "trackers": [], "saved_filters": [], "widgets": [], "dashboards": [], "preferences": [],
}


@pytest.fixture(scope="module")
def export():
    folder = tempfile.mkdtemp(prefix="docshift-example-")
    for name, docs in DOCS.items():
        with open(os.path.join(folder, f"{name}.json"), "w") as fh:
            for d in docs:
                fh.write(json.dumps(d) + "\n")
    return folder


@pytest.fixture(scope="module")
def run(spark, export):
    return Migration(spark, export, fmt="json")


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_users_and_projects(run):
    assert rows(run.users, "id", "login", "full_name") == [(1, "alice", ""), (2, "bob", "Bob")]
    assert rows(run.projects, "id", "name") == [(1, "alpha"), (2, "ghost")]
    assert rows(run.project_members, "project_id", "user_id", "project_role") == [(1, 1, "MEMBER"), (1, 2, "MEMBER")]


def test_launches_and_numbers(run):
    assert rows(run.launches, "id", "uuid", "project_id", "user_id") == [(1, "L1", 1, 2), (2, "L2", 1, None)]
    numbers = launch_plans.launch_numbers(run.read("launch_counters"), run.launch_ids, run.project_ids)
    assert rows(numbers, "project_id", "launch_name", "number") == [(1, "smoke", 2), (2, "smoke", 7)]


def test_statistics(spark, run):
    launches = run.launches.select(F.col("uuid").alias("_id"), F.col("id").alias("launch_id")).join(
        run.read("launches").select("_id", "statistics"), "_id")
    counters = stat_plans.counter_rows(launches, run.items.counters)
    fields = stat_plans.statistics_fields(spark, counters)
    got = rows(stat_plans.migrate_statistics(counters, fields).filter("launch_id = 1"),
               "launch_id", "statistics_field_id", "s_counter")
    assert got == [(1, 1, 3), (1, 2, 2), (1, 4, 1), (1, 7, 1), (1, 15, 1)]
    assert rows(fields.filter("sf_id > 14"), "sf_id", "name") == [(15, "statistics$defects$product_bug$pb_x")]


def test_item_tree(run):
    items = run.items.all_items
    got = rows(items, "item_id", "uuid", "launch_id", "parent_id", "retry_of", "path", "test_case_id")
    assert got == [
        (1, "I1", 1, None, None, "1", 97),
        (2, "I2", 1, 1, None, "1.2", 99162322),
        (3, "I2r", None, 1, 2, "1.2.3", None),
        (4, "I4", 1, None, None, "1.null.4", 2112),
    ]
    durations = dict(rows(run.items.results, "result_id", "duration"))
    assert durations[1] == 1.25 and durations[2] is None


def test_logs(run):
    assert rows(run.logs.log_table, "uuid", "item_id", "log_level") == [("G1", 2, 30000), ("G2", 3, 40000)]


def test_log_stream_survives_restarts_and_repeats(spark, run):
    from docshift.sources.sinks import read_or_empty

    work = tempfile.mkdtemp(prefix="docshift-stream-")
    source = os.path.join(work, "in")
    logs = run.read("item_logs")
    logs.filter("_id in ('G1', 'G4')").coalesce(1).write.parquet(os.path.join(source, "part1"))
    args = dict(
        item_ids=run.logs.item_ids, blobs=run.logs.blobs,
        attachment_ids=run.logs.attachments.select("uuid", F.col("id").alias("attachment_id")),
        cutoff="2019-03-30", target=os.path.join(work, "log"), checkpoint=os.path.join(work, "ckpt"),
    )
    migrate_log_stream(spark, source + "/*", **args)
    migrate_log_stream(spark, source + "/*", **args)
    # the second export repeats G1 (a resumed export) and brings the rest
    logs.coalesce(1).write.parquet(os.path.join(source, "part2"))
    migrate_log_stream(spark, source + "/*", **args)
    out = read_or_empty(spark, os.path.join(work, "log"), LOG_SCHEMA)
    assert rows(out, "uuid", "item_id", "log_level") == rows(run.logs.log_table, "uuid", "item_id", "log_level")
