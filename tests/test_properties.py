"""Properties every run must keep, checked on the odd export (nulls, repeated rows and keys)."""

import os
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docshift.operators.ids import assign_ids
from docshift.plans.context import Migration
from docshift.plans.projects import project_attributes


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return Migration(spark, os.path.join(data_dir, "odd"))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.sets(st.text(min_size=0, max_size=6), min_size=1, max_size=60), parts=st.integers(1, 9))
def test_ids_do_not_depend_on_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    got = {r.k: r.id for r in assign_ids(df, ["k"]).collect()}
    # Spark orders strings by UTF-8 bytes
    expected = {k: i + 1 for i, k in enumerate(sorted(keys, key=lambda s: s.encode("utf-8")))}
    assert got == expected


def test_ids_are_dense_and_unique(odd):
    for table, col in ((odd.users, "id"), (odd.projects, "id"), (odd.launches, "id"), (odd.items.all_items, "item_id")):
        ids = [r[0] for r in table.select(col).collect()]
        assert sorted(ids) == list(range(1, len(ids) + 1))


def test_every_reference_resolves(odd):
    items = odd.items.all_items
    item_ids = {r.item_id for r in items.select("item_id").collect()}
    launch_ids = {r.id for r in odd.launches.select("id").collect()}
    project_ids = {r.id for r in odd.projects.select("id").collect()}
    user_ids = {r.id for r in odd.users.select("id").collect()}
    for r in items.select("parent_id", "launch_id", "retry_of").collect():
        assert r.parent_id is None or r.parent_id in item_ids
        assert r.launch_id is None or r.launch_id in launch_ids
        assert r.retry_of is None or r.retry_of in item_ids
    for r in odd.launches.select("project_id", "user_id").collect():
        assert r.project_id in project_ids
        assert r.user_id is None or r.user_id in user_ids
    for r in odd.logs.log_table.select("item_id").collect():
        assert r.item_id in item_ids
    entities = {r.id for r in odd.shareables.entities.select("id").collect()}
    for r in odd.shareables.acl_entries.select("acl_object_identity", "sid").collect():
        assert r.acl_object_identity in entities and r.sid in user_ids


def test_path_ends_with_own_id(odd):
    rows = odd.items.all_items.select("item_id", "path").collect()
    assert rows
    for r in rows:
        assert r.path.split(".")[-1] == str(r.item_id)


def test_each_project_has_fourteen_attributes(odd):
    counts = Counter(
        r.project_id for r in project_attributes(odd.read("projects"), odd.project_ids).select("project_id").collect()
    )
    projects = [r.id for r in odd.projects.select("id").collect()]
    assert projects and all(counts[p] == 14 for p in projects)


def test_rerun_adds_no_rows(spark, odd, tmp_path):
    from docshift.plans.migration import run_migration

    target, store = str(tmp_path / "target"), str(tmp_path / "store")
    first = {r.table: r.rows for r in run_migration(odd, target, store).collect()}
    again = {r.table: r.rows for r in run_migration(Migration(spark, odd.source_dir), target, store).collect()}
    assert first == again
    log_uuids = spark.read.parquet(os.path.join(target, "log")).groupBy("uuid").count().filter(F.col("count") > 1)
    assert log_uuids.count() == 0


def test_level_load_resumes_after_a_stop(spark, odd, tmp_path):
    from docshift.plans.loads import last_finished_depth, load_items_by_depth

    target = str(tmp_path / "items")
    stopped = load_items_by_depth(spark, odd.items, target, max_depth=0)
    assert last_finished_depth(spark, target) == 0
    assert {r.item_id for r in stopped.collect()} <= {r.item_id for r in odd.items.all_items.collect()}
    resumed = load_items_by_depth(spark, Migration(spark, odd.source_dir).items, target)
    again = load_items_by_depth(spark, Migration(spark, odd.source_dir).items, target)
    expected = sorted(tuple(r) for r in odd.items.all_items.collect())
    assert sorted(tuple(r) for r in resumed.collect()) == expected
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_stream_drops_copies_arriving_in_later_batches(spark, odd, tmp_path):
    from docshift.sources.sinks import read_or_empty
    from docshift.streaming.logs import TARGET_SCHEMA, migrate_log_stream
    from docshift.plans.logs import LOG_COLUMNS

    source = tmp_path / "in"
    logs = odd.read("item_logs")
    logs.filter(F.substring("_id", -1, 1).isin("0", "1", "2", "3", "4", "5", "6", "7")).coalesce(1) \
        .write.parquet(str(source / "a"))
    # the second file repeats every line of the first, as a resumed export does
    logs.coalesce(1).write.parquet(str(source / "b"))
    m = odd.logs
    migrate_log_stream(
        spark, str(source) + "/*", item_ids=m.item_ids, blobs=m.blobs,
        attachment_ids=m.attachments.select("uuid", F.col("id").alias("attachment_id")),
        cutoff=odd.cutoffs.log_cutoff, target=str(tmp_path / "log"), checkpoint=str(tmp_path / "ckpt"),
        files_per_batch=1,
    )
    got = read_or_empty(spark, str(tmp_path / "log"), TARGET_SCHEMA).select(*LOG_COLUMNS)
    cols = ["uuid", "item_id", "log_level", "attachment_id"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(
        tuple(r) for r in m.log_table.select(*cols).collect()
    )


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ms=st.lists(st.integers(-10**11, 10**13), min_size=1, max_size=40), n=st.integers(1, 20))
def test_time_slices_match_the_formula(spark, ms, n):
    from docshift.operators.filters import time_slices

    df = spark.createDataFrame([(i, v) for i, v in enumerate(ms)], "k int, ms bigint").withColumn(
        "ts", F.timestamp_millis("ms")
    )
    got = {r.k: r.slice for r in time_slices(df, "ts", n).collect()}
    lo, width = min(ms), (max(ms) - min(ms)) // n + 1
    assert got == {i: (v - lo) // width for i, v in enumerate(ms)}
    assert all(0 <= s < n for s in got.values())
