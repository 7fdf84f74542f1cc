"""Loads that are continued or repeated: later exports, saved ids, unfinished child rows, verification."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docshift.operators.ids import continue_ids
from docshift.plans.context import Migration
from docshift.plans.loads import complete_child_rows, missing_child_rows, top_up_target
from docshift.sources.collections import scan_target
from docshift.sources.id_maps import load_id_maps, save_id_maps
from docshift.sources.sinks import write_table

TABLES = ("users", "project", "launch", "test_item", "item_attribute", "statistics", "log")


def rows(spark, target, table):
    return Counter(str(r) for r in scan_target(spark, target, table).collect())


@pytest.fixture(scope="module")
def export(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def clean(spark, export, tmp_path_factory):
    """A complete target, and the run that made it."""
    target, m = str(tmp_path_factory.mktemp("clean")), Migration(spark, export)
    tables = (m.users, m.projects, m.launches, m.items.all_items, m.tags, m.statistics, m.logs.log_table)
    for name, df in zip(TABLES, tables):
        write_table(df, target, name)
    return target, m


def test_rows_of_a_later_export_continue_the_ids(spark, export, clean, tmp_path):
    full, m = clean
    target = str(tmp_path)
    loaded = scan_target(spark, full, "users").filter("id % 2 = 0").withColumn("id", F.col("id") + 500)
    write_table(loaded, target, "users")
    for table in ("project", "launch", "test_item"):
        write_table(scan_target(spark, full, table).limit(0), target, table)
    top_up_target(spark, export, target)
    users = {r.login: r.id for r in scan_target(spark, target, "users").collect()}
    old = {r.login: r.id for r in loaded.collect()}
    new = sorted(set(users) - set(old))
    assert new and {k: users[k] for k in old} == old
    assert [users[k] for k in new] == list(range(max(old.values()) + 1, max(old.values()) + 1 + len(new)))
    by_launch = {r.uuid: r.user_id for r in scan_target(spark, target, "launch").collect()}
    owners = {r._id: r.userRef for r in m.read("launches").collect()}
    assert by_launch and all(by_launch[k] == users.get(owners[k]) for k in by_launch)
    saved = {(r.kind, r.source_id): r.id for r in load_id_maps(spark, f"{target}/_id_maps").collect()}
    assert all(saved["user", k] == v for k, v in users.items())


def test_stopped_saving_leaves_the_old_id_maps(spark, tmp_path):
    path = str(tmp_path / "maps")
    maps = lambda *found: spark.createDataFrame(found, "kind string, source_id string, id long")
    load = lambda: {(r.kind, r.source_id): r.id for r in load_id_maps(spark, path).collect()}
    assert load_id_maps(spark, path) is None
    save_id_maps(maps(("user", "a", 1), ("launch", "a", 7)), path)
    broken = maps(("user", "a", 2)).withColumn("id", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        save_id_maps(broken, path)
    assert load() == {("user", "a"): 1, ("launch", "a"): 7}
    save_id_maps(maps(("user", "a", 3), ("user", "b", 4)), path)
    assert load() == {("user", "a"): 3, ("user", "b"): 4, ("launch", "a"): 7}


def test_saved_ids_are_kept_when_the_export_changes(spark, export, clean):
    _, m = clean
    known = m.id_maps().filter(F.xxhash64("source_id") % 2 == 0).withColumn("id", F.col("id") + 10_000)
    again = Migration(spark, export, known_ids=known)
    for kind in ("launch", "item", "filter", "tracker"):
        of = lambda run: {r.source_id: r.id for r in run.id_maps().filter(F.col("kind") == kind).collect()}
        first, second = of(m), of(again)
        kept = {r.source_id: r.id for r in known.filter(F.col("kind") == kind).collect()}
        assert second.keys() == first.keys() and len(set(second.values())) == len(second), kind
        assert {k: second[k] for k in kept} == kept, kind


def test_ids_without_known_rows_start_at_one(spark):
    df = spark.createDataFrame([("b",), ("a",)], "k string")
    known = spark.createDataFrame([], "k string, id long")
    assert {r.k: r.id for r in continue_ids(df, ["k"], known).collect()} == {"a": 1, "b": 2}


def test_repeated_tags_are_completed_by_number(spark):
    schema = "launch_id long, item_id long, value string"
    wanted = [(1, None, "x")] * 3 + [(None, 1, "x"), (None, 1, None), (None, 1, None), (2, None, "y")]
    loaded = [(1, None, "x"), (None, 1, None), (2, None, "y")]
    missing = missing_child_rows(spark.createDataFrame(wanted, schema), spark.createDataFrame(loaded, schema))
    assert Counter(map(tuple, missing.collect())) == Counter(wanted) - Counter(loaded)
