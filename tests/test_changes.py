"""Changes of launches and items that arrive while a target is in use."""

import os

from pyspark.sql import functions as F

from docshift.sources.collections import scan_collection
from docshift.streaming.changes import NOT_HELD, ChangedSources, as_it_stands, change_schema, record_changes, rows_by_source_id, update_target


def test_the_highest_change_counts_in_any_order(spark):
    rows = [("a", 2, False, "new"), ("a", 1, False, "old"), ("b", 1, False, "x"), ("b", 2, True, None), ("c", 3, None, None), ("a", 2, False, "new")]
    changes = spark.createDataFrame(rows, "_id string, change long, deleted boolean, name string")
    assert sorted(map(tuple, as_it_stands(changes).collect())) == [("a", "new"), ("c", None)]
    assert as_it_stands(changes.limit(0)).count() == 0


def test_documents_are_put_together_once_and_without_fields_that_no_table_holds(spark, tmp_path):
    rows = [("a", 1, "old", ["x"]), ("a", 2, "new", ["y"]), ("b", 1, "x", None)]
    changes = spark.createDataFrame(rows, "_id string, change long, name string, tags array<string>")
    changes.write.parquet(str(tmp_path / "launches"))
    m = ChangedSources(spark, "", str(tmp_path))
    launches = m.read("launches")
    assert sorted(launches.select("_id", "name", "tags").collect()) == [("a", "new", None), ("b", "x", None)]
    assert {"issue", "parameters", "statistics", "tags"} == set(NOT_HELD) <= set(m.read("test_items").columns)
    assert "Exchange" not in launches._jdf.queryExecution().executedPlan().toString()


def test_later_changes_update_rows_that_keep_their_ids(spark, data_dir, tmp_path):
    source, recorded, target = os.path.join(data_dir, "sf0.001"), str(tmp_path / "recorded"), str(tmp_path / "target")

    def arrive(name, documents, number, deleted=False):
        documents.withColumns({"change": F.lit(number).cast("long"), "deleted": F.lit(deleted)}).write.mode("append").parquet(str(tmp_path / name))
        record_changes(spark, str(tmp_path / name), recorded, name)

    launches, items = (scan_collection(spark, source, name) for name in ("launches", "test_items"))
    arrive("launches", launches, 1)
    arrive("test_items", items, 1)
    update_target(spark, source, recorded, target)
    ids = lambda: {r.uuid: r.id for r in spark.read.parquet(f"{target}/launch").collect()}
    before, rows = ids(), {(r.entity, r.uuid): r for r in rows_by_source_id(spark, target).collect()}
    assert len(before) > 2

    first, second = sorted(before)[:2]
    arrive("launches", launches.filter(F.col("_id") == first), 2, deleted=True)
    arrive("launches", launches.filter(F.col("_id") == second).withColumn("name", F.lit("renamed")), 2)
    record_changes(spark, str(tmp_path / "launches"), recorded, "launches")  # nothing new: adds nothing
    assert spark.read.schema(change_schema("launches")).parquet(f"{recorded}/launches").count() == launches.count() + 2
    update_target(spark, source, recorded, target)
    assert ids() == {uuid: i for uuid, i in before.items() if uuid != first}
    after = {(r.entity, r.uuid): r for r in rows_by_source_id(spark, target).collect()}
    assert after["launch", second].name == "renamed"
    gone = {uuid for (entity, uuid), r in rows.items() if r.launch_uuid == first}
    assert set(after) == {k for k, r in rows.items() if k != ("launch", first) and k[1] not in gone and r.retry_of_uuid not in gone}
