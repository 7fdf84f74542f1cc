"""Restartable loads: item loads by level, resumed loads, and later exports added to a loaded target.

The level-by-level load writes each level's own folder in overwrite mode and records progress only
after the write finished.  All others compare keys or row counts with the target first and add only
what it lacks, so a repeated run adds nothing.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.plans.context import Cutoffs, Migration
from docshift.plans.items import ITEM_COLUMNS, ItemTables
from docshift.session import materialize
from docshift.sources.collections import scan_target
from docshift.sources.id_maps import save_id_maps
from docshift.sources.sinks import append_new_rows, read_or_empty, upsert_id_map, write_table

PROGRESS_SCHEMA = "last_depth int"


def last_finished_depth(spark: SparkSession, target_dir: str) -> int:
    """The deepest level already loaded, or -1."""
    progress = read_or_empty(spark, os.path.join(target_dir, "_progress"), PROGRESS_SCHEMA)
    row = progress.agg(F.max("last_depth")).first()
    return -1 if row is None or row[0] is None else int(row[0])


def load_items_by_depth(
    spark: SparkSession, items: ItemTables, target_dir: str, max_depth: int | None = None
) -> DataFrame:
    """Load items one tree level at a time, parents before children, and return the loaded table.

    Ids, parents and paths come from the run's single numbering, so a level
    loaded in an earlier, stopped run is identical to the same level loaded
    now.  Levels up to the recorded progress are skipped; each level is
    written to ``test_item/depth=<d>`` in overwrite mode, then progress is
    recorded.
    """
    done = last_finished_depth(spark, target_dir)
    # computed once and laid out by depth, so each level below reads only its own folder
    table = materialize(items.all_items_by_depth.filter(F.col("depth") > done), "items-by-depth", "depth")
    if max_depth is None:
        deepest = table.agg(F.max("depth")).first()[0]
        max_depth = done if deepest is None else int(deepest)
    for depth in range(done + 1, max_depth + 1):
        level = table.filter(F.col("depth") == depth).drop("depth")
        level.write.mode("overwrite").parquet(os.path.join(target_dir, "test_item", f"depth={depth}"))
        spark.createDataFrame([(depth,)], PROGRESS_SCHEMA).write.mode("overwrite").parquet(
            os.path.join(target_dir, "_progress")
        )
    loaded = os.path.join(target_dir, "test_item")
    if max_depth < 0:
        return items.all_items_by_depth.drop("depth").filter(F.lit(False))
    return spark.read.parquet(loaded).select(*ITEM_COLUMNS)


def merge_id_maps(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(kind, source_id, id)``: every key of either map once, the new entry winning."""
    return upsert_id_map(old.select("kind", "source_id", "id"), new.select("kind", "source_id", "id"),
                         ["kind", "source_id"])


#: Tables that are topped up, parents first: name, key and id column, and the kind of their ids.
TOPPED_UP = [("users", "login", "id", "user"), ("project", "name", "id", "project"),
             ("launch", "uuid", "id", "launch"), ("test_item", "uuid", "item_id", "item")]


def ids_in_target(spark: SparkSession, target_dir: str) -> DataFrame:
    """``(kind, source_id, id)`` of the users, projects, launches and items that a target holds."""
    found = [
        scan_target(spark, target_dir, table).select(F.lit(kind).alias("kind"), F.col(key).alias("source_id"), F.col(id_col).alias("id"))
        for table, key, id_col, kind in TOPPED_UP
    ]
    return reduce(DataFrame.unionByName, found)


def top_up_target(spark: SparkSession, source_dir: str, target_dir: str, cutoffs: Cutoffs | None = None) -> None:
    """Add what an export has and a loaded target lacks: users, projects, launches, then items.

    Rows in the target stay as they are.  New ones are numbered on from the greatest id of their
    table, and refer to old and new rows by the ids that those have in the target.  The ids of all are
    saved under ``_id_maps`` in the target, for later runs.
    """
    known = materialize(ids_in_target(spark, target_dir), "target-ids", "kind")  # the tables grow below
    m = Migration(spark, source_dir, cutoffs, known_ids=known)
    for table, rows, key, kind in (
        ("users", m.users, "login", "user"), ("project", m.projects, "name", "project"),
        ("launch", m.launches, "uuid", "launch"), ("test_item", m.items.all_items, "uuid", "item"),
    ):
        loaded = known.filter(F.col("kind") == kind).select(F.col("source_id").alias(key))
        write_table(append_new_rows(rows, loaded, [key]), target_dir, table, mode="append")
    save_id_maps(ids_in_target(spark, target_dir), os.path.join(target_dir, "_id_maps"))


def missing_child_rows(computed: DataFrame, loaded: DataFrame, parents: Sequence[str] = ("launch_id", "item_id")) -> DataFrame:
    """Rows without a key of their own that a half-loaded table still lacks.

    Only parents with fewer rows than they should have are looked at row by row.  Equal rows of one
    parent count by number, so a repeated tag is neither merged nor added twice.
    """
    parent = F.struct(*parents).alias("parent")
    counted = lambda rows, n: rows.groupBy(parent).agg(F.count(F.lit(1)).alias(n))
    both = counted(computed, "wanted").join(counted(loaded, "there"), "parent", "left")
    short = materialize(both.filter("wanted > coalesce(there, 0)").select("parent", F.col("there").isNull().alias("empty")), "incomplete")
    of = lambda rows, which: rows.withColumn("parent", parent).join(short.filter(which), "parent", "left_semi").drop("parent")
    begun = of(computed, "not empty").exceptAll(of(loaded.select(*computed.columns), "not empty"))
    return of(computed, "empty").unionByName(begun)


def complete_child_rows(m: Migration, target_dir: str) -> None:
    """Add the tag and counter rows that a target lacks whose launches and items are all loaded."""
    for table, rows in (("item_attribute", m.tags), ("statistics", m.statistics)):
        loaded = read_or_empty(m.spark, os.path.join(target_dir, table), rows.schema)
        write_table(missing_child_rows(rows, loaded), target_dir, table, mode="append")
