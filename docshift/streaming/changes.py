"""Keeping a target current while teams go on reporting.

Changes of launches and test items arrive as files of whole documents, each with the number of its
change.  A stream appends them to a log of changes, exactly once, and resumes where it stopped.  As
the highest number of a document counts, changes may come late, in any order and repeatedly.  The
tables are then built from the documents as they stand, and rows keep the ids that they have.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.operators.joins import skew_join
from docshift.plans.context import Cutoffs, Migration
from docshift.schemas import COLLECTIONS
from docshift.session import materialize
from docshift.sources.collections import scan_target
from docshift.sources.id_maps import load_id_maps, save_id_maps
from docshift.sources.sinks import read_or_empty, write_table

#: Collections whose changes are followed.
FOLLOWED = ("launches", "test_items")

#: Fields that the tables of launches and items do not hold.  They are the widest ones.
NOT_HELD = ("tags", "parameters", "statistics", "issue")


def change_schema(name: str) -> str:
    """A document with the number of its change; of a deleted one only ``_id`` is needed."""
    return f"{COLLECTIONS[name]}, change BIGINT, deleted BOOLEAN"


def record_changes(spark: SparkSession, source: str, changes: str, name: str, files_per_batch: int = 64) -> None:
    """Append all files that are new under ``source`` to the log of changes of one collection, and stop."""
    arriving = spark.readStream.schema(change_schema(name)).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    arriving.writeStream.format("parquet").option("checkpointLocation", f"{changes}/_progress/{name}").trigger(
        availableNow=True
    ).start(f"{changes}/{name}").awaitTermination()


def as_it_stands(changes: DataFrame) -> DataFrame:
    """The documents after all ``changes``: the one with the highest number of each id, unless that deletes it."""
    fields = [c for c in changes.columns if c != "change"]
    last = changes.groupBy(F.col("_id").alias("__id")).agg(F.max_by(F.struct(*fields), "change").alias("d"))
    return last.select("d.*").filter(~F.coalesce("deleted", F.lit(False))).drop("deleted")


class ChangedSources(Migration):
    """A run over the recorded changes of launches and test items, and an export of everything else.

    The changes start with an insert of each document, so these collections of the export are not read.
    Their documents are put together once, without the fields ``NOT_HELD``, which read as NULL.
    """

    def __init__(self, spark: SparkSession, source_dir: str, changes: str, cutoffs: Cutoffs | None = None, known_ids: DataFrame | None = None) -> None:
        super().__init__(spark, source_dir, cutoffs, known_ids=known_ids)
        self.changes = changes

    @cached_property
    def _current(self) -> dict[str, DataFrame]:
        return {name: self._standing(name) for name in FOLLOWED}

    def _standing(self, name: str) -> DataFrame:
        changes = read_or_empty(self.spark, f"{self.changes}/{name}", change_schema(name))
        absent = {f.name: F.lit(None).cast(f.dataType) for f in changes.schema if f.name in NOT_HELD}
        return materialize(as_it_stands(changes.drop(*absent)), f"current-{name}").withColumns(absent)

    def read(self, name: str) -> DataFrame:
        return self._current[name] if name in FOLLOWED else super().read(name)


def update_target(spark: SparkSession, source_dir: str, changes: str, target_dir: str, cutoffs: Cutoffs | None = None) -> None:
    """Bring the launches and items of a target to the state that the recorded changes give.

    Tables are replaced one by one and ids are saved first, so an update that stopped is simply repeated.
    """
    ids = f"{target_dir}/_id_maps"
    m = ChangedSources(spark, source_dir, changes, cutoffs, load_id_maps(spark, ids))
    launches = m.launches.select(F.lit("launch").alias("kind"), F.col("uuid").alias("source_id"), "id")
    items = m.items.ids.select(F.lit("item").alias("kind"), F.col("uuid").alias("source_id"), F.col("item_id").alias("id"))
    save_id_maps(launches.unionByName(items), ids)
    write_table(m.launches, target_dir, "launch")
    write_table(m.items.all_items, target_dir, "test_item")
    write_table(m.items.results, target_dir, "test_item_results")


def rows_by_source_id(spark: SparkSession, target_dir: str) -> DataFrame:
    """Launches and items of a target, which name each other by the ids of their documents."""
    launches, items = scan_target(spark, target_dir, "launch"), scan_target(spark, target_dir, "test_item")
    state = ["name", "status", "start_time", "end_time", "last_modified"]
    none = F.lit(None).cast("string")
    refs = ["launch_uuid", "parent_uuid", "retry_of_uuid"]
    found = items.join(scan_target(spark, target_dir, "test_item_results").withColumnRenamed("result_id", "item_id"), "item_id")
    for ref, named, key in [("launch", launches, "id"), ("parent", items, "item_id"), ("retry_of", items, "item_id")]:
        column = ref if ref == "retry_of" else f"{ref}_id"
        found = skew_join(found, named.select(F.col(key).alias(column), F.col("uuid").alias(f"{ref}_uuid")), [column], "left")
    return launches.select(F.lit("launch").alias("entity"), "uuid", *[none.alias(r) for r in refs], *state).unionByName(
        found.select(F.lit("item").alias("entity"), "uuid", *refs, *state)
    )
