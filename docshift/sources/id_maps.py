"""Saved id maps: which target id each source document has got, kept between runs.

Each saving writes a new folder and then adds its name to the list of versions.  A run that
stops while it saves leaves a folder that no version names, so the maps before stay in use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.sources.sinks import read_or_empty, upsert_id_map

_VERSIONS = "version int, folder string"
_MAPS = "source_id string, id bigint, kind string"


def _last_version(spark: SparkSession, path: str) -> tuple[int, str | None]:
    last = read_or_empty(spark, f"{path}/versions", _VERSIONS).orderBy(F.desc("version"), "folder").first()
    return (0, None) if last is None else tuple(last)


def load_id_maps(spark: SparkSession, path: str) -> DataFrame | None:
    """``(kind, source_id, id)`` as last saved under ``path``, or None before the first saving."""
    _, folder = _last_version(spark, path)
    return None if folder is None else spark.read.schema(_MAPS).parquet(f"{path}/{folder}").select("kind", "source_id", "id")


def save_id_maps(maps: DataFrame, path: str) -> None:
    """Save ``(kind, source_id, id)`` under ``path``, merged with the maps saved there; a new id replaces an old one."""
    spark = maps.sparkSession
    version, _ = _last_version(spark, path)
    saved = load_id_maps(spark, path)
    if saved is not None:
        maps = upsert_id_map(saved, maps, ["kind", "source_id"])
    folder = f"maps-{uuid.uuid4().hex}"
    maps.write.partitionBy("kind").parquet(f"{path}/{folder}")
    spark.createDataFrame([(version + 1, folder)], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")
