"""Reports for the days after a migration, on rows built here."""

import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from docshift.plans.reports import with_previous
from docshift.sources.sinks import write_split


def test_previous_rows_are_found_across_windows_and_not_across_groups(spark):
    random.seed(5)
    rows = [(random.choice(["a", "a", "a", "b", None]), random.choice([None, 1, 2, 3]), f"u{i:03}", random.choice("PF")) for i in range(120)]
    df = spark.createDataFrame(rows, "test string, at int, uuid string, status string")
    plain = df.withColumn("before", F.lag("status").over(Window.partitionBy("test").orderBy("at", "uuid")))
    for size in (1, 7, 1000):
        found = with_previous(df, ["test"], ["at", "uuid"], "status", "before", rows_per_window=size)
        assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect())), size
    assert with_previous(df.limit(0), ["test"], ["at", "uuid"], "status", "before").count() == 0


def test_a_large_project_is_written_as_several_bounded_files(spark, tmp_path):
    df = spark.range(1000).select("id", F.when(F.col("id") < 900, 1).when(F.col("id") < 990, 2).cast("bigint").alias("project_id"))
    back = write_split(df, str(tmp_path / "index"), ["project_id"], rows_per_file=100)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    folders = {f: sum(n.endswith(".parquet") for n in os.listdir(tmp_path / "index" / f)) for f in os.listdir(tmp_path / "index") if "=" in f}
    assert len(folders) == 3 and folders["project_id=1"] >= 9
