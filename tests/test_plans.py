"""Physical plans: cutoffs reach the scan, no Python in relational jobs, no single-task windows."""

import os

import pytest

from docshift import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def pre_numbering(name, spark, source):
    from docshift.plans.context import Migration
    from docshift.plans.launches import resolve_launches
    from docshift.plans.users import retained_users

    m = Migration(spark, source)
    if name == "launches":
        return resolve_launches(m.read("launches"), m.project_ids, m.user_ids, "2019-03-30")
    if name == "users":
        return retained_users(m.read("members"), "2019-03-30")
    raise KeyError(name)


@pytest.mark.parametrize("name, column", [("launches", "start_time"), ("users", "metaInfo.lastLogin")])
def test_cutoff_reaches_the_scan(spark, source, name, column):
    plan = plan_text(pre_numbering(name, spark, source))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(" + column in line for line in pushed), plan


def test_item_and_log_cutoffs_reach_the_scan(spark, source):
    from docshift.plans.context import Migration

    m = Migration(spark, source)
    items_plan = plan_text(m.items.candidates)
    assert any("GreaterThanOrEqual(start_time" in l for l in items_plan.splitlines() if "PushedFilters" in l)
    logs_plan = plan_text(m.logs.log_table)
    assert any("GreaterThanOrEqual(logTime" in l for l in logs_plan.splitlines() if "PushedFilters" in l)
    blob_scans = [l for l in plan_text(m.logs.blobs).splitlines() if "blob_files" in l and "FileScan" in l]
    assert blob_scans and all("content#" not in l and "content:binary" not in l for l in blob_scans)


@pytest.mark.parametrize("job, reads", [(jobs.migrate_logs, 1), (jobs.plan_blob_paths, 0), (jobs.orphan_rows, 0), (jobs.migration_rejects, 0)])
def test_log_texts_are_read_once_at_most(spark, source, job, reads):
    scans = [l for l in plan_text(job(spark, source)).splitlines() if "FileScan" in l and "item_logs" in l]
    assert len(scans) == reads and all("logMsg" in l for l in scans)


@pytest.mark.parametrize(
    "job", [jobs.migrate_items, jobs.migrate_logs, jobs.migrate_statistics, jobs.expand_acl, jobs.tickets,
            jobs.migrate_widgets]
)
def test_no_python_evaluation(spark, source, job):
    plan = plan_text(job(spark, source))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


@pytest.mark.parametrize("job", [jobs.migrate_launches, jobs.migrate_items, jobs.migrate_logs, jobs.expand_acl])
def test_no_unpartitioned_window_over_data(spark, source, job):
    plan = plan_text(job(spark, source))
    for line in plan.splitlines():
        if "Window [" in line and "partitionBy" not in line.replace(" ", ""):
            # the only global window allowed runs over per-partition counts
            assert "__part" in line, line




def test_stream_check_reads_only_touched_days(spark, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from docshift.streaming.logs import DAY_COLUMN, written_on_days

    target = str(tmp_path / "log")
    rows = [(f"u{i}", dt.date(2019, 4, 1 + i % 3)) for i in range(9)]
    spark.createDataFrame(rows, f"uuid string, {DAY_COLUMN} date").withColumn("log_time", F.current_timestamp()) \
        .write.partitionBy(DAY_COLUMN).parquet(target)
    df = written_on_days(spark, target, [dt.date(2019, 4, 2)])
    plan = plan_text(df)
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "PartitionFilters: [" in scan and DAY_COLUMN in scan.split("PartitionFilters: [")[1]
    assert sorted(r.uuid for r in df.collect()) == ["u1", "u4", "u7"]
