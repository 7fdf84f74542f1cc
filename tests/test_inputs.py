"""Exports in MongoDB's extended JSON, counters with gaps, and files that cannot be stored."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.functions.columns import java_string_hash
from docshift.operators.reshape import unpivot_counters
from docshift.plans.files import thumbnail_of
from docshift.session import checkpoint_dir
from docshift.sources.blobs import copy_blobs
from docshift.sources.collections import parse_documents

SCHEMA = "_id string, number bigint, start_time timestamp, notes array<struct<at:timestamp,text:string>>"


def parsed(spark, *documents):
    lines = spark.createDataFrame([(json.dumps(d, separators=s),) for d in documents for s in ((",", ":"), (", ", ": "))], "value string")
    return parse_documents(lines, T.StructType.fromDDL(SCHEMA))


def test_extended_json_reads_like_plain_json(spark):
    text = '{"$oid":"kept as text"}'
    extended = {
        "_id": {"$oid": "5c"}, "number": {"$numberLong": "7"}, "start_time": {"$date": {"$numberLong": "1554076800123"}},
        "notes": [{"at": {"$date": "2019-04-01T00:00:00.123Z"}, "text": text}],
    }
    plain = {"_id": "5c", "number": 7, "start_time": "2019-04-01T00:00:00.123Z", "notes": [{"at": 1554076800123, "text": text}]}
    rows = parsed(spark, extended, plain).collect()
    assert len(rows) == 4 and all(r == rows[0] for r in rows)
    assert rows[0].number == 7 and rows[0].notes[0].text == text and rows[0].start_time.microsecond == 123000


def test_unreadable_date_is_an_error(spark):
    with pytest.raises(Exception, match="unreadable date"):
        parsed(spark, {"_id": "1", "start_time": "soon"}).collect()


def test_null_counter_group_keeps_the_others(spark):
    schema = "id int, statistics struct<executionCounter:map<string,int>,issueCounter:map<string,map<string,int>>>"
    df = spark.createDataFrame([(1, ({"total": 2}, {"noDefect": None, "productBug": {"PB001": 3}}))], schema)
    rows = unpivot_counters(df, ["id"], "statistics", {"productBug": "product_bug", "noDefect": "no_defect"}, "statistics$defects$")
    assert {r["count"] for r in rows.collect()} == {2, 3}


def test_string_hash_of_every_kind_of_character(spark):
    def wanted(text):
        h, units = 0, text.encode("utf-16-be")
        for i in range(0, len(units), 2):
            h = (31 * h + int.from_bytes(units[i : i + 2], "big")) % 2**32
        return h - 2**32 if h >= 2**31 else h

    texts = ["", "a", "auto:" * 40, "é漢", "🙂x🙂", "a" * 800]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", java_string_hash("t").alias("h")).collect()
    assert {r.t: r.h for r in rows} == {t: wanted(t) for t in texts}


def test_one_failing_file_stops_no_others(spark, tmp_path):
    (tmp_path / "taken").write_text("a file where a folder is needed")
    files = [("1/a.txt", b"x"), ("taken/b.txt", b"x"), ("1/", b"x"), ("../out.txt", b"x")]
    rows = {r.path: r for r in copy_blobs(spark.createDataFrame(files, "path string, content binary"), str(tmp_path)).collect()}
    assert rows["1/a.txt"].error is None and (tmp_path / "1" / "a.txt").read_bytes() == b"x"
    assert all(rows[p].error and rows[p].stored is None for p in ("taken/b.txt", "1/", "../out.txt"))


def test_thumbnail_names(spark):
    df = spark.createDataFrame([("a/b.png",), ("b.png",), ("a/",)], "p string").select(thumbnail_of(F.col("p")).alias("t"))
    assert [r.t for r in df.collect()] == ["a/thumbnail-b.png", "thumbnail-b.png", "a/thumbnail-"]


def test_cluster_without_checkpoint_folder_is_refused():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(Session())


# Documents made up for the tests: one with every kind of value, in the source database's extended form.
MESSAGE = 'He said: {"$date": "2019-01-01"}\n\t\\ "quoted" 🙂  end'
FULL_EXPORT = {
    "launches": [{
        "_id": {"$oid": "a1"}, "projectRef": "p", "name": "", "number": {"$numberLong": "9007199254740993"},
        "start_time": {"$date": {"$numberLong": "1554076800123"}}, "last_modified": {"$date": "2019-04-01T02:00:00.5+02:00"},
        "approximateDuration": {"$numberDouble": "12.5"}, "tags": ["x", None, '{"$oid":"y"}'],
        "statistics": {"executionCounter": {"total": {"$numberInt": "3"}, "$odd.key": 1}, "issueCounter": {"noDefect": {"total": 2}, "none": None}},
    }],
    "test_items": [{
        "_id": {"$oid": "b1"}, "launchRef": "a1", "start_time": {"$date": "2019-04-01T00:00:00Z"}, "path": [],
        "issue": {"externalSystemIssues": [{"ticketId": "T", "submitDate": {"$numberLong": "5"}}]},
        "retries": [{"_id": {"$oid": "r1"}, "has_childs": False, "start_time": {"$date": {"$numberLong": "-1"}}}],
    }],
    "item_logs": [{"_id": {"$oid": "c1"}, "testItemRef": "b1", "logMsg": MESSAGE, "level": {"log_level": 40000}}] * 2 + [{"_id": {"$oid": "c2"}, "logMsg": None}],
}


def json_export(folder, changed=None):
    for name, documents in FULL_EXPORT.items():
        lines = [json.dumps(d, ensure_ascii=False) for d in documents]
        (folder / f"{name}.json").write_text("\n\n".join(lines + ([changed[1]] if changed and changed[0] == name else [])), encoding="utf-8")
    return str(folder)


def test_each_value_is_taken_out_of_a_document_once(spark):
    lines = spark.createDataFrame([('{"at": {"$date": {"$numberLong": "5"}}}',)], "value string")
    documents = parse_documents(lines, T.StructType.fromDDL("at TIMESTAMP"))
    assert documents.select(F.unix_millis("at")).first()[0] == 5
    plan = documents._jdf.queryExecution().optimizedPlan().toString()
    # one look into $date, repeated by the one into $numberLong if that is absent
    assert plan.count("try_variant_get(") == 3, plan
