"""Table operators against brute-force Python results on rows built here."""

import datetime as dt
import itertools
import json

from pyspark.sql import functions as F

from docshift.functions.columns import (
    compose_label,
    edit_document,
    normalize_times,
    with_case_key,
    with_duration,
    with_epoch_millis,
)
from docshift.operators.aggregates import order_by_key, top_row
from docshift.operators.filters import fill_defaults, map_columns
from docshift.operators.joins import fan_out_members
from docshift.operators.reshape import rewrite_lists
from docshift.plans.files import with_file_ids

UTC = dt.timezone.utc


def test_map_columns_reads_nested_fields_and_constants(spark):
    df = spark.createDataFrame([("a", ("x", 1)), ("b", None)], "id string, s struct<k: string, n: int>")
    out = map_columns(df, {"key": "id", "inner": "s.k", "kind": F.lit("doc")})
    assert out.columns == ["key", "inner", "kind"]
    assert sorted(tuple(r) for r in out.collect()) == [("a", "x", "doc"), ("b", None, "doc")]


def test_fill_defaults_only_touches_nulls(spark):
    df = spark.createDataFrame([(1, None, None), (2, "v", 5)], "id int, s string, n int")
    rows = {r.id: (r.s, r.n) for r in fill_defaults(df, {"s": "", "n": 30000}).collect()}
    assert rows == {1: ("", 30000), 2: ("v", 5)}


def test_order_by_key_and_top_row(spark):
    data = [(i, (i * 7919) % 101, None if i % 13 == 0 else float((i * 31) % 17)) for i in range(300)]
    df = spark.createDataFrame(data, "id int, k int, v double").repartition(7)
    assert [r.k for r in order_by_key(df, "k").collect()] == sorted(k for _, k, _ in data)
    best = top_row(df, "v", descending=True, tie_break="id").first()
    expected = min((r for r in data if r[2] is not None), key=lambda r: (-r[2], r[0]))
    assert (best.id, best.v) == (expected[0], expected[2])
    low = top_row(df, "v", tie_break="id").first()
    expected = min((r for r in data if r[2] is not None), key=lambda r: (r[2], r[0]))
    assert low.id == expected[0]


def test_rewrite_lists(spark):
    df = spark.createDataFrame([(["a", "b", None],), ([],), (None,)], "l array<string>")
    joined = [r[0] for r in df.select(rewrite_lists("l", ",")).collect()]
    assert joined == ["a,b", "", None]
    recoded = [r[0] for r in df.select(rewrite_lists("l", mapping={"a": "A"})).collect()]
    assert recoded == [["A", None, None], [], None]


def test_fan_out_members_matches_all_pairs(spark):
    # group 1 is hot (the test session treats more than 3 rows of a key as hot)
    entities = [(e, 1 if e < 8 else 2 if e < 10 else 3, e % 4) for e in range(12)]
    members = [(g, u) for g in (1, 2) for u in range(6)] + [(4, 0)]
    ents = spark.createDataFrame(entities, "id int, project_id int, owner_id int")
    mems = spark.createDataFrame(members, "project_id int, user_id int")
    got = sorted(tuple(r) for r in fan_out_members(ents, mems, "project_id", "owner_id", "user_id")
                 .select("id", "project_id", "user_id").collect())
    expected = sorted((e, g, u) for (e, g, o), (g2, u) in itertools.product(entities, members) if g == g2 and u != o)
    assert got == expected


def test_normalize_times(spark):
    df = spark.createDataFrame(
        [(1_546_300_800_123, dt.date(2019, 1, 1), dt.datetime(2019, 1, 1, 12, tzinfo=UTC)), (None, None, None)],
        "ms long, d date, ts timestamp",
    )
    out = normalize_times(df, ["ms", "d", "ts"])
    assert all(f.dataType.simpleString() == "timestamp" for f in out.schema.fields)
    row = out.select(*[F.unix_micros(c).alias(c) for c in ["ms", "d", "ts"]]).collect()
    assert tuple(row[0]) == (1_546_300_800_123_000, 1_546_300_800_000_000, 1_546_344_000_000_000)
    assert tuple(row[1]) == (None, None, None)


def test_epoch_millis_duration_and_case_key(spark):
    start = dt.datetime(2019, 1, 1, 0, 0, 0, tzinfo=UTC)
    df = spark.createDataFrame(
        [(start, start + dt.timedelta(seconds=1.5), "hello"), (start, None, ""), (start, start - dt.timedelta(seconds=2), None)],
        "s timestamp, e timestamp, u string",
    )
    rows = with_case_key(with_duration(df, "s", "e"), "u").collect()
    assert [r.duration for r in rows] == [1.5, None, -2.0]
    # the same 32-bit hash the JVM gives for these strings
    assert [r.test_case_id for r in rows] == [99162322, 0, None]
    millis = with_epoch_millis(df, ["s"]).first().s
    assert millis == 1_546_300_800_000


def test_compose_label_writes_null_parts(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None), (None, None)], "x string, y string")
    assert [r[0] for r in df.select(compose_label("%s %s", "x", "y")).collect()] == ["a b", "a null", "null null"]


def test_edit_document_keeps_unknown_keys(spark):
    df = spark.sql(
        "SELECT map('_id', parse_json('\"t1\"'), '_class', parse_json('\"x.Y\"'),"
        " 'accessKey', parse_json('\"k\"'), 'custom', parse_json('{\"a\": [1, 2]}')) AS doc"
    )
    edited = df.select(
        edit_document("doc", rename={"_id": "id", "accessKey": "oauthAccessKey", "absent": "never"},
                      drop=["_class"], put={"enabled": F.parse_json(F.lit("false"))}).alias("doc")
    )
    out = json.loads(edited.select(F.to_json("doc")).first()[0])
    assert out == {"id": "t1", "oauthAccessKey": "k", "custom": {"a": [1, 2]}, "enabled": False}


def test_with_file_ids(spark):
    df = spark.createDataFrame([("1/2/a.png",), (None,)], "path string")
    ids = [r.file_id for r in with_file_ids(df, public_root="/data/storage").collect()]
    import base64

    assert ids[0] == base64.urlsafe_b64encode(b"/data/storage/1/2/a.png").decode().rstrip("=")
    assert ids[1] is None
