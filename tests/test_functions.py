"""Column expressions and table operators on small rows built here."""

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from docshift.functions.columns import java_string_hash, recode, url_safe_base64
from docshift.functions.widget_options import options_json
from docshift.operators.filters import time_slices
from docshift.operators.ids import assign_ids, number_within
from docshift.operators.joins import skew_join
from docshift.operators.reshape import unpivot_counters
from docshift.plans.files import attachment_path, route_buckets, safe_file_name, thumbnail_of
from docshift.seeds import DEFECT_GROUPS


def java_hash(text):
    h = 0
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_java_string_hash_known_values(spark):
    cases = {"": 0, "Aa": 2112, "BB": 2112, "polygenelubricants": -2147483648, "тест": 33542036,
             "a😀": 1866116, "hello": 99162322, "a": 97}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r["s"]: r["h"] for r in df.select("s", java_string_hash("s").alias("h")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_java_string_hash_matches_brute_force(spark):
    texts = ["x" * 200, "Ünïcödé ✓ 中文", " padded ", "\t\n", "🙂🙃" * 7, "a" * 7 + "Z"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", java_string_hash("s").alias("h")).collect():
        assert r["h"] == java_hash(r["s"])


def test_url_safe_base64_has_no_padding_or_breaks(spark):
    long_path = "/data/storage/" + "segment/" * 20 + "file.png"
    df = spark.createDataFrame([("/data/storage/users/alice",), (long_path,)], "p string")
    ids = [r[0] for r in df.select(url_safe_base64("p")).collect()]
    assert ids[0] == "L2RhdGEvc3RvcmFnZS91c2Vycy9hbGljZQ"
    assert "\n" not in ids[1] and "=" not in ids[1] and "+" not in ids[1] and "/" not in ids[1]


def test_route_buckets_examples(spark):
    paths = spark.createDataFrame([("7/a/b.png",), ("users/alice",), ("x.txt",)], "path string")
    got = {tuple(r) for r in route_buckets(paths).collect()}
    assert got == {("7/a/b.png", "prj-7", "a/b.png"), ("users/alice", "prj-users", "alice"),
                   ("x.txt", "rp-bucket", "x.txt")}


def test_file_name_safety_and_thumbnail(spark):
    df = spark.createDataFrame(
        [("a.png",), ("../../x.png",), ("/etc/passwd",), (None,), ("dir/b.png",), ("a..b.png",)], "n string"
    )
    got = {r["n"]: r["ok"] for r in df.select("n", safe_file_name(F.col("n")).alias("ok")).collect()}
    assert got == {"a.png": True, "../../x.png": False, "/etc/passwd": False, None: False,
                   "dir/b.png": True, "a..b.png": True}
    t = spark.createDataFrame([("1/2/x/y.png",)], "p string").select(thumbnail_of(F.col("p"))).first()[0]
    assert t == "1/2/x/thumbnail-y.png"


def test_attachment_path_layout(spark):
    import hashlib
    from datetime import datetime, timezone

    df = spark.createDataFrame(
        [(7, datetime(2019, 4, 1, 23, 30, tzinfo=timezone.utc), "5c0000000000000000000001", "f.txt")],
        "pid bigint, up timestamp, uuid string, name string",
    )
    path = df.select(attachment_path(F.col("pid"), F.col("up"), F.col("uuid"), F.col("name"))).first()[0]
    h = hashlib.md5(b"5c0000000000000000000001").hexdigest()
    assert path == f"7/91/{h[:2]}/{h[2:4]}/{h[4:6]}/{h[6:]}/f.txt"


def test_time_slices_examples(spark):
    rows = [(i, i) for i in range(0, 101)]
    df = spark.createDataFrame(rows, "k int, ms bigint").withColumn("ts", F.timestamp_millis("ms"))
    out = {r["k"]: r["slice"] for r in time_slices(df, "ts", 12).collect()}
    assert out[0] == 0 and out[8] == 0 and out[9] == 1 and out[99] == 11 and out[100] == 11
    few = spark.createDataFrame([(i, i) for i in range(6)], "k int, ms bigint").withColumn("ts", F.timestamp_millis("ms"))
    assert sorted({r["slice"] for r in time_slices(few, "ts", 12).collect()}) == [0, 1, 2, 3, 4, 5]


def test_assign_ids_equals_row_number(spark):
    keys = [f"{i * 7919 % 1000:04d}-{i}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    got = {r["k"]: r["id"] for r in assign_ids(df, ["k"]).collect()}
    want = {k: i + 1 for i, k in enumerate(sorted(keys))}
    assert got == want


def test_number_within_equals_window(spark):
    rows = [("hot" if i % 3 else f"g{i % 5}", i * 37 % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, o int").dropDuplicates(["g", "o"])
    got = {(r["g"], r["o"]): r["n"] for r in number_within(df, ["g"], ["o"], "n", start=1).collect()}
    w = Window.partitionBy("g").orderBy("o")
    want = {(r["g"], r["o"]): r["n"] for r in df.select("g", "o", F.row_number().over(w).alias("n")).collect()}
    assert got == want


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("unique", [True, False])
def test_skew_join_equals_plain_join(spark, how, unique):
    left_rows = [("hot", i) for i in range(50)] + [(None, 100 + i) for i in range(5)] + \
                [(f"k{i % 7}", 200 + i) for i in range(20)] + [("missing", 999)]
    right_rows = [("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(7)]
    if not unique:
        right_rows += [("hot", "H2"), ("k1", "v1b")]
    left = spark.createDataFrame(left_rows, "k string, x int")
    right = spark.createDataFrame(right_rows, "k string, v string")
    got = sorted(map(tuple, skew_join(left, right, ["k"], how, hot_rows=5, right_unique=unique).collect()),
                 key=str)
    want = sorted(map(tuple, left.join(right, ["k"], how).collect()), key=str)
    assert got == want


def test_unpivot_counters_positive_only(spark):
    df = spark.createDataFrame(
        [(1, {"total": 3, "passed": 2, "failed": 1, "skipped": 0},
          {"productBug": {"total": 1, "PB001": 0, "PB_X": 1}, "weird": {"total": 5}}),
         (2, None, None)],
        "id int, ex map<string,int>, iss map<string,map<string,int>>",
    ).select("id", F.struct(F.col("ex").alias("executionCounter"), F.col("iss").alias("issueCounter")).alias("st"))
    got = {(r["field"], r["count"]) for r in unpivot_counters(df, ["id"], "st", DEFECT_GROUPS).collect()}
    assert got == {("total", 3), ("passed", 2), ("failed", 1),
                   ("statistics$defects$product_bug$total", 1), ("statistics$defects$product_bug$pb_x", 1)}


def test_recode_pass_through_and_null(spark):
    df = spark.createDataFrame([("tags",), ("other",), (None,)], "v string")
    got = [tuple(r) for r in df.select(recode("v", {"tags": "attributeValue"}),
                                       recode("v", {"tags": "attributeValue"}, keep_unknown=False)).collect()]
    assert got == [("attributeValue", "attributeValue"), ("other", None), (None, None)]


OPTION_CASES = [
    ("overall_statistics", {"viewMode": ["donut"]}, {"latest": False, "viewMode": "panel"}),
    ("overall_statistics", {"latest": [], "viewMode": ["donut"]}, {"latest": True, "viewMode": "donut"}),
    ("statistic_trend", {"timeline": ["DAY"], "x": ["1"]},
     {"timeline": "day", "x": ["1"], "viewMode": "bar", "zoom": False}),
    ("statistic_trend", {"viewMode": ["AREACHARTMODE"]}, {"viewMode": "area-spline", "zoom": False}),
    ("activity_stream", {"userRef": ["a", "b"], "actionType": ["create_bts", "zzz"]},
     {"userRef": "a,b", "actionType": ["createIntegration", None]}),
    ("cases_trend", None, {}),
    ("investigated_trend", {"timeline": ["WEEK", "DAY"]}, {"timeline": "week"}),
    ("most_failed_test_cases", {"include_methods": ["x"], "launchNameFilter": ["n1", "n2"]},
     {"includeMethods": True, "launchNameFilter": "n1"}),
    ("flaky_test_cases", {"a": ["1"]}, {"a": ["1"], "includeMethods": False}),
    ("launches_duration_chart", {"x": ["1"]}, {"latest": False}),
    ("launches_duration_chart", {"latest": ["1"], "x": ["1"]}, {"latest": True, "x": ["1"]}),
    ("passing_rate_summary", {"viewMode": ["PieChartMode"]}, {"viewMode": "pie"}),
    ("passing_rate_summary", {}, {"viewMode": "bar"}),
    ("passing_rate_summary", {"viewMode": ["donut"]}, {"viewMode": ["donut"]}),
    ("passing_rate_per_launch", {"launchNameFilter": ["l1"], "viewMode": ["barMode"]},
     {"launchNameFilter": "l1", "viewMode": "bar"}),
    ("unique_bug_table", {"x": ["1"]}, {"latest": False}),
    ("pie_chart", {"x": ["1"]}, {}),
    (None, {"x": ["1"]}, {}),
]


def test_widget_option_rules(spark):
    df = spark.createDataFrame(
        [(i, t, o) for i, (t, o, _) in enumerate(OPTION_CASES)], "i int, t string, o map<string,array<string>>"
    )
    got = {r["i"]: json.loads(r["j"]) for r in df.select("i", options_json(F.col("t"), F.col("o")).alias("j")).collect()}
    for i, (_, _, want) in enumerate(OPTION_CASES):
        assert got[i] == {"options": want}, OPTION_CASES[i]


def test_drop_copies_keeps_one_row_per_key(spark):
    from docshift.operators.aggregates import drop_copies

    rows = [(f"k{i % 50}", i % 50, "x" * (i % 50)) for i in range(50)] + [("k3", 3, "xxx")] * 3 + [("k7", 7, "x" * 7)]
    df = spark.createDataFrame(rows, "k string, n int, t string").repartition(5)
    got = sorted(tuple(r) for r in drop_copies(df, "k").collect())
    assert got == sorted(set(rows))


def test_drop_copies_over_the_bound_still_removes_copies(spark):
    from docshift.operators.aggregates import COPY_KEYS_CONF, drop_copies

    rows = [(f"k{i % 10}", i % 10) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, n int")
    spark.conf.set(COPY_KEYS_CONF, "2")
    try:
        got = sorted(tuple(r) for r in drop_copies(df, "k").collect())
    finally:
        spark.conf.unset(COPY_KEYS_CONF)
    assert got == sorted(set(rows))


def test_missing_child_rows_are_a_multiset_difference(spark):
    from collections import Counter

    from docshift.plans.loads import missing_child_rows

    # one issue mentioning the same ticket twice gives two identical link rows
    computed = spark.createDataFrame([(1, 10), (1, 10), (2, 10), (3, 11)], "issue_id long, ticket_id long")
    loaded = spark.createDataFrame([(1, 10), (3, 11)], "issue_id long, ticket_id long")
    missing = missing_child_rows(computed, loaded, ["issue_id"])
    assert Counter(tuple(r) for r in missing.collect()) == Counter([(1, 10), (2, 10)])
    done = Counter(tuple(r) for r in missing.unionByName(loaded).collect())
    assert done == Counter(tuple(r) for r in computed.collect())


def test_upsert_id_map_new_entry_wins(spark):
    from docshift.sources.sinks import upsert_id_map

    old = spark.createDataFrame([("filter", "a", 1), ("filter", "b", 2), ("widget", "a", 3)], "kind string, source_id string, id long")
    new = spark.createDataFrame([("filter", "b", 20), ("widget", "c", 30)], "kind string, source_id string, id long")
    got = sorted(tuple(r) for r in upsert_id_map(old, new, ["kind", "source_id"]).collect())
    assert got == [("filter", "a", 1), ("filter", "b", 20), ("widget", "a", 3), ("widget", "c", 30)]


def test_resolve_required_splits_kept_and_orphans(spark):
    from docshift.operators.joins import resolve_required

    # "p1" is hot for the test session (more than 3 rows)
    rows = [(i, "p1") for i in range(8)] + [(8, "p2"), (9, "gone"), (10, None), (11, "gone")]
    df = spark.createDataFrame(rows, "n int, project_name string")
    ids = spark.createDataFrame([("p1", 1), ("p2", 2), ("p3", 3)], "name string, id long")
    kept, orphans = resolve_required(df, "project_name", ids, "name", {"id": "project_id"})
    got = sorted((r.n, r.project_id) for r in kept.collect())
    assert got == [(i, 1) for i in range(8)] + [(8, 2)]
    assert sorted(r.n for r in orphans.collect()) == [9, 10, 11]


def test_dimension_join_both_routes_match_a_plain_join(spark):
    from docshift.operators.joins import dimension_join

    left = spark.createDataFrame([(i, f"k{i % 4}" if i % 7 else None) for i in range(60)], "n int, k string")
    dim = spark.createDataFrame([("k0", 0), ("k1", 1), ("k2", 2), ("k9", 9)], "k string, v int")
    for how in ("inner", "left"):
        want = sorted(tuple(r) for r in left.join(dim, "k", how).select("n", "v").collect())
        small = dimension_join(left, dim, ["k"], how)
        large = dimension_join(left, dim, ["k"], how, max_rows=1)
        for got in (small, large):
            assert sorted(tuple(r) for r in got.select("n", "v").collect()) == want
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
