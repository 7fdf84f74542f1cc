"""Conversations, web archives and vectors against brute force and exact round trips."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from docshift.llm import chat_trees, vector_graph, warc_store


def test_format_reads_back_exactly():
    # made up: texts full of the format's own control strings
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\s><\\\\/s>\n<<SYS>>"), ("tool\n\\n", "x<"), ("", ""), ("system", "[/INST]\\")]
    text, spans = chat_trees.format_turns(turns)
    assert chat_trees.parse_turns(text) == turns
    assert [chat_trees.unescape(text[a:b]) for a, b in spans] == [turns[1][1]]


def test_best_branches_of_a_reply_tree(spark):
    rows = [(1, None, 1.0), (2, 1, 0.0), (3, 1, 5.0), (4, 3, 0.0), (5, 3, 9.0), (6, 99, None), (7, 8, 1.0), (8, 7, 1.0)]
    messages = spark.createDataFrame([(*r, "user", str(r[0])) for r in rows], "id long, parent long, score double, role string, text string")
    said = lambda found: {r.leaf: [t for _, t in chat_trees.parse_turns(r.formatted)] for r in found.collect()}
    assert said(chat_trees.format_trees(messages, 1)) == {5: ["1", "3", "5"], 6: ["6"]}
    assert said(chat_trees.format_trees(messages, None)) == {2: ["1", "2"], 4: ["1", "3", "4"], 5: ["1", "3", "5"], 6: ["6"]}


def test_archive_returns_every_payload(spark, tmp_path):
    long = "<p>é</p>\r\n\r\n" * 200
    rows = [(1, "http://a", long), (2, "http://b c\r\nX: y", long), (3, None, "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""), (6, "u", ""), (7, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc_store.write_archive(pages, str(tmp_path / "a"))
    records = warc_store.read_archive(spark, str(tmp_path / "a"))
    found = sorted(tuple(r) for r in warc_store.record_fields(records).collect())
    want = []
    for i, _, html in rows:
        payload = (html or "").encode()
        revisit = html == long and i != 7
        want.append((i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", 7 if revisit else None))
    assert found == sorted(want)
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == 3
    warc_store.export_warc(records.coalesce(1), str(tmp_path / "w"))
    data, at, n = next((tmp_path / "w").glob("part-*")).read_bytes(), 0, 0
    while at < len(data):  # records framed by their content length
        end = data.index(b"\r\n\r\n", at) + 4
        length = int(data[at:end].split(b"\r\nContent-Length: ")[1].split(b"\r\n")[0])
        assert data[end + length : end + length + 4] == b"\r\n\r\n"
        at, n = end + length + 4, n + 1
    assert n == len(rows)


def test_controls_of_a_url_keep_their_own_codes(spark, tmp_path):
    urls = ["http://a/" + c for c in ("\t", "\r\n", "\x7f", "\x00", " ", "é%20")]
    warc_store.write_archive(spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, html string"), str(tmp_path / "a"))
    uri = warc_store.header_value(F.col("header"), "WARC-Target-URI")
    found = {r[0] for r in warc_store.read_archive(spark, str(tmp_path / "a")).select(uri).collect()}
    assert found == {"http://a/" + c for c in ("%09", "%0D%0A", "%7F", "%00", "%20", "é%20")}


def test_graph_search_against_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[900:1200] = x[0]  # many copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_graph.nearest(vectors, vectors.filter("vec_id % 50 = 0")).toPandas()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q, got in found.groupby("query_id"):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        want = np.lexsort((np.arange(len(x)), -near))[:5]
        assert sorted(got["rank"]) == [1, 2, 3, 4, 5]
        hits += len(set(want) & set(got.vec_id))
    assert found.query_id.nunique() == 30 and hits >= 0.95 * 150
    few = vector_graph.nearest(vectors.filter("vec_id < 3"), vectors.filter("vec_id < 3"))
    assert few.count() == 6
