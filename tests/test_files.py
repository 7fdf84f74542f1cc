"""File copies and thumbnails written by executor tasks."""

import hashlib
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from docshift import jobs
from docshift.plans.context import Migration
from docshift.sources.blobs import copy_blobs, file_faults, store_with_thumbnails, thumbnail_blobs

MANIFEST = "path string, content binary"


def _read(path):
    with open(path, "rb") as f:
        return f.read()


def test_copy_writes_bytes_and_checksums(spark, tmp_path):
    rows = [("p1/a/b.txt", b"hello"), ("p1/a/c.bin", bytes(range(256)) * 50), ("p2/empty", b""),
            ("p2/none", None), ("p3/ünicode name.txt", "été".encode())]
    status = {r.path: r for r in copy_blobs(spark.createDataFrame(rows, MANIFEST), str(tmp_path)).collect()}
    assert set(status) == {r[0] for r in rows}
    for path, content in rows:
        s = status[path]
        if content is None:
            assert (s.stored, s.bytes, s.md5, s.error) == (None, None, None, "no_content")
            assert not os.path.exists(os.path.join(tmp_path, path))
            continue
        assert s.error is None and s.bytes == len(content)
        assert s.md5 == hashlib.md5(content).hexdigest()
        assert _read(s.stored) == content


def test_copy_rerun_overwrites(spark, tmp_path):
    copy_blobs(spark.createDataFrame([("x/f", b"first version")], MANIFEST), str(tmp_path)).collect()
    again = copy_blobs(spark.createDataFrame([("x/f", b"second")], MANIFEST), str(tmp_path)).first()
    assert _read(again.stored) == b"second"
    assert os.listdir(os.path.join(tmp_path, "x")) == ["f"]


def test_thumbnails_with_a_failing_resizer(spark, tmp_path):
    def resize(data, size):
        if data.startswith(b"bad"):
            raise ValueError("not an image")
        return data[: size[0]]

    rows = [("t/ok", b"0123456789"), ("t/bad", b"bad bytes"), ("t/none", None)]
    status = {r.path: r for r in thumbnail_blobs(spark.createDataFrame(rows, MANIFEST), str(tmp_path), (4, 2), resize).collect()}
    assert _read(status["t/ok"].stored) == b"0123"
    assert (status["t/bad"].stored, status["t/bad"].error) == (None, "ValueError")
    assert not os.path.exists(os.path.join(tmp_path, "t", "bad"))
    assert status["t/none"].error == "no_content"


def test_thumbnails_without_resizer_store_nothing(spark, tmp_path):
    out = thumbnail_blobs(spark.createDataFrame([("t/x", b"abc")], MANIFEST), str(tmp_path), (4, 2), None).first()
    assert (out.stored, out.error) == (None, "no_resizer")
    assert not os.path.exists(os.path.join(tmp_path, "t"))


def test_relocated_files_match_their_source(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.docshift.storeRoot", str(tmp_path))
    try:
        status = jobs.relocate_blobs(spark, source)
        rows = status.collect()
    finally:
        spark.conf.unset("spark.docshift.storeRoot")
    assert rows
    blobs = pq.read_table(os.path.join(source, "blob_files.parquet"), columns=["_id", "content"]).to_pylist()
    source_md5 = {hashlib.md5(b["content"]).hexdigest() for b in blobs if b["content"] is not None}
    stored = [r for r in rows if r.stored is not None]
    assert stored
    for r in stored:
        data = _read(r.stored)
        assert hashlib.md5(data).hexdigest() == r.md5 and len(data) == r.bytes
        assert r.md5 in source_md5
    assert len({r.path for r in rows}) == len(rows)
    # the copy batch settings are restored after the copies ran
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000"


def test_copy_batches_are_small(spark, tmp_path):
    from docshift.session import session_settings
    from docshift.sources.blobs import file_batches

    def sizes(batches):
        import pyarrow as pa

        for b in batches:
            yield pa.RecordBatch.from_pydict({"n": [b.num_rows]})

    df = spark.range(1000).select(F.col("id").cast("string").alias("path"), F.lit(b"x").alias("content"))
    with session_settings(spark, file_batches(spark)):
        largest = df.repartition(1).mapInArrow(sizes, "n long").agg(F.max("n")).first()[0]
    assert largest <= 64


def test_files_without_a_usable_name_stay_in_the_plan(spark, data_dir):
    class Renamed(Migration):
        """The export with empty, folder-like and climbing file names put in."""

        def blobs(self, with_content=False):
            name = F.element_at(F.array(F.lit(""), F.lit("dir/"), F.lit("../x"), F.col("filename")), F.pmod(F.xxhash64("_id"), F.lit(4)).cast("int") + 1)
            return super().blobs(with_content).withColumn("filename", name)

    logs = Renamed(spark, os.path.join(data_dir, "odd")).logs
    stored = {r.uuid: r for r in logs.attachments.collect()}
    planned = {r.log_uuid: r.path for r in logs.manifest.collect()}
    assert {r.file_name for r in stored.values()} >= {"", "dir/", "../x"}
    assert planned.keys() == {k for k, r in stored.items() if r.file_name is not None and r.file_name != "../x" and r.safe_name}
    for k, r in stored.items():
        if r.file_name in ("", "dir/"):
            assert planned[k].endswith("/" + r.file_name) and r.path.endswith("/" + r.blob_id)


def test_faults_of_a_store_are_found_wherever_they_are(spark, tmp_path):
    contents = {"sound": b"abc", "gone": b"x", "longer": b"12", "swapped": b"ab", "empty": b"", "shared": b"same"}
    blobs = spark.createDataFrame([(k, bytearray(v)) for k, v in contents.items()], "_id string, content binary")
    stored = {
        "1/2/aa/bb/cc/dd/.hidden": b"abc", "longer": b"123", "1/_x y%20é": b"ba", "1/2/empty": b"",
        "users/a": b"same", "users/b": b"samE", "1/2/3/4/5/stray": b"?",
    }
    for path, content in stored.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    expected = spark.createDataFrame([
        ("1/2/aa/bb/cc/dd/.hidden", "sound"), ("1/gone", "gone"), ("longer", "longer"), ("1/_x y%20é", "swapped"),
        ("1/2/empty", "empty"), ("users/a", "shared"), ("users/b", "shared"),
    ], "path string, blob_id string")
    assert {tuple(r) for r in file_faults(expected, blobs, str(tmp_path)).collect()} == {
        ("1/gone", "missing", "gone", 1, None), ("longer", "changed", "longer", 2, 3),
        ("1/_x y%20é", "changed", "swapped", 2, 2), ("users/b", "changed", "shared", 4, 4),
        ("1/2/3/4/5/stray", "unknown", None, None, 1),
    }
    missing = file_faults(expected, blobs, str(tmp_path / "nowhere")).collect()
    assert len(missing) == 7 and {r.problem for r in missing} == {"missing"}


def test_files_and_thumbnails_are_stored_in_one_pass(spark, tmp_path):
    def first_bytes(content, size):
        if content.startswith(b"!"):
            raise TypeError("no image")
        return content[: size[0]]

    manifest = spark.createDataFrame(
        [("a", "t-a", b"12345"), ("b", None, b"text"), ("c", "t-c", b"!bad"), ("d", "t-d", None)],
        "path string, thumbnail_path string, content binary",
    )
    copied, thumbs = store_with_thumbnails(manifest, str(tmp_path), (2, 2), first_bytes)
    assert {(r.path, r.bytes, r.error) for r in copied.collect()} == {("a", 5, None), ("b", 4, None), ("c", 4, None), ("d", None, "no_content")}
    assert {(r.path, r.bytes, r.error) for r in thumbs.collect()} == {("t-a", 2, None), ("t-c", None, "TypeError"), ("t-d", None, "no_content")}
    assert {f: _read(tmp_path / f) for f in os.listdir(tmp_path) if not f.startswith(".")} == {"a": b"12345", "b": b"text", "c": b"!bad", "t-a": b"12"}
