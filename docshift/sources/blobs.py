"""Copying stored files to the target store on the executors, and checking what is stored there.

Bytes never pass through the driver: a manifest of ``(path, content)`` rows
is written by ``mapInArrow`` tasks straight to the target file system
(local, HDFS or object store, through ``pyarrow.fs``).  Target paths are
deterministic and writes overwrite, so a retried task rewrites the same
file instead of leaving a second copy.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.operators.joins import skew_join
from docshift.session import materialize, session_settings

COPY_SCHEMA = "path string, stored string, bytes bigint, md5 string, error string"

Resize = Callable[[bytes, tuple[int, int]], bytes]

ROWS_PER_BATCH_CONF = "spark.docshift.files.rowsPerBatch"
BYTES_PER_BATCH_CONF = "spark.docshift.files.bytesPerBatch"
DEFAULT_ROWS_PER_BATCH = 64
DEFAULT_BYTES_PER_BATCH = 64 * 1024 * 1024


def file_batches(spark) -> dict[str, str]:
    """Arrow batch limits for actions that ship file contents to Python.

    The default of 10,000 rows per Arrow batch would hold 10,000 files in
    one worker's memory; file copies run with small batches instead (rows
    and bytes, configurable).  Use with :func:`docshift.session.session_settings`.
    """
    rows = spark.conf.get(ROWS_PER_BATCH_CONF, str(DEFAULT_ROWS_PER_BATCH))
    size = spark.conf.get(BYTES_PER_BATCH_CONF, str(DEFAULT_BYTES_PER_BATCH))
    return {
        "spark.sql.execution.arrow.maxRecordsPerBatch": rows,
        "spark.sql.execution.arrow.maxBytesPerBatch": size,
    }


def _store_opener():
    """``root -> (file system, path of the root in it)``, for functions that are shipped by value."""

    def open_store(root):
        from pyarrow import fs as _fs

        if root.startswith("file:"):
            return _fs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
        if "://" in root:
            return _fs.FileSystem.from_uri(root)
        return _fs.LocalFileSystem(), root

    return open_store


def _writer(root: str, outputs: dict[str, Callable[[bytes], bytes] | None]):
    """The executor-side copy function.

    ``outputs`` maps each column that holds a target path to what is done to the content before it
    is stored there; a NULL path stores nothing.  The function is self-contained (only ``pyarrow``
    and the standard library), so it is shipped by value and executors need no copy of this package.
    """
    open_store = _store_opener()

    def write(batches):
        import hashlib as _hashlib

        import pyarrow as _pa

        filesystem, base = open_store(root)
        schema = _pa.schema([("output", _pa.string()), ("path", _pa.string()), ("stored", _pa.string()),
                             ("bytes", _pa.int64()), ("md5", _pa.string()), ("error", _pa.string())])

        def store(path, data):
            target = base.rstrip("/") + "/" + path
            if ".." in path.split("/"):
                raise ValueError("the path leaves the store")
            filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
            with filesystem.open_output_stream(target) as stream:
                stream.write(data)
            return {"stored": target, "bytes": len(data), "md5": _hashlib.md5(data).hexdigest()}

        for batch in batches:
            contents, rows = batch.column("content"), []
            for i in range(batch.num_rows):
                content = contents[i].as_py()  # one file at a time in Python, so a batch of large files is not copied twice
                for output, change in outputs.items():
                    path = batch.column(output)[i].as_py()
                    if path is None:
                        continue
                    row = {"output": output, "path": path}
                    rows.append(row)
                    if content is None:
                        row["error"] = "no_content"
                        continue
                    try:
                        data = content if change is None else change(content)
                    except Exception as exc:  # whatever a resizer raises on bytes that are no image
                        row["error"] = type(exc).__name__
                        continue
                    try:
                        row.update(store(path, data))
                    except (OSError, ValueError) as exc:  # one file that cannot be stored stops no others
                        row["error"] = type(exc).__name__
            yield _pa.RecordBatch.from_pylist(rows, schema=schema)

    return write


def _store(manifest: DataFrame, root: str, outputs: dict[str, Callable[[bytes], bytes] | None]) -> DataFrame:
    return manifest.select(*outputs, "content").mapInArrow(_writer(root, outputs), f"output string, {COPY_SCHEMA}")


def copy_blobs(manifest: DataFrame, root: str) -> DataFrame:
    """Write each ``content`` to ``root/path``; one status row per file.

    ``manifest`` holds ``path`` and ``content`` (binary).  Returns
    ``(path, stored, bytes, md5, error)``; ``stored`` is the full target path.
    """
    return _store(manifest, root, {"path": None}).drop("output")


def thumbnail_blobs(manifest: DataFrame, root: str, size: tuple[int, int], resize: Resize | None) -> DataFrame:
    """Write a resized copy of each ``content`` to ``root/path``.

    ``resize(content, size)`` is supplied by the caller; when it raises (for
    instance on bytes that are not a decodable image) the row gets a NULL
    ``stored`` path and the error name, and nothing is written.  Without a
    resizer no thumbnail is stored.
    """
    if resize is None:
        return manifest.select(
            "path", F.lit(None).cast("string").alias("stored"), F.lit(None).cast("bigint").alias("bytes"),
            F.lit(None).cast("string").alias("md5"), F.lit("no_resizer").alias("error"),
        )
    return _store(manifest, root, {"path": lambda data: resize(data, size)}).drop("output")


def store_with_thumbnails(
    manifest: DataFrame, root: str, size: tuple[int, int], resize: Resize | None
) -> tuple[DataFrame, DataFrame]:
    """Copy files and store the thumbnails of those with a ``thumbnail_path``, reading each content once.

    ``manifest`` holds ``path``, ``thumbnail_path`` and ``content``.  Returns the status tables of
    :func:`copy_blobs` and :func:`thumbnail_blobs`, written to the checkpoint folder so that the copies
    run once.
    """
    with session_settings(manifest.sparkSession, file_batches(manifest.sparkSession)):
        if resize is None:
            copied = materialize(copy_blobs(manifest, root), "copied")
            images = manifest.filter(F.col("thumbnail_path").isNotNull()).select(F.col("thumbnail_path").alias("path"))
            return copied, materialize(thumbnail_blobs(images, root, size, None), "thumbnails")
        outputs = {"path": None, "thumbnail_path": lambda data: resize(data, size)}
        stored = materialize(_store(manifest, root, outputs), "copied")
    return tuple(stored.filter(F.col("output") == output).drop("output") for output in outputs)


def _lister(root: str, recursive: bool):
    """Lists the folders of its rows: files with their size, folders without one."""
    open_store = _store_opener()

    def entries(batches):
        import pyarrow as _pa
        from pyarrow import fs as _fs

        filesystem, base = open_store(root)
        base = base.rstrip("/")
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                selector = _fs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True, recursive=recursive)
                found = [f for f in filesystem.get_file_info(selector) if f.is_file or not recursive]
                yield _pa.RecordBatch.from_pydict(
                    {"path": [f.path[len(base):].lstrip("/") for f in found], "bytes": [f.size if f.is_file else None for f in found]},
                    schema=_pa.schema([("path", _pa.string()), ("bytes", _pa.int64())]),
                )

    return entries


def stored_files(spark: SparkSession, root: str, levels: int = 3) -> DataFrame:
    """``(path, bytes)`` of every file under ``root``, hidden ones too; a missing root has none.

    Executors list the folders.  The first ``levels`` levels are dealt out folder by folder, which
    splits the files of a large project too; each folder below is listed as a whole.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folders, found = spark.createDataFrame([("",)], "path string"), []
    for level in range(levels + 1):
        # a given number of tasks, as so few bytes would be dealt to a single one otherwise
        listing = folders.repartition(tasks).mapInArrow(_lister(root, level == levels), "path string, bytes bigint")
        listed = materialize(listing, "listed-files")
        found.append(listed.filter(F.col("bytes").isNotNull()))
        folders = listed.filter(F.col("bytes").isNull()).select("path")
    return reduce(DataFrame.unionByName, found)


def _hasher(root: str):
    open_store = _store_opener()

    def hashes(batches):
        import hashlib as _hashlib

        import pyarrow as _pa

        filesystem, base = open_store(root)
        for batch in batches:
            paths, sums = batch.column("path").to_pylist(), []
            for path in paths:
                digest = _hashlib.md5()
                with filesystem.open_input_stream(f"{base.rstrip('/')}/{path}") as stream:
                    while block := stream.read(8 * 1024 * 1024):
                        digest.update(block)
                sums.append(digest.hexdigest())
            yield _pa.RecordBatch.from_pydict(
                {"path": paths, "md5": sums}, schema=_pa.schema([("path", _pa.string()), ("md5", _pa.string())])
            )

    return hashes


def file_faults(expected: DataFrame, blobs: DataFrame, root: str) -> DataFrame:
    """``(path, problem, blob_id, expected_bytes, stored_bytes)`` of each path of a store that is at fault.

    ``expected`` names the blob ``(path, blob_id)`` that each path holds, ``blobs`` has the source files
    ``(_id, content)``.  A file is ``missing``, ``changed`` or ``unknown`` (not expected).  Stored files
    are read only where their length is right, in blocks; source files are hashed before they are joined.
    """
    spark = blobs.sparkSession
    source = blobs.select(
        F.col("_id").alias("blob_id"), F.octet_length("content").cast("bigint").alias("expected_bytes"), F.md5("content").alias("source_md5")
    )
    wanted = skew_join(expected.select("path", "blob_id"), source, ["blob_id"])
    stored = stored_files(spark, root).withColumnRenamed("bytes", "stored_bytes")
    compared = materialize(wanted.join(stored, "path", "full"), "compared-files")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    same_length = compared.filter(F.col("expected_bytes") == F.col("stored_bytes")).select("path")
    read = same_length.repartition(tasks).mapInArrow(_hasher(root), "path string, md5 string")
    problem = (
        F.when(F.col("stored_bytes").isNull(), "missing")
        .when(F.col("blob_id").isNull(), "unknown")
        .when(F.col("md5").isNull() | (F.col("md5") != F.col("source_md5")), "changed")
    )
    return compared.join(read, "path", "left").select(
        "path", problem.alias("problem"), "blob_id", "expected_bytes", "stored_bytes"
    ).filter(F.col("problem").isNotNull())


def default_resizer() -> Resize | None:
    """A Pillow-based resizer when Pillow is installed, else None."""
    try:
        from PIL import Image
    except ImportError:
        return None

    def resize(data: bytes, size: tuple[int, int]) -> bytes:
        import io

        with Image.open(io.BytesIO(data)) as img:
            img.thumbnail(size)
            out = io.BytesIO()
            img.save(out, format=img.format or "PNG")
            return out.getvalue()

    return resize
