"""Token ids in fixed-width bit packing.

Ids are written with the fewest bits that the vocabulary needs.  A block is a
header followed by the packed ids of some whole documents in ascending order of
their ids; ``offsets`` says where each document starts.  All ids being equally
wide, any range can be unpacked with numpy without reading what stands before.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from docshift.llm.byte_bpe import PieceEncoder

MAGIC = b"PIDS"
_HEAD = struct.Struct("<4sBxxxQ")
#: Ids after which a block is closed at the end of a document.
BLOCK_IDS = 1 << 20


def width_for(vocabulary_size: int) -> int:
    """Fewest bits that hold every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """A block: magic bytes, width and number of ids, then the ids' bits, lowest first."""
    ids = np.ascontiguousarray(ids, "<u4")
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"an id needs more than {width} bits")
    if width in (8, 16, 32):
        bits = ids.astype(f"<u{width // 8}").tobytes()
    else:
        each = np.unpackbits(ids.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
        bits = np.packbits(each, bitorder="little").tobytes()
    return _HEAD.pack(MAGIC, width, len(ids)) + bits


def unpack(block: bytes, start: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``end`` of a block as unsigned 32-bit numbers; only their bytes are touched."""
    magic, width, count = _HEAD.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a block of packed ids")
    end = count if end is None else min(end, count)
    n = max(0, end - start)
    first, last = start * width, (start + n) * width
    raw = np.frombuffer(block, np.uint8, (last + 7) // 8 - first // 8, _HEAD.size + first // 8)
    if width in (8, 16, 32):
        return raw.view(f"<u{width // 8}").astype(np.uint32)
    bits = np.unpackbits(raw, bitorder="little")[first % 8 :][: n * width].reshape(n, width)
    full = np.zeros((n, 32), np.uint8)
    full[:, :width] = bits
    return np.packbits(full, axis=1, bitorder="little").view("<u4").ravel()


class FileTokenizer(PieceEncoder):
    """Encodes texts with a byte-level tokenizer file, each distinct piece of text once.

    The tokenizer splits a text with the same pattern before it encodes, so encoding
    the pieces alone gives the same ids.  Texts that hold the string of an added token
    go to the tokenizer whole, as it looks for those strings first.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def split(self, text: str) -> list[str]:
        return [text] if any(t in text for t in self.added) else super().split(text)

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        listed = list(pieces)
        found = self.tokenizer.encode_batch_fast(listed, add_special_tokens=False)
        return {p: array("I", f.ids).tobytes() for p, f in zip(listed, found)}


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_json: str) -> FileTokenizer:
    return FileTokenizer(tokenizer_json)


BLOCKS = "part int, first long, width int, keys array<long>, offsets array<long>, block binary"


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, key: str = "doc_id", text: str = "text", end_id: int = 0) -> None:
    """Encode every text, append ``end_id`` and write the packed ids under ``path`` in ascending key order.

    Files are numbered in key order (rows without a key first, equal keys by text), and each row of a
    file is one block with the keys of its documents, their offsets in the block and the number of ids
    before it in the file.  A null text gives only the end id.  Other columns are not read.  A task that
    is run again writes the same blocks, and only complete files are published.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())  # a megabyte or two

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        width = width_for(max(end_id + 1, tokenizer.tokenizer.get_vocab_size(with_added_tokens=True)))
        part, before = TaskContext.get().partitionId(), 0
        keys: list = []
        lengths: list[int] = []
        waiting: list[np.ndarray] = []
        size = 0

        def block() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            row = {"part": part, "first": before, "width": width, "keys": keys, "offsets": offsets.tolist(), "block": pack(np.concatenate(waiting), width)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for k, ids in zip(batch.column(0).to_pylist(), tokenizer.encode_all(t or "" for t in batch.column(1).to_pylist())):
                ids = np.frombuffer(ids, "<u4")
                keys.append(k)
                waiting.append(np.append(ids, np.uint32(end_id)))
                lengths.append(len(ids) + 1)
                size += len(ids) + 1
                if size >= BLOCK_IDS:
                    yield block()
                    before += size
                    keys, lengths, waiting, size = [], [], [], 0
        if keys:
            yield block()

    schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("width", pa.int32()), ("keys", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("block", pa.binary())])
    rows = docs.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.xxhash64("t")
    ordered = rows.repartitionByRange(parts, F.col("k").asc_nulls_first(), tie).sortWithinPartitions(F.col("k").asc_nulls_first(), tie)
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of packed files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (CRC-32 of its ids as little-endian unsigned 32-bit integers)."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    totals = blocks.groupBy("part").agg(F.max(F.col("first") + F.element_at("offsets", -1)).alias("n")).orderBy("part").collect()
    starts, at = {}, 0
    for part, n in totals:  # one number for each file
        starts[part], at = at, at + n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, first, _, keys, offsets, block = (c[i] for c in batch.columns)
                ids, offsets = unpack(block.as_buffer().to_pybytes()), offsets.as_py()
                start = starts[part.as_py()] + first.as_py()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(keys.as_py(), pa.int64()),
                    "start": pa.array([start + o for o in offsets[:-1]], pa.int64()),
                    "n_tokens": pa.array(np.diff(offsets), pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64()),
                })

    return blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
