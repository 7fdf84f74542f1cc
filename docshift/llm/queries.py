"""The operators applied to whole tables: one function of session and folder for each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm import (
    byte_bpe,
    curriculum_mix,
    host_quality,
    minhash_join,
    packed_tokens,
    pii_spans,
    quality_fm,
    toxicity_cnn,
    vector_graph,
    warc_store,
)
from docshift.session import checkpoint_dir

#: Weight of each source in three phases of training: falling, rising and rising late; their means are 5, 2 and 1.
SCHEDULES = [[8.0, 5.0, 2.0], [1.0, 2.0, 3.0], [0.5, 0.5, 2.0]]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder in the storage that all executors share."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return byte_bpe.encoding_digests(table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, read the archive back and report each record."""
    path = output_folder(spark, "warc")
    warc_store.write_archive(table(spark, folder, "pages"), path)
    return warc_store.record_fields(warc_store.read_archive(spark, path))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    found = host_quality.quality_report(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by id."""
    vectors = table(spark, folder, "embeddings")
    return vector_graph.nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0), 5)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document by a classifier that never saw a fifth of the labels."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model, thresholds = toxicity_cnn.fit(docs, table(spark, folder, "labels"), ~held_out)
    scored = toxicity_cnn.score_documents(docs, model, thresholds)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "flagged")


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a classifier that never saw a fifth of the labels."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality_fm.fit(docs, table(spark, folder, "labels"), ~held_out)
    scored = quality_fm.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality_fm.THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return minhash_join.near_duplicates(table(spark, folder, "documents"), shingle_words=2)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the plain spans, and all spans."""
    found = pii_spans.find_identifiers(table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("plain", 256).alias("base_sha256"), "spans")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token files and report each document as read back."""
    path = output_folder(spark, "tokens")
    packed_tokens.write_token_files(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return packed_tokens.read_token_files(spark, path)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a training mix takes, and when it is first due."""
    return curriculum_mix.mix_report(table(spark, folder, "documents"), SCHEDULES)
