"""From raw documents to token ids: the stages of the training corpus, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshift.llm import byte_bpe, curriculum_mix, host_quality, minhash_join, pii_spans, queries

#: Columns that give the training order; files alone lose it when they are read again.
ORDER = ("position", "doc_id")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return host_quality.good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return minhash_join.without_near_duplicates(docs, shingle_words=5, percent=80)


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii_spans.redacted_documents(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its target asks and put documents in training order.

    The position comes last, under a name that no column of the documents has.
    """
    name, taken = "position", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return curriculum_mix.mixed_documents(docs, queries.SCHEDULES, position=name)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text as token ids, in training order."""
    docs = docs.select("doc_id", "text", docs[docs.columns[-1]].alias("position"))
    # sorted before encoding: a sort samples its input first, and would encode everything twice
    return byte_bpe.encode_documents(docs.orderBy(*ORDER), queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"), keep=("doc_id", "position"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("personal_data", redacted_documents),
    ("mix", mixed_documents),
    ("encode", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written as Parquet and read again.

    Returns the encoded documents in training order.
    """
    docs = queries.table(spark, sf_dir, "documents")
    folder = queries.output_folder(spark, "corpus")
    for name, stage in STAGES:
        found = stage(spark, docs, sf_dir)
        found.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(found.schema).parquet(f"{folder}/{name}")
    return docs.orderBy(*ORDER)
