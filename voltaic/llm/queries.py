"""Each operator applied to a whole table of a folder of ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm import (
    alignment,
    exact,
    language,
    lines,
    mixing,
    packing,
    quality,
    repeats,
    similarity,
    simhash,
    warc,
)
from voltaic.session import fresh_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept back from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives and read every record back."""
    index = warc.write_archives(_table(spark, base_dir, "pages"), fresh_dir(spark, "warc"))
    return warc.read_records(index, with_payload=False).drop("payload", "url")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs = _table(spark, base_dir, "documents")
    labels = _table(spark, base_dir, "labels").where(~_held_out(3, 1)).select("doc_id", F.col("quality").alias("label"))
    model = quality.learn_quality(docs.select("doc_id", "text"), labels)
    scored = docs.select(
        "doc_id", _held_out(3, 1).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = _table(spark, base_dir, "documents")
    prototypes = language.learn_languages(docs.where(~_held_out(5, 0)))
    predicted = language.language(F.col("text"), prototypes).alias("language")
    return docs.select("doc_id", _held_out(5, 0).alias("held_out"), predicted).select(
        "doc_id", "held_out", "language.lang_pred", "language.score"
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, base_dir, "documents"), bits=4, words=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token pieces in sequences of 2048.

    ``tokenizer_dir`` holds ``word_bpe_49k.json`` and defaults to the environment
    variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack(_table(spark, base_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact-copy group of every document."""
    groups = exact.duplicate_groups(_table(spark, base_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return mixing.mix_counts(_table(spark, base_dir, "documents"))


def similar_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All lines of the documents that an earlier line resembles."""
    return lines.repeated_lines(_table(spark, base_dir, "documents"))


def without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur twice."""
    return repeats.remove_repeats(_table(spark, base_dir, "documents")).drop("kept")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of every document by the similarity of its word shingles."""
    return similarity.similar_documents(_table(spark, base_dir, "documents"), words=4, percent=85)


def aligned_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens line up in every document.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` and
    defaults to the environment variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = _table(spark, base_dir, "documents")
    return alignment.align(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
