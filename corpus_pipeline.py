"""Prepare a text corpus for training: from raw documents to packed sequences.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame; all but the last keep the columns of ``documents``.
:func:`run` applies them to the ``documents`` table of a folder, storing every
stage's result so that a lost executor never repeats an earlier one.

Null texts, and texts without letters, leave with the first stage.  Of repeated rows
one stays, also where their ids are null.  An empty table gives no sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from voltaic.llm import exact, language, mixing, packing, simhash
from voltaic.session import fresh_dir, options

#: Texts reach Python workers in batches of this size, as every running task holds
#: one several times over and idle workers keep the memory.
BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, as they hold no letters; name it where it is missing."""
    return language.keep_identified(docs, language.learn_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, bits=4, words=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources reach their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        with options(spark, BATCHES):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
