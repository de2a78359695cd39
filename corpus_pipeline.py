"""Clean a document table for language-model training.

The stages of ``STAGES`` run in order, each on what the one before kept.  Every
stage is a function ``(spark, docs, tables_dir) -> DataFrame``; its result is
written as Parquet under the shared checkpoint folder and read again, so a lost
executor costs one stage at most.

Rows that repeat an id and a text leave one row.  A row without an id is kept
unless a text like its own has one.  Null texts have no letter and go in the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortscan.llm import decontamination, exact_dedup, language_id, near_dedup, piece_sampling
from cohortscan.sources import storage


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a letter and texts unlike every language that the table names."""
    return language_id.keep_known(docs, language_id.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode each document as a sampled sequence of SentencePiece ids."""
    return piece_sampling.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = storage.fresh_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
