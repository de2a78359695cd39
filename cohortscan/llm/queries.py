"""The operators applied to whole tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm import (collocations, decontamination, exact_dedup, identifiers, language_id, language_model, near_dedup,
                            piece_sampling, quality, repeated_spans, token_store, whitening)
from cohortscan.sources import storage


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(n: int):
    """A document's fold of ``n``, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat benchmark passages, how much of them, and which items."""
    judged = decontamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return judged.select("doc_id", "n_words", "n_hit", "n_items",
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans", "items")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the folds that are not held out."""
    documents = _table(spark, tables_dir, "documents")
    model = language_id.fit(documents.where(_fold(4) != 2))
    return (language_id.identify(documents, model)
            .select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return (quality.score(documents, quality.fit(documents, labels.where(_fold(3) != 1)))
            .select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted"))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled SentencePiece segmentation of every document, and whether it decodes to the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_sampling.encode_documents(_table(spark, tables_dir, "documents"), model)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal documents; the one with the largest id stays."""
    return exact_dedup.text_owners(_table(spark, tables_dir, "documents"), keep="largest")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of every document, read them back and give each one's place and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = storage.fresh_folder(spark, "tokens")
    token_store.write_tokens(_table(spark, tables_dir, "documents"), tokenizer, folder, end_id=2)
    return token_store.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_dedup.near_classes(_table(spark, tables_dir, "documents"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, learned from the fold that is not held out."""
    documents = _table(spark, tables_dir, "documents")
    scored = language_model.score_documents(documents, documents.where(_fold(5) != 1))
    return scored.withColumn("held_out", _fold(5) == 1)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a checksum of what stays."""
    return repeated_spans.remove_repeats(_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data.  The counts and the checksum are of what stands there undisguised."""
    found = identifiers.find_identifiers(_table(spark, tables_dir, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, identifiers.KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding on the four axes along which embeddings differ most, scaled to unit variance."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))


def strongest_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language that occur far more often than their parts suggest."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
