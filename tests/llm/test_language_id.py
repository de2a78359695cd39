"""Language identification: held-out accuracy and texts without a language."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortscan.llm import language_id


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")


@pytest.fixture(scope="module")
def model(documents):
    return language_id.fit(documents.where("doc_id % 4 != 0"), sample=200)


def test_held_out_accuracy(documents, model):
    held = documents.where("doc_id % 4 = 0")
    right = language_id.identify(held, model).join(held, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int"))).first()
    assert right[0] > 0.97 and right[1] < 0.01


def test_texts_without_letters(spark, model):
    rows = [(1, None), (2, ""), (3, "12 34!"), (4, "the"), (5, "x"), (6, "the and of " * 40000), (6, "the")]
    got = language_id.identify(spark.createDataFrame(rows, "doc_id int, text string").withColumn("score", F.lit("x")), model).collect()
    assert [(r.doc_id, r.lang_pred, r.score, r.rejected) for r in got[:3]] == [(i, "und", 0.0, True) for i in (1, 2, 3)]
    assert len(got) == 7 and got[3].lang_pred == "en" and all(0 <= r.score <= 1 for r in got)


def test_unlike_text_is_rejected(spark, model):
    far = spark.createDataFrame([(1, "ばびぶべぼ" * 200)], "doc_id int, text string")
    assert language_id.identify(far, model).first().rejected


def test_nothing_learned(documents):
    empty = language_id.fit(documents.limit(0))
    assert {r.lang_pred for r in language_id.identify(documents.limit(5), empty).collect()} == {"und"}


@pytest.mark.parametrize("unknown", ["de", "fr"])
def test_unlearned_language_is_rejected(documents, unknown):
    part = language_id.fit(documents.where(F.col("lang") != unknown).where("doc_id % 4 != 0"))
    held = documents.where((F.col("doc_id") % 4 == 0) | (F.col("lang") == unknown)).where("length(text) >= 500")
    refused = dict(language_id.identify(held, part).join(held, "doc_id").where(F.col("lang").isNotNull())
                   .groupBy((F.col("lang") == unknown).alias("unknown")).agg(F.avg(F.col("rejected").cast("int"))).collect())
    assert refused[True] > 0.9 and refused[False] < 0.01


def test_copies_and_rare_languages(spark, documents):
    """A text that fills its language's rows is drawn once, and a language of one text is learned."""
    copies = spark.range(3000).select(F.lit("habari ya asubuhi rafiki yangu").alias("text"), F.lit("sw").alias("lang"))
    learned = language_id.fit(documents.select("text", "lang").unionByName(copies), sample=100)
    assert learned.languages.count("sw") == 1
    got = language_id.identify(copies.limit(1).withColumn("doc_id", F.lit(1)), learned).first()
    assert got.lang_pred == "sw" and not got.rejected
