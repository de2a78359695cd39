"""The cleaning pipeline from the document table to piece ids."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, small_tables):
    documents = docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_tables)
        assert sorted(docs.columns) == sorted(documents.columns)
        docs = docs.checkpoint()
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    result = corpus_pipeline.run(spark, small_tables)
    assert result.count() == counts[-1] and result.where("not lossless").count() == 0


def test_empty_table(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_tables)
        assert docs.count() == 0
        docs = spark.createDataFrame([], docs.schema)


def test_odd_rows_in_every_stage(spark, small_tables):
    """Made-up rows with null and repeated ids, repeated rows, nulls, a very long text and columns named like the stages' own."""
    known = [r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").where("lang = 'en' and length(text) > 1500").orderBy("doc_id").limit(12).collect()]
    item = max((r.text for r in spark.read.parquet(f"{small_tables}/benchmark.parquet").collect()), key=len)
    words = " ".join(known).split()
    rng = random.Random(1)
    fresh = lambda n: " ".join(rng.choice(words) for _ in range(n))
    one, two, three, four, long = (fresh(n) for n in (300, 300, 300, 300, 60_000))
    near = " ".join(two.split()[:-2] + ["so", "what"])
    rows = [(1, one), (1, one), (2, one), (None, one), (None, three), (None, three), (5, two), (6, near), (None, near), (7, four), (7, None), (7, "..."),
            (8, long), (None, item), (9, None), (10, ""), (11, item)]
    schema = "doc_id bigint, text string, lang string, source string, _sha string, class_id bigint, _found string"
    docs = spark.createDataFrame([(i, t, "en", None, "x", 3, None) for i, t in rows], schema).repartition(4)
    results = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_tables).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "_sha", "class_id", "_found"]
        results.append(sorted(((r.doc_id or 0, r.text) for r in docs.collect())))
    key = lambda found: sorted((i or 0, t) for i, t in found)
    lettered = [(i, t) for i, t in rows if t and t != "..."]
    once = [(1, one), (None, three), (5, two), (6, near), (7, four), (8, long), (11, item)]
    assert results == [key(lettered), key(once), key(r for r in once if r[0] != 6), key(r for r in once if r[0] not in (6, 11))]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables)
    assert encoded.count() == 5 and encoded.where("not lossless").count() == 0
