"""The compression classifier on held-out labels and odd texts."""

from __future__ import annotations

import random

from cohortscan.llm import quality


def test_held_out_ranking(spark, data_dir):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit(documents, labels.where("doc_id % 3 != 1"))
    got = quality.score(documents.where("doc_id % 3 = 1"), model).join(labels, "doc_id").select("score", "quality").toPandas()
    ranks, good = got.score.rank(), got.quality == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.95


def test_what_follows_the_opening_counts(spark):
    """Made-up texts whose first 20 KB tell nothing; only what comes later is good or bad."""
    rng = random.Random(6)
    words = {kind: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(300)] for kind in (0, 1, None)}
    say = lambda kind, n: " ".join(rng.choice(words[kind]) for _ in range(n))
    rows = [(i, say(None, 2500) + " " + say(i % 2, 2500), i % 2) for i in range(240)]
    known = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    model = quality.fit(known.select("doc_id", "text"), known.where("doc_id < 160").select("doc_id", "quality"))
    got = quality.score(known.where("doc_id >= 160"), model).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in got) >= 0.95 * len(got)


def test_every_part_of_a_text_can_be_drawn():
    text = bytes(range(256)) * 40
    found = quality.pieces(text, 1024)
    assert len(found) == 1024 + 7 and found == quality.pieces(text, 1024) and quality.pieces(text, 1 << 20) == text
    assert all(part in text for part in (found[i * 129:i * 129 + 128] for i in range(8)))
    assert len(quality.pieces(text, 5)) == 5


def test_odd_texts_and_labels(spark):
    rows = [(1, None), (2, ""), (3, "a"), (3, "a"), (4, "word " * 100000)]
    texts = spark.createDataFrame(rows, "doc_id int, text string")
    for labelled in ([], [("some text", 1)], [("some text", 1), ("other", 0), (None, 1), ("x", None), ("", 0)]):
        rows = [(i, *row) for i, row in enumerate(labelled)]
        known = spark.createDataFrame(rows, "doc_id int, text string, quality int")
        model = quality.fit(known.select("doc_id", "text"), known.select("doc_id", "quality"))
        got = quality.score(texts, model).collect()
        assert len(got) == 5 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got)
        assert got[0].score == got[1].score and got[2].score == got[3].score
