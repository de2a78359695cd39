"""Removed bytes against a count of every 400-byte string."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from cohortscan.llm.repeated_spans import remove_repeats


def brute(texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(hash(b[i:i + 400]) for b in data for i in range(len(b) - 399))
    for b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - 399):
            if counts[hash(b[i:i + 400])] > 1:
                gone[i:i + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(b, gone) if not g)
        yield len(b), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()


def check(spark, texts):
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, first string")
    got = {r[0]: tuple(r[1:]) for r in remove_repeats(documents).collect()}
    want = dict(enumerate(brute(texts)))
    assert got == want


def test_made_texts(spark):
    rng = random.Random(2)
    new = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    a, b, c = new(1000), new(450), new(300)
    check(spark, [None, "", "short", a, a, a[:399], a[:400], "x" + a[5:405], new(500) + b + new(500), b + new(100), new(77) + b[20:430] + new(9),
                  c + new(200), new(200) + c, "z" * 400, "z" * 401, "y" * 3000, new(600), "ab" * 500, a[:500] + "!" + a[500:], b + b, new(90000)])


def test_table_texts(spark, small_tables):
    check(spark, [r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").orderBy("doc_id").collect()])


def test_empty(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
